"""Corpus statistics and tf-idf features.

Term documents have ``row_key, doc_key, doc_id, labels, terms``.  Each row is
its own document: ``N`` counts rows, term frequencies are per row, while
document frequency counts distinct ``doc_id`` values.

Weights (no logarithm, no smoothing)::

    df(t)   = distinct doc ids whose rows contain t
    K       = { t : df(t) >= min_df }            (default min_df = 4)
    idf(t)  = N / df(t)                          for t in K
    tf(d,t) = n(d,t) / sum of n(d,u) over u in K
    x(d,t)  = tf(d,t) * idf(t)

Vectors are as wide as the whole, unpruned vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclab.functions.text import analyze
from topiclab.operators.labels import first_label
from topiclab.session import materialize, spread_for_cpu

DEFAULT_MIN_DF = 4


def tokenize_documents(docs: DataFrame, stem: bool = True, drop_numeric: bool = True) -> DataFrame:
    """Documents to term documents: ``body`` is replaced by ``terms``."""
    cols = [c for c in docs.columns if c != "body"]
    docs = spread_for_cpu(docs)
    return docs.select(*cols, analyze("body", stem=stem, drop_numeric=drop_numeric).alias("terms"))


def explode_terms(terms, alias: str = "term"):
    """One row per array element, as ``explode`` but without an inferred filter.

    ``explode`` makes the optimizer add a ``size(array) > 0`` filter in front
    of it, which evaluates the array expression (tokenizer regex, stemmer
    UDF) a second time.  ``explode_outer`` has no such filter; callers drop
    the NULL element it gives for an empty array.
    """
    return F.explode_outer(terms).alias(alias)


def document_frequency(term_docs: DataFrame) -> DataFrame:
    """``term, df``: distinct doc ids per term.

    Two stages instead of ``count_distinct``: (doc_id, term) pairs are
    de-duplicated on both columns, which spreads a very common term over all
    reducers, and then counted per term with map-side partial counts, so a
    term found in a third of all documents still lands on one reducer as a
    handful of partial counts.
    """
    pairs = term_docs.select("doc_id", explode_terms(F.array_distinct("terms"))).where(F.col("term").isNotNull())
    return pairs.distinct().groupBy("term").agg(F.count("*").alias("df"))


def collection_frequency(term_docs: DataFrame) -> DataFrame:
    """``term, cf, df``: total occurrences and document frequency."""
    cf = term_docs.select(explode_terms("terms")).where(F.col("term").isNotNull()).groupBy("term").agg(
        F.count("*").alias("cf"))
    return cf.join(document_frequency(term_docs), "term")


def inverse_document_frequency(doc_freq: DataFrame, n_docs: int,
                               min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """``term, df, idf`` for terms with ``df >= min_df``; ``idf = N / df``."""
    return doc_freq.where(F.col("df") >= min_df).select(
        "term", "df", (F.lit(float(n_docs)) / F.col("df")).alias("idf"))


def stored_in_order(rows: DataFrame, col: str, name: str) -> DataFrame:
    """Write rows sorted by ``col``, with a ``place`` for :func:`numbered`.

    Spark samples the values for ranges of about equal size, so a prefix that
    most values share is spread over tasks.  The ranges hold for this copy
    only, which is why it is stored.
    """
    ordered = rows.where(F.col(col).isNotNull()).repartitionByRange(col).sortWithinPartitions(col)
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()), name)


def numbered(stored: DataFrame, col: str, id_col: str) -> DataFrame:
    """``col, id_col``: the rows of a table from :func:`stored_in_order`, numbered from 0.

    A place holds the number of a range in its upper bits and the row within
    it in the lower 33.  Only the sizes of the ranges pass through one task.
    """
    ranges = stored.select(col, F.shiftright("place", 33).alias("range"), F.col("place").bitwiseAND((1 << 33) - 1).alias("row"))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return ranges.join(offsets, "range").select(col, (F.col("offset") + F.col("row")).cast("int").alias(id_col))


def dense_ids(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` densely from 0.

    Ids follow ascending code-point order (the order of UTF-8 bytes) and do
    not depend on partitioning.
    """
    return numbered(stored_in_order(values.select(col).distinct(), col, f"ordered-{id_col}".replace("_", "-")), col, id_col)


def vocabulary(term_docs: DataFrame) -> DataFrame:
    """``term, term_id``: every distinct term, unpruned, numbered from 0."""
    return dense_ids(term_docs.select(explode_terms("terms")), "term", "term_id")


def label_dictionary(docs: DataFrame) -> DataFrame:
    """``label, label_id``: every distinct label of any label list."""
    return dense_ids(docs.select(explode_terms("labels", "label")), "label", "label_id")


def term_counts(term_docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag of words: ``keys..., term, n`` with one row per key and term."""
    return term_docs.select(*keys, explode_terms("terms")).where(F.col("term").isNotNull()) \
        .groupBy(*keys, "term").agg(F.count("*").alias("n"))


def kept_terms(term_docs: DataFrame, idf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., kept``: every occurrence of a kept term, as (term, idf), in one row per key.

    Terms are gathered once, next to the row they came from, so no pair of row
    and term is counted or summed over the network.  Rows without kept terms
    stay, with an empty array.
    """
    found = term_docs.select(*keys, explode_terms("terms")).join(idf.select("term", "idf"), "term", "left")
    return found.groupBy(*keys).agg(F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "idf"))).alias("kept"))


def term_frequency(term_docs: DataFrame, idf: DataFrame, keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """``keys..., term, n, tf, idf, mass`` over the kept terms (those in ``idf``).

    The bag of words is joined to the kept-term table (AQE broadcasts it
    when small and splits skewed term partitions otherwise) and the shares
    are taken per document with one window keyed on the row, which also
    gives ``mass``, the document's total tf-idf weight.
    """
    keys = list(keys)
    bag = term_counts(term_docs, keys)
    kept = bag.join(idf.select("term", "idf"), "term")
    per_doc = Window.partitionBy(*keys)
    total = F.sum("n").over(per_doc)
    return kept.select(
        *keys, "term", "n",
        (F.col("n") / total).alias("tf"),
        "idf",
        (F.sum(F.col("n") * F.col("idf")).over(per_doc) / total).alias("mass"),
    )


def tfidf(term_docs: DataFrame, idf: DataFrame, keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """``keys..., term, n, tf, x, mass`` with ``x = tf * idf``, ``mass`` = sum of x."""
    tf = term_frequency(term_docs, idf, keys)
    return tf.select(*keys, "term", "n", "tf", (F.col("tf") * F.col("idf")).alias("x"), "mass")


def vectorize(term_docs: DataFrame, weights: DataFrame, vocab: DataFrame, vocab_size: int,
              keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """One sparse vector per document row: ``keys..., size, indices, weights``.

    Documents with no kept term get empty arrays.  Term ids come from a join
    with the vocabulary; entries are sorted by id within each row.
    """
    keys = list(keys)
    entries = weights.join(vocab, "term").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("term_id", "x"))).alias("_e"))
    docs = term_docs.select(*keys)
    empty_i = F.array().cast("array<int>")
    empty_w = F.array().cast("array<double>")
    return docs.join(entries, keys, "left").select(
        *keys,
        F.lit(vocab_size).cast("int").alias("size"),
        F.coalesce(F.col("_e.term_id"), empty_i).alias("indices"),
        F.coalesce(F.col("_e.x"), empty_w).alias("weights"),
    )


def with_label(term_docs: DataFrame) -> DataFrame:
    """Adds ``label``, the first label (NULL when the list is empty)."""
    return term_docs.withColumn("label", first_label("labels"))
