"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  All but the last return the columns of ``docs``; ``run``
writes every result to the shared checkpoint folder and reads it back, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.llm.jaccard_join import similar_documents, with_possible
from topiclab.llm.language_mix import has_letter, language_shares, learn_languages
from topiclab.llm.packing import pack, sequence_costs
from topiclab.llm.secret_scan import labelled_strings, redacted, train, with_secrets
from topiclab.llm.source_mix import cycled_weight, first_words, mix_schedule, word_count
from topiclab.plans.tables import read_table
from topiclab.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language: those without a letter.  A missing language is filled in, unless no document names one."""
    model = learn_languages(docs)
    main = F.get(language_shares(F.col("text"), model), F.lit(0))["lang"]
    return docs.where(has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", main)).select(docs.columns)


def rows_of(docs: DataFrame, **columns: Column) -> DataFrame:
    """Whole documents in one column, ``row``, beside columns of a stage's own, so that names can't clash."""
    return docs.select(F.struct(*docs.columns).alias("row"), *(column.alias(name) for name, column in columns.items()))


def with_text(rows: DataFrame, columns: list[str], changed: Column, text: Column) -> DataFrame:
    """The documents of ``rows``, with a new text and its length where it has changed."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    rows = rows.select("row", changed.alias("changed"), F.when(changed, text).alias("new_text"))
    return rows.select(*(F.when(F.col("changed"), new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to four fifths: that with the smallest id.

    Documents are told apart by id and text, so texts that share an id stay
    unless they are copies themselves.  Rows that repeat both stay once.
    Documents without a copy, which are most, stay in their task: only the
    others are sent whole over the network.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    classes = materialize(similar_documents(docs.select(key.alias("doc_id"), "text"), n=5, percent=80), "copies")
    groups = classes.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    grouped = materialize(classes.join(groups, "component_id", "left_semi").select(F.col("doc_id").alias("id"), (F.col("doc_id") == F.col("component_id")).alias("kept")), "copies-in-groups")
    # With the very type of the other side, as Spark would convert the ids for the join and then send all rows once more to compare them.
    rows = with_possible(rows_of(docs, id=key.cast(grouped.schema["id"].dataType)), grouped.select("id"))
    first = rows.where("possible").join(grouped.where("not kept"), "id", "left_anti").dropDuplicates(["id"])
    return rows.where("not possible").select("row.*").unionByName(first.select("row.*"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    found = with_secrets(rows_of(docs, text=F.col("text")), train(labelled_strings(docs)))
    return with_text(found, docs.columns, F.size("secret_spans") > 0, redacted(F.col("text"), F.col("secret_spans")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights: a document appears as often as the mix takes it, the last time only as far as it is taken.

    Documents are told apart by id, source and text; rows that repeat all three count once.
    """
    key, size = F.xxhash64("doc_id", "source", "text"), word_count(F.col("text"))
    single = rows_of(docs, key=key, size=size).dropDuplicates(["key"])
    slots, _ = mix_schedule(single.select(F.col("key").alias("doc_id"), "row.source", "size"), cycled_weight)
    taken = slots.groupBy(F.col("id").alias("key")).agg(F.sum("n_words").alias("taken"))
    times = single.join(taken, "key").withColumn("before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.col("size"))))
    left = F.col("taken") - F.col("before")
    return with_text(times, docs.columns, left < F.col("size"), first_words(F.col("row.text"), left))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence, a word counting as a token."""
    return pack(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")), sequence_costs())


STAGES = [
    ("identify languages", identify_languages),
    ("drop near copies", drop_near_copies),
    ("remove secrets", remove_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
