"""Multinomial Naive Bayes over tf-idf weights, held as sparse tables.

With smoothing ``L``, ``M`` training examples, ``n(c)`` examples in class
``c``, ``C`` classes seen in training and ``V`` the whole vocabulary size::

    S(c,t)       = sum of x(d,t) over examples d of class c
    log_prior(c) = ln(n(c) + L) - ln(M + C*L)
    log_norm(c)  = ln(sum over t of S(c,t) + V*L)
    theta(c,t)   = ln(S(c,t) + L) - log_norm(c)
    score(d,c)   = log_prior(c) + sum over t of x(d,t) * theta(c,t)

Only pairs with ``S > 0`` are stored.  Scores use the equivalent sparse form

    score(d,c) = log_prior(c) - mass(d) * (log_norm(c) - ln L)
                 + sum over t shared by d and c of x(d,t) * ln(1 + S(c,t)/L)

with ``mass(d) = sum of x(d,t)``, so only shared terms are joined and no
dense class-by-term matrix exists anywhere.  The winner has the highest
score rounded to 9 decimals, the smallest label on ties.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclab.operators import features as feat
from topiclab.operators.ranking import best_items, blocks_for
from topiclab.session import materialize

DEFAULT_SMOOTHING = 1.0

#: Longer lists of classes are dealt to several blocks when texts are scored.
LONG_LIST = 64


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: dictionaries, idf and the sparse class tables.

    ``classes`` has ``label, n_docs, sum_s``; ``class_terms`` has
    ``label, term, s``.  Everything depending on the smoothing is derived.
    """

    vocabulary: DataFrame        # term, term_id
    labels: DataFrame            # label, label_id
    idf: DataFrame               # term, df, idf
    classes: DataFrame           # label, n_docs, sum_s
    class_terms: DataFrame       # label, term, s
    n_docs: int                  # N, document rows of the training corpus
    vocab_size: int              # V, whole unpruned vocabulary
    n_examples: int              # M, rows with a first label
    n_classes: int               # C, distinct first labels
    smoothing: float = DEFAULT_SMOOTHING
    min_df: int = feat.DEFAULT_MIN_DF
    stem: bool = True

    # ----------------------------------------------------------- derived
    def with_smoothing(self, smoothing: float) -> "TopicModel":
        return replace(self, smoothing=float(smoothing))

    def _log_denominator(self) -> float:
        return math.log(self.n_examples + self.n_classes * self.smoothing)

    def class_table(self) -> DataFrame:
        """``label, n_docs, log_prior, log_norm``."""
        lam = self.smoothing
        return self.classes.select(
            "label",
            "n_docs",
            (F.log(F.col("n_docs") + lam) - F.lit(self._log_denominator())).alias("log_prior"),
            F.log(F.col("sum_s") + F.lit(self.vocab_size * lam)).alias("log_norm"),
        )

    def class_term_table(self) -> DataFrame:
        """``label, term, s, theta`` for the stored pairs."""
        norms = self.class_table().select("label", "log_norm")
        return self.class_terms.join(norms, "label").select(
            "label", "term", "s",
            (F.log(F.col("s") + self.smoothing) - F.col("log_norm")).alias("theta"),
        )

    # ----------------------------------------------------------- storage
    def params(self) -> dict:
        return {
            "n_docs": self.n_docs, "vocab_size": self.vocab_size,
            "n_examples": self.n_examples, "n_classes": self.n_classes,
            "smoothing": self.smoothing, "min_df": self.min_df, "stem": self.stem,
        }

    def save(self, path: str) -> None:
        """Write every table (Parquet) and the parameters under ``path``.

        ``path`` must not hold a model yet: nothing is overwritten.  The
        parameters are written last, so a model folder is complete exactly
        when ``params`` exists.
        """
        spark = self.vocabulary.sparkSession
        for name in ("vocabulary", "labels", "idf", "classes", "class_terms"):
            getattr(self, name).write.mode("error").parquet(f"{path}/{name}")
        spark.createDataFrame([(json.dumps(self.params()),)], "params string") \
            .coalesce(1).write.mode("error").text(f"{path}/params")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TopicModel":
        """Read a model written by :meth:`save`; nothing is retrained."""
        params = json.loads(spark.read.text(f"{path}/params").first()[0])
        tables = {name: spark.read.parquet(f"{path}/{name}")
                  for name in ("vocabulary", "labels", "idf", "classes", "class_terms")}
        return TopicModel(**tables, **params)


# --------------------------------------------------------------------- fit
def fit(term_docs: DataFrame, min_df: int = feat.DEFAULT_MIN_DF,
        smoothing: float = DEFAULT_SMOOTHING, stem: bool = True,
        persist: bool = True, stored: bool = False) -> TopicModel:
    """Fit the model on term documents (``row_key, doc_key, doc_id, labels, terms``).

    Every row is a document for ``N``, the vocabulary and ``df``; rows with
    a first label are the training examples.  With ``persist`` the term
    documents and the model tables are written to the checkpoint folder, so
    the tokenizer runs once and later scoring plans start from files.  With
    ``stored``, the term documents are in files already and are not written again.
    """
    td = feat.with_label(term_docs).select("row_key", "doc_key", "doc_id", "labels", "label", "terms")
    if persist and not stored:
        td = materialize(td, "term-docs")
    n_docs = td.count()

    # Document frequencies are written once, in the order of their terms:
    # their row count is V, their terms are the vocabulary and their filter is K.
    doc_freq = feat.stored_in_order(feat.document_frequency(td), "term", "doc-freq")
    vocab_size = doc_freq.count()
    vocab = feat.numbered(doc_freq, "term", "term_id")
    idf = feat.inverse_document_frequency(doc_freq, n_docs, min_df)

    labels = feat.label_dictionary(td)

    examples = td.where(F.col("label").isNotNull())
    weights = feat.kept_terms(examples, idf, ["row_key", "label"]).select("label", F.size("kept").alias("n"), F.explode("kept").alias("t"))
    class_terms = weights.groupBy("label", "t.term").agg(F.sum(1 / F.col("n") * F.col("t.idf")).alias("s"))
    if persist:
        class_terms = materialize(class_terms, "class-terms")

    sums = class_terms.groupBy("label").agg(F.sum("s").alias("sum_s"))
    classes = examples.groupBy("label").agg(F.count("*").alias("n_docs")) \
        .join(sums, "label", "left") \
        .select("label", "n_docs", F.coalesce("sum_s", F.lit(0.0)).alias("sum_s"))
    if persist:
        classes = materialize(classes, "classes")
    stats = classes.agg(F.sum("n_docs").alias("m"), F.count("*").alias("c")).first()

    return TopicModel(
        vocabulary=vocab, labels=labels, idf=idf, classes=classes, class_terms=class_terms,
        n_docs=n_docs, vocab_size=vocab_size,
        n_examples=int(stats["m"] or 0), n_classes=int(stats["c"] or 0),
        smoothing=float(smoothing), min_df=min_df, stem=stem,
    )


# ----------------------------------------------------------------- scoring
def text_weights(model: TopicModel, texts: DataFrame, keys: Sequence[str], persist: bool = True) -> DataFrame:
    """``keys..., term, x, mass``: tf-idf of texts' terms with the training K and idf.

    With ``persist`` the weights are written once to the checkpoint folder.
    """
    weights = feat.tfidf(texts, model.idf, keys).select(*keys, "term", "x", "mass")
    return materialize(weights, "text-weights") if persist else weights


def text_vectors(model: TopicModel, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., terms, weights, mass``: the same weights, one row per text, those without kept terms included.

    A term stands in the arrays as often as in the text, each time with its share of the weight.
    """
    return feat.kept_terms(texts, model.idf, keys).select(
        *keys, F.col("kept.term").alias("terms"), F.transform("kept.idf", lambda idf: idf / F.size("kept")).alias("weights"),
        F.coalesce(F.aggregate("kept.idf", F.lit(0.0), lambda total, idf: total + idf) / F.nullif(F.size("kept"), F.lit(0)), F.lit(0.0)).alias("mass"))


def representative_classes(classes: DataFrame, k: int = 1) -> DataFrame:
    """Classes that can be among the ``k`` best for a text sharing no term with them.

    Without shared terms a score depends on the class size and ``log_norm``
    alone, and falls with ``log_norm``.  So for each size the classes within
    1e-9 of the k-th smallest ``log_norm`` are enough (a text with kept terms
    has a mass of 1 at least, so others score visibly less), and of equal
    classes the k smallest labels.  For texts without kept terms, all classes
    of a size are equal, and its k smallest labels count.  Sizes add up to the
    number of examples M, so there are fewer than sqrt(2 M) of them.
    """
    def first(df: DataFrame, by: list, order: list) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("place", place).where(F.col("place") <= k).drop("place")
    classes = classes.select("label", "n_docs", "log_prior", "log_norm")
    norms = first(classes, ["n_docs"], ["log_norm", "label"]).groupBy("n_docs").agg(F.max("log_norm").alias("limit"))
    light = classes.join(norms, "n_docs").where(F.col("log_norm") <= F.col("limit") + 1e-9).drop("limit")
    return first(light, ["n_docs", "log_norm"], ["label"]).unionByName(first(classes, ["n_docs"], ["label"])).distinct()


def class_vectors(model: TopicModel, k: int) -> DataFrame:
    """``item, terms, weights, base, loss`` of the classes that can be among the ``k`` best of any text.

    With them, a class scores ``base - mass * loss`` plus the inner product of the weights.
    """
    weights = model.class_terms.groupBy("label").agg(F.collect_list(F.struct("term", F.log1p(F.col("s") / model.smoothing).alias("w"))).alias("entries"))
    joined = model.class_table().join(weights, "label", "left")
    if k < model.n_classes:
        empty = representative_classes(model.class_table().join(model.classes.where("sum_s = 0").select("label"), "label", "left_semi"), k)
        joined = joined.join(empty.select("label", F.lit(True).alias("able")), "label", "left").where("entries is not null or able")
    entries = F.coalesce("entries", F.array().cast("array<struct<term:string,w:double>>"))
    return joined.select(F.col("label").alias("item"), entries["term"].alias("terms"), entries["w"].alias("weights"),
                         F.col("log_prior").alias("base"), (F.col("log_norm") - math.log(model.smoothing)).alias("loss"))


def _ranked_labels(model: TopicModel, texts: DataFrame, keys: Sequence[str], k: int, distinct_keys: bool,
                   vectors: DataFrame | None = None) -> DataFrame:
    """``keys..., best``: the ``k`` best classes of every text, best first (see :func:`~topiclab.operators.ranking.best_items`)."""
    vectors = text_vectors(model, texts, keys) if vectors is None else vectors
    blocks = blocks_for(model.class_terms.count() + model.n_classes)
    ranked = best_items(vectors, class_vectors(model, k), keys, k, max(blocks, 2) if model.n_classes > LONG_LIST else blocks, n_texts=texts.count())
    if distinct_keys:
        return ranked
    rows, found = texts.select(F.struct(*keys).alias("key")), ranked.select(F.struct(*keys).alias("same"), "best")
    return rows.join(found, F.col("key").eqNullSafe(F.col("same"))).select("key.*", "best")


def best_labels(model: TopicModel, texts: DataFrame, keys: Sequence[str],
                distinct_keys: bool = False, vectors: DataFrame | None = None) -> DataFrame:
    """``keys..., label, score``: the winning class of every text.

    ``texts`` carries ``keys`` and ``terms``; rows of equal keys are one text.
    It has one row in the result with ``distinct_keys``, else as many as in
    ``texts``, which takes a join.  Texts with no kept term get the class with
    the largest prior.  The result is exact for any number of classes.

    ``vectors`` may pass the texts' :func:`text_vectors` when they are
    already computed (they depend on the idf, not on the smoothing).
    """
    ranked = _ranked_labels(model, texts, keys, 1, distinct_keys, vectors)
    return ranked.select(*keys, F.get("best", F.lit(0)).alias("b")).select(
        *keys, F.col("b.item").alias("label"), F.negative("b.neg").alias("score"))


def top_k_labels(model: TopicModel, texts: DataFrame, keys: Sequence[str], k: int = 3,
                 distinct_keys: bool = False) -> DataFrame:
    """``keys..., position, label, score``: the ``k`` best classes per text."""
    ranked = _ranked_labels(model, texts, keys, k, distinct_keys)
    return ranked.select(*keys, F.posexplode("best").alias("i", "b")).select(
        *keys, (F.col("i") + 1).alias("position"), F.col("b.item").alias("label"),
        F.negative("b.neg").alias("score"))


def explain_labels(model: TopicModel, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., term, label, runner_up, contribution``: what each term says for the best label over the second.

    One row per kept term of a text; texts without one have none, nor has a
    model of one class.  A text's contributions and the difference of the two
    log priors add up to the difference of its two best scores.
    """
    keys = list(keys)
    weights = text_weights(model, texts, keys)
    best = _ranked_labels(model, texts, keys, 2, True).where(F.size("best") > 1)
    sides = best.select(*keys, *(F.get("best", F.lit(i))["item"].alias(name) for i, name in enumerate(("label", "runner_up"))))
    out = weights.select(*keys, "term", "x").join(sides, keys)
    norms = model.class_table().select("label", "log_norm")
    for side in ("label", "runner_up"):
        s = model.class_terms.select(F.col("label").alias(side), "term", F.col("s").alias(f"{side}_s"))
        n = norms.select(F.col("label").alias(side), F.col("log_norm").alias(f"{side}_norm"))
        out = out.join(s, [side, "term"], "left").join(n, side)

    def theta(side: str) -> Column:
        return F.log(F.coalesce(F.col(f"{side}_s"), F.lit(0.0)) + model.smoothing) - F.col(f"{side}_norm")
    return out.select(*keys, "term", "label", "runner_up", (F.col("x") * (theta("label") - theta("runner_up"))).alias("contribution"))


def class_probabilities(model: TopicModel, texts: DataFrame, keys: Sequence[str],
                        distinct_keys: bool = False) -> DataFrame:
    """``keys..., label, probability``: posterior of every class per text."""
    ranked = _ranked_labels(model, texts, keys, max(model.n_classes, 1), distinct_keys)
    top = F.get("best", F.lit(0))["neg"]
    total = F.aggregate("best", F.lit(0.0), lambda acc, b: acc + F.exp(F.col("top") - b["neg"]))
    return (ranked.withColumn("top", top).withColumn("total", total).select(*keys, "top", "total", F.explode("best").alias("b"))
            .select(*keys, F.col("b.item").alias("label"), (F.exp(F.col("top") - F.col("b.neg")) / F.col("total")).alias("probability")))
