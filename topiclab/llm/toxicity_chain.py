"""Toxicity categories predicted by a chain of linear classifiers.

Categories are predicted one after another.  Each has a logistic model of the
words in the text and of the probabilities of all earlier categories.  For
training, these probabilities come from models that did not see the row
(out-of-fold predictions), so that later models meet the same kind of input
as in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.plans.tables import read_table
from topiclab.session import materialize

#: Labelled rows that a model is fitted on, and words that it looks at.
SAMPLE_ROWS = 20_000
FEATURES = 128
FOLDS = 4

#: Words that tell kinds of toxic texts apart; they only name the kind of a text labelled toxic.
KINDS = {
    "insult": ("idiot", "moron", "loser", "clown", "fool", "stupid", "dumb"),
    "contempt": ("trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "vermin"),
}

_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> set[bytes]:
    """Distinct words: runs of letters, A-Z in lower case."""
    return set((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())


class Chain(NamedTuple):
    """Words by position, and per category the weights: bias, words, earlier categories."""

    categories: tuple[str, ...]
    words: dict[bytes, int]
    weights: tuple[np.ndarray, ...]

    def scores(self, text: str | None) -> list[float]:
        """Probability of each category."""
        found = [self.words[w] + 1 for w in self.words.keys() & words_of(text)]
        out: list[float] = []
        for w in self.weights:
            total = w[0] + w[found].sum() + w[len(self.words) + 1:] @ out
            out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
        return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method.  The first column is the bias."""
    w, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    shrink[0] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(shrink), x.T @ (p - y) + shrink * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_weights(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> tuple[np.ndarray, ...]:
    """Chain weights from word columns ``x`` and a column of 0 and 1 for each category."""
    x = np.hstack([np.ones((len(x), 1)), x])
    fold = np.arange(len(x)) % folds
    weights = []
    for k in range(labels.shape[1]):
        y = labels[:, k]
        weights.append(fit_logistic(x, y))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(x))
            for f in range(folds):
                w = fit_logistic(x[fold != f], y[fold != f])
                unseen[fold == f] = 1 / (1 + np.exp(-np.clip(x[fold == f] @ w, -30, 30)))
            x = np.hstack([x, unseen[:, None]])
    return tuple(weights)


def fit_chain(samples: DataFrame, categories: Sequence[str], text_col: str = "text", features: int = FEATURES) -> Chain:
    """Fit a chain on ``samples``, at most SAMPLE_ROWS or so labelled texts.

    Every category is a column of booleans or 0 and 1; null counts as 0.
    Texts that are equal count once.  The words are those whose presence
    differs most, for its standard error, between the rows of a category and
    all others.  Without samples the chain gives every text 0.5.
    """
    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in words_of(t.as_py())] for t in texts], pa.list_(pa.string()))
    flags = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"y{i}") for i, c in enumerate(categories)]
    rows = samples.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"), *flags).dropDuplicates(["key"])
    rows = materialize(rows.select("key", F.arrow_udf(listed, "array<string>")("text").alias("words"), *(f"y{i}" for i in range(len(flags)))), "toxicity-samples")
    counts = [F.sum(f"y{i}").alias(f"n{i}") for i in range(len(flags))]
    total = rows.agg(F.count("*").alias("n"), *counts).first()
    seen = rows.select(F.explode("words").alias("word"), *(f"y{i}" for i in range(len(flags)))).groupBy("word").agg(F.count("*").alias("n"), *counts).where("n >= 5")

    def contrast(i: int) -> Column:
        inside, outside = max(total[f"n{i}"] or 0, 1), max(total.n - (total[f"n{i}"] or 0), 1)
        share = (F.col("n") + 1) / (total.n + 2)
        return F.abs(F.col(f"n{i}") / inside - (F.col("n") - F.col(f"n{i}")) / outside) / F.sqrt(share * (1 - share) * (1 / inside + 1 / outside))
    best = seen.select("word", F.array_max(F.array(*(contrast(i) for i in range(len(flags))))).alias("contrast")).orderBy(F.desc("contrast"), "word").limit(features)
    words = [row.word for row in best.collect()]
    table = rows.select("key", F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>")).alias("found"), *(f"y{i}" for i in range(len(flags)))).orderBy("key").toPandas()
    place = {word: i for i, word in enumerate(words)}
    x = np.zeros((len(table), len(words)))
    for i, found in enumerate(table.found):
        x[i, [place[word] for word in found]] = 1
    labels = table[[f"y{i}" for i in range(len(flags))]].to_numpy(float).reshape(len(table), len(flags))
    return Chain(tuple(categories), {word.encode(): i for word, i in place.items()}, fit_weights(x, labels))


def toxicity(text: Column, chain: Chain) -> Column:
    """Probability of each category of the chain, as a struct.  A null text is read as an empty one."""
    kind = pa.struct([(c, pa.float64()) for c in chain.categories])

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(chain.categories, chain.scores(t.as_py()))) for t in texts], kind)
    return F.arrow_udf(score, ", ".join(f"`{c}` double" for c in chain.categories))(text.cast("string"))


def labelled_kinds(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled texts, picked by a hash of their id, with a flag for every kind of toxic text.

    ``labels`` has (doc_id, toxic).  The last flag, ``toxic``, is the label.
    """
    picked = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
    toxic = F.col("toxic") > 0
    kinds = [(toxic & F.coalesce(F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b"), F.lit(False))).alias(kind) for kind, words in KINDS.items()]
    return texts.select("text", *kinds, toxic.alias("toxic"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, by kind, and whether it is more likely toxic than not."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = fit_chain(labelled_kinds(docs, read_table(spark, data_dir, "labels")), (*KINDS, "toxic"))
    scored = docs.select("doc_id", toxicity(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", *(F.col(f"p.{c}").alias(f"{c}_score") for c in chain.categories), (F.col("p.toxic") >= 0.5).alias("toxic"))
