"""Quality rules: counted facts of a text, and how much it reads like trusted text.

Words and word pairs are hashed to a fixed number of buckets.  Their shares in
trusted documents and in the whole corpus give each bucket a log-likelihood
ratio.  A text scores the mean ratio of its n-grams, so that long and short
texts compare, and one fixed threshold decides about every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.llm.words import SPACE_TABLE, mix, text_steps, word_bounds, word_hashes
from topiclab.plans.tables import read_table

#: Buckets that n-grams are hashed to.
BUCKETS = 1 << 16
#: Trusted documents that the target counts are taken from, picked by a hash of their id.
TRUSTED_ROWS = 50_000
#: Weight of the corpus in the trusted shares.
PRIOR_GRAMS = 8
#: Lowest mean log ratio of a text that is kept.
THRESHOLD = -0.15
#: Words of a window that counts as repeated when it comes twice.
WINDOW = 5

_FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_KEEP_CASE = np.where(SPACE_TABLE == 0, 0, np.arange(256)).astype(np.uint8)
_KEEP_CASE[0] = 0xFF
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_ROW = np.uint64(0xD6E8FEB86659FD93)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and row of every word, case kept."""
    starts, ends, counts = word_bounds(data, offsets)
    return starts, word_hashes(data, starts, ends), np.repeat(np.arange(len(counts)), counts)


def _chained(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of n words within a row."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out * _ROW + hashes[k:k + size])
    return out, rows[:size] == rows[n - 1:]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs in the array."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place]


def facts(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counted facts of consecutive UTF-8 texts in one buffer."""
    rows = len(offsets) - 1

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    data = _KEEP_CASE[raw]
    starts, hashes, row = _words(data, offsets)

    first = np.union1d(offsets[:-1], np.flatnonzero(raw == ord("\n")) + 1)
    line = np.unique(np.searchsorted(first, starts, "right") - 1)
    line_row = np.searchsorted(offsets, first[line], "right") - 1
    stop = np.append(first, len(raw))[line + 1]
    stop = stop - (raw[stop - 1] == ord("\n"))
    _, fresh = np.unique(mix(word_hashes(raw, first[line], stop) + line_row.astype(np.uint64) * _ROW), return_index=True)

    grams, whole = _chained(hashes, row, WINDOW)
    at = np.flatnonzero(whole)
    at = at[_repeats(mix(grams[at] + row[at].astype(np.uint64) * _ROW)) > 1]
    steps = np.bincount(at, minlength=len(row) + 1) - np.bincount(at + WINDOW, minlength=len(row) + 1)
    covered = np.cumsum(steps)[:len(row)] > 0
    return {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": total((data != 0) & (data & 0xC0 != 0x80)),
        "n_symbols": total(_SYMBOL[raw]),
        "n_dup_lines": np.bincount(line_row, minlength=rows) - np.bincount(line_row[fresh], minlength=rows),
        "n_repeat_words": np.bincount(row[covered], minlength=rows),
    }


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of all words and word pairs."""
    _, hashes, row = _words(_KEEP_CASE[data], offsets)
    pairs, whole = _chained(hashes, row, 2)
    grams = np.concatenate([hashes, pairs[whole]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[:len(pairs)][whole]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by bucket in trusted (row 0) and in all documents (row 1) of a task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        for row, data, offsets in text_steps(batch.column("text")):
            bucket, at = _buckets(data, offsets)
            counts[1] += np.bincount(bucket, minlength=BUCKETS)
            counts[0] += np.bincount(bucket[trusted[row + at]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["kind", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for kind, counts in zip(batch.column("kind").to_pylist(), batch.column("counts")):
            sums[kind] = sums.get(kind, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["kind", "counts"])


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Per bucket, ln of its share in trusted documents over its share in all of ``docs``.

    ``trusted`` holds the ids of trusted documents; at most ``rows`` of them
    are used.  Corpus counts cover all documents.  The corpus share smooths
    the trusted one: it counts as PRIOR_GRAMS trusted n-grams a bucket.  Without
    trusted documents or words all ratios are 0.
    """
    picked = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .join(F.broadcast(picked.withColumn("listed", F.lit(True))), "id", "left").select("text", F.coalesce("listed", F.lit(False)).alias("trusted")))
    counts = np.zeros((2, BUCKETS))
    for part in texts.mapInArrow(_count, "kind int, counts binary").repartition("kind").mapInArrow(_add, "kind int, counts binary").collect():
        counts[part.kind] += np.frombuffer(part.counts, np.int64)
    if not counts.any(1).all():
        return np.zeros(BUCKETS)
    share = (counts[1] + 1) / (counts[1] + 1).sum()
    prior = PRIOR_GRAMS * BUCKETS
    return np.log((counts[0] + prior * share) / (counts[0].sum() + prior) / share)


def checked(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the counted facts and ``score``, the mean log ratio of the text's n-grams (0 without words)."""
    kind = pa.struct([*((name, pa.int64()) for name in _FACTS), ("score", pa.float64())])

    def scan(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in text_steps(texts):
            columns = facts(data, offsets)
            bucket, row = _buckets(data, offsets)
            n = np.bincount(row, minlength=len(offsets) - 1)
            score = np.bincount(row, ratios[bucket], len(n)) / np.maximum(n, 1)
            parts.append(pa.StructArray.from_arrays([*(pa.array(columns[name].astype(np.int64)) for name in _FACTS), pa.array(score)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    return F.arrow_udf(scan, ", ".join(f"{name} long" for name in _FACTS) + ", score double")(text.cast("string"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: id, counted facts, ``base_failed``, ``kept`` and ``score``.

    Words are runs of characters other than ASCII white space.

    - ``word_chars``: characters in words.
    - ``n_symbols``: characters of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in five-word windows that the text holds twice or more, the first ones included.
    - ``base_failed``: fewer than 10 words, or more than a fifth of them repeated.
    - ``kept``: not ``base_failed``, and a score of at least ``threshold``.

    A null text is an empty one.  Repeated rows each give a row.  ``trusted``
    names trusted documents by id; without any, only the facts decide.  Other
    columns are ignored, whatever their names.
    """
    found = docs.select(F.col(id_col), checked(F.col(text_col), log_ratios(docs, trusted, id_col, text_col)).alias("_facts"))
    found = found.select(F.col(id_col), "_facts.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(id_col, *_FACTS, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Facts and verdict of every document; those labelled as good are the trusted ones."""
    labels = read_table(spark, data_dir, "labels")
    return quality_verdicts(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
