"""Languages of a text as a mixture, from character n-gram likelihoods.

A model holds the frequency of hashed letter trigrams in each language.  A
text is cut into short segments, each with a likelihood under each language.
Expectation-maximisation estimates the share of every language, and the number
of languages is the one with the best likelihood after a penalty for each
further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.llm.words import byte_table, text_steps
from topiclab.plans.tables import read_table

#: Hash buckets of trigrams; the last one takes trigrams without letters, which say nothing.
BUCKETS = 1 << 16
#: Counts of a language travel in so many rows of 2 KB, as a task that adds them up holds thousands of rows at a time.
_SLABS = 1 << 8
SEGMENT_BYTES = 32
_ROUNDS = 12
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS = byte_table(_NO_LETTERS)
UNKNOWN = "und"


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; texts don't mix."""
    x = _LETTERS[data].astype(np.uint32)
    before, after = np.concatenate([[0], x[:-1]]).astype(np.uint32), np.concatenate([x[1:], [0]]).astype(np.uint32)
    before[offsets[:-1][offsets[:-1] < len(x)]] = 0
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    code = (before << 16) | (x << 8) | after
    bucket = (code * np.uint32(2654435761)) >> np.uint32(16)
    return np.where(code > 0, bucket, BUCKETS).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            for _, data, offsets in text_steps(own):
                total += np.bincount(_trigrams(data, offsets), minlength=BUCKETS + 1)
    yield _count_rows({(lang, slab): part for lang, total in counts.items() for slab, part in enumerate(np.split(total[:-1], _SLABS))})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for *key, part in zip(batch.column("lang").to_pylist(), batch.column("slab").to_pylist(), batch.column("counts")):
            counts[*key] = counts.get(tuple(key), 0) + np.frombuffer(part.as_buffer(), np.int64)
    yield _count_rows(counts)


def _count_rows(counts: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in counts], pa.string()), pa.array([slab for _, slab in counts], pa.int32()),
                                       pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["lang", "slab", "counts"])


def learn_languages(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in code-point order, and the log frequency of each trigram bucket in each.

    Every sample counts; rows without text or language are left out.  The
    model's size depends on the number of languages only.
    """
    known = samples.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    schema = "lang string, slab int, counts binary"
    rows = known.mapInArrow(_count, schema).repartition("lang", "slab").mapInArrow(_add, schema).collect()  # 512 KB per language
    rows.sort(key=lambda row: (row.lang, row.slab))
    langs = [row.lang for row in rows[::_SLABS]]
    table = np.zeros((BUCKETS + 1, len(langs)), np.float32)
    for i in range(len(langs)):
        counts = np.frombuffer(b"".join(row.counts for row in rows[i * _SLABS:(i + 1) * _SLABS]), np.int64) + 0.5
        table[:-1, i] = np.log(counts / counts.sum())
    return langs, table


def _shares(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood shares of the allowed languages per text, and the log-likelihood reached.

    ``likelihood`` has a row per segment; ``starts`` is the first of each text.
    """
    counts = np.diff(np.append(starts, len(likelihood)))
    top = likelihood.max(1, keepdims=True)
    weight = np.exp(likelihood - top)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(_ROUNDS):
        part = weight * np.repeat(shares, counts, 0)
        total = np.maximum(part.sum(1, keepdims=True), 1e-300)
        shares = np.add.reduceat(part / total, starts) / counts[:, None]
        shares = np.maximum(shares, 1e-12) * allowed
        shares /= shares.sum(1, keepdims=True)
    total = np.maximum((weight * np.repeat(shares, counts, 0)).sum(1), 1e-300)
    return shares, np.add.reduceat(np.log(total) + top[:, 0], starts)


def _segments(likelihood: np.ndarray, starts: np.ndarray, pieces: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``likelihood`` that belong to some texts, and the first row of each."""
    rows = np.concatenate([np.arange(starts[i], starts[i] + pieces[i]) for i in texts])
    return likelihood[rows], np.cumsum(pieces[texts]) - pieces[texts]


def mixtures(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the languages in each text; all 0 for an empty one."""
    langs = table.shape[1]
    out = np.zeros((len(offsets) - 1, langs))
    full = np.flatnonzero(np.diff(offsets))
    if not len(full) or not langs:
        return out
    pieces = -(-np.diff(offsets)[full] // SEGMENT_BYTES)
    starts = np.cumsum(pieces) - pieces
    cuts = np.repeat(offsets[full], pieces) + (np.arange(pieces.sum()) - np.repeat(starts, pieces)) * SEGMENT_BYTES
    likelihood = np.add.reduceat(table[_trigrams(data, offsets)], cuts).astype(np.float64)
    totals = np.add.reduceat(likelihood, starts)
    best = np.zeros_like(totals)
    best[np.arange(len(full)), totals.argmax(1)] = 1
    value = totals.max(1)
    # The best single language can't be beaten unless the freest choice, one language per segment, gains more than the penalty.
    cost = penalty * np.log1p(pieces)
    freest = np.add.reduceat(likelihood.max(1), starts)
    open_ = np.flatnonzero(freest - value > cost)
    if len(open_):
        part, first = _segments(likelihood, starts, pieces, open_)
        shares, _ = _shares(part, first, np.ones((len(open_), langs)))
        order = np.argsort(-shares, axis=1, kind="stable")
        for size in range(2, langs + 1):
            # Each text leaves the search by its own bound, so its shares don't depend on the texts around it.
            gains = freest[open_] - cost[open_] * (size - 1) > value[open_]
            if not gains.all():
                open_, order = open_[gains], order[gains]
                if not len(open_):
                    break
                part, first = _segments(likelihood, starts, pieces, open_)
            allowed = np.zeros((len(open_), langs))
            np.put_along_axis(allowed, order[:, :size], 1, 1)
            shares, reached = _shares(part, first, allowed)
            reached = reached - cost[open_] * (size - 1)
            better = reached > value[open_]
            value[open_[better]] = reached[better]
            best[open_[better]] = shares[better]
    out[full] = best
    return out


def has_letter(text: Column) -> Column:
    """True for a text with a letter of any script; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_shares(text: Column, model: tuple[list[str], np.ndarray], penalty: float = 4.0) -> Column:
    """The languages of a text and their shares, largest first: array of (lang, share).

    Shares add up to 1.  A further language must raise the log-likelihood by
    ``penalty`` times the logarithm of the number of segments.  Texts that
    are null or have no letter, and all texts under a model of no language,
    have an empty array.
    """
    langs, table = model

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def shares(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_steps(texts):
            for row in mixtures(data, offsets, table, penalty):
                out.append([{"lang": langs[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if row[i] > 1e-6])
        return pa.array(out, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
    lettered = has_letter(text)
    return F.when(lettered, shares(F.when(lettered, text))).otherwise(F.array().cast("array<struct<lang:string,share:double>>"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, that models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Main language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    mix = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_shares(F.col("text"), model).alias("mix"))
    return mix.select("doc_id", "held_out", F.coalesce(F.get("mix", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                      F.coalesce(F.get("mix", F.lit(0))["share"], F.lit(0.0)).alias("score"), "mix")
