"""Phrases whose words belong together, mined for each language.

A phrase scores high if it makes up most occurrences of its parts, wherever it
is cut in two.  Phrases grow word by word from their parts.  A part's counts
bound the score of everything that grows from it: no longer phrase comes more
often than its part, and its first word comes as often as before.  Only the
most promising parts are grown, in a scan of the texts for each length.  The
lowest score that the search has covered is known, so a language is settled
once enough phrases above it have survived.  Others are searched again with a
wider frontier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclab.llm.words import byte_table, mix, text_steps, word_bounds, word_hashes
from topiclab.plans.tables import read_table
from topiclab.session import materialize

#: Parts grown in the first search of a language, per phrase wanted, and their growth from search to search.
FRONTIER = 4
#: Slots of the table that tells tasks which parts to grow.  Parts sharing a slot cost time, not results.
FLAG_SLOTS = 1 << 22
_KNOWN, _RIGHT, _LEFT = 1, 2, 4

_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = byte_table(b" \t" + _ENDS)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_END = np.isin(np.arange(256), list(_ENDS))
_STEP_BYTES = 1 << 20
_FLUSH_ROWS = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per step of texts: first row, bytes in lower case, word starts, ends, hashes, rows and pieces."""
    for first, raw, offsets in text_steps(batch.column("text"), _STEP_BYTES):
        data = _TABLE[raw]
        starts, ends, counts = word_bounds(data, offsets)
        rows = np.repeat(np.arange(len(counts)), counts)
        # Both terms only grow, so equal sums mean equal rows and no end between.
        pieces = np.cumsum(_END[raw])[starts] + rows
        yield first, _LOWER[raw], starts, ends, word_hashes(data, starts, ends), first + rows, pieces


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, key, word, n); a language's total has no word."""
    names = ["lang", "key", "word", "n"]
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for _, data, starts, ends, hashes, rows, _ in _words(batch):
            if not len(rows):
                continue
            keys, first, counts = np.unique(mix(hashes + seeds[rows]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows[first])), pa.array(keys.view(np.int64)), _texts(data, starts[first], ends[first]), pa.array(counts)], names)
            langs, first, counts = np.unique(seeds[rows], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows[first])), pa.nulls(len(langs), pa.int64()), pa.nulls(len(langs), pa.string()), pa.array(counts)], names)


def _count_phrases(length: int, flags):
    """Rows (key, prefix, suffix, n) of the phrases of a length that grow from flagged parts."""
    def flush(held: list) -> pa.RecordBatch:
        keys, prefixes, suffixes = (np.concatenate(columns) for columns in zip(*held))
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (keys, prefixes[first], suffixes[first], counts)], ["key", "prefix", "suffix", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size = flags.value, [], 0
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for _, _, _, _, hashes, rows, pieces in _words(batch):
                keys = mix(hashes + seeds[rows])
                for k in range(1, length - 1):
                    keys = mix(keys[:-1] * _FACTOR + hashes[k:])
                if len(keys) < 2:
                    continue
                flag = table[(keys & np.uint64(FLAG_SLOTS - 1)).astype(np.int64)]
                left, right = flag[:-1], flag[1:]
                grows = (pieces[:len(keys) - 1] == pieces[length - 1:]) & ((left & _RIGHT) | (right & _LEFT) > 0)
                if length <= 3:  # all parts that come often enough are known
                    grows &= left & right & _KNOWN > 0
                at = np.flatnonzero(grows)
                held.append((mix(keys[at] * _FACTOR + hashes[at + length - 1]), keys[at], keys[at + 1]))
                size += len(at)
                if size >= _FLUSH_ROWS:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)
    return scan


def _per_million(n: Column, parts: Column) -> Column:
    """floor(2,000,000 n / parts), exact for all counts."""
    return F.call_function("div", n.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), parts.cast("decimal(20,0)"))


def _scored(counted: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """Texts, counts of all first and last parts, and scores of phrases, from the tables one word shorter.

    ``heads`` and ``tails`` count the first and last 1, 2, ... words.  They
    are null, and so is the score, if a part was not grown because nothing
    with it can reach the scores searched for.
    """
    first = parts.select(F.col("key").alias("prefix"), "lang", "phrase", F.concat("heads", F.array("n")).alias("heads"))
    last = parts.select(F.col("key").alias("suffix"), F.col("lang").alias("lang2"), "last", F.concat("tails", F.array("n")).alias("tails"))
    cuts = [F.struct(_per_million(F.col("n"), F.get("heads", F.lit(k - 1)) + F.get("tails", F.lit(length - k - 1))).alias("score"), F.lit(k).alias("k"),
                     F.get("heads", F.lit(k - 1)).alias("l"), F.get("tails", F.lit(length - k - 1)).alias("r")) for k in range(1, length)]
    known = F.col("heads").isNotNull() & F.col("tails").isNotNull()
    return (counted.join(first, "prefix", "left").join(last, "suffix", "left")
            .select("key", F.coalesce("lang", "lang2").alias("lang"), F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "heads", "tails",
                    F.when(known, F.array_min(F.array(*cuts))).alias("cut")))


def _flag_table(parts: DataFrame) -> np.ndarray:
    """One byte a slot, from rows (key, flag)."""
    slots = parts.groupBy(F.col("key").bitwiseAND(FLAG_SLOTS - 1).cast("int").alias("slot")).agg(F.bit_or("flag").cast("tinyint").alias("flag")).toArrow()
    table = np.zeros(FLAG_SLOTS, np.uint8)
    table[slots.column("slot").to_numpy()] = slots.column("flag").to_numpy()
    return table


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` best phrases of 2 to ``longest`` words of every language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and these into
    words at spaces and tabs; A-Z count as a-z.  A phrase comes ``a`` times,
    ``least`` at least, its first part ``l`` and its rest ``r`` times, and scores
    floor(2,000,000 a / (l + r)) for the cut that makes this lowest (the
    first of equal ones).  Phrases inside a longer one that comes at least
    ``share`` percent as often are left out, whatever the longer one scores.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score,
    by score, ``a`` (both descending) and phrase.  A null language is "und",
    a null text is empty, repeated rows count each time, and other columns are
    ignored.  Words and phrases are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
    counted = materialize(counted.where(F.col("word").isNull() | (F.col("n") >= least)), "phrase-words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<bigint>")
    words = counted.where("word is not null").select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", none.alias("heads"), none.alias("tails"))

    def counts(texts: DataFrame, length: int, flags: DataFrame) -> DataFrame:
        scan = _count_phrases(length, spark.sparkContext.broadcast(_flag_table(flags)))
        found = texts.mapInArrow(scan, "key long, prefix long, suffix long, n long").groupBy("key", "prefix", "suffix").agg(F.sum("n").alias("n"))
        return materialize(found.where(F.col("n") >= least), f"phrase-counts-{length}")

    everything = F.lit(_KNOWN | _RIGHT | _LEFT)
    pairs = materialize(_scored(counts(texts, 2, words.select("key", everything.alias("flag"))), words, 2), "phrase-pairs")
    open_langs, frontier, settled = totals.select("lang"), FRONTIER * top, []
    while not open_langs.isEmpty():
        known = pairs.join(open_langs, "lang", "left_semi")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score")))
        edge = known.select("lang", "cut", place.alias("place")).where(F.col("place") <= frontier).groupBy("lang").agg(F.count("*").alias("size"), F.min("cut.score").alias("score"))
        floors = materialize(open_langs.join(edge, "lang", "left").select("lang", F.when(F.col("size") == frontier, F.col("score")).otherwise(0).alias("floor")), "phrase-floors")

        parts, found = known, []
        for length in range(3, longest + 2):
            candidates = parts.join(floors, "lang").where("cut.score >= floor").select("key", "lang", "phrase", "n", "cut", "floor")
            if length > longest:
                found.append(candidates)
                break
            bounds = parts.join(floors, "lang").select("key", *(
                F.coalesce(_per_million(F.col("n"), F.get(side, F.lit(0)) + F.col("n")) >= F.col("floor"), F.lit(False)).cast("int").alias(side) for side in ("heads", "tails")))
            grown = counts(texts.join(open_langs, "lang", "left_semi"), length, bounds.select("key", (F.lit(_KNOWN) + F.col("heads") * _RIGHT + F.col("tails") * _LEFT).alias("flag")))
            longer = grown.select(F.col("prefix").alias("key"), "n").union(grown.select("suffix", "n")).groupBy("key").agg(F.max("n").alias("longer"))
            inside = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * share
            found.append(candidates.join(longer, "key", "left").where(~inside).drop("longer"))
            parts = materialize(_scored(grown, parts, length), f"phrase-parts-{length}")
        alive = found[0]
        for more in found[1:]:
            alive = alive.unionByName(more)
        order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
        best = materialize(alive.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "phrases")
        done = floors.join(best.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left").where((F.col("floor") == 0) | (F.col("size") == top)).select("lang")
        settled.append(best.join(done, "lang", "left_semi"))
        open_langs = materialize(open_langs.join(done, "lang", "left_anti"), "phrase-languages")
        frontier *= FRONTIER
    result = settled[0] if settled else pairs.withColumn("rank", F.lit(1)).limit(0)
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").alias("score"))


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
