"""Mixing sources to target weights, by a low-discrepancy schedule.

The mix is a sequence of slots, each filled by a block of the same number of
words.  Slot i takes the i-th van der Corput point and looks it up in the
cumulative weights, so every stretch of the mix has nearly the wanted shares.
A source's slots are ranked and take its blocks in order; the blocks come from
the source's documents in a shuffled order that depends on a seed only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclab.llm.groups import running_total
from topiclab.plans.tables import read_table
from topiclab.session import materialize

BLOCK_WORDS = 256
_BUCKETS = 1024


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_:
        scale = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * scale
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def van_der_corput(index: np.ndarray) -> np.ndarray:
    """Points of [0, 1): the binary digits of each index behind the point, in reverse."""
    point, step = np.zeros(len(index)), 0.5
    while (index > 0).any():
        point += step * (index & 1)
        index, step = index >> 1, step / 2
    return point


def mix_schedule(docs: DataFrame, weight_of: Callable[[int, str | None], float], id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                 total: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``total`` times the words of ``docs``; returns its slots and its sources.

    ``weight_of(i, source)`` is the weight of the i-th source in code-point
    order, the null source last; it is known for every source, so sources are
    listed on the driver, one row each.  A source gives ``most`` times its
    words at most.  The slots have a row (slot, source, id, from_word, n_words,
    pass) for each piece of a document in each slot; from_word counts within
    the document.  The sources have (source, source_size, target).  Null and
    negative sizes count as 0.  Each source's words in the mix equal its target
    rounded down.  Rows that share an id are told apart only by their place.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)).alias("size")), "mix-sizes")
    listed = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [int(row["size"]) for row in listed]
    targets = shared_targets(sizes, [weight_of(i, row.source) for i, row in enumerate(listed)], total * sum(sizes), most)
    sources = spark.createDataFrame([(i, row.source, size, target) for i, (row, size, target) in enumerate(zip(listed, sizes, targets))],
                                    "number int, source string, source_size long, target double")

    shuffled = (rows.where("size > 0").join(sources, rows.source.eqNullSafe(sources.source)).drop(rows.source).withColumn("mixed", F.xxhash64("id", F.lit(seed)))
                .withColumn("bucket", F.pmod("mixed", F.lit(_BUCKETS))))
    placed = running_total(shuffled, ["number"], "bucket", ["mixed", "id", "size"], "size", "before")
    end = F.floor("target")
    passes = placed.where("target >= 1").withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("target") / F.col("source_size")) - 1)))
    spans = (passes.withColumn("start", F.col("before") + F.col("pass") * F.col("source_size")).withColumn("stop", F.least(F.col("start") + F.col("size"), end)).where("start < stop")
             .withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block)))))
    first, last = F.greatest("start", F.col("rank") * block), F.least("stop", (F.col("rank") + 1) * block)
    pieces = spans.select("number", "rank", "id", "pass", (first - F.col("start")).alias("from_word"), (last - first).alias("n_words"))

    wanted = [-(-int(target) // block) for target in targets]
    slots = _slots(spark, targets, wanted)
    mixed = slots.join(pieces, ["number", "rank"]).join(sources.select("number", "source"), "number")
    return mixed.select("slot", "source", "id", "from_word", "n_words", "pass"), sources.drop("number")


def _slots(spark, targets: list[float], wanted: list[int]) -> DataFrame:
    """(slot, number, rank): which source fills each slot, and how many slots it filled before."""
    count, bounds = sum(wanted), np.cumsum(targets) / max(sum(targets), 1e-300)

    def choose(index: pa.Array) -> pa.Array:
        points = van_der_corput(index.to_numpy())
        return pa.array(np.minimum(np.searchsorted(bounds, points, "right"), len(bounds) - 1).astype(np.int32))
    chosen = spark.range(count).select(F.col("id").alias("slot"), F.arrow_udf(choose, "int")("id").alias("number"))
    chosen = chosen.withColumn("bucket", F.floor(F.col("slot") * _BUCKETS / max(count, 1))).withColumn("one", F.lit(1).cast("long"))
    ranked = materialize(running_total(chosen, ["number"], "bucket", ["slot"], "one", "rank").select("slot", "number", "rank"), "mix-slots")
    filled = {row.number: row.n for row in ranked.groupBy("number").agg(F.count("*").alias("n")).collect()}
    # The points miss a source's share by a few slots at most; those come at the end.
    short = [(i, rank) for i, n in enumerate(wanted) for rank in range(filled.get(i, 0), n)]
    limits = spark.createDataFrame(list(enumerate(wanted)), "number int, slots long")
    extra = spark.createDataFrame([(count + k, i, rank) for k, (i, rank) in enumerate(short)], "slot long, number int, rank long")
    return ranked.join(limits, "number").where("rank < slots").select("slot", "number", "rank").union(extra)


def word_count(text) -> F.Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def first_words(text, n) -> F.Column:
    """The start of a text up to the end of its ``n``-th word."""
    return F.regexp_substr(text.cast("string"), F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), n.cast("string"), F.lit("}+")))


def cycled_weight(number: int, source: str | None) -> float:
    """Weights 5, 2, 1, repeated over the sources in order."""
    return (5, 2, 1)[number % 3]


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes from every document."""
    docs = materialize(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    slots, sources = mix_schedule(docs, cycled_weight)
    taken = slots.groupBy(F.col("id").alias("doc_id")).agg(F.sum("n_words").alias("taken"))
    sized = docs.join(sources, docs.source.eqNullSafe(sources.source)).drop(sources.source)
    return sized.join(taken, "doc_id", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
