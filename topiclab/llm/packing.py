"""Packing documents into sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open bin
that it fills best.  If none has room, a new bin is opened whose length costs
least per token that it can be expected to hold.  At the end every bin shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclab.llm.source_mix import word_count
from topiclab.plans.tables import read_table
from topiclab.session import materialize

#: Pieces that are packed together in one task.
GROUP_PIECES = 20_000


def sequence_costs(lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192), per_sequence: float = 64, attention: float = 1 / 32768) -> dict[int, float]:
    """Cost of a sequence of each length: its tokens, a fixed part, and attention, which grows with the square."""
    return {n: n + per_sequence + attention * n * n for n in lengths}


def best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each piece, its offset there, and the length of each bin.  No size exceeds the longest length."""
    lengths = sorted(costs)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if an open bin has room r
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (costs[n] / min(n, left), n))
            at = len(used)
            used.append(0)
            room.append(free)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        left -= size
        free -= size
        if free:
            by_room.setdefault(free, []).append(at)
            rooms |= 1 << free
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def _pack(costs: Mapping[int, float]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(held) if (held := list(batches)) else None
        if pieces is None or not pieces.num_rows:
            return
        bins, offsets, lengths = best_fit(pieces.column("n_tokens").to_numpy(), costs)
        number = (TaskContext.get().partitionId() << 32) + bins
        for name, values in (("sequence", number), ("offset", offsets), ("length", lengths[bins])):
            pieces = pieces.append_column(name, pa.array(values, pa.int64()))
        yield from pieces.to_batches()
    return scan


def pack(docs: DataFrame, costs: Mapping[int, float], id_col: str = "doc_id", size_col: str = "n_tokens") -> DataFrame:
    """Place all tokens of all documents: (id, piece, from_token, n_tokens, sequence, offset, length).

    A document longer than the longest permitted length is cut into pieces of
    that length and a rest.  ``sequence`` names the packed sequence, ``offset``
    the piece's place in it and ``length`` its final length.  Documents whose
    size is null, 0 or negative have one row without a sequence.  Repeated rows
    are packed as often as they occur.  Documents are dealt evenly to groups
    of about GROUP_PIECES pieces, whatever their ids.
    """
    longest = max(costs)
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    sized = docs.select(F.col(id_col).alias("id"), size.alias("size"))
    pieces = (sized.select("id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0).cast("long")))).alias("piece"))
              .withColumn("from_token", F.col("piece") * longest).withColumn("n_tokens", F.least(F.lit(longest), F.col("size") - F.col("from_token"))).drop("size"))
    pieces = materialize(pieces, "pieces")
    full = pieces.where("n_tokens > 0")
    groups = max(1, round(full.count() / GROUP_PIECES))
    schema = f"id {pieces.schema['id'].dataType.simpleString()}, piece long, from_token long, n_tokens long, sequence long, offset long, length long"
    packed = full.repartition(groups).mapInArrow(_pack(costs), schema)
    rest = pieces.where("n_tokens = 0").select("*", *(F.lit(None).cast("long").alias(name) for name in ("sequence", "offset", "length")))
    return packed.union(rest).withColumnRenamed("id", id_col)


def document_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of five lengths, a word counting as a token."""
    return pack(read_table(spark, data_dir, "documents").select("doc_id", word_count(F.col("text")).alias("n_tokens")), sequence_costs())
