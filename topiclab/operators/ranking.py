"""Exact top-k items by inner product of sparse vectors, block by block.

Items (classes or documents) are dealt to blocks that fit in a task, texts to
parts.  Each part meets each block in a task of its own.  There, all items of
the block are scored with numpy, and only the best of each text leave the
task, so no pair of a text and an item is ever shuffled or stored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Python workers may not have this package installed: ship this module with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weights of items in a block, about 50 bytes each while it is built.
BLOCK_WEIGHTS = 4_000_000
#: Texts that a task sorts and scores, at a few KB each; with more texts there are more tasks.
PART_TEXTS = 30_000
#: Scores and products that a task works out at a time.
_CELLS = 2_000_000


class _Block:
    """An inverted index of items, which come in ascending order."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.items = rows.column("item").combine_chunks()
        self.base, self.loss = (rows.column(c).to_numpy() for c in ("base", "loss"))
        self.plain = self.base.any() or self.loss.any()
        terms = rows.column("terms").combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        self.terms = encoded.dictionary
        self.item = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())[order]
        self.weight = rows.column("weights").combine_chunks().flatten().to_numpy()[order]
        self.count = np.bincount(codes, minlength=len(self.terms))
        self.start = np.cumsum(self.count) - self.count

    def scored(self, texts: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of all items for some texts at a time: (first text, scores)."""
        known = pc.index_in(texts.column("terms").flatten(), value_set=self.terms)
        text = np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts.column("terms")).to_numpy())
        x, found = texts.column("weights").flatten().to_numpy(), known.is_valid().to_numpy(zero_copy_only=False)
        text, x, code = text[found], x[found], known.drop_null().to_numpy()
        mass, n = texts.column("base").to_numpy(), len(self.items)
        products = np.cumsum(np.bincount(text, weights=self.count[code], minlength=texts.num_rows) + n)
        first = 0
        while first < texts.num_rows:
            done = products[first - 1] if first else 0
            last = max(int(np.searchsorted(products, done + _CELLS, "right")), first + 1)
            terms = slice(*np.searchsorted(text, [first, last]))
            lengths = self.count[code[terms]]
            at = np.arange(lengths.sum()) + np.repeat(self.start[code[terms]] - (np.cumsum(lengths) - lengths), lengths)
            cell = np.repeat((text[terms] - first) * n, lengths) + self.item[at]
            scores = np.bincount(cell, np.repeat(x[terms], lengths) * self.weight[at], (last - first) * n).reshape(-1, n).astype(float, copy=False)  # integers if no term is known
            if self.plain:
                scores += self.base - mass[first:last, None] * self.loss
            yield first, scores
            first = last


def _best(scores: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k best scores from ``least`` on of every row: rounded to 9 decimals, first column on ties."""
    n = scores.shape[1]
    floor = np.full(len(scores), -np.inf)
    if k < n:
        # The k-th largest maximum of disjoint groups is reached by k columns.
        groups = max(k, n // 32)
        most = scores[:, :n // groups * groups].reshape(len(scores), -1, groups).max(1)
        floor = np.partition(most, groups - k, axis=1)[:, groups - k]
        # Far above the error of rounding.
        floor -= 1e-8 + 1e-14 * np.abs(floor)
    row, column = np.nonzero(scores >= np.maximum(floor, least)[:, None])
    order = np.lexsort((column, -np.round(scores[row, column], 9), row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _search(k: int, shared_only: bool):
    least = np.nextafter(0, 1) if shared_only else -np.inf

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, cell = None, None
        for batch in batches:
            cells, is_text = batch.column("cell").to_numpy(), batch.column("is_text").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_text.astype(np.int8)) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(cells)]):
                if first == last:
                    continue
                if cells[first] != cell:
                    held, block, cell = [], None, cells[first]
                rows = batch.slice(first, last - first)
                if not is_text[first]:
                    held.append(rows)
                    continue
                if block is None and held:
                    block, held = _Block(pa.Table.from_batches(held)), []
                if block is None:
                    continue
                for start, scores in block.scored(rows):
                    row, column = _best(scores, k, least)
                    score = scores[row, column]
                    found, first_of = np.unique(row, return_index=True)
                    best = pa.StructArray.from_arrays([pa.array(-np.round(score, 9)), block.items.take(pa.array(column)), pa.array(-score)], ["r", "item", "neg"])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("key").take(pa.array(start + found)), pa.ListArray.from_arrays(pa.array(np.append(first_of, len(row)), pa.int32()), best)],
                        ["key", "best"])
    return scan


def blocks_for(n_weights: int) -> int:
    """How many blocks so many weights and items need."""
    return max(-(-n_weights // BLOCK_WEIGHTS), 1)


def best_items(texts: DataFrame, items: DataFrame, keys: Sequence[str], k: int, blocks: int, shared_only: bool = False, n_texts: int | None = None) -> DataFrame:
    """``keys..., best``: the ``k`` best items of every text, as structs (r, item, neg), best first.

    ``texts`` has the columns ``keys``, unique together, ``terms``,
    ``weights`` and ``mass``; ``items`` has ``item``, ``terms``, ``weights``,
    ``base`` and ``loss``.  A score is ``base - mass * loss`` plus the inner
    product of the weights; terms may repeat in a text.  ``r`` is the negative
    score rounded to 9 decimals, by which items are ranked, smaller items
    first on ties, and ``neg`` the negative score.  With ``shared_only``, only
    items that share a term of positive weight count, and texts without any
    have no row; ``base`` and ``loss`` are 0 then.  Items are dealt to so many ``blocks`` (see
    :func:`blocks_for`), and texts to parts, whose number grows with that of
    the texts.  ``n_texts`` may say how many there are at most, if that is
    cheaper to know than by counting ``texts``.
    """
    n_texts = texts.count() if n_texts is None else n_texts
    parts = max(-(-2 * texts.sparkSession.sparkContext.defaultParallelism // blocks), -(-n_texts // PART_TEXTS), 1)

    key, none = F.struct(*keys), F.lit(None)
    item_type, key_type = items.schema["item"].dataType.simpleString(), texts.select(key.alias("key")).schema["key"].dataType
    each_part, each_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, blocks))
    left = (items.withColumn("part", each_part)
            .select((F.pmod(F.xxhash64("item"), F.lit(blocks)) * parts + F.col("part")).alias("cell"), F.lit(False).alias("is_text"), "item", none.cast(key_type).alias("key"), "terms", "weights", "base", "loss"))
    right = (texts.withColumn("block", each_block)
             .select((F.col("block") * parts + F.pmod(F.xxhash64(*keys), F.lit(parts))).alias("cell"), F.lit(True).alias("is_text"), none.cast(item_type).alias("item"), key.alias("key"), "terms", "weights", F.col("mass").alias("base"), F.lit(0.0).alias("loss")))
    cells = left.union(right).repartition(blocks * parts, "cell").sortWithinPartitions("cell", "is_text", "item")
    found = cells.mapInArrow(_search(k, shared_only), f"key {key_type.simpleString()}, best array<struct<r:double,item:{item_type},neg:double>>")
    if blocks > 1:
        found = found.groupBy("key").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return found.select("key.*", "best")
