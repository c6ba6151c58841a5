"""Exact top-k search by inner product, with block-at-a-time pruning.

Rows are cut into blocks of consecutive ids.  A block keeps the largest and
smallest weight of each term (here: each vector component), which bounds the
score that any of its rows can reach for a query.  Each query visits blocks in
the order of these bounds, scores whole blocks through their forward index (a
matrix of the rows' weights), and stops when the next bound can't reach its
k-th best score.

Over the cluster this takes two passes.  The first bounds all blocks for each
query and scores the best ones, which gives a k-th score.  The second sends a
batch of queries only those blocks whose bound reaches that score for one of
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclab.llm.near_vectors import usable
from topiclab.plans.tables import read_table
from topiclab.session import materialize

BLOCK_ROWS = 512
#: Blocks that one task searches, and queries that it answers at a time.
STRIPE_BLOCKS = 16
#: Blocks whose bounds one task works out at a time.
STRIPE_BOUNDS = 4096
QUERY_ROWS = 4096


def _padded(rows) -> np.ndarray:
    width = max(map(len, rows))
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _blocks(rows_per_block: int):
    """Pack sorted rows (id, weights) into blocks: ids and a row-major matrix."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(ids: list, weights: list) -> pa.RecordBatch:
            matrix = _padded(weights)
            data = (np.array(ids, np.int64), matrix, np.stack([matrix.max(0), matrix.min(0)]))
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[0]], pa.int64()), pa.array([matrix.shape[1]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in data)],
                ["first_id", "width", "ids", "matrix", "limits"])
        ids: list = []
        weights: list = []
        for batch in batches:
            ids += batch.column("id").to_pylist()
            weights += list(batch.column("weights").to_numpy(zero_copy_only=False))
            while len(ids) >= rows_per_block:
                yield pack(ids[:rows_per_block], weights[:rows_per_block])
                ids, weights = ids[rows_per_block:], weights[rows_per_block:]
        if ids:
            yield pack(ids, weights)
    return scan


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, exact.

    Doubles are exact below 2**53; larger sums are taken with Python's integers.
    """
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1]) < 2 ** 53:
        return queries @ rows.T
    whole = np.vectorize(int, otypes=[object])
    return whole(queries) @ whole(rows).T


def block_bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The score that no row of each block exceeds, for every query, from the blocks' largest and smallest weights."""
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    return bounds + np.abs(bounds) * 1e-12


def best_of_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int,
                   floor: np.ndarray | None = None) -> tuple[list[list[tuple]], int]:
    """Each query's k best (score, id) over the blocks, ties to smaller ids, and the number of blocks scored.

    Scores below a query's ``floor`` may be left out.
    """
    bounds = block_bounds(queries, np.stack([matrix.max(0) for _, matrix in blocks]), np.stack([matrix.min(0) for _, matrix in blocks]))
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf) if floor is None else floor.copy()
    scored = 0
    for step in range(len(blocks)):
        at = order[:, step]
        open_ = bounds[np.arange(len(at)), at] >= floor
        if not open_.any():
            break
        for block in np.unique(at[open_]):
            who = np.flatnonzero(open_ & (at == block))
            ids, matrix = blocks[block]
            scores = products(queries[who], matrix)
            scored += len(who)
            for q, row in zip(who, scores):
                good = np.flatnonzero((row >= floor[q]) & (ids != query_ids[q]))
                if len(good) > k:
                    good = good[np.lexsort((ids[good], -row[good]))[:k]]
                best[q] = sorted([*best[q], *((int(row[g]), int(ids[g])) for g in good)], key=lambda x: (-x[0], x[1]))[:k]
                if len(best[q]) == k:
                    floor[q] = max(floor[q], best[q][-1][0])
    return best, scored


def _unpacked(row, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights of a block, padded with zeros to ``width``."""
    matrix = np.frombuffer(row.matrix).reshape(-1, row.width)
    return np.frombuffer(row.ids, np.int64), np.pad(matrix, ((0, 0), (0, width - row.width)))


def _floors(row) -> np.ndarray:
    """The k-th score that each query of a batch has reached so far."""
    return np.full(len(row.ids) // 8, -np.inf) if row.floors is None else np.frombuffer(row.floors)


def _promising(best_only: bool):
    """Blocks that a batch of queries must see: each query's best one, or all whose bound reaches its floor."""
    def group(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"batch": [], "first_id": []}).astype("int64")
        width = int(max(left.width.max(), right.width.max()))
        limits = np.stack([np.pad(np.frombuffer(row.limits).reshape(2, -1), ((0, 0), (0, width - row.width))) for row in right.itertuples()])
        needed = np.zeros(len(right), bool)
        for row in left.itertuples():
            bounds = block_bounds(_unpacked(row, width)[1], limits[:, 0], limits[:, 1])
            if best_only:
                needed[bounds.argmax(1)] = True
            else:
                needed |= (bounds >= _floors(row)[:, None]).any(0)
        return pd.DataFrame({"batch": left.batch.iloc[0], "first_id": right.first_id[needed]}).astype("int64")
    return group


def _with_floors(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Add to a batch of queries the k-th score that each has reached, if any."""
    reached = dict(zip(right.query_id, right.score))
    return left.assign(floors=[np.array([reached.get(i, -np.inf) for i in np.frombuffer(ids, np.int64)], float).tobytes() for ids in left.ids])


def _search(k: int):
    def group(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"batch": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = int(max(left.width.max(), right.width.max()))
        blocks = [_unpacked(row, width) for row in right.itertuples()]
        out = []
        for row in left.itertuples():
            ids, matrix = _unpacked(row, width)
            best, _ = best_of_blocks(matrix, ids, blocks, k, _floors(row))
            out += [(row.batch, int(q), i, s) for q, found in zip(ids, best) for s, i in found]
        return pd.DataFrame(out, columns=["batch", "query_id", "vec_id", "score"]).astype("int64")
    return group


def top_products(rows: DataFrame, is_query: Column, id_col: str, weights: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``rows`` holds whole-number ``weights`` (an array column expression,
    doubles); rows whose weights are null take no part.  Every row is a
    candidate for every query but the row's own id.  Ties go to smaller ids,
    shorter arrays count as padded with zeros, and a repeated query row gives
    one answer.  Returns query_id, rank (from 1), vec_id and score; scores
    must fit in 64 bits.  Equal candidate rows count once.
    """
    table = rows.select(F.col(id_col).cast("long").alias("id"), weights.alias("weights"), is_query.alias("asks")).where("id is not null and size(weights) > 0").dropDuplicates(["id", "weights"])
    schema = "first_id long, width int, ids binary, matrix binary, limits binary"

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return materialize(df.select("id", "weights").repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_blocks(size), schema), name)
    forward = blocks(table, BLOCK_ROWS, "search-blocks")
    queries = blocks(table.where("asks"), QUERY_ROWS, "search-queries")
    batches = max(1, queries.count())
    queries = queries.select(F.pmod(F.xxhash64("first_id", "ids"), F.lit(batches)).alias("batch"), "width", "ids", "matrix", F.lit(None).cast("binary").alias("floors"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def promising(queries: DataFrame, best_only: bool, name: str) -> DataFrame:
        """Pairs of batch and block to be searched; only the limits of blocks meet every batch."""
        parts = max(1, -(-forward.count() // STRIPE_BOUNDS))
        limits = forward.select("first_id", "width", "limits", F.pmod(F.xxhash64("first_id"), F.lit(parts)).alias("part"), every(batches).alias("batch"))
        pairs = queries.withColumn("part", every(parts)).groupBy("batch", "part").cogroup(limits.groupBy("batch", "part")).applyInPandas(_promising(best_only), "batch long, first_id long")
        return materialize(pairs.distinct(), name)

    def search(queries: DataFrame, pairs: DataFrame) -> DataFrame:
        stripe = F.pmod(F.xxhash64("first_id"), F.lit(max(1, -(-pairs.count() // (batches * STRIPE_BLOCKS)))))
        left = queries.join(pairs.select("batch", stripe.alias("stripe")).distinct(), "batch")
        right = forward.drop("limits").join(pairs, "first_id").withColumn("stripe", stripe)
        found = left.groupBy("batch", "stripe").cogroup(right.groupBy("batch", "stripe")).applyInPandas(_search(k), "batch long, query_id long, vec_id long, score long")
        return materialize(found, "search-found")
    best = promising(queries, True, "search-best")
    found = search(queries, best)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    reached = found.withColumn("rank", rank).where(F.col("rank") == k)
    floors = queries.groupBy("batch").cogroup(reached.groupBy("batch")).applyInPandas(_with_floors, queries.schema)
    floors = materialize(floors, "search-floors")
    found = found.union(search(floors, promising(floors, False, "search-open").join(best, ["batch", "first_id"], "left_anti")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """Ten best matches, by products of components in 1024ths, of each hundredth embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    weights = F.when(usable("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")))
    return top_products(rows, F.col("vec_id") % 100 == 0, "vec_id", weights)
