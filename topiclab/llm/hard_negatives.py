"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

A positive of an anchor opens a window of scores: up to a share of its own
score, and down to a smaller share of it.  Windows of one anchor overlap, so
they are not searched one by one.  Their upper limits cut the scores into
disjoint slots, and every task keeps the best rows of each slot only.  Put one
after the other from the highest slot down, these rows are sorted, and the
rows of a window are the first ones from its own slot on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclab.session import materialize

#: Anchors and rows that one task compares.
ANCHOR_ROWS = 4096
STRIPE_ROWS = 32768
_TILE = 1024

_FOUND = "anchor_id long, slot int, id long, score long"


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of doubles as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def first_of_groups(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each group, ties to smaller ids."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def slots(positives: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole score of each slot, from positive scores in descending order.

    Slot j starts at the upper limit of window j and ends above the next upper
    limit, or where window j ends.  Equal limits leave all but their last slot
    empty, and so do negative scores, whose windows are empty.
    """
    high, low = np.floor(positives * most / 100), np.ceil(positives * least / 100)
    low[:, :-1] = np.maximum(low[:, :-1], high[:, 1:] + 1)
    return np.where(positives < 0, np.inf, low), high


def best_in_slots(anchors: tuple, rows: tuple, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple:
    """The k best rows in every slot of every anchor: (anchor position, slot, id, score).

    ``anchors`` and ``rows`` are (ids, labels, matrix).  Rows are visited by
    ascending id, so a later row must beat the k-th score found so far.
    """
    (own, own_label, x), order = anchors, np.argsort(rows[0], kind="stable")
    ids, labels, y = (column[order] for column in rows)
    width = low.shape[1]
    floor = np.full(low.shape, -np.inf)
    found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    for j in range(0, len(ids), _TILE):
        fresh = [found]
        for i in range(0, len(own), _TILE):
            at, to = slice(i, i + _TILE), slice(j, j + _TILE)
            score = x[at] @ y[to].T
            fits = ((own_label[at, None] == labels[to]) == same_label) & (own[at, None] != ids[to])
            for slot in range(width):
                inside = fits & (score >= low[at, slot, None]) & (score <= high[at, slot, None]) & (score > floor[at, slot, None])
                if inside.sum() > 4 * k * len(inside) and score.shape[1] > k:
                    values = np.where(inside, score, -np.inf)
                    inside &= values >= np.partition(values, -k, axis=1)[:, -k, None]
                a, b = np.nonzero(inside)
                fresh.append([(a + i) * width + slot, score[a, b], ids[to][b]])
        group, score, row = (np.concatenate(parts) for parts in zip(*fresh))
        kept = first_of_groups(group, score, row, k)
        found = [group[kept], score[kept], row[kept]]
        full = np.flatnonzero(np.bincount(found[0], minlength=floor.size) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        floor.reshape(-1)[full] = found[1][last]
    return found[0] // width, found[0] % width, found[2], found[1]


def _search(same_label: bool, k: int, least: int, most: int):
    def scan(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["anchor_id", "slot", "id", "score"]
        if not anchors.num_rows or not rows.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names)
        width = max(max(table.column("width").to_numpy()) for table in (anchors, rows))
        left, right = ((table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("vector"), width)) for table in (anchors, rows))
        if same_label:
            low, high = np.full((2, len(left[0]), 1), np.inf) * np.array([-1, 1])[:, None, None]
        else:
            positives = table_scores(anchors.column("positives"))
            low, high = slots(positives, least, most)
        at, slot, ids, score = best_in_slots(left, right, low, high, same_label, k)
        return pa.table([pa.array(left[0][at]), pa.array(slot.astype(np.int32)), pa.array(ids), pa.array(score.astype(np.int64))], names)
    return scan


def table_scores(positives: pa.ChunkedArray) -> np.ndarray:
    """Positive scores by anchor, padded with -1, whose window is empty."""
    longest = max(len(p) for p in positives)
    return matrix(positives, longest) - (np.arange(longest) >= np.array([len(p) for p in positives])[:, None])


def _met(anchors: DataFrame, rows: DataFrame, part: Column, search) -> DataFrame:
    """Let all anchors meet all rows of their part, in cells of bounded size.

    A part with many rows is cut into stripes and its anchors into batches,
    so a label that holds a third of all rows is spread over many tasks.
    """
    anchors, rows = anchors.withColumn("part", part), rows.withColumn("part", part)
    sizes = (rows.groupBy("part").agg(F.ceil(F.count("*") / STRIPE_ROWS).alias("stripes"))
             .join(anchors.groupBy("part").agg(F.ceil(F.count("*") / ANCHOR_ROWS).alias("batches")), "part"))

    def spread(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))
    left = anchors.join(sizes, "part").withColumn("batch", dealt("batches")).withColumn("stripe", spread("stripes"))
    right = rows.join(sizes, "part").withColumn("stripe", dealt("stripes")).withColumn("batch", spread("batches"))
    cell = ["part", "batch", "stripe"]
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # both sides may come from one table
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, _FOUND)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, weights: Column,
                   positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    A row's score is its inner product with the anchor; ``weights`` gives its
    vector of whole numbers, an array of doubles.  An anchor's positives are
    the ``positives`` best other rows of its label.  Its negatives for one of
    them are the ``negatives`` best rows of other labels that score between
    ``least`` and ``most`` percent of the positive's score.  Ties go to
    smaller ids.  A positive with a negative score has no such rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows whose id, label or vector is
    null, or whose vector is empty or holds a null, take no part.  Of rows
    with one id, that with the smallest label and vector counts.  Shorter vectors
    are padded with zeros.  Labels are compared by 64-bit hashes.  Scores are
    exact as long as they and their hundredfold stay below 2**53.
    """
    sound = (rows.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), weights.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(label_col).isNotNull().alias("labelled"))
             .where(F.col("labelled") & F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)))
    single = sound.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    single = materialize(single.withColumn("width", F.size("vector")), "negatives-rows")
    anchors = single.where("asks").drop("asks")
    single = single.drop("asks")

    def best(found: DataFrame, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
        return found.withColumn("place", place).where(F.col("place") <= k)

    near = best(_met(anchors, single, F.col("label"), _search(True, positives, least, most)), positives)
    near = materialize(near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("near")), "negatives-positives")
    asking = anchors.join(near, anchors.id == near.anchor_id).select("id", "label", "vector", "width", F.transform("near", lambda p: p["positive_score"].cast("double")).alias("positives"))
    found = best(_met(asking, single, F.lit(0), _search(False, negatives, least, most)), negatives)

    # At most positives x negatives rows an anchor, by slot from the highest down.
    ordered = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(F.negative("score").alias("minus"), F.col("id").alias("negative_id")))).alias("all"))
    windows = near.join(ordered, "anchor_id").select("anchor_id", "all", F.inline("near"))
    positive = F.col("positive_score")
    inside = F.filter("all", lambda n: (n["minus"] * -100 <= positive * most) & (n["minus"] * -100 >= positive * least))
    return (windows.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("before", "n"))
            .select("anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), "n.negative_id", "positive_score", F.negative("n.minus").alias("negative_score")))
