"""Streaming over sorted groups, and splitting large groups over tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sorted_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows of equal keys together, next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield columns that hold only whole runs of equal keys, with the bounds of the runs.

    The input is a partition made by :func:`sorted_runs`.  A run may cross
    batches; only the open run and one batch are held in memory.
    """
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
        if held is not None:
            cols = {name: np.concatenate([held[name], values]) for name, values in cols.items()}
        fresh = np.zeros(len(cols[keys[0]]) - 1, bool)
        for key in keys:
            fresh |= cols[key][1:] != cols[key][:-1]
        bounds = np.concatenate([[0], np.flatnonzero(fresh) + 1])
        if len(bounds) > 1:
            yield {name: values[:bounds[-1]] for name, values in cols.items()}, bounds
        held = {name: values[bounds[-1]:] for name, values in cols.items()}
    if held is not None:
        yield held, np.array([0, len(held[keys[0]])])


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str], least: int = 1) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each run of equal keys that has at least ``least`` rows (see :func:`whole_runs`)."""
    for cols, bounds in whole_runs(batches, keys):
        for i in np.flatnonzero(np.diff(bounds) >= least):
            yield {name: values[bounds[i]:bounds[i + 1]] for name, values in cols.items()}


def split_large(df: DataFrame, keys: Sequence[str], row: str, weight: str, limit: int) -> DataFrame:
    """Deal the rows of large groups to cells that together hold every pair of rows.

    A group whose ``weight`` adds up to m times ``limit`` is cut into m
    slices by a hash of ``row``.  The cell (a, b) gets the slices a and b, so
    each task holds about twice the limit at most, whatever the group's size.
    Adds the columns ``cell`` and ``slice``.  In a cell whose slices differ,
    only pairs across them are new.
    """
    keys = list(keys)
    slices = (df.groupBy(*keys).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("slices"))
              .where("slices > 1"))
    own, other, m = F.col("slice"), F.col("other"), F.col("slices")
    return (df.join(slices, keys, "left")
            .withColumn("slices", F.coalesce(m, F.lit(1)))
            .withColumn("slice", F.pmod(F.xxhash64(row), m).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), m - 1)))
            .withColumn("cell", F.least(own, other).cast("long") * m + F.greatest(own, other))
            .drop("slices", "other"))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i] for all i; each row's root is its group's first row."""
    while True:
        ra, rb = root[a], root[b]
        open_ = ra != rb
        if not open_.any():
            return root
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root = up


def running_total(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of a row's keys, by bucket and order.

    Buckets are numbered in the wanted order.  Each is summed in a task of its
    own and then shifted by the total of the buckets before it, so a key that
    holds most rows is not summed in one place.  Keys and buckets are not null.
    """
    keys = list(keys)
    before = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_total"))
    shifts = totals.select(*keys, bucket, F.coalesce(F.sum("_total").over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*before)), F.lit(0)).alias("_shift"))
    inside = F.coalesce(F.sum(value).over(Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return df.withColumn(name, inside).join(shifts, [*keys, bucket]).withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")
