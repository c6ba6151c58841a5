"""Groups of nearly parallel embeddings, by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes make its bucket.  Two
vectors at a small angle fall into the same bucket with a known probability,
so the number of tables follows from the wanted recall.  Pairs that share a
bucket are compared exactly, in double precision, and connected components of
the links are found over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclab.llm.components import connected_components
from topiclab.llm.groups import runs, sorted_runs, split_large, unite
from topiclab.plans.tables import read_table
from topiclab.session import materialize

#: Vectors of one slice of a bucket; a task compares at most two slices.
SLICE_ROWS = 4096
#: Different vectors of one label that share a bucket, on average.
BUCKET_ROWS = 64
_TILE = 1024


def tables_needed(similarity: float, planes: int, recall: float) -> int:
    """Tables in which a pair at exactly this cosine meets at least once with probability ``recall``."""
    meet = (1 - math.acos(similarity) / math.pi) ** planes
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def planes_needed(vectors: int) -> int:
    """Planes that cut so many vectors into buckets of at most ``BUCKET_ROWS`` on average."""
    return min(30, max(1, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))


def usable(vector: str):
    """True for a vector without null or non-finite components."""
    return (F.col(vector).isNotNull()
            & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))


def stacked(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _codes(planes: int, tables: int, seed: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("dim").to_numpy()
            for dim in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == dim))
                if dim not in normals:
                    normals[dim] = np.random.default_rng([seed, dim]).standard_normal((dim, tables * planes))
                signs = (stacked(rows.column("vector")) @ normals[dim] > 0).reshape(rows.num_rows, tables, planes)
                codes = (signs @ (1 << np.arange(planes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*rows.schema.names, "codes"])
    return scan


def _links(similarity: float):
    """Per bucket: copies linked to each vector, and the first vector it reaches there.

    A pair is counted in the first table in which it shares a bucket.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["label", "dim", "table", "code", "cell"], 2):
            order = np.argsort(run["node"])
            node, copies, slices = run["node"][order], run["copies"][order], run["slice"][order]
            x = np.stack(run["vector"][order]).astype(np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            earlier = np.stack(run["codes"][order])[:, :int(run["table"][0])]
            across = slices.min() != slices.max()
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for i in range(0, len(node), _TILE):
                for j in range(i, len(node), _TILE):
                    a, b = np.nonzero(x[i:i + _TILE] @ x[j:j + _TILE].T >= similarity)
                    a, b = a + i, b + j
                    new = (a < b) & ((slices[a] != slices[b]) | (not across))
                    a, b = a[new], b[new]
                    new = np.ones(len(a), bool)
                    for codes in earlier.T:
                        new &= codes[a] != codes[b]
                    a, b = a[new], b[new]
                    links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
                    root = unite(root, a, b)
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(node[root[some]])], ["node", "links", "first"])
    return scan


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = 0.98, planes: int | None = None, recall: float = 0.999999, seed: int = 7) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null and their
    cosine is at least ``similarity``.  ``n_links`` counts other linked rows,
    equal rows included; ``component_id`` is the smallest id reachable over
    links; ``kept`` marks the row that stands for its component.  Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing, and vectors of different lengths don't link.  Ids are
    integers; a row with a null id links with nothing.

    A pair at the threshold is found with probability ``recall``, a closer
    one more often.  Equal vectors are always found: they are compared once
    for all copies.  Unless ``planes`` is given, it grows by one each time the
    largest label doubles, so that buckets keep their size.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull() & F.col("label").isNotNull())
    distinct = sound.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).withColumn("dim", F.size("vector"))
    if planes is None:
        planes = planes_needed(distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0)
    tables = tables_needed(similarity, planes, recall)
    nodes = materialize(distinct.mapInArrow(_codes(planes, tables, seed), T.StructType([*distinct.schema, T.StructField("codes", T.ArrayType(T.IntegerType()))])), "vector-codes")

    bucket = ["label", "dim", "table", "code"]
    hashed = nodes.select("*", F.posexplode("codes").alias("table", "code")).withColumn("one", F.lit(1))
    cells = split_large(hashed, bucket, "node", "one", SLICE_ROWS).drop("one")
    found = materialize(sorted_runs(cells, [*bucket, "cell"]).mapInArrow(_links(similarity), "node long, links long, first long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    result = (nodes.select("label", "vector", "node", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components, "node", "left")
              .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    own = F.col("id")
    return (rows.join(result, ["label", "vector"], "left")
            .select(own.alias(id_col), F.when(own.isNotNull(), F.col("n_links")).alias("n_links"), F.when(own.isNotNull(), F.col("component_id")).alias("component_id"))
            .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_near_copies(spark, data_dir: str) -> DataFrame:
    """Nearly equal embeddings of each label, and the one to keep of each group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
