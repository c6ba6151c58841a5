"""Stored term-document tables.

A store folder holds complete *versions*: ``<path>/v-<time>-<id>/`` written
with Spark's commit protocol, which leaves a ``_SUCCESS`` marker only when
every task has committed.  Readers take the newest version that has the
marker, so a write stopped half-way is invisible and a new write replaces
the earlier copy for every later reader without deleting anything.

The upsert store is keyed: rows are spread over hash buckets of the key,
and each upsert writes a new version of only the buckets it touches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TERM_DOCS_SCHEMA = "doc_key string, doc_id string, labels array<string>, terms array<string>"

UPSERT_BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in a folder."""
    fs, root = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(root) if status.isFile()]


def latest_complete_version(spark: SparkSession, path: str) -> str | None:
    """Newest ``v-*`` folder under ``path`` that carries ``_SUCCESS``."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    jvm = spark._jvm
    for name in names:
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            return f"{path}/{name}"
    return None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the store at ``path``; returns its folder."""
    version = f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(version)
    return version


def read_latest(spark: SparkSession, path: str, schema: str = TERM_DOCS_SCHEMA) -> DataFrame | None:
    version = latest_complete_version(spark, path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(version)


def write_term_docs(term_docs: DataFrame, path: str) -> DataFrame:
    """Store term documents as a typed table and return the stored copy."""
    cols = term_docs.select("doc_key", "doc_id", "labels", "terms")
    version = write_version(cols, path)
    return term_docs.sparkSession.read.schema(TERM_DOCS_SCHEMA).parquet(version)


def load_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """The stored copy if a complete one exists, else ``build()`` stored first.

    ``build`` is a zero-argument function returning the term documents; it
    only runs when no complete version is found.
    """
    stored = read_latest(spark, path)
    if stored is not None:
        return stored
    return write_term_docs(build(), path)


def _bucket_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Newest complete version folder of every bucket of an upsert store."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    jvm = spark._jvm
    latest: dict[int, str] = {}
    versions = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()
                       and st.getPath().getName().startswith("v-")), reverse=True)
    for name in versions:
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            continue
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")):
            part = st.getPath().getName()
            if st.isDirectory() and part.startswith("bucket="):
                latest.setdefault(int(part.split("=", 1)[1]), f"{path}/{name}/{part}")
    return latest


UPSERT_SCHEMA = "doc_id string, labels array<string>, terms array<string>, article_ts timestamp, body string"


def read_upsert_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the store: the newest complete version of each bucket."""
    latest = _bucket_versions(spark, path)
    if not latest:
        return spark.createDataFrame([], UPSERT_SCHEMA)
    return spark.read.schema(UPSERT_SCHEMA).parquet(*latest.values())


def _bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets that a store was started with, from the names of its versions."""
    fs, root = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return next((int(name.rsplit("-of-", 1)[1]) for name in sorted(names) if name.startswith("v-") and "-of-" in name), None)


def upsert_latest(batch: DataFrame, path: str, buckets: int = UPSERT_BUCKETS) -> None:
    """Merge ``batch`` (``doc_id, labels, terms, article_ts, body``) into the store.

    The winner per ``doc_id`` is the version with the latest ``article_ts``
    (NULL oldest), then the greatest body in code-point order (then the
    greatest labels and terms, so even versions differing only there give
    one answer); the choice is a ``max``, so batches may arrive in any split and order, and replaying a
    batch changes nothing.  Rows are spread over hash buckets of the key;
    only the buckets present in the batch are read, merged and written as a
    new version of those buckets.  Earlier versions stay in place (a reader
    takes the newest complete one of each bucket), so an upsert stopped
    half-way leaves the store as it was.  ``buckets`` counts for a new store
    only; an existing one keeps its number.
    """
    spark = batch.sparkSession
    buckets = _bucket_count(spark, path) or buckets
    keyed = batch.select("doc_id", "labels", "terms", "article_ts", "body").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    latest = _bucket_versions(spark, path)
    touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
    old_paths = [latest[b] for b in touched if b in latest]
    rows = keyed
    if old_paths:
        old = spark.read.schema(UPSERT_SCHEMA).parquet(*old_paths).withColumn(
            "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
        rows = keyed.unionByName(old)
    order = F.struct(
        F.col("article_ts").isNotNull().alias("has_ts"), F.col("article_ts").alias("ts"), F.col("body").alias("b"),
        F.col("labels").alias("labels"), F.col("terms").alias("terms"))
    merged = rows.groupBy("bucket", "doc_id").agg(F.max(order).alias("w")).select(
        "doc_id", F.col("w.labels").alias("labels"), F.col("w.terms").alias("terms"),
        F.col("w.ts").alias("article_ts"), F.col("w.b").alias("body"), "bucket")
    merged.write.mode("error").partitionBy("bucket").parquet(
        f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-of-{buckets}")


def read_upsert_store(spark: SparkSession, path: str) -> DataFrame:
    return read_upsert_rows(spark, path).select("doc_id", "labels", "terms", "article_ts")
