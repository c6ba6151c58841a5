"""Session helpers: scratch tables in the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Settings the library relies on.  AQE re-plans joins from runtime sizes
#: (broadcast when a side turns out small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables that cut lineage are written below it, so they
    survive the loss of any executor.  The setting must name storage that
    every node can reach.  The path is the setting itself, without the
    folder that Spark adds for each application, so a later application finds
    what this one stored.  A local session without the setting uses a folder
    in its warehouse directory; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_topiclab_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one table."""
    return f"{checkpoint_root(spark)}/topiclab/{name}-{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str, key: str) -> str:
    """A folder below the checkpoint root that is the same for the same key.

    Used for stores that a later run should find again (for example the
    tokenized corpus of one input folder).
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/topiclab/{name}-{digest}"


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a scratch folder and read it back.

    Used where one expensive intermediate (term documents, a fitted model's
    tables) feeds several later jobs: the work runs once, later plans start
    from a short lineage, and a lost executor re-reads files instead of
    recomputing the whole chain.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path, compression=compression)
    return spark.read.parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a few large input partitions over every core before CPU-heavy work.

    A single-row-group file arrives as one partition; tokenizing it in one
    task leaves the cluster idle.  Inputs already split into at least as
    many partitions as the cluster has cores are left alone (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
