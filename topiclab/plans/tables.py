"""Access to a data folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A one-row DataFrame from scalars computed by small aggregates."""
    return spark.createDataFrame([tuple(values.values())], schema)
