"""Any text table as documents: the caller's key, text and label columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclab.sources.rows import position_key


def text_table_to_documents(table: DataFrame, key_col: str, text_col: str,
                            label_col: str | None = None) -> DataFrame:
    """``row_key, doc_key, doc_id, labels, body`` from a keyed text table.

    ``doc_key = doc_id`` = the key as text (the key must be unique), ``body``
    = the text unchanged (NULL as ""), ``labels`` = ``[label]`` or ``[]``.
    """
    key = F.col(key_col).cast("string")
    if dict(table.dtypes)[key_col] in ("bigint", "int", "smallint", "tinyint"):
        row_key = position_key(F.lit(key_col), F.col(key_col).cast("bigint"))
    else:
        # Two independent 64-bit hashes of a unique string key.
        row_key = F.struct(F.xxhash64(F.lit(key_col), key).alias("src"), F.xxhash64(key).alias("pos"))
    if label_col is None:
        labels = F.array().cast("array<string>")
    else:
        labels = F.when(F.col(label_col).isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.col(label_col).cast("string")))
    return table.select(
        row_key.alias("row_key"),
        key.alias("doc_key"),
        key.alias("doc_id"),
        labels.alias("labels"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"),
    )
