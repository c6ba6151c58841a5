"""Row identity.

Document ids are not unique (exact repeats, corrected stories, shared
titles), yet term frequencies, vectors and predictions are per *row*.  Every
document row therefore carries a hidden ``row_key``: a struct of a 64-bit
hash of the row's source file and its position in that file.  It is fixed by
the input itself, so it does not depend on partitioning or on re-execution
after a lost task, unlike ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "row_key"


def position_key(source: Column | str, position: Column | str) -> Column:
    """``row_key`` from a source name and a position unique within it."""
    src = F.col(source) if isinstance(source, str) else source
    pos = F.col(position) if isinstance(position, str) else position
    return F.struct(F.xxhash64(src).alias("src"), pos.cast("bigint").alias("pos"))


def file_row_key(df: DataFrame) -> Column:
    """``row_key`` of a row read straight from Parquet files.

    Uses the hidden ``_metadata`` column (file path and row index within the
    file), which the Parquet reader fills without reading extra data.
    """
    return position_key(df["_metadata.file_path"], df["_metadata.row_index"])


def parsed_once(parsed: Column) -> Column:
    """A costly parse whose result is both filtered on and returned.

    The optimizer copies a plain expression into every filter that uses it.
    It doesn't move filters below a generator, so the parse runs once a row.
    """
    return F.explode_outer(F.array(parsed))


def well_formed_only(parsed: DataFrame, mode: str, what: str) -> DataFrame:
    """Rows with ``well_formed``; others fail the job (``mode="fail"``) or are skipped (``"drop"``)."""
    if mode not in ("fail", "drop"):
        raise ValueError("mode must be 'fail' or 'drop'")
    keep = F.col("well_formed")
    if mode == "fail":
        place = F.concat(F.lit(f"malformed {what} at "), F.col("file_name"), F.lit(":"), F.col("byte_offset").cast("string"))
        keep = F.when(keep, F.lit(True)).otherwise(F.raise_error(place))
    return parsed.where(keep).drop("well_formed")
