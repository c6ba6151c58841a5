"""Newswire sources: structured story tables and raw SGML archive records.

A document row has ``row_key, doc_key, doc_id, labels, body`` (see
:mod:`topiclab.sources.rows` for ``row_key``).  Labels are the topic codes
in source order; filtering them is :mod:`topiclab.operators.labels`' job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclab.sources.files import tagged_records
from topiclab.sources.rows import file_row_key, parsed_once, position_key, well_formed_only


def empty_labels() -> Column:
    return F.array().cast("array<string>")


# Characters U+0000..U+0020 at either end of a body are removed.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Numeric references to control characters other than tab, newline and
# carriage return (decimal 0-8, 11, 12, 14-31, or the same in hex), which
# are not allowed in XML; they are removed before parsing.
_CONTROL_REFS = r"&#(?:0*(?:[0-8]|1[124-9]|2[0-9]|3[01])|[xX]0*(?:[0-8bBcCeEfF]|1[0-9a-fA-F]));"

_DOCTYPE = r"^\s*<!DOCTYPE[^>]*>"

#: Fields read from a <REUTERS> record; everything else is skipped.
SGML_RECORD_SCHEMA = T.StructType([
    T.StructField("_NEWID", T.StringType()),
    T.StructField("TOPICS", T.StructType([T.StructField("D", T.ArrayType(T.StringType()))])),
    T.StructField("TEXT", T.StructType([T.StructField("BODY", T.StringType())])),
    T.StructField("_corrupt_record", T.StringType()),
])

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def trim_body(body: Column) -> Column:
    """NULL as "", characters of code <= U+0020 stripped at both ends."""
    return F.regexp_replace(F.coalesce(body, F.lit("")), _EDGE_CONTROL, "")


def articles_to_documents(articles: DataFrame) -> DataFrame:
    """Story rows to documents; repeats and corrections are kept.

    ``doc_key = doc_id = newid`` as text, ``labels`` = topics as stored
    (NULL as empty), ``body`` trimmed.  ``article_ts`` is passed through.
    The DataFrame must come straight from a Parquet scan (for ``row_key``).
    """
    newid = F.col("newid").cast("string")
    return articles.select(
        file_row_key(articles).alias("row_key"),
        newid.alias("doc_key"),
        newid.alias("doc_id"),
        F.coalesce(F.col("topics"), empty_labels()).alias("labels"),
        trim_body(F.col("body")).alias("body"),
        F.col("article_ts"),
    )


def parse_stories(records: DataFrame) -> DataFrame:
    """One row per archive record, parsed once: document columns, ``well_formed`` and ``record``.

    A record is well formed if it is a complete ``<REUTERS>`` element with a
    NEWID; a DOCTYPE line before it is ignored.
    """
    text = F.decode(F.col("record"), "ISO-8859-1")
    text = F.regexp_replace(text, _DOCTYPE, "")
    text = F.regexp_replace(text, _CONTROL_REFS, "")
    parsed = records.select("file_name", "byte_offset", "record", text.alias("xml")).select(
        "file_name", "byte_offset", "record",
        F.col("xml").rlike(r"^\s*<REUTERS[\s>]").alias("is_story"),
        parsed_once(F.from_xml("xml", SGML_RECORD_SCHEMA, _XML_OPTIONS)).alias("r"),
    )
    doc_id = F.col("r._NEWID")
    return parsed.select(
        position_key("file_name", "byte_offset").alias("row_key"),
        "file_name",
        "byte_offset",
        F.concat_ws(":", "file_name", doc_id).alias("doc_key"),
        doc_id.alias("doc_id"),
        F.coalesce(F.col("r.TOPICS.D"), empty_labels()).alias("labels"),
        trim_body(F.col("r.TEXT.BODY")).alias("body"),
        (F.col("is_story") & F.col("r._corrupt_record").isNull() & doc_id.isNotNull()).alias("well_formed"),
        "record",
    )


def sgml_scan(records: DataFrame, mode: str = "fail") -> DataFrame:
    """SGML archive records to documents.

    ``records`` has ``file_name, byte_offset, record`` (Latin-1 bytes of one
    ``<REUTERS>`` element; a DOCTYPE line before it is ignored).  One row per
    complete story with a NEWID: ``doc_id`` = NEWID, ``doc_key`` =
    ``file_name:doc_id``, ``labels`` = the ``<D>`` codes under ``<TOPICS>``,
    ``body`` = the decoded ``<BODY>`` text, trimmed ("" when absent).

    ``mode="fail"`` raises on the first malformed record; ``mode="drop"``
    skips them (see :func:`sgml_quarantine` for the list).
    """
    return well_formed_only(parse_stories(records).drop("record"), mode, "newswire record")


def only_sgm_files(records: DataFrame) -> DataFrame:
    """Records of files whose name ends in ``.sgm`` (exact, case-sensitive)."""
    return records.where(F.col("file_name").endswith(".sgm"))


def sgml_quarantine(records: DataFrame) -> DataFrame:
    """Records that are not a complete story with a NEWID, with their bytes."""
    return parse_stories(records).where(~F.col("well_formed")).select("file_name", "byte_offset", "record")


def read_sgml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every ``*.sgm`` file directly in ``folder`` (not recursive).

    Returns ``file_name, byte_offset, record``, the columns that
    :func:`sgml_scan` takes.  A record that was cut short doesn't touch the
    one after it.  A DOCTYPE line directly before a record is part of it.
    Files of any size are split over tasks.
    """
    return tagged_records(spark, folder, "<REUTERS", "</REUTERS>", r"<!DOCTYPE[^>]*>[\r\n]*", pathGlobFilter="*.sgm")
