"""Load raw newswire and wiki archives into one stored table, with an account of every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.operators.labels import allowed_labels
from topiclab.session import materialize
from topiclab.sources import newswire, store, wiki

DOCUMENT_SCHEMA = ("archive string, file_name string, byte_offset bigint, page_id bigint, doc_key string, doc_id string, "
                   "labels array<string>, body string")


def _element_digest(record: Column, tag: str) -> Column:
    """SHA-256 of a record's bytes from its opening to its closing tag."""
    text = record.cast("string")
    inside = F.octet_length(F.rtrim(text, F.lit("\r\n"))) - F.instr(text, tag) + 1
    return F.sha2(F.substring(record, F.instr(text, tag), inside), 256)


def _file_names(spark: SparkSession, folder: str, archive: str, ending: str) -> DataFrame:
    """All files directly in a folder, empty ones too, which Spark's readers leave out."""
    names = [(archive, name, name.endswith(ending)) for name in store.file_names(spark, folder)]
    return spark.createDataFrame(names, "archive string, file_name string, was_read boolean")


def archives_load(spark: SparkSession, newswire_folder: str, wiki_folder: str, documents: str, quarantine: str) -> DataFrame:
    """Store the documents of two folders of raw archive files; returns one row per file.

    ``documents`` and ``quarantine`` are stores: each run adds a complete
    version, and :func:`topiclab.sources.store.read_latest` reads the newest,
    so a rerun replaces the table, and a run that stopped half-way changes
    nothing.  Rejected records are stored with file name, offset and bytes.

    Columns: archive, file_name, was_read, n_documents, n_rejected (records
    started but not readable), n_repeats (documents whose bytes equal those
    of an earlier one in the file) and n_labeled (documents with an allowed
    topic; all wiki pages).
    """
    stories = newswire.parse_stories(newswire.read_sgml_files(spark, newswire_folder)).withColumn("page_id", F.lit(None).cast("bigint"))
    stories = stories.withColumn("digest", _element_digest(F.col("record"), "<REUTERS"))
    pages = wiki.parse_pages(wiki.read_dump_files(spark, wiki_folder)).withColumnRenamed("page_xml", "record")
    pages = pages.withColumn("record", F.col("record").cast("binary")).withColumn("digest", _element_digest(F.col("record"), "<page>"))
    parsed = stories.withColumn("archive", F.lit("newswire")).unionByName(pages.withColumn("archive", F.lit("wiki")))
    parsed = materialize(parsed.drop("row_key").withColumn("record", F.when(~F.col("well_formed"), F.col("record"))), "archive-records")

    good, key = parsed.where("well_formed"), ["archive", "file_name"]
    store.write_version(parsed.where(~F.col("well_formed")).select(*key, "byte_offset", "record"), quarantine)
    store.write_version(good.select(*(field.split()[0] for field in DOCUMENT_SCHEMA.split(", "))), documents)

    repeats = good.groupBy(*key, "digest").agg((F.count("*") - 1).alias("more")).groupBy(*key).agg(F.sum("more").alias("n_repeats"))
    labeled = (F.col("archive") == "wiki") | (F.size(allowed_labels("labels")) > 0)
    counts = parsed.groupBy(*key).agg(
        F.count_if("well_formed").alias("n_documents"),
        F.count_if(~F.col("well_formed")).alias("n_rejected"),
        F.count_if(F.col("well_formed") & labeled).alias("n_labeled"))
    files = _file_names(spark, newswire_folder, "newswire", ".sgm").union(_file_names(spark, wiki_folder, "wiki", ""))
    return files.join(counts.join(repeats, key, "left"), key, "left").select(
        *key, "was_read", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_documents", "n_rejected", "n_repeats", "n_labeled")))
