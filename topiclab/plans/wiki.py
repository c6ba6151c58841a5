"""Wiki jobs over a data folder holding ``wiki_pages`` (structured rows),
``wiki_dump_xml`` (raw export chunks) and ``query_texts``.

Page titles are the classes of the wiki model, so there are about as many
classes as pages; the model stays a sparse table and scoring prunes
candidates (see :func:`topiclab.operators.bayes.best_labels`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.functions.markup import clean_wikitext as clean_col
from topiclab.functions.text import analyze, word_count
from topiclab.operators import bayes
from topiclab.operators import features as feat
from topiclab.operators.links import link_graph, linked_names, page_rank
from topiclab.operators.similarity import nearest_by_cosine
from topiclab.plans.newswire import newswire_documents, query_texts
from topiclab.plans.tables import read_table
from topiclab.session import materialize, scratch_path, stable_path
from topiclab.sources import store
from topiclab.sources import wiki as src
from topiclab.sources.rows import well_formed_only

log = logging.getLogger(__name__)


def dump_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_dump_xml")


def dump_documents(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    return src.dump_scan(dump_chunks(spark, data_dir), mode=mode)


def dump_term_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned pages (drop mode), bodies cleaned, tokenized."""
    return _term_docs(dump_documents(spark, data_dir))


def _term_docs(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("body", clean_col("body"))
    return feat.tokenize_documents(docs.select("row_key", "doc_key", "doc_id", "labels", "body"))


def page_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.pages_to_documents(read_table(spark, data_dir, "wiki_pages"))


# ------------------------------------------------------------- queries
def wiki_dump_scan(spark, data_dir):
    return dump_documents(spark, data_dir).select(
        "file_name", "byte_offset", "page_id", "doc_key", "doc_id", "labels", "body")


def wiki_dump_files_scan(spark, folder, mode: str = "drop"):
    """Pages of all files of a folder of raw export files."""
    return src.dump_scan(src.read_dump_files(spark, folder), mode).select(
        "file_name", "byte_offset", "page_id", "doc_key", "doc_id", "labels", "body")


def wiki_dump_quarantine(spark, data_dir, path: str | None = None):
    """Malformed export chunks, written with their text to a quarantine folder."""
    path = path or scratch_path(spark, "wiki-quarantine")
    return src.write_quarantine(dump_chunks(spark, data_dir), path)


def wiki_pages_to_documents(spark, data_dir):
    return page_documents(spark, data_dir).select("doc_key", "doc_id", "labels", "body", "ns", "redirect_title")


def clean_wikitext(spark, data_dir):
    revs = src.revisions(read_table(spark, data_dir, "wiki_pages"))
    return revs.select("page_id", "rev_id", clean_col("text").alias("cleaned"))


def wiki_dump_profile(spark, data_dir, path: str | None = None):
    """Word counts of cleaned pages with more than one word.

    The number of all pages parsed is stored beside them, as ``n_pages`` in
    ``<path>/summary``.
    """
    path = path or scratch_path(spark, "wiki-profile")
    docs = dump_documents(spark, data_dir)
    counted = docs.select("file_name", "byte_offset", "doc_id", word_count(clean_col("body")).alias("n_words"))
    counted.write.mode("error").parquet(f"{path}/pages")
    counted = spark.read.parquet(f"{path}/pages")
    counted.agg(F.count("*").alias("n_pages")).write.mode("error").parquet(f"{path}/summary")
    log.warning("wiki dump profile: %d pages parsed", spark.read.parquet(f"{path}/summary").first()["n_pages"])
    return counted.where(F.col("n_words") > 1)


def wiki_redirects(spark, data_dir):
    pages = read_table(spark, data_dir, "wiki_pages")
    redirects = pages.where(F.col("redirect_title").isNotNull()).groupBy("page_id").agg(
        F.first("title").alias("title"), F.first("redirect_title").alias("target"))
    titles = pages.select(F.col("title").alias("target")).distinct().withColumn("target_exists", F.lit(True))
    return redirects.join(titles, "target", "left").select(
        "page_id", "title", "target", F.coalesce("target_exists", F.lit(False)).alias("target_exists"))


def duplicate_doc_ids(spark, data_dir):
    """Document ids held by two or more rows, per source, with distinct bodies.

    Bodies are compared by SHA-256 digest.  Rows are first counted per
    (source, id, digest), so an id held by a third of all rows reaches the
    final count as partial sums rather than as raw rows.
    """
    wiki = page_documents(spark, data_dir).select(F.lit("wiki").alias("source"), "doc_id", "body")
    news = newswire_documents(spark, data_dir).select(F.lit("newswire").alias("source"), "doc_id", "body")
    rows = wiki.unionByName(news).select("source", "doc_id", F.sha2("body", 256).alias("h"))
    per_body = rows.groupBy("source", "doc_id", "h").agg(F.count("*").alias("n"))
    per_id = per_body.groupBy("source", "doc_id").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct_bodies"))
    return per_id.where(F.col("n_rows") >= 2).select(
        "source", "doc_id", F.col("n_rows").cast("bigint"), F.col("n_distinct_bodies").cast("bigint"))


def wiki_topic_model_build(spark, data_dir, path: str | None = None):
    """Export chunks to a title-class model, stored; returns its class table.

    Malformed chunks are skipped and written to ``<path>/quarantine``.
    """
    path = path or scratch_path(spark, "wiki-model")
    parsed = src.parse_pages(dump_chunks(spark, data_dir))
    parsed = materialize(parsed.withColumn("page_xml", F.when(~F.col("well_formed"), F.col("page_xml"))), "wiki-pages")
    bad = parsed.where(~F.col("well_formed")).select("file_name", "byte_offset", "page_xml")
    bad.write.mode("error").parquet(f"{path}/quarantine")
    model = bayes.fit(_term_docs(well_formed_only(parsed, "drop", "wiki export chunk")))
    model.save(path)
    return model.class_table()


def wiki_page_model(spark, data_dir) -> bayes.TopicModel:
    return bayes.fit(_term_docs(page_documents(spark, data_dir)))


def wiki_train_then_classify(spark, data_dir):
    model = wiki_page_model(spark, data_dir)
    return bayes.best_labels(model, query_texts(spark, data_dir), ["query_id"], distinct_keys=True)


def similar_wiki_pages(spark, data_dir, k: int = 10):
    """The ``k`` pages most similar to every submitted text, by cosine of tf-idf weights.

    Page rows count towards idf as often as they occur; each page is one
    candidate.
    """
    pages = materialize(_term_docs(page_documents(spark, data_dir)), "wiki-term-docs")
    idf = feat.inverse_document_frequency(feat.document_frequency(pages), pages.count())
    single = pages.select(F.col("doc_key").cast("bigint").alias("document"), "doc_id", "terms").dropDuplicates(["document"])
    texts = query_texts(spark, data_dir).withColumnRenamed("query_id", "text").dropDuplicates(["text"])
    best = nearest_by_cosine(feat.tfidf(texts, idf, ["text"]), feat.tfidf(single, idf, ["document"]), k)
    return best.join(single.select("document", F.col("doc_id").alias("title")), "document").select(
        F.col("text").alias("query_id"), "position", F.col("document").alias("page_id"), "title", "similarity")


def _linking_pages(spark, data_dir) -> DataFrame:
    """One row per page: page_id, title, redirect_title and the names it links to."""
    links = linked_names(F.col("body")).alias("links")
    docs = page_documents(spark, data_dir).select(F.col("doc_key").cast("bigint").alias("page_id"), F.col("doc_id").alias("title"), "redirect_title", links)
    return materialize(docs.dropDuplicates(["page_id"]), "page-links")


def wiki_link_graph(spark, data_dir):
    """Links between wiki pages, with redirects followed to the page they lead to."""
    return link_graph(_linking_pages(spark, data_dir))


def wiki_page_rank(spark, data_dir):
    """Importance of every wiki page that is no redirect, by the links between them."""
    linking = _linking_pages(spark, data_dir)
    links = materialize(link_graph(linking), "link-graph")
    pages = linking.where("redirect_title is null").select("page_id", "title")
    linked = links.groupBy(F.col("to_page_id").alias("page_id")).agg(F.count("*").alias("n"))
    return (pages.join(page_rank(pages.select("page_id"), links), "page_id").join(linked, "page_id", "left")
            .select("page_id", "title", F.coalesce("n", F.lit(0)).alias("n_linking"), "page_rank"))


def term_docs_write(spark, data_dir, path: str | None = None):
    path = path or scratch_path(spark, "wiki-term-docs")
    return store.write_term_docs(dump_term_docs(spark, data_dir), path)


def term_docs_load_or_build(spark, data_dir, path: str | None = None):
    """The stored wiki term documents of ``data_dir``, built only when missing.

    Without ``path`` the store lives at a folder of the checkpoint root
    derived from ``data_dir``, so a second run finds it.
    """
    path = path or stable_path(spark, "wiki-term-docs", data_dir.rstrip("/"))
    return store.load_or_build(spark, path, lambda: dump_term_docs(spark, data_dir))


# ---------------------------------------------- equivalent SQL (DuckDB)
WIKI_PAGES_TO_DOCUMENTS_SQL = r"""
SELECT CAST(page_id AS VARCHAR) AS doc_key, title AS doc_id, [title] AS labels,
       COALESCE(array_to_string(list_transform(revisions, lambda r: COALESCE(r.text, '')), ''), '') AS body,
       ns, redirect_title
FROM wiki_pages
"""

WIKI_REDIRECTS_SQL = r"""
WITH r AS (
  SELECT page_id, any_value(title) AS title, any_value(redirect_title) AS target
  FROM wiki_pages WHERE redirect_title IS NOT NULL GROUP BY page_id)
SELECT page_id, title, target, target IN (SELECT title FROM wiki_pages) AS target_exists
FROM r
"""

DUPLICATE_DOC_IDS_SQL = r"""
WITH docs AS (
  SELECT 'wiki' AS source, title AS doc_id,
         COALESCE(array_to_string(list_transform(revisions, lambda r: COALESCE(r.text, '')), ''), '') AS body
  FROM wiki_pages
  UNION ALL
  SELECT 'newswire', CAST(newid AS VARCHAR),
         regexp_replace(COALESCE(body, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  FROM newswire_articles)
SELECT source, doc_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT body) AS BIGINT) AS n_distinct_bodies
FROM docs GROUP BY source, doc_id HAVING count(*) >= 2
"""
