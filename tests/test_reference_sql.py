"""Jobs compared with the plain SQL statements kept beside them (DuckDB)."""

import glob
import os

import duckdb
import pytest

from topiclab.plans import documents, newswire, wiki

CASES = [
    ("newswire_articles_to_documents", newswire.newswire_articles_to_documents, newswire.NEWSWIRE_DOCUMENTS_SQL),
    ("keep_topics", newswire.keep_topics_query, newswire.KEEP_TOPICS_SQL),
    ("drop_unlabeled", newswire.drop_unlabeled_query, newswire.DROP_UNLABELED_SQL),
    ("first_label", newswire.first_label_query, newswire.FIRST_LABEL_SQL),
    ("word_counts", newswire.word_counts, newswire.WORD_COUNTS_SQL),
    ("newswire_topic_counts", newswire.newswire_topic_counts, newswire.NEWSWIRE_TOPIC_COUNTS_SQL),
    ("wiki_pages_to_documents", wiki.wiki_pages_to_documents, wiki.WIKI_PAGES_TO_DOCUMENTS_SQL),
    ("wiki_redirects", wiki.wiki_redirects, wiki.WIKI_REDIRECTS_SQL),
    ("duplicate_doc_ids", wiki.duplicate_doc_ids, wiki.DUPLICATE_DOC_IDS_SQL),
    ("text_table_to_documents", documents.text_table_to_documents, documents.TEXT_TABLE_TO_DOCUMENTS_SQL),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        c.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return c


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, con, name, job, sql):
    df = job(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert list(df.columns) == list(rel.columns)
    assert got == want
