"""Newswire jobs against their SQL statements (DuckDB), analyser included."""

import datetime
import glob
import math
import os

import duckdb
import pytest

from topiclab.plans import newswire
from topiclab.plans import newswire_sql as sql

CASES = [
    ("tokenize_documents", newswire.tokenize_documents, sql.TOKENIZE_DOCUMENTS_SQL),
    ("drop_numeric_terms", newswire.drop_numeric_terms, sql.DROP_NUMERIC_TERMS_SQL),
    ("token_stems", newswire.token_stems, sql.TOKEN_STEMS_SQL),
    ("document_frequency", newswire.document_frequency, sql.DOCUMENT_FREQUENCY_SQL),
    ("inverse_document_frequency", newswire.inverse_document_frequency, sql.INVERSE_DOCUMENT_FREQUENCY_SQL),
    ("vocabulary", newswire.vocabulary, sql.VOCABULARY_SQL),
    ("label_dictionary", newswire.label_dictionary, sql.LABEL_DICTIONARY_SQL),
    ("corpus_counts", newswire.corpus_counts, sql.CORPUS_COUNTS_SQL),
    ("term_collection_frequency", newswire.term_collection_frequency, sql.TERM_COLLECTION_FREQUENCY_SQL),
    ("pruned_vocabulary_sizes", newswire.pruned_vocabulary_sizes, sql.PRUNED_VOCABULARY_SIZES_SQL),
    ("term_frequency", newswire.term_frequency, sql.TERM_FREQUENCY_SQL),
    ("tfidf", newswire.tfidf, sql.TFIDF_SQL),
    ("empty_vector_documents", newswire.empty_vector_documents, sql.EMPTY_VECTOR_DOCUMENTS_SQL),
    ("class_priors", newswire.class_priors, sql.CLASS_PRIORS_SQL),
    ("naive_bayes_train", newswire.naive_bayes_train, sql.NAIVE_BAYES_TRAIN_SQL),
    ("class_term_log_probs", newswire.class_term_log_probs, sql.CLASS_TERM_LOG_PROBS_SQL),
    ("top_terms_per_class", newswire.top_terms_per_class, sql.TOP_TERMS_PER_CLASS_SQL),
    ("query_tfidf", newswire.query_tfidf, sql.QUERY_TFIDF_SQL),
    ("query_unknown_term_share", newswire.query_unknown_term_share, sql.QUERY_UNKNOWN_TERM_SHARE_SQL),
    ("dictionary_encode", newswire.dictionary_encode, sql.DICTIONARY_ENCODE_SQL),
    ("newswire_train_then_classify", newswire.newswire_train_then_classify, sql.NEWSWIRE_TRAIN_THEN_CLASSIFY_SQL),
    ("predict_top_k_labels", newswire.predict_top_k_labels, sql.PREDICT_TOP_K_LABELS_SQL),
    ("predict_class_probabilities", newswire.predict_class_probabilities, sql.PREDICT_CLASS_PROBABILITIES_SQL),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    # Floats rounded for ordering only, so rows that share every other field
    # (repeated document keys) still pair up.
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def assert_same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        c.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return c


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, con, name, job, statement):
    df = job(spark, data_dir)
    rel = con.sql(statement)
    assert list(df.columns) == list(rel.columns)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert_same_rows(got, want)
