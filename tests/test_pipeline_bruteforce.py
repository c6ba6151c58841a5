"""The newswire pipeline against a plain-Python computation of the same rules.

The expected side reads the same Parquet tables with pandas, tokenizes with
the ``regex`` module, and computes df, idf, tf-idf, the class tables and every
class score densely; only the Porter stemmer is shared.
"""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from topiclab.operators.labels import DEFAULT_TOPICS
from topiclab.plans import newswire
from tests_support import analyse_python

def analyse(text):
    return analyse_python(text)


def trim(body):
    if body is None:
        return ""
    return regex.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", body)


@pytest.fixture(scope="module")
def corpus(small_dir):
    arts = pd.read_parquet(f"{small_dir}/newswire_articles.parquet")
    rows = []
    for r in arts.itertuples():
        labels = []
        for t in (list(r.topics) if r.topics is not None else []):
            if t in DEFAULT_TOPICS and t not in labels:
                labels.append(t)
        if labels:
            rows.append((str(r.newid), labels, analyse(trim(r.body))))
    return rows


@pytest.fixture(scope="module")
def expected_model(corpus):
    n = len(corpus)
    vocab = sorted({t for _, _, ts in corpus for t in ts})
    docs_with = defaultdict(set)
    for doc_id, _, ts in corpus:
        for t in set(ts):
            docs_with[t].add(doc_id)
    idf = {t: n / len(ids) for t, ids in docs_with.items() if len(ids) > 3}
    s = defaultdict(float)
    n_c = Counter()
    for _, labels, ts in corpus:
        c = labels[0]
        n_c[c] += 1
        for t, x in weights(ts, idf).items():
            s[(c, t)] += x
    m, k, v = sum(n_c.values()), len(n_c), len(vocab)
    prior = {c: math.log(n_c[c] + 1) - math.log(m + k) for c in n_c}
    norm = {c: math.log(sum(val for (cc, _), val in s.items() if cc == c) + v) for c in n_c}
    return vocab, idf, s, prior, norm


def weights(ts, idf):
    kept = [t for t in ts if t in idf]
    cnt = Counter(kept)
    return {t: c / len(kept) * idf[t] for t, c in cnt.items()}


def best(ts, model):
    _, idf, s, prior, norm = model
    x = weights(ts, idf)
    scores = {c: prior[c] + sum(w * (math.log(s.get((c, t), 0.0) + 1) - norm[c]) for t, w in x.items())
              for c in prior}
    return min(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))


def test_term_documents(spark, small_dir, corpus):
    got = sorted((r.doc_id, tuple(r.terms)) for r in newswire.tokenize_documents(spark, small_dir).collect())
    assert got == sorted((d, tuple(ts)) for d, _, ts in corpus)


def test_idf_and_vocabulary(spark, small_dir, expected_model):
    vocab, idf, *_ = expected_model
    got = {r.term: r.idf for r in newswire.inverse_document_frequency(spark, small_dir).collect()}
    assert got.keys() == idf.keys()
    assert all(got[t] == pytest.approx(idf[t]) for t in idf)
    ids = {r.term: r.term_id for r in newswire.vocabulary(spark, small_dir).collect()}
    assert ids == {t: i for i, t in enumerate(vocab)}


def test_class_priors(spark, small_dir, expected_model):
    _, _, _, prior, norm = expected_model
    got = {r.label: r for r in newswire.class_priors(spark, small_dir).collect()}
    assert got.keys() == prior.keys()
    for c in prior:
        assert got[c].log_prior == pytest.approx(prior[c])
        assert got[c].log_norm == pytest.approx(norm[c])


def test_train_then_classify(spark, small_dir, expected_model):
    q = pd.read_parquet(f"{small_dir}/query_texts.parquet").drop_duplicates("query_id")
    expected = {r.query_id: best(analyse(r.text), expected_model) for r in q.itertuples()}
    got = {r.query_id: (r.label, r.score) for r in newswire.newswire_train_then_classify(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (label, score) in expected.items():
        assert got[k][0] == label
        assert got[k][1] == pytest.approx(score, rel=1e-9, abs=1e-9)
