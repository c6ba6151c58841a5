"""Randomized and cross-checking tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topiclab.functions.text import analyze, word_count
from topiclab.operators import bayes
from topiclab.plans import newswire, wiki
from tests_support import analyse_python, ranked_by_hand, word_count_python

# Alphabet mixing the characters the analyser treats specially.
ALPHABET = "abcXYZéÜñß' ’.:,;_-0129 \t\n ́ıİ"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=200, max_size=200))
def test_analyzer_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.terms, r.n) for r in df.select("i", analyze("t").alias("terms"), word_count("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == analyse_python(t), repr(t)
        assert got[i][1] == word_count_python(t), repr(t)


@pytest.mark.parametrize("job", [wiki.wiki_page_model, newswire.newswire_model])
def test_scorer_equals_scoring_every_class(spark, small_dir, job):
    model = job(spark, small_dir)
    texts = newswire.query_texts(spark, small_dir)
    weights = bayes.text_weights(model, texts, ["query_id"])
    want = ranked_by_hand(model, weights, ["query_id"], 3)
    best = {(r.query_id,): r for r in bayes.best_labels(model, texts, ["query_id"], distinct_keys=True).collect()}
    assert len(best) == texts.select("query_id").distinct().count() and want.keys() <= best.keys()
    top = {((r.query_id,), r.position): r for r in bayes.top_k_labels(model, texts, ["query_id"], 3, distinct_keys=True).collect()}
    for key, ranked in want.items():
        assert (best[key].label, best[key].score) == (ranked[0][0], pytest.approx(ranked[0][1], rel=1e-12, abs=1e-9))
        for i, (label, score) in enumerate(ranked, 1):
            assert (top[key, i].label, top[key, i].score) == (label, pytest.approx(score, rel=1e-12, abs=1e-9))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=300),
       st.integers(min_value=1, max_value=9))
def test_dense_ids_random_unicode(spark, values, partitions):
    from topiclab.operators.features import dense_ids
    values = [v for v in values if "\x00" not in v and not any(0xD800 <= ord(c) <= 0xDFFF for c in v)]
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "v string").repartition(partitions)
    got = {r.v: r.i for r in dense_ids(df, "v", "i").collect()}
    expected = sorted(set(values), key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(expected)}
