"""Similar pages and explained labels against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from tests_support import analyse_python, ranked_by_hand
from test_wiki_bruteforce import clean_python

from topiclab.operators import bayes, ranking
from topiclab.plans import newswire, wiki


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def best_by_hand(texts, documents, k):
    """(text, position, document, similarity) from comparing every text with every document it shares a term with."""
    def unit(x):
        length = math.sqrt(math.fsum(w * w for w in x.values()))
        return {t: w / length for t, w in x.items()}
    index = defaultdict(list)
    for d, x in documents.items():
        for t, w in unit(x).items():
            index[t].append((d, w))
    out = {}
    for q, x in texts.items():
        scores = defaultdict(list)
        for t, u in unit(x).items():
            for d, w in index[t]:
                scores[d].append(u * w)
        ranked = sorted((-round(math.fsum(s), 9), d) for d, s in scores.items())[:k]
        out |= {(q, place): (d, pytest.approx(-s, abs=2e-9)) for place, (s, d) in enumerate(ranked, 1)}
    return out


def test_similar_pages_equal_all_comparisons(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/wiki_pages.parquet").collect()
    docs = [(r.page_id, r.title, analyse_python(clean_python("".join(v.text or "" for v in r.revisions or [])))) for r in pages]
    titles = defaultdict(set)
    for _, title, terms in docs:
        for t in terms:
            titles[t].add(title)
    idf = {t: len(docs) / len(s) for t, s in titles.items() if len(s) > 3}

    def weights(terms):
        counts = Counter(t for t in terms if t in idf)
        return {t: n / counts.total() * idf[t] for t, n in counts.items()}
    texts = {r.query_id: weights(analyse_python(r.text)) for r in spark.read.parquet(f"{data_dir}/query_texts.parquet").collect()}
    want = best_by_hand({q: x for q, x in texts.items() if x}, {p: x for p, _, terms in docs if (x := weights(terms))}, 10)
    got = wiki.similar_wiki_pages(spark, data_dir).collect()
    assert {(r.query_id, r.position): (r.page_id, r.similarity) for r in got} == want
    assert len(got) == len(want) > 500
    names = {p: title for p, title, _ in docs}
    assert all(r.title == names[r.page_id] for r in got)


def test_contributions_explain_the_two_best_scores(spark, data_dir):
    model = newswire.newswire_model(spark, data_dir)
    texts = newswire.query_texts(spark, data_dir).dropDuplicates(["query_id"])
    weights = bayes.text_weights(model, texts, ["query_id"])
    best = ranked_by_hand(model, weights, ["query_id"], 2)
    classes = {r.label: r for r in model.class_table().collect()}
    s = {(r.label, r.term): r.s for r in model.class_terms.collect()}
    want = {}
    for r in weights.collect():
        (label, _), (second, _) = best[r.query_id,]
        theta = [math.log(s.get((c, r.term), 0.0) + 1) - classes[c].log_norm for c in (label, second)]
        want[r.query_id, r.term] = (label, second, pytest.approx(r.x * (theta[0] - theta[1]), abs=1e-6, rel=1e-9))
    got = {(r.query_id, r.term): (r.label, r.runner_up, r.contribution) for r in newswire.explain_predictions(spark, data_dir).collect()}
    assert got == want and got
    total = defaultdict(list)
    for (query, _), (_, _, contribution) in got.items():
        total[query].append(contribution)
    for (query,), ((label, high), (second, low)) in best.items():
        assert math.fsum(total[query]) + classes[label].log_prior - classes[second].log_prior == pytest.approx(high - low, abs=1e-5)


def test_many_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    """A task sorts its texts in memory, so their number may not grow with the table."""
    monkeypatch.setattr(ranking, "PART_TEXTS", 20)
    texts = spark.range(600).selectExpr("id", "array('a') as terms", "array(1D) as weights", "1D as mass")
    items = spark.createDataFrame([("x", ["a"], [2.0], 0.0, 0.0), ("y", ["b"], [1.0], 0.0, 0.0)], "item string, terms array<string>, weights array<double>, base double, loss double")
    best = ranking.best_items(texts, items, ["id"], 1, 1)
    assert best.rdd.getNumPartitions() == 30
    assert sorted((row.id, [(b.item, b.neg) for b in row.best]) for row in best.collect()) == [(i, [("x", -2.0)]) for i in range(600)]
