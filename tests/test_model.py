import math
import re

import pytest
from pyspark.sql import functions as F

from topiclab.operators import bayes
from topiclab.operators import features as feat
from tests_support import ranked_by_hand

# Hand-sized corpus with weights worked out by hand: rare sits on the df = 3
# boundary (pruned, but still counted in V), doc 7 has no term, doc 8 no label.
DOCS = [
    ("1", ["grain"], "wheat wheat price"),
    ("2", ["grain"], "wheat price rare"),
    ("3", ["grain"], "wheat oil"),
    ("4", ["crude"], "oil oil price rare"),
    ("5", ["crude"], "oil price wheat"),
    ("6", ["crude"], "oil rare"),
    ("7", ["grain"], ""),
    ("8", [], "price"),
]


@pytest.fixture(scope="module")
def term_docs(spark):
    rows = [((0, i), d, d, labels, terms.split()) for i, (d, labels, terms) in enumerate(DOCS)]
    return spark.createDataFrame(
        rows, "row_key struct<src:bigint,pos:bigint>, doc_key string, doc_id string, "
              "labels array<string>, terms array<string>")


@pytest.fixture(scope="module")
def model(term_docs):
    return bayes.fit(term_docs)


def test_weights(term_docs):
    idf = feat.inverse_document_frequency(feat.document_frequency(term_docs), 8)
    got = {r.term: r.idf for r in idf.collect()}
    assert got == {"oil": 2.0, "price": 1.6, "wheat": 2.0}
    x = {(r.doc_key, r.term): r.x for r in feat.tfidf(term_docs, idf, ["row_key", "doc_key"]).collect()}
    assert x[("1", "wheat")] == pytest.approx(1.333333, abs=1e-6)
    assert x[("1", "price")] == pytest.approx(0.533333, abs=1e-6)
    assert x[("2", "price")] == pytest.approx(0.8)
    assert x[("4", "oil")] == pytest.approx(1.333333, abs=1e-6)
    assert x[("6", "oil")] == pytest.approx(2.0)
    assert not any(k[0] == "7" for k in x)


def test_vocabulary_ids(term_docs):
    vocab = {r.term: r.term_id for r in feat.vocabulary(term_docs).collect()}
    assert vocab == {"oil": 0, "price": 1, "rare": 2, "wheat": 3}


def test_model_tables(model):
    assert (model.n_docs, model.n_examples, model.n_classes, model.vocab_size) == (8, 7, 2, 4)
    cls = {r.label: r for r in model.class_table().collect()}
    assert cls["crude"].log_prior == pytest.approx(-0.810930, abs=1e-6)
    assert cls["grain"].log_prior == pytest.approx(-0.587787, abs=1e-6)
    theta = {(r.label, r.term): r.theta for r in model.class_term_table().collect()}
    assert theta[("crude", "oil")] == pytest.approx(-0.666119, abs=1e-6)
    assert theta[("crude", "price")] == pytest.approx(-1.549619, abs=1e-6)
    assert theta[("crude", "wheat")] == pytest.approx(-1.764731, abs=1e-6)
    assert theta[("grain", "oil")] == pytest.approx(-1.575536, abs=1e-6)
    assert theta[("grain", "price")] == pytest.approx(-1.421386, abs=1e-6)
    assert theta[("grain", "wheat")] == pytest.approx(-0.802346, abs=1e-6)
    # rare is pruned: its theta is the unstored value -log_norm(c).
    assert -cls["crude"].log_norm == pytest.approx(-2.275556, abs=1e-6)
    assert -cls["grain"].log_norm == pytest.approx(-2.268684, abs=1e-6)


def test_theta_sums_to_one(model):
    # Sum of exp(theta) over all V terms, unstored ones counted as exp(-log_norm).
    cls = {r.label: r for r in model.class_table().collect()}
    stored = model.class_term_table().groupBy("label").agg(
        F.sum(F.exp("theta")).alias("p"), F.count("*").alias("k")).collect()
    for r in stored:
        rest = (model.vocab_size - r.k) * math.exp(-cls[r.label].log_norm)
        assert r.p + rest == pytest.approx(1.0)


QUERIES = [
    ("oil", "crude", -2.143167), ("oil oil oil", "crude", -2.143167), ("wheat", "grain", -2.192480),
    ("price", "grain", -2.862004), ("oil price", "crude", -2.716744), ("rare", "grain", -0.587787),
    ("", "grain", -0.587787),
]


def _texts(spark):
    rows = [(i, t.split()) for i, (t, _, _) in enumerate(QUERIES)]
    return spark.createDataFrame(rows, "qid int, terms array<string>")


def test_predictions(spark, model):
    got = {r.qid: r for r in bayes.best_labels(model, _texts(spark), ["qid"]).collect()}
    for i, (_, label, score) in enumerate(QUERIES):
        assert got[i].label == label
        assert got[i].score == pytest.approx(score, abs=1e-6)


def test_many_pages_without_terms(spark):
    # 12,000 classes without a kept term, some larger than others, beside a few with terms.
    labels = "row_key struct<src:bigint,pos:bigint>, doc_key string, doc_id string, labels array<string>, terms array<string>"
    pages = [(f"page{i:05d}", []) for i in range(12_000)] + [("page00007", []), ("page00003", [])]
    pages += [(f"farm{i}", ["wheat", "price"] + ["cow"] * i) for i in range(6)] + [(f"well{i}", ["oil", "price"] * (i + 1)) for i in range(6)]
    docs = spark.createDataFrame([((0, i), str(i), str(i), [label], terms) for i, (label, terms) in enumerate(pages)], labels)
    model = bayes.fit(docs)
    texts = spark.createDataFrame([(0, ["oil"]), (1, ["wheat", "cow"]), (2, ["price"]), (3, []), (4, ["unknown"])], "qid int, terms array<string>")
    want = ranked_by_hand(model, bayes.text_weights(model, texts, ["qid"]), ["qid"], 4)
    top = {(r.qid, r.position): (r.label, r.score) for r in bayes.top_k_labels(model, texts, ["qid"], 4).collect()}
    assert len(want) == 3 and len(top) == 20
    for (qid,), ranked in want.items():
        assert [top[qid, i] for i in range(1, 5)] == [(label, pytest.approx(score, abs=1e-9)) for label, score in ranked]
    for qid in (3, 4):
        assert [top[qid, i][0] for i in range(1, 5)] == ["page00003", "page00007", "farm0", "farm1"]
    assert {r.qid: r.label for r in bayes.best_labels(model, texts, ["qid"]).collect()} == {qid: top[qid, 1][0] for qid in range(5)}


def test_top_k_and_probabilities(spark, model):
    top = bayes.top_k_labels(model, _texts(spark), ["qid"], k=3).collect()
    assert {(r.qid, r.position) for r in top} == {(i, p) for i in range(len(QUERIES)) for p in (1, 2)}
    probs = bayes.class_probabilities(model, _texts(spark), ["qid"]).groupBy("qid").agg(
        F.sum("probability").alias("p")).collect()
    assert all(r.p == pytest.approx(1.0) for r in probs)


def test_save_and_load(spark, model, scratch):
    model.save(f"{scratch}/model")
    again = bayes.TopicModel.load(spark, f"{scratch}/model")
    a = {r.qid: (r.label, r.score) for r in bayes.best_labels(model, _texts(spark), ["qid"]).collect()}
    b = {r.qid: (r.label, r.score) for r in bayes.best_labels(again, _texts(spark), ["qid"]).collect()}
    assert a == b


def test_matches_spark_ml(spark, model, term_docs):
    # pyspark.ml's multinomial Naive Bayes on the same vectors gives the same
    # class for every training document.
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import SparseVector, VectorUDT
    idf = model.idf
    weights = feat.tfidf(term_docs, idf, ["row_key"])
    vec = feat.vectorize(term_docs, weights, model.vocabulary, model.vocab_size, ["row_key"])
    labels = {"crude": 0.0, "grain": 1.0}
    rows = vec.join(term_docs.select("row_key", F.get("labels", 0).alias("label")), "row_key").collect()
    train = [(labels[r.label], SparseVector(r.size, r.indices, r.weights)) for r in rows if r.label]
    df = spark.createDataFrame(train, ["label", "features"])
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(df)
    ours = {r.row_key.pos: r.label for r in bayes.best_labels(model, term_docs, ["row_key"]).collect()}
    ml_pred = ml.transform(df).select("prediction").collect()
    assert [p.prediction for p in ml_pred] == [labels[ours[r.row_key.pos]] for r in rows if r.label]


def test_estimator(spark, term_docs):
    from topiclab.operators.estimator import TopicClassifier
    fitted = TopicClassifier(keyCols=["qid"]).fit(term_docs)
    got = {r.qid: r.prediction for r in fitted.transform(_texts(spark)).collect()}
    assert got == {i: label for i, (_, label, _) in enumerate(QUERIES)}


def test_texts_are_not_joined_with_the_classes_of_their_terms(spark, model):
    """A common term has as many rows as classes, for each text that holds it."""
    plan = bayes.best_labels(model, _texts(spark), ["qid"], distinct_keys=True)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[label#\d+,term#\d+,s#\d+\]", plan)) == 1


def test_evaluation_writes_the_corpus_once(spark, small_dir, monkeypatch):
    from topiclab.plans import newswire
    written, store = [], bayes.materialize
    for module in (bayes, newswire):
        monkeypatch.setattr(module, "materialize", lambda df, name: written.append(name) or store(df, name))
    assert newswire.holdout_accuracy(spark, small_dir).count() == 1
    assert [name for name in written if "term-docs" in name] == ["newswire-term-docs"]
