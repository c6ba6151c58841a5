"""Relations between the newswire jobs that must hold on any data."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from topiclab.operators.sketches import approx_vocabulary_size
from topiclab.plans import documents, newswire


@pytest.fixture(scope="module")
def d(small_dir):
    return small_dir


def test_evaluation_agrees(spark, d):
    hold = newswire.holdout_accuracy(spark, d).first()
    conf = newswire.confusion_counts(spark, d).collect()
    assert sum(r.n for r in conf) == hold.n_test
    assert sum(r.n for r in conf if r.actual == r.predicted) == hold.n_correct
    cv = {r.fold: r for r in newswire.cross_validated_accuracy(spark, d).collect()}
    assert (cv[0].n_test, cv[0].n_correct) == (hold.n_test, hold.n_correct)
    sweep = {r.smoothing: r for r in newswire.smoothing_sweep(spark, d).collect()}
    assert sweep[1.0].n_correct == hold.n_correct
    pr = {r.label: r for r in newswire.per_class_precision_recall(spark, d).collect()}
    assert sum(r.n_actual for r in pr.values()) == hold.n_test
    assert sum(r.n_correct for r in pr.values()) == hold.n_correct


def test_predictions_agree(spark, d):
    best = {r.query_id: r for r in newswire.newswire_train_then_classify(spark, d).collect()}
    top = [r for r in newswire.predict_top_k_labels(spark, d).collect() if r.position == 1]
    assert {r.query_id: r.label for r in top} == {k: v.label for k, v in best.items()}
    probs = defaultdict(dict)
    for r in newswire.predict_class_probabilities(spark, d).collect():
        probs[r.query_id][r.label] = r.probability
    for q, p in probs.items():
        assert sum(p.values()) == pytest.approx(1.0)
        assert p[best[q].label] == pytest.approx(max(p.values()))


def test_term_frequency_sums_to_one(spark, d):
    tf = newswire.term_frequency(spark, d)
    sums = tf.groupBy("doc_key").agg(F.sum("tf").alias("s"), F.count("*").alias("k")).collect()
    # Rows sharing a doc_key each sum to one, so a key's total is a whole number.
    assert all(abs(r.s - round(r.s)) < 1e-9 and round(r.s) >= 1 for r in sums)


def test_log_probs_in_range(spark, d):
    priors = {r.label: r.log_norm for r in newswire.class_priors(spark, d).collect()}
    for r in newswire.class_term_log_probs(spark, d).collect():
        assert -priors[r.label] <= r.log_prob <= 0


def test_counts_agree(spark, d):
    counts = newswire.corpus_counts(spark, d).first()
    sizes = {r.min_df: r for r in newswire.pruned_vocabulary_sizes(spark, d).collect()}
    assert sizes[1].n_terms == counts.n_terms
    assert sizes[1].n_tokens == counts.n_tokens
    assert sizes[4].n_terms == counts.n_kept_terms
    assert newswire.vocabulary(spark, d).count() == counts.n_terms
    assert newswire.label_dictionary(spark, d).count() == counts.n_labels
    approx = newswire.approx_vocabulary_size(spark, d).first()
    assert approx.n_terms_estimate == pytest.approx(counts.n_terms, rel=0.05)
    assert approx.n_kept_estimate == pytest.approx(counts.n_kept_terms, rel=0.05)


def test_approx_top_terms(spark, d):
    td = newswire.newswire_term_docs(spark, d)
    exact = {r.term: r.n for r in td.select(F.explode(F.array_distinct("terms")).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n")).collect()}
    f = sorted(exact.values(), reverse=True)[99]
    got = {r.term: r.df_estimate for r in newswire.approx_top_terms(spark, d).collect()}
    assert all(t in got for t, n in exact.items() if n >= 1.1 * f)
    assert all(exact[t] >= 0.9 * f for t in got)
    assert all(v == pytest.approx(exact[t], rel=0.05) for t, v in got.items())


def test_length_quantiles(spark, d):
    td = newswire.newswire_term_docs(spark, d)
    lengths = sorted(r.n for r in td.select(F.size("terms").alias("n")).collect())
    n = len(lengths)
    for r in newswire.doc_length_quantiles(spark, d).collect():
        assert r.length in lengths
        lo = sum(1 for x in lengths if x < r.length)
        hi = sum(1 for x in lengths if x <= r.length)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_dictionaries_round_trip(spark, d):
    labels = {r.label: r.label_id for r in newswire.label_dictionary(spark, d).collect()}
    for r in newswire.dictionary_decode(spark, d).collect():
        assert labels[r.label] == r.label_id
    enc = newswire.dictionary_encode(spark, d).collect()
    vocab = {r.term: r.term_id for r in newswire.vocabulary(spark, d).collect()}
    assert all(vocab.get(r.term) == r.term_id for r in enc)


def test_empty_vectors_listed(spark, d):
    empty = newswire.empty_vector_documents(spark, d).count()
    vec = newswire.vectorize(spark, d)
    assert vec.where(F.size("indices") == 0).count() == empty
    assert vec.where(F.size("indices") != F.size("weights")).count() == 0


def test_language_holdout_rows(spark, d):
    got = documents.language_id_holdout(spark, d)
    docs = spark.read.parquet(f"{d}/documents.parquet")
    assert got.count() == docs.where(F.pmod("doc_id", F.lit(5)) == 0).count()
    assert got.where(F.col("label").isNull()).count() == 0


def test_vocabulary_estimate_from_a_slice_of_the_terms(spark):
    # Term i is in 1 + i % 8 documents, so five eighths of all terms are in four or more.
    docs = spark.range(8).selectExpr("cast(id as string) as doc_id", "transform(filter(sequence(0, 39999), i -> i % 8 >= id), i -> concat('t', i)) as terms")
    row = approx_vocabulary_size(docs, slice_terms=8000).first()
    assert abs(row.n_terms_estimate / 40000 - 1) < 0.05
    assert abs(row.n_kept_estimate / 25000 - 1) < 0.05


def test_folds_are_stored_one_by_one(spark, small_dir):
    """Five models in one plan are more than a small driver can hold."""
    folds = newswire.cross_validated_accuracy(spark, small_dir)
    assert "Aggregate" not in folds._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.fold for r in folds.collect()) == [0, 1, 2, 3, 4]
