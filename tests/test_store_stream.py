import os

import pytest
from pyspark.sql import functions as F

from topiclab.operators import bayes
from topiclab.operators import features as feat
from topiclab.plans import newswire
from topiclab.sources import store


def _term_docs(spark):
    rows = [("a", "a", ["x"], ["p", "q"]), ("b", "b", [], []), ("c", "c", ["y"], ["q"])]
    return spark.createDataFrame(rows, store.TERM_DOCS_SCHEMA)


def test_load_or_build_builds_once(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return _term_docs(spark)

    path = f"{scratch}/store"
    first = sorted(map(tuple, store.load_or_build(spark, path, build).collect()))
    second = sorted(map(tuple, store.load_or_build(spark, path, build).collect()))
    assert calls == [1]
    assert first == second
    assert ("b", "b", [], []) in first  # empty arrays stay empty, not NULL


def test_unfinished_version_is_ignored(spark, scratch):
    path = f"{scratch}/store"
    store.write_term_docs(_term_docs(spark), path)
    # A newer version left without its completion marker (a stopped write).
    os.makedirs(f"{path}/v-99999999999999999999-deadbeef")
    got = store.read_latest(spark, path)
    assert got.count() == 3
    rebuilt = []
    store.load_or_build(spark, path, lambda: rebuilt.append(1))
    assert rebuilt == []


def test_a_store_keeps_its_number_of_buckets(spark, scratch):
    rows = [(str(i), ["a"], ["t"], None, "old") for i in range(30)]
    for buckets, body in ((4, "old"), (7, "the newer body")):
        batch = spark.createDataFrame([(*r[:4], body) for r in rows], store.UPSERT_SCHEMA)
        store.upsert_latest(batch, f"{scratch}/store", buckets=buckets)
    stored = store.read_upsert_rows(spark, f"{scratch}/store").collect()
    assert sorted((r.doc_id, r.body) for r in stored) == sorted((r[0], "the newer body") for r in rows)


def test_upsert_is_order_independent(spark, small_dir, scratch):
    docs = newswire.newswire_documents(spark, small_dir)
    rows = docs.select("doc_id", "labels", F.array().cast("array<string>").alias("terms"), "article_ts", "body")
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    store.upsert_latest(a, f"{scratch}/s1")
    store.upsert_latest(b, f"{scratch}/s1")
    store.upsert_latest(b, f"{scratch}/s2")
    store.upsert_latest(a, f"{scratch}/s2")
    store.upsert_latest(a, f"{scratch}/s2")  # replaying a batch changes nothing
    s1 = sorted(map(tuple, store.read_upsert_store(spark, f"{scratch}/s1").collect()))
    s2 = sorted(map(tuple, store.read_upsert_store(spark, f"{scratch}/s2").collect()))
    assert s1 == s2
    assert len(s1) == rows.select("doc_id").distinct().count()


def test_dense_ids_do_not_depend_on_partitioning(spark, small_dir):
    td = newswire.newswire_term_docs(spark, small_dir)
    one = {r.term: r.term_id for r in feat.vocabulary(td.repartition(1)).collect()}
    many = {r.term: r.term_id for r in feat.vocabulary(td.repartition(7)).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(len(one)))
    assert [t for t, _ in sorted(one.items(), key=lambda kv: kv[1])] == sorted(one, key=lambda s: s.encode())


def test_dense_ids_order_by_utf8_bytes(spark):
    values = ["a", "ab", "é", "z", "éa", "日本", "ñ", "b", "\U0001F600", "A", "ÿ", "Ā", "a", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    got = {r.v: r.i for r in feat.dense_ids(df, "v", "i").collect()}
    expected = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(expected)}
