"""Stages of the corpus pipeline on small tables."""

import random
from collections import Counter

import corpus_pipeline
from topiclab.llm.source_mix import cycled_weight, shared_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_if_no_document_names_a_language(spark):
    texts = ["some words", "été", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, text, None, "a", len(text or "")) for i, text in enumerate(texts)], SCHEMA)
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.identify_languages(spark, docs, "").orderBy("doc_id").collect()] == [(0, None), (1, None)]
    named = docs.union(spark.createDataFrame([(9, "other words", "en", "a", 11)], SCHEMA))
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.identify_languages(spark, named, "").orderBy("doc_id").collect()] == [(0, "en"), (1, "en"), (9, "en")]


def test_mix_takes_the_target_of_sources_with_one_long_document(spark):
    sizes = [2600, 1000, 2000, 2600, 1000, 800]
    texts = {i: " \n".join(f"{source}{k}" for k in range(size)) for i, (source, size) in enumerate(zip("abcdef", sizes))}
    docs = spark.createDataFrame([(i or None, text, "en", "abcdef"[i], len(text)) for i, text in texts.items()], SCHEMA)
    rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    words = Counter()
    for row in rows:
        words[row.source] += len(row.text.split())
        assert texts[row.doc_id or 0].startswith(row.text) and row.n_chars == len(row.text)
    targets = shared_targets(sizes, [cycled_weight(i, None) for i in range(6)], 1.5 * sum(sizes), 2.0)
    assert words == {source: int(target) for source, target in zip("abcdef", targets)}


#: Columns that a caller's table may have, under names that the stages use themselves.
ODD_SCHEMA = SCHEMA + ", text_hash int, key string, before int, taken int, secret_spans int, row int, size int"


def odd_documents(spark, texts):
    """Rows (id, text) with a source each and clashing columns."""
    return spark.createDataFrame([(i, text, "en", "ab"[k % 2], len(text or ""), *[7] * 7) for k, (i, text) in enumerate(texts)], ODD_SCHEMA)


def test_near_copies_are_removed_by_id_and_text(spark):
    """Made-up texts: an id has a copy of another text and one that exists nowhere else."""
    rng = random.Random(3)
    long, other, third = (" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(3))
    docs = odd_documents(spark, [(1, long), (5, long + " x"), (5, other), (6, other), (7, third), (7, third), (8, None), (8, ""), (None, "short one")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(1, long), (5, other), (7, third), (8, None), (8, ""), (None, "short one")], key=repr)
    assert {r.row for r in kept.collect()} == {7}


def test_secrets_are_replaced_and_all_rows_stay(spark):
    """Made-up credentials."""
    docs = odd_documents(spark, [(1, "my password=abcdef123 here"), (1, "nothing"), (2, None), (2, None)])
    clean = corpus_pipeline.remove_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.n_chars) for r in clean.collect()) == Counter([(1, "my [SECRET] here", 16), (1, "nothing", 7), (2, None, 0), (2, None, 0)])


def test_repeated_rows_are_mixed_once(spark):
    texts = [(i, " ".join(f"w{i}_{k}" for k in range(300))) for i in range(4)]
    docs = odd_documents(spark, texts * 2)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    targets = shared_targets([600, 600], [cycled_weight(i, None) for i in range(2)], 1.5 * 1200, 2.0)
    assert taken == {source: int(target) for source, target in zip("ab", targets)}


def test_all_stages_together(spark, tmp_path):
    """Every word of the mix is in a sequence once, and no removed copy or secret comes through."""
    rng = random.Random(4)
    texts = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(40 + i))) for i in range(40)]
    texts += [(i + 100, texts[i][1] + " end") for i in range(10)] + [(200, "12 34"), (201, None)]
    odd_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(40))
    size = sum(len(text.split()) for i, text in texts if i < 40)
    assert abs(sum(r.n_tokens for r in packed) - 1.5 * size) <= 2
