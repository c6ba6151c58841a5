"""Operators on texts, against brute force and round trips, with odd rows."""

import os
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topiclab.llm import jaccard_join, language_mix, license_scan, packing, secret_scan, source_mix, token_files, toxicity_chain
from topiclab.llm.huffman import STRIDE, Code, code_lengths
from topiclab.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, node string, id string, size long"


def table(spark, rows):
    """Documents with extra columns whose names clash with the library's own."""
    return spark.createDataFrame([(*row, "x", "y", 3) for row in rows], SCHEMA)


def prose(seed, n, words=400):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, words, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    near = base.split()
    near[100] = "changed"
    rows = [(1, base, "en", "a"), (2, " ".join(near), "en", "a"), (3, base.upper(), "en", None), (4, None, None, None), (5, "", "en", "b"),
            (6, "one two", "en", "b"), (7, "ONE  two", None, "b"), (8, prose(2, 40_000, 9000), "fr", "b"), (9, prose(3, 50), "fr", "a"), (None, prose(4, 60), "fr", "a"), (9, prose(3, 50), "fr", "a")]
    return table(spark, rows).cache()


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, docs, n, percent):
    many = docs.union(table(spark, [(100 + i, re.sub(rf"\bw{i % 7}\b", "z", prose(9, 150)), "en", "c") for i in range(40)]))
    rows = [(r.doc_id, shingles(r.text, n)) for r in many.where("doc_id is not null").collect()]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in rows:
        for j, b in rows:
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = jaccard_join.similar_documents(many, n=n, percent=percent).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), find(i)) for i, s in rows}
    assert len(got) == len(rows)


def test_similar_documents_of_an_empty_table(spark, docs):
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_common_prefixes_are_dealt_to_small_groups():
    """No task gets all near copies at once, and yet the links still join them all."""
    words = prose(5, 200).split()
    texts = pa.RecordBatch.from_pydict({"text": [" ".join([*words[:150], f"own{i}", *words[150:]]) for i in range(200)]})
    counts = np.zeros(jaccard_join.BUCKETS, np.uint64)
    for grams in shingle_sets(texts.column("text"), 3):
        np.add.at(counts, (grams & np.uint64(jaccard_join.BUCKETS - 1)).astype(np.int64), np.uint64(1))
    scan = jaccard_join._prefixes(3, 90, SimpleNamespace(value=counts << np.uint64(40)), 20)
    rows = pa.Table.from_batches(scan([texts])).sort_by([("gram", "ascending"), ("cell", "ascending")]).combine_chunks()
    sizes = rows.group_by(["gram", "cell"]).aggregate([("node", "count")])["node_count"].to_numpy()
    assert 20 < sizes.max() <= 80
    root = {node: node for node in rows["node"].to_pylist()}
    assert len(root) == 200

    def find(node):
        while root[node] != node:
            node = root[node]
        return node
    for links in jaccard_join._candidates(90, ["gram", "cell"])(rows.to_batches()):
        for a, b in zip(*(column.to_pylist() for column in links.columns)):
            root[find(a)] = find(b)
    assert len({find(node) for node in root}) == 1


def test_long_texts_that_share_a_passage_are_no_candidates():
    """Made-up texts of some 4,000 words each: only the two that are near copies are compared in full."""
    own = [" ".join(f"w{i}_{k}" for k in range(3900 + 20 * i)) for i in range(30)]
    texts = pa.RecordBatch.from_pydict({"text": [f"one passage that all have {text}" for text in [*own, own[0] + " end"]]})
    counts = np.full(jaccard_join.BUCKETS, 5, np.uint64)
    shared = next(shingle_sets(pa.array(["one passage that all have"]), 5))
    counts[(shared & np.uint64(jaccard_join.BUCKETS - 1)).astype(np.int64)] = 1
    rows = pa.Table.from_batches(jaccard_join._prefixes(5, 80, SimpleNamespace(value=counts << np.uint64(40)), 1000)([texts]))
    rows = rows.sort_by([("gram", "ascending"), ("cell", "ascending")]).combine_chunks()
    links = {pair for found in jaccard_join._candidates(80, ["gram", "cell"])(rows.to_batches()) for pair in zip(*(column.to_pylist() for column in found.columns))}
    first, last = (jaccard_join._signature(grams) for i, grams in enumerate(shingle_sets(texts.column("text"), 5)) if i in (0, 30))
    assert {frozenset(pair) for pair in links} == {frozenset((first, last))}


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    texts = ["é token = 'abcdef12' x", "password: short and password=abc", "AKIA" + "Q7" * 9, "0" * 23 + " " + "0a" * 12, None, "", "key " + "kZ8qL2vX9tR4wB7nM1cY5s", "internationalizations everywhere"]
    words = "everywhere international something ordinary whatever documents creation standing container reference interest understand statement configuration language processing telephone mountain".split()
    samples = secret_scan.labelled_strings(spark.createDataFrame([(" ".join(a + b for a in words for b in words),), (None,)], "text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secret_scan.with_secrets(docs, secret_scan.train(samples)).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.secret_spans] for r in found]
    assert spans == [[("assign", 2, 19)], [], [("access", 0, 22)], [("hex", 24, 48)], [], [], [("random", 4, 26)], []]
    clean = secret_scan.with_secrets(docs, secret_scan.train(samples.limit(0))).select(secret_scan.redacted(F.col("text"), F.col("secret_spans"))).first()[0]
    assert clean == "é [SECRET]' x"


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    def text(lang, seed, n=80):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(n))
    train = spark.createDataFrame([(text(lang, i), lang) for lang in letters for i in range(20)] + [(None, "aa"), ("vvv", None)], "text string, lang string")
    model = language_mix.learn_languages(train)
    texts = [text("aa", 99), text("bb", 98), text("aa", 97) + " " + text("bb", 96), "12 34 !", None, "", "a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(language_mix.language_shares(F.col("text"), model).alias("mix")).collect()
    mixes = [{m.lang: round(m.share, 1) for m in r.mix} for r in rows]
    assert mixes == [{"aa": 1.0}, {"bb": 1.0}, {"aa": 0.5, "bb": 0.5}, {}, {}, {}, {"aa": 1.0}]
    assert language_mix.learn_languages(train.limit(0))[0] == []


def test_languages_do_not_depend_on_neighbours():
    """Two of three languages don't pay in the first text, all three do; the second text is in two."""
    def columns(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return data, np.array([0, len(data)])
    table = np.zeros((language_mix.BUCKETS + 1, 4), np.float32)
    for lang, letter in enumerate("bcd", 1):
        data, offsets = columns(letter * 3)
        table[language_mix._trigrams(data, offsets)[1], 1:] = -5
        table[language_mix._trigrams(data, offsets)[1], lang] = 0.5
    texts = ["b" * 640 + "c" * 640 + "d" * 640, "b" * 640 + "c" * 640]
    alone = np.concatenate([language_mix.mixtures(*columns(text), table, 4.0) for text in texts])
    together = language_mix.mixtures(columns("".join(texts))[0], np.cumsum([0] + [len(text) for text in texts]), table, 4.0)
    assert alone.round(2).tolist() == together.round(2).tolist() == [[0, 0.33, 0.33, 0.33], [0, 0.5, 0.5, 0]]


def test_license_rules():
    found = license_scan.scan("Licensed under the Apache License, Version 2.0. See also the MIT license!")
    assert found["n_words"] == 13
    assert found["phrases"] == [{"label": "apache", "first_word": 3}, {"label": "mit", "first_word": 11}]
    assert {f["label"] for f in found["found"]} == {"apache-2.0", "mit"}  # the plain name lies within the grant
    assert license_scan.scan("")["found"] == [] and license_scan.scan("a permit licensed")["phrases"] == []
    assert license_scan.scan("SPDX-License-Identifier: GPL-3.0-or-later")["found"][0]["label"] == "gpl-3-0-or-later"
    assert len(license_scan.rules()) > 200


def test_code_round_trip_and_length_limit():
    rng = np.random.default_rng(5)
    counts = np.array([1, 1, *np.cumprod(np.full(40, 2.0)).astype(np.int64), 0, 3])
    lengths = code_lengths(counts)
    assert lengths.max() <= 18 and lengths[-2] == 0 and (0.5 ** lengths[lengths > 0].astype(float)).sum() == 1
    sizes = np.array([1, 0, 700, 256, 3])
    ids = rng.choice(np.flatnonzero(counts), sizes.sum()).astype(np.uint32)
    packed, first, marks = Code(lengths).encode(ids, sizes)
    lanes = -(-sizes // STRIDE)
    follow = np.concatenate([[min(STRIDE, n - STRIDE * k) for k in range(m)] for n, m in zip(sizes, lanes)]).astype(int)
    assert (Code(lengths).decode(packed, marks + np.repeat(first[:-1] * 8, lanes), follow) == ids).all()


def test_token_store_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = docs.union(table(spark, [(20, "It's don't… é, é! x<|endoftext|>y A1b2 'S 's", None, None), (21, "…,'!'s naïve3.8%", None, None)]))
    token_files.write_tokens(odd, f"{scratch}/store", path, 2)
    read = token_files.read_tokens(spark, f"{scratch}/store").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd.where("doc_id is not null").collect())
    assert [(r.id, r.tokens) for r in read] == want
    assert [r.start for r in read] == np.cumsum([0] + [len(t) for _, t in want])[:-1].tolist()
    crc = token_files.read_tokens(spark, f"{scratch}/store", digest=True).where("id = 21").first()
    assert crc.ids_crc32 == zlib.crc32(np.array(want[-1][1], "<u4").tobytes())


def test_mix_reaches_targets(spark, docs):
    sized = docs.where("doc_id < 9").withColumn("size", source_mix.word_count(F.col("text")))
    slots, sources = source_mix.mix_schedule(sized, source_mix.cycled_weight, block=16)
    words = {r.source: r.n for r in slots.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    for row in sources.collect():
        assert words.get(row.source, 0) == int(row.target) <= 2 * row.source_size
    sizes = {r.doc_id: r["size"] for r in sized.select("doc_id", "size").collect()}
    assert all(r.n <= 2 * sizes[r.id] for r in slots.groupBy("id").agg(F.sum("n_words").alias("n")).collect())
    assert source_mix.shared_targets([10, 100, 0], [5, 2, 1], 90, 2) == [20.0, 70.0, 0.0]


def test_packing_holds_every_token(spark, docs):
    sized = docs.withColumn("n_tokens", source_mix.word_count(F.col("text")))
    placed = packing.pack(sized, packing.sequence_costs((64, 256, 1024))).toPandas()
    assert placed.n_tokens.sum() == sized.agg(F.sum("n_tokens")).first()[0]
    full = placed.dropna(subset=["sequence"]).sort_values(["sequence", "offset"])
    bins = full.groupby("sequence")
    assert (bins.n_tokens.sum() <= bins.length.first()).all() and (full.offset == bins.n_tokens.cumsum() - full.n_tokens).all()
    assert packing.pack(sized.limit(0), packing.sequence_costs()).count() == 0


def test_toxicity_on_rows_not_seen(spark):
    rng = np.random.default_rng(3)
    def text(toxic):  # made-up texts
        return prose(rng.integers(1 << 30), 40) + (" idiot" if toxic == 1 else " trash" if toxic == 2 else "")
    kinds = rng.integers(0, 3, 300)
    samples = spark.createDataFrame([(text(k), bool(k == 1), bool(k)) for k in kinds], "text string, insult boolean, toxic boolean")
    chain = toxicity_chain.fit_chain(samples, ["insult", "toxic"])
    rows = spark.createDataFrame([(text(1),), (text(2),), (text(0),), (None,), ("",)], "text string").select(toxicity_chain.toxicity(F.col("text"), chain).alias("p")).collect()
    assert [(r.p.insult > 0.5, r.p.toxic > 0.5) for r in rows] == [(True, True), (False, True), (False, False), (False, False), (False, False)]


def test_texts_without_a_possible_copy_are_not_sent_on(spark):
    """Of texts and rows of n-grams, only those that may belong to a link leave their task."""
    texts = spark.range(20_000).select("id", F.lit("text").alias("text"))
    ids = spark.range(0, 20_000, 100)
    found = {row.id for row in jaccard_join._possible(texts, ids).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 5_000
    assert jaccard_join._possible(texts, ids.where("id < 0")).count() == 0

    # n-gram 1: two equal sets and one of a similar size; 2: sizes too far apart; 3: one set alone, twice
    rows = [(1, 10, 100), (1, 10, 100), (1, 11, 95), (2, 12, 100), (2, 13, 80), (3, 14, 50), (3, 14, 50)]
    batch = pa.RecordBatch.from_pydict({"gram": [r[0] for r in rows], "node": [r[1] for r in rows], "place": [r[2] << 32 for r in rows], "cell": [0] * len(rows)})
    kept = [row for part in jaccard_join._met(90, ["gram", "cell"])(iter([batch])) for row in part.to_pylist()]
    assert sorted(row["node"] for row in kept) == [10, 11]


def test_counts_travel_in_small_rows():
    """A task takes thousands of rows at a time, so none may be large, whatever the number of texts."""
    texts = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [prose(1, 300), prose(2, 300)], "lang": ["en", "fr"]})
    for scan in (jaccard_join._profiles(3), language_mix._count):
        sizes = [len(counts) for part in scan(iter([texts])) for counts in part.column("counts").to_pylist() if counts]
        assert sizes and max(sizes) <= 2048


def test_prefixes_leave_a_task_in_small_batches():
    texts = pa.RecordBatch.from_pydict({"text": [prose(seed, 300) for seed in range(1000)]})
    ranks = SimpleNamespace(value=np.full(jaccard_join.BUCKETS, 5, np.uint64) << np.uint64(40))
    sizes = [rows.nbytes for rows in jaccard_join._prefixes(5, 80, ranks, 100_000)(iter([texts]))]
    assert sum(sizes) > 3_000_000 and max(sizes) < 1_000_000
