"""Jobs on the archive records against plain Python, row by row."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from test_scans_bruteforce import _page, _story
from test_wiki_bruteforce import clean_python
from tests_support import analyse_python, ranked_by_hand

from topiclab.operators import bayes
from topiclab.operators.labels import DEFAULT_TOPICS
from topiclab.plans import newswire, wiki


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def pages(data_dir):
    """(doc_key, title, terms) of every well-formed page."""
    chunks = pd.read_parquet(f"{data_dir}/wiki_dump_xml.parquet").itertuples()
    return [(f"{r.file_name}:{r.byte_offset}", page[0], analyse_python(clean_python(page[2]))) for r in chunks if (page := _page(r.page_xml))]


@pytest.fixture(scope="module")
def stories(data_dir):
    """(file name, offset, NEWID, topics, body) of every story in an .sgm file."""
    records = pd.read_parquet(f"{data_dir}/newswire_sgml.parquet").itertuples()
    return [(r.file_name, r.byte_offset, *story) for r in records if r.file_name.endswith(".sgm") and (story := _story(r.record))]


def class_table(documents):
    """label -> (n_docs, log_prior, log_norm), from (doc id, label, terms)."""
    ids = defaultdict(set)
    for doc, _, terms in documents:
        for t in terms:
            ids[t].add(doc)
    idf = {t: len(documents) / len(docs) for t, docs in ids.items() if len(docs) > 3}
    sizes, mass = Counter(label for _, label, _ in documents), defaultdict(list)
    for _, label, terms in documents:
        kept = [idf[t] for t in terms if t in idf]
        mass[label] += [x / len(kept) for x in kept]
    return {c: (n, pytest.approx(math.log(n + 1) - math.log(len(documents) + len(sizes))), pytest.approx(math.log(math.fsum(mass[c]) + len(ids)))) for c, n in sizes.items()}


def test_term_docs_are_stored_and_found_again(spark, data_dir, pages, scratch):
    want = sorted((key, title, [title], terms) for key, title, terms in pages)

    def rows(df):
        return sorted((r.doc_key, r.doc_id, r.labels, r.terms) for r in df.collect())
    assert rows(wiki.term_docs_write(spark, data_dir, f"{scratch}/written")) == want
    # A write that stopped half-way: newer than any other, but without its mark.
    os.makedirs(f"{scratch}/store/v-99999999999999999999-stopped")
    assert rows(wiki.term_docs_load_or_build(spark, data_dir, f"{scratch}/store")) == want
    versions = os.listdir(f"{scratch}/store")
    assert rows(wiki.term_docs_load_or_build(spark, data_dir, f"{scratch}/store")) == want
    assert os.listdir(f"{scratch}/store") == versions


def test_model_classes(spark, data_dir, pages, stories, scratch):
    def rows(df):
        return {r.label: (r.n_docs, r.log_prior, r.log_norm) for r in df.collect()}
    assert rows(wiki.wiki_topic_model_build(spark, data_dir, f"{scratch}/wiki")) == class_table([(title, title, terms) for _, title, terms in pages])
    allowed = [(newid, [t for t in topics if t in DEFAULT_TOPICS], body) for _, _, newid, topics, body in stories]
    want = class_table([(newid, topics[0], analyse_python(body)) for newid, topics, body in allowed if topics])
    assert rows(newswire.newswire_topic_model_build(spark, data_dir, f"{scratch}/news")) == want
    assert len(bayes.TopicModel.load(spark, f"{scratch}/news").class_table().collect()) == len(want)


@pytest.mark.parametrize("long_list", [64, 2])
def test_every_story_is_labelled(spark, data_dir, stories, monkeypatch, long_list):
    """With short class lists counted as long, most terms may be skipped; labels stay the same."""
    monkeypatch.setattr(bayes, "LONG_LIST", long_list)
    model = newswire.newswire_model(spark, data_dir)
    texts = spark.createDataFrame([(f, o, analyse_python(body)) for f, o, _, _, body in stories], "file_name string, byte_offset long, terms array<string>")
    best = ranked_by_hand(model, bayes.text_weights(model, texts, ["file_name", "byte_offset"]), ["file_name", "byte_offset"], 1)
    widest = min(model.class_table().collect(), key=lambda c: (-round(c.log_prior, 9), c.label))
    want = {(f, o): best.get((f, o), [(widest.label, widest.log_prior)])[0] for f, o, *_ in stories}
    got = {(r.file_name, r.byte_offset): (r.label, pytest.approx(r.score, rel=1e-9)) for r in newswire.naive_bayes_predict(spark, data_dir).collect()}
    assert want == got
