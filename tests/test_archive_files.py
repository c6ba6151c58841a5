"""Raw archive files against the tables of their records, and against plain Python."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from topiclab.operators.labels import DEFAULT_TOPICS
from topiclab.plans import archives, newswire, wiki
from topiclab.plans.archives import DOCUMENT_SCHEMA
from topiclab.sources import store

SPLITS = ("128m", "20000", "3001")


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def write_files(data_dir, table, folder):
    os.makedirs(folder)
    for row in pd.read_parquet(f"{data_dir}/{table}.parquet").itertuples():
        with open(f"{folder}/{row.file_name}", "wb") as out:
            out.write(row.content)
    return folder


@pytest.fixture()
def split_size(spark):
    name = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, old)


def rows_of(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_files_give_the_documents_of_the_record_tables(spark, data_dir, scratch, split_size):
    """Offsets included, wherever the files are split; damaged records stand directly before whole ones."""
    news = write_files(data_dir, "newswire_sgml_files", f"{scratch}/news")
    dump = write_files(data_dir, "wiki_dump_files", f"{scratch}/dump")
    stories, pages = rows_of(newswire.newswire_directory_scan(spark, data_dir)), rows_of(wiki.wiki_dump_scan(spark, data_dir))
    assert len(stories) > 100 and len(pages) > 10
    for size in SPLITS:
        split_size(size)
        assert rows_of(newswire.newswire_files_scan(spark, news)) == stories
        assert rows_of(wiki.wiki_dump_files_scan(spark, dump)) == pages


def records_by_hand(text):
    """(offset, bytes) of each record of ``<rec>...</rec>`` elements, with up to two spaces before them."""
    starts = [m.start() for m in re.finditer(rb" {0,2}<rec>", text)] + [len(text)]
    for start, stop in zip(starts, starts[1:]):
        closed = re.compile(rb"</rec>\r?\n?").search(text, start, stop)
        yield start, text[start:closed.end() if closed else stop]


def test_load_accounts_for_every_record(spark, data_dir, scratch):
    folders = [write_files(data_dir, table, f"{scratch}/{table}") for table in ("newswire_sgml_files", "wiki_dump_files")]
    stores = [f"{scratch}/documents", f"{scratch}/rejected"]
    for _ in range(2):  # a rerun replaces the stored table
        account = {(r.archive, r.file_name): r for r in archives.archives_load(spark, *folders, *stores).collect()}
        documents = store.read_latest(spark, stores[0], DOCUMENT_SCHEMA).collect()
        rejected = store.read_latest(spark, stores[1], "archive string, file_name string, byte_offset bigint, record binary").collect()
        assert len(documents) == sum(r.n_documents for r in account.values())
        assert len(rejected) == sum(r.n_rejected for r in account.values()) > 0

    stored = Counter((r.archive, r.file_name) for r in documents)
    labeled = Counter((r.archive, r.file_name) for r in documents if r.archive == "wiki" or set(r.labels) & set(DEFAULT_TOPICS))
    for archive, folder, tag, close in (("newswire", folders[0], b"<REUTERS", b"</REUTERS>"), ("wiki", folders[1], b"<page>", b"</page>")):
        assert {name for kind, name in account if kind == archive} == set(os.listdir(folder))
        for name in os.listdir(folder):
            row, text = account[archive, name], open(f"{folder}/{name}", "rb").read()
            assert row.was_read == (archive == "wiki" or name.endswith(".sgm"))
            assert row.n_documents + row.n_rejected == (text.count(tag) if row.was_read else 0)
            offsets = [text.index(tag, r.byte_offset) for r in documents if (r.archive, r.file_name) == (archive, name)]
            assert row.n_repeats == len(offsets) - len({text[i:text.index(close, i)] for i in offsets})
            assert (row.n_documents, row.n_labeled) == (stored[archive, name], labeled[archive, name])
    for r in rejected:
        text = open(f"{folders[r.archive == 'wiki']}/{r.file_name}", "rb").read()
        assert text.startswith(bytes(r.record), r.byte_offset) and len(r.record) > 8
