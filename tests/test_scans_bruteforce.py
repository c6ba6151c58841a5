"""Archive scans against Python's XML parser, record by record."""

import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from test_wiki_bruteforce import clean_python
from tests_support import word_count_python

from topiclab.plans import newswire, wiki


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _page(chunk):
    if not re.match(r"\s*<page[\s>]", chunk):
        return None
    try:
        root = ET.fromstring(chunk)
    except ET.ParseError:
        return None
    title = root.find("title")
    if title is None or title.text is None and len(title) == 0:
        return None
    page_id = root.find("id")
    body = "".join((t.text or "") for rev in root.findall("revision") for t in rev.findall("text"))
    return (title.text or "", int(page_id.text) if page_id is not None else None, body)


def test_wiki_dump_scan_matches_python(spark, data_dir, scratch):
    chunks = pd.read_parquet(f"{data_dir}/wiki_dump_xml.parquet")
    want, bad = set(), set()
    for r in chunks.itertuples():
        parsed = _page(r.page_xml)
        if parsed is not None:
            want.add((r.file_name, r.byte_offset, parsed[1], parsed[0], parsed[2]))
        elif not re.match(r"\s*(<mediawiki[\s>]|</mediawiki>\s*$)", r.page_xml):
            bad.add((r.file_name, r.byte_offset))
    got = {(r.file_name, r.byte_offset, r.page_id, r.doc_id, r.body)
           for r in wiki.wiki_dump_scan(spark, data_dir).collect()}
    assert got == want
    quarantined = {(r.file_name, r.byte_offset)
                   for r in wiki.wiki_dump_quarantine(spark, data_dir, path=f"{scratch}/q").collect()}
    assert quarantined == bad


_CONTROL = re.compile(r"&#(?:0*(?:[0-8]|1[124-9]|2[0-9]|3[01])|[xX]0*(?:[0-8bBcCeEfF]|1[0-9a-fA-F]));")


def _story(record):
    text = re.sub(r"^\s*<!DOCTYPE[^>]*>", "", bytes(record).decode("latin-1"))
    text = _CONTROL.sub("", text)
    if not re.match(r"\s*<REUTERS[\s>]", text):
        return None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    newid = root.get("NEWID")
    if newid is None:
        return None
    topics = root.find("TOPICS")
    labels = [d.text or "" for d in topics.findall("D")] if topics is not None else []
    body_el = root.find("TEXT/BODY")
    body = body_el.text or "" if body_el is not None else ""
    return newid, tuple(labels), re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", body)


def test_newswire_scan_matches_python(spark, data_dir):
    records = pd.read_parquet(f"{data_dir}/newswire_sgml.parquet")
    want = set()
    for r in records.itertuples():
        story = _story(r.record)
        if story is not None:
            want.add((r.file_name, r.byte_offset, story[0], story[1], story[2]))
    got = {(r.file_name, r.byte_offset, r.doc_id, tuple(r.labels), r.body)
           for r in newswire.newswire_scan(spark, data_dir).collect()}
    assert got == want


def test_wiki_dump_profile_counts_every_page(spark, data_dir, scratch):
    pages = [(r.file_name, r.byte_offset, _page(r.page_xml)) for r in pd.read_parquet(f"{data_dir}/wiki_dump_xml.parquet").itertuples()]
    pages = [(name, offset, *page) for name, offset, page in pages if page is not None]
    words = [(name, offset, title, word_count_python(clean_python(body))) for name, offset, title, _, body in pages]
    got = [tuple(r) for r in wiki.wiki_dump_profile(spark, data_dir, path=f"{scratch}/profile").collect()]
    assert sorted(got) == sorted(row for row in words if row[3] > 1)
    assert spark.read.parquet(f"{scratch}/profile/summary").first().n_pages == len(pages)


def test_newswire_quarantine_and_directory_scan_split_the_sgm_files(spark, data_dir, scratch):
    records = [r for r in pd.read_parquet(f"{data_dir}/newswire_sgml.parquet").itertuples() if r.file_name.endswith(".sgm")]
    good = sorted((r.file_name, r.byte_offset) for r in records if _story(r.record) is not None)
    bad = sorted((r.file_name, r.byte_offset, bytes(r.record)) for r in records if _story(r.record) is None)
    assert sorted((r.file_name, r.byte_offset) for r in newswire.newswire_directory_scan(spark, data_dir).collect()) == good
    keys = newswire.newswire_quarantine(spark, data_dir, path=f"{scratch}/bad").collect()
    assert sorted((r.file_name, r.byte_offset) for r in keys) == [row[:2] for row in bad]
    assert sorted((r.file_name, r.byte_offset, bytes(r.record)) for r in spark.read.parquet(f"{scratch}/bad").collect()) == bad


def test_each_record_is_parsed_once(spark, data_dir):
    for scan in (wiki.wiki_dump_scan, newswire.newswire_scan):
        plan = scan(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("XmlToStructsEvaluator") + plan.count("from_xml") == 1, plan
