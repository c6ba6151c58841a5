import os

import pytest

from topiclab.operators.labels import drop_unlabeled, keep_topics
from topiclab.sources import newswire

# Made-up export chunks in the wiki dump layout.
WIKI_CHUNKS = [
    ("d.xml", 0, '<mediawiki xmlns="x"><siteinfo><sitename>ignored</sitename></siteinfo>\n'),
    ("d.xml", 70, '<page><title>R&amp;D</title><id>1</id><revision><id>9</id>'
                  '<text xml:space="preserve"> café&lt;ref&gt;b&lt;/ref&gt;</text></revision></page>\n'),
    ("d.xml", 200, "<page><title>Two</title><id>2</id><revision><text>one</text></revision>"
                   "<revision><text>two</text></revision></page>\n"),
    ("d.xml", 300, '<page><title>Empty</title><id>3</id><revision><text xml:space="preserve"/></revision></page>\n'),
    ("d.xml", 400, '<page><title>Alias</title><id>4</id><redirect title="Two"/><revision>'
                   "<text>#REDIRECT [[Two]]</text></revision></page>\n"),
    ("d.xml", 500, "<page><title>No id</title><revision><text>x</text></revision></page>\n"),
    ("d.xml", 600, "<page><title>Cut</title><id>6</id><revision><text>cut short"),
    ("d.xml", 700, "</mediawiki>\n"),
]


@pytest.fixture(scope="module")
def chunks(spark):
    return spark.createDataFrame(WIKI_CHUNKS, "file_name string, byte_offset bigint, page_xml string")


# Made-up SGML archive records in the newswire layout (Latin-1 bytes).
SGML = [
    ("a.sgm", 0, '<!DOCTYPE lewis SYSTEM "lewis.dtd">\n<REUTERS TOPICS="YES" NEWID="1"><TOPICS><D>earn</D>'
                 "<D>wheat</D><D>grain</D><D>wheat</D></TOPICS><TEXT>&#2;<BODY>Café &lt;AB> rose &#3;</BODY>"
                 "</TEXT></REUTERS>\n"),
    ("a.sgm", 210, '<REUTERS TOPICS="YES" NEWID="2"><TOPICS><D>money-fx</D></TOPICS><TEXT><BODY>Rates fell'
                   "</BODY></TEXT></REUTERS>\n"),
    ("a.sgm", 330, '<REUTERS TOPICS="NO" NEWID="3"><TOPICS></TOPICS><PLACES><D>gold</D></PLACES><TEXT><BODY>'
                   "No topic</BODY></TEXT></REUTERS>\n"),
    ("a.sgm", 460, '<REUTERS TOPICS="YES" NEWID="4"><TOPICS><D>gold</D></TOPICS><TEXT><TITLE>Headline only'
                   "</TITLE></TEXT></REUTERS>\n"),
    ("a.sgm", 580, '<REUTERS TOPICS="YES"><TOPICS><D>gold</D></TOPICS><TEXT><BODY>no id</BODY></TEXT></REUTERS>\n'),
    ("a.sgm", 680, '<REUTERS TOPICS="YES" NEWID="6"><TOPICS><D>gold</D></TOPICS><TEXT><BODY>cut'),
    ("a.sgm.txt", 0, '<REUTERS TOPICS="YES" NEWID="7"><TOPICS><D>gold</D></TOPICS><TEXT><BODY>other file'
                     "</BODY></TEXT></REUTERS>\n"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(f, o, bytearray(t.encode("latin-1"))) for f, o, t in SGML]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, record binary")


def test_sgml_scan(records):
    docs = newswire.sgml_scan(newswire.only_sgm_files(records), mode="drop")
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == {"1", "2", "3", "4"}
    assert rows["1"].body == "Café <AB> rose"
    assert rows["1"].labels == ["earn", "wheat", "grain", "wheat"]
    assert rows["1"].doc_key == "a.sgm:1"
    assert rows["3"].labels == []
    assert rows["4"].body == ""
    kept = {r.doc_id: r.labels for r in drop_unlabeled(keep_topics(docs)).collect()}
    assert kept == {"1": ["wheat", "grain"], "4": ["gold"]}


def test_sgml_quarantine_and_fail_mode(records):
    sgm = newswire.only_sgm_files(records)
    bad = {r.byte_offset for r in newswire.sgml_quarantine(sgm).collect()}
    assert bad == {580, 680}
    with pytest.raises(Exception, match="malformed newswire record"):
        newswire.sgml_scan(sgm, mode="fail").collect()


def test_sgml_files_round_trip(spark, small_dir, scratch):
    # Write the archive table back as files and read them with the file reader.
    import pandas as pd
    table = pd.read_parquet(f"{small_dir}/newswire_sgml.parquet").sort_values(["file_name", "byte_offset"])
    for name, group in table.groupby("file_name"):
        with open(os.path.join(scratch, name), "wb") as fh:
            for rec in group.record:
                fh.write(rec)
    want = {(r.file_name, r.byte_offset, bytes(r.record)) for r in table.itertuples()
            if r.file_name.endswith(".sgm")}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block_size in (old, "3000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block_size)
            rows = newswire.read_sgml_files(spark, scratch).collect()
            assert len(rows) == len(want)
            assert {(r.file_name, r.byte_offset, bytes(r.record)) for r in rows} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
