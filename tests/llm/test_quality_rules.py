"""Quality facts against plain Python, and verdicts on made-up junk."""

import random
import re
from collections import Counter

from topiclab.llm.quality_rules import document_quality, quality_verdicts

SPACE = "\x20\x09-\x0d"
FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_hand(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_facts_equal_plain_python(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "été", "\n", "\n", " ", "\t", "\r\n", "\x0b", "#", "<x>", "\x00", "漢字", "\xa0", "a b a b a b"]
    texts = [None, "", " \n ", "\n\na\na\n", "a\na", "x" * 300_000, "one two three four five " * 3000]
    texts += [" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(400)]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)] + [(3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")
    got = quality_verdicts(docs, docs.select("doc_id").limit(0)).collect()
    assert len(got) == len(rows)
    for row in got:
        want = by_hand(texts[row.doc_id])
        assert tuple(row[name] for name in FACTS) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.kept == (not row.base_failed)


def test_junk_is_told_from_clean_text(spark):
    """Made-up texts; only part of them carries a label."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    def text(mark):
        return " ".join(w + mark for w in rng.choices(words, k=200))
    rows = [(i, text("!!" if i % 10 == 0 else "")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 10 > 0 and doc_id % 3 = 0").select("doc_id")
    assert {(r.doc_id % 10 == 0, r.kept) for r in quality_verdicts(docs, trusted).collect()} == {(True, False), (False, True)}
    assert quality_verdicts(docs.limit(0), trusted).count() == 0


def test_every_document_gets_a_verdict(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = document_quality(spark, small_dir).collect()
    assert {r.doc_id: tuple(r[name] for name in FACTS) for r in got} == {i: by_hand(text) for i, text in texts.items()}
