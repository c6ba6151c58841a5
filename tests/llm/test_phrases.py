"""Phrases against counting every run of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from topiclab.llm import phrases as module
from topiclab.llm.phrases import collocations, document_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_hand(rows, least, longest, top, share):
    """All phrases of all languages, from the counts of all runs of words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        scored = []
        for p, a in often.items():
            if 100 * inside[p] < share * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top, slots", [(4, 12, 1 << 22), (5, 40, 1 << 10), (2, 5, 1 << 22)])
def test_equals_counting_everything(spark, monkeypatch, longest, top, slots):
    """Small frontiers make several searches; few flag slots mix parts up without changing results."""
    monkeypatch.setattr(module, "FRONTIER", 2)
    monkeypatch.setattr(module, "FLAG_SLOTS", slots)
    rng = random.Random(1)
    words = ["the", "of", "New", "york", "été", "x\x00y", "in", "a", "b", "c", "d", "漢字", "big", "Apple"]
    fixed = ["new york city", "the big apple", "a b c d e", "in spite of the", "b c"]
    rows = []
    for i in range(900):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(25))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for p in parts)))
    rows += rows[:50] + [("de", "too few"), ("en", None), ("xx", "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = collocations(docs, least=5, longest=longest, top=top)
    assert got.columns == COLUMNS
    want = by_hand(rows, 5, longest, top, 80)
    assert len({r[0] for r in want}) == 3
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_phrases(spark):
    for rows in ([], [("en", "a b")], [(None, None)]):
        assert collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_phrases_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text")
    assert sorted(map(tuple, document_phrases(spark, f"{data_root}/sf0.01").collect())) == by_hand([tuple(r) for r in docs.collect()], 30, 4, 2000, 80)
