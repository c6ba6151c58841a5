"""Wiki jobs against a plain-Python computation of the same rules."""

import html
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from topiclab.plans import wiki
from tests_support import analyse_python

_INVALID_REF = regex.compile(r"&#(?:0*(\d+)|[xX]0*([0-9a-fA-F]+));")


def _unescape(text):
    # html.unescape replaces out-of-range references; keep those as they are.
    def keep(m):
        value = int(m.group(1)) if m.group(1) is not None else int(m.group(2), 16)
        return m.group(0).replace("&", "\0") if value > 0x10FFFF else m.group(0)
    return html.unescape(_INVALID_REF.sub(keep, text)).replace("\0", "&")


def clean_python(text):
    s = text or ""
    s = regex.sub(r"==+", "\n", s)
    s = regex.sub(r"'{2,5}", "", s)
    for _ in range(5):
        s = regex.sub(r"\{\{[^{}]*\}\}", " ", s)
    s = regex.sub(r"\[\[(?:File|Image|Category|[a-z\-]+):[^\[\]]*(?:\[\[[^\[\]]*\]\][^\[\]]*)*\]\]", " ", s)
    s = regex.sub(r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]", r"\1", s)
    s = regex.sub(r"\[https?://[^ \]]+ ?([^\]]*)\]", r"\1", s)
    s = regex.sub(r"(?m)^[*#:;]+ *", "", s)
    s = regex.sub(r"<br\b[^>]*>", " ", s)
    s = regex.sub(r"</?(?:b|i|u|s|small|big|sub|sup|span|div|center|blockquote|nowiki)\b[^>]*>", "", s)
    s = _unescape(_unescape(s))
    s = regex.sub(r"(?s)<!--.*?-->", " ", s)
    s = regex.sub(r"<ref[^>]*/>", " ", s)
    s = regex.sub(r"(?s)<ref.*?>.*?</ref>", " ", s)
    s = regex.sub(r"\[\[[a-z\-]+:[^\]]+\]\]", " ", s)
    s = regex.sub(r"\{\{.*?\}\}", " ", s)
    return regex.sub(r"http://[^ <]+", " ", s)


def test_clean_wikitext_matches_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    pages = pd.read_parquet(f"{d}/wiki_pages.parquet")
    want = sorted((r.page_id, rev["rev_id"], clean_python(rev["text"]))
                  for r in pages.itertuples() for rev in r.revisions)
    got = sorted((r.page_id, r.rev_id, r.cleaned) for r in wiki.clean_wikitext(spark, d).collect())
    assert got == want


def test_wiki_train_then_classify_matches_python(spark, small_dir):
    pages = pd.read_parquet(f"{small_dir}/wiki_pages.parquet")
    docs = []
    for r in pages.itertuples():
        body = "".join((rev["text"] or "") for rev in r.revisions)
        docs.append((r.title, analyse_python(clean_python(body))))
    n = len(docs)
    vocab = {t for _, ts in docs for t in ts}
    with_term = defaultdict(set)
    for title, ts in docs:
        for t in set(ts):
            with_term[t].add(title)
    idf = {t: n / len(ids) for t, ids in with_term.items() if len(ids) > 3}

    def weights(ts):
        kept = [t for t in ts if t in idf]
        return {t: c / len(kept) * idf[t] for t, c in Counter(kept).items()}

    s, n_c = defaultdict(float), Counter()
    for title, ts in docs:
        n_c[title] += 1
        for t, x in weights(ts).items():
            s[(title, t)] += x
    m, k, v = sum(n_c.values()), len(n_c), len(vocab)
    prior = {c: math.log(n_c[c] + 1) - math.log(m + k) for c in n_c}
    norm = {c: math.log(sum(val for (cc, _), val in s.items() if cc == c) + v) for c in n_c}

    q = pd.read_parquet(f"{small_dir}/query_texts.parquet").drop_duplicates("query_id")
    got = {r.query_id: (r.label, r.score) for r in wiki.wiki_train_then_classify(spark, small_dir).collect()}
    for r in q.itertuples():
        x = weights(analyse_python(r.text))
        scores = {c: prior[c] + sum(w * (math.log(s.get((c, t), 0.0) + 1) - norm[c]) for t, w in x.items())
                  for c in prior}
        label, score = min(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
        assert got[r.query_id][0] == label
        assert got[r.query_id][1] == pytest.approx(score, rel=1e-9, abs=1e-9)
