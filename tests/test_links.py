"""Links between wiki pages and page rank, against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclab.plans import wiki


def name_of(text):
    text = text.replace("_", " ").strip(" ")
    return text[:1].upper() + text[1:]


def graph_by_hand(rows):
    pages = {r.page_id: r for r in rows}
    named = {}
    for page_id in sorted(pages, reverse=True):
        named[name_of(pages[page_id].title)] = page_id

    def end(name):
        seen = set()
        while (page := named.get(name)) is not None and page not in seen:
            seen.add(page)
            if pages[page].redirect_title is None:
                return page
            name = name_of(pages[page].redirect_title)
        return None
    links = Counter()
    for page_id, page in pages.items():
        if page.redirect_title is None:
            body = "".join(r.text or "" for r in page.revisions or [])
            for link in re.findall(r"\[\[([^\[\]]*)\]\]", body):
                to = end(name_of(re.split(r"[|#]", link)[0]))
                if to is not None and to != page_id:
                    links[page_id, to] += 1
    return links, {i: p.title for i, p in pages.items() if p.redirect_title is None}


def rank_by_hand(links, pages):
    at = {page: i for i, page in enumerate(pages)}
    n = len(pages)
    move = np.zeros((n, n))
    for a, b in links:
        move[at[a], at[b]] = 1
    degree = move.sum(1, keepdims=True)
    move = np.where(degree > 0, 0.85 * move / np.maximum(degree, 1) + 0.15 / n, 1 / n)
    rank = np.linalg.solve(np.vstack([(move.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])
    return dict(zip(pages, rank))


def odd_pages(spark, folder):
    """Made-up pages: chains and circles of redirects, shared titles, a page that all others link to."""
    rows = [(i, f"Redirect {i}", f"redirect_{i + 1}", []) for i in range(1, 12)] + [(12, "Redirect 12", "hub", [])]
    rows += [(20, "Round a", "Round b", []), (21, "Round b", "Round a", []), (22, "Self", "Self", []), (23, "Lost", "Nowhere", [])]
    rows += [(30, "Hub", None, [("[[hub]] [[leaf 41|x]]",), (None,)]), (31, "hub", None, [("[[Redirect 1#part]]",)]), (32, "Alone", None, None or [])]
    rows += [(40 + i, f"Leaf {i + 40}", None, [(f"[[ redirect_{i % 12 + 1} |y]] [[Round a]] [[Self]] [[Lost]] [[]] {{{{t|[[leaf_{40 + i // 2}]]}}}} [[leaf {41 + i}]][[leaf {41 + i}#a|b]]",)]) for i in range(30)]
    schema = "page_id long, title string, redirect_title string, revisions array<struct<text:string>>"
    pages = spark.createDataFrame(rows + rows[5:35], schema).withColumn("ns", F.lit(0))
    pages.write.parquet(f"{folder}/wiki_pages.parquet")
    return folder


@pytest.mark.parametrize("data", ["made up", "odd", "sf0.01"])
def test_link_graph_and_page_rank_equal_plain_python(spark, data_root, scratch, data):
    folder = odd_pages(spark, scratch) if data == "made up" else f"{data_root}/{data}"
    links, pages = graph_by_hand(spark.read.parquet(f"{folder}/wiki_pages.parquet").collect())
    got = wiki.wiki_link_graph(spark, folder).collect()
    assert len(got) == len(links) > 0
    assert {(r.from_page_id, r.to_page_id): r.n_links for r in got} == links
    want, linked = rank_by_hand(links, pages), Counter(to for _, to in links)
    ranks = wiki.wiki_page_rank(spark, folder).collect()
    assert {r.page_id: (r.title, r.n_linking) for r in ranks} == {i: (title, linked[i]) for i, title in pages.items()}
    assert len(ranks) == len(pages)
    assert all(abs(r.page_rank / want[r.page_id] - 1) < 0.001 for r in ranks)
