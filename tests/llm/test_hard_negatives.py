"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclab.llm import hard_negatives as module
from topiclab.llm.hard_negatives import hard_negatives, slots

SCHEMA = "vec_id long, vector array<double>, label string, slot string, score int"


def by_hand(rows, k_positives, k_negatives, least, most):
    """All answers from comparing every anchor with every row."""
    out = []
    for anchor, x, label in rows:
        if anchor % 5:
            continue
        scored = sorted((-int(x @ y), i, other) for i, y, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:k_positives]:
            fit = [(n, i) for n, i, other in scored if other != label and least * -minus <= 100 * -n <= most * -minus]
            out += [(anchor, positive, rank, i, -minus, -n) for rank, (n, i) in enumerate(fit[:k_negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, most", [(80, 100), (50, 90)])
def test_equals_all_pairs(spark, monkeypatch, least, most):
    """Several labels, one of them with half the rows, many equal scores and cells of a few rows."""
    monkeypatch.setattr(module, "STRIPE_ROWS", 40)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 9)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 6, 6).astype(float), "abcd"[rng.integers(4)] if i % 2 else "a") for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], "abc"[i % 3]) for i in range(60)]
    odd = [(None, [1.0] * 6, "a"), (700, None, "a"), (705, [1.0] * 6, None), (710, [None] * 6, "a"), (715, [], "b")]
    table = spark.createDataFrame([(i, x.tolist(), label, "x", 1) for i, x, label in rows + rows[:20]] + [(*r, None, None) for r in odd], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, "vec_id", "label", F.col("vector"), 4, 3, least, most)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = by_hand(rows, 4, 3, least, most)
    assert len({r[:2] for r in want}) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_answers(spark):
    one_label = spark.createDataFrame([(i, [1.0, float(i)], "a", None, None) for i in range(12)], SCHEMA)
    for table in (one_label, one_label.limit(0), one_label.where("vec_id = 5")):
        assert hard_negatives(table, F.col("vec_id") % 5 == 0, "vec_id", "label", F.col("vector")).count() == 0


def test_slots_share_no_score_and_cover_the_windows():
    scores = np.array([[100.0, 90, 90, 40, -3]])
    low, high = slots(scores, 80, 100)
    inside = [[s for s in range(-10, 120) if a <= s <= b] for a, b in zip(low[0], high[0])]
    assert [len(s) and (s[0], s[-1]) for s in inside] == [(91, 100), 0, (72, 90), (32, 40), 0]


def test_tiles_do_not_change_the_result(monkeypatch):
    rng = np.random.default_rng(9)
    def side(n):
        return rng.permutation(n), rng.integers(0, 3, n), rng.integers(-4, 5, (n, 3)).astype(float)
    anchors, rows = side(30), side(200)
    low, high = slots(-np.sort(-rng.integers(-5, 40, (30, 4)).astype(float)), 80, 100)
    whole = module.best_in_slots(anchors, rows, low, high, False, 3)
    monkeypatch.setattr(module, "_TILE", 7)
    small = module.best_in_slots(anchors, rows, low, high, False, 3)
    assert len(whole[0]) and sorted(zip(*whole)) == sorted(zip(*small))
