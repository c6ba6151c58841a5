"""Near copies among vectors and top-k search, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclab.llm import vector_search
from topiclab.llm.near_vectors import BUCKET_ROWS, near_vectors, planes_needed
from topiclab.llm.vector_search import best_of_blocks, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rng.standard_normal(16) * 0.08).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[5][1], 1), (201, rows[5][1], 1), (202, None, 1), (203, [0.0] * 16, 1), (204, [float("nan")] * 16, 1), (205, [None] * 16, 1), (206, rows[5][1], None), (207, [1.0, 2.0], 1), (208, [], 0)]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")


def linked_groups(vectors):
    """(id, links, smallest id reached, kept) of every row, by comparing all pairs."""
    rows = [(r.vec_id, r.label, np.array(r.embedding, float)) for r in vectors.collect() if r.embedding and None not in r.embedding]
    sound = [(i, label, x / np.linalg.norm(x)) for i, label, x in rows if label is not None and np.isfinite(x).all() and x.any()]
    links = {r.vec_id: set() for r in vectors.collect()}
    for i, a, x in sound:
        links[i] = {j for j, b, y in sound if i != j and a == b and len(x) == len(y) and x @ y >= 0.98}
    def reach(i):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        return min(seen)
    return {(i, len(n), reach(i), reach(i) == i) for i, n in links.items()}


def test_near_vectors_equal_brute_force(vectors):
    got = near_vectors(vectors).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == linked_groups(vectors)
    assert near_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 100, 5_000, 50_000, 500_000_000])
def test_buckets_keep_their_size(rows):
    assert rows / 2 ** planes_needed(rows) <= BUCKET_ROWS
    assert planes_needed(10 * rows) - planes_needed(rows) <= 4


def test_stars_and_chains_of_one_bucket_stay_whole(spark):
    """Leaves reach each other over their centre only, and a chain's ends over all its members."""
    axes, leaf, step = np.eye(24), np.radians(11), np.radians(8)
    star = [axes[0]] + [np.cos(leaf) * axes[0] + np.sin(leaf) * axis for axis in axes[1:12]]
    chain = [np.cos(step * i) * axes[12] + np.sin(step * i) * axes[13] for i in range(20)]
    ids = np.random.default_rng(4).permutation(len(star + chain)).tolist()
    shapes = spark.createDataFrame([(i, x.tolist(), 0) for i, x in zip(ids, star + chain)], "vec_id long, embedding array<double>, label int")
    want = linked_groups(shapes)
    assert len({component for _, _, component, _ in want}) == 2
    got = near_vectors(shapes, planes=1).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == want


def test_top_products_equal_brute_force(vectors):
    whole = vectors.where("vec_id < 202").withColumn("w", F.transform("embedding", lambda x: F.floor(x * 8).cast("double")))
    rows = {r.vec_id: np.array(r.w) for r in whole.collect()}
    got = top_products(whole, F.col("vec_id") % 20 == 0, "vec_id", F.col("w"), k=7).collect()
    want = [(q, rank, i, int(s)) for q in rows if q % 20 == 0 for rank, (s, i) in enumerate(sorted(((-(rows[q] @ x), i) for i, x in rows.items() if i != q))[:7], 1) for s in [-s]]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_products(whole.limit(0), F.col("vec_id") % 20 == 0, "vec_id", F.col("w")).count() == 0


@pytest.mark.parametrize("spread", [1, 40])
def test_search_over_many_blocks_equals_brute_force(spark, monkeypatch, spread):
    """Blocks, batches, stripes and parts are small here, so that all of them are many.  Ties are frequent."""
    for name, value in {"BLOCK_ROWS": 16, "QUERY_ROWS": 8, "STRIPE_BLOCKS": 3, "STRIPE_BOUNDS": 20}.items():
        monkeypatch.setattr(vector_search, name, value)
    tables, store = {}, vector_search.materialize
    monkeypatch.setattr(vector_search, "materialize", lambda df, name: tables.setdefault(name, []).append(df := store(df, name)) or df)
    rng = np.random.default_rng(6)
    centres = np.repeat(rng.integers(-spread, spread + 1, (100, 6)), 16, axis=0)  # neighbours in id order are alike
    weights = centres + rng.integers(-1, 2, centres.shape)
    rows = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(weights.astype(float))], "vec_id long, w array<double>")
    got = sorted(map(tuple, top_products(rows, F.col("vec_id") % 50 == 0, "vec_id", F.col("w"), k=5).collect()))
    scores = weights @ weights.T
    want = [(q, rank, i, scores[q, i]) for q in range(0, len(weights), 50)
            for rank, i in enumerate(sorted((i for i in range(len(weights)) if i != q), key=lambda i: (-scores[q, i], i))[:5], 1)]
    assert got == want
    batches, blocks = tables["search-queries"][0].count(), tables["search-blocks"][0].count()
    assert batches > 3 and blocks >= 100
    if spread == 40:
        searched = tables["search-best"][0].union(tables["search-open"][0]).distinct().count()
        assert searched < batches * blocks / 2


def test_blocks_below_the_bound_are_skipped():
    rng = np.random.default_rng(2)
    blocks = [(np.arange(10) + 10 * b, rng.integers(0, 3, (10, 4)) + 50.0 * (b == 0)) for b in range(8)]
    _, scored = best_of_blocks(np.ones((1, 4)), np.array([-1]), blocks, 5)
    assert scored == 1
