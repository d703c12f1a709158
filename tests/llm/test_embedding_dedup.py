"""Spherical-cap filters against the cosines of all pairs."""

import numpy as np
from made_texts import by_id, smallest_reachable

from basketlens.llm import embedding_dedup


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 7, 7) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, cap long, n_links long")


def planted(seed=3, dims=32, n=600):
    """Random vectors, near copies of some of them, and one large group of near copies."""
    random = np.random.default_rng(seed)
    rows = random.standard_normal((n, dims))
    rows[n // 2:n * 3 // 4] = rows[:n // 4] + 0.2 * random.standard_normal((n // 4, dims))
    rows[n * 3 // 4:] = rows[0] + 0.15 * random.standard_normal((n - n * 3 // 4, dims))
    return rows.astype(np.float32)


def check(spark, rows):
    got = by_id(embedding_dedup.near_duplicates(vectors(spark, [r.tolist() for r in rows])), "vec_id")
    units = rows.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= embedding_dedup.SIMILARITY
    np.fill_diagonal(near, False)
    n_links = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (n_links <= near.sum(1)).all()
    assert n_links.sum() >= 0.97 * near.sum() > 0
    component = smallest_reachable(len(rows), np.argwhere(near).tolist())
    same = [got[i]["component_id"] == component[i] for i in range(len(rows))]
    assert np.mean(same) >= 0.98
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_recall_and_no_false_links(spark):
    check(spark, planted())


def test_large_caps_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    check(spark, planted(4))


def test_unusable_and_equal_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [None, [], [0.0, 0.0], [1.0, nan], [1.0, inf], [1.0, None], [1.0, 2.0], [1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 3.0]]
    got = by_id(embedding_dedup.near_duplicates(vectors(spark, rows)), "vec_id")
    assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == {
        **{i: (0, i) for i in (0, 1, 2, 3, 4, 5, 9)}, **{i: (2, 6) for i in (6, 7, 8)}}


def test_each_length_is_searched(spark):
    long, short = planted(5, 32, 200), planted(6, 24, 120)
    rows = [r.tolist() for r in (*long, *short)] + [[1.0], [2.0], [-1.0], [-3.0]]
    mixed = by_id(embedding_dedup.near_duplicates(vectors(spark, rows)), "vec_id")
    for first, part in ((0, long), (200, short)):
        alone = by_id(embedding_dedup.near_duplicates(vectors(spark, [r.tolist() for r in part])), "vec_id")
        assert [(mixed[first + i]["n_links"], mixed[first + i]["component_id"] - first) for i in range(len(part))] == [
            (alone[i]["n_links"], alone[i]["component_id"]) for i in range(len(part))]
        assert sum(r["n_links"] for r in alone.values())
    assert [mixed[i]["component_id"] for i in range(320, 324)] == [320, 320, 322, 322]


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(vectors(spark, [])).collect() == []
