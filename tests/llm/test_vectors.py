"""Vector operators against brute force on random vectors, odd ones included."""

import numpy as np
import pytest

from repolens.llm import near_vectors, top_vectors


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[:60] + rng.normal(size=(60, 16)) * 0.1
    x[200:220] = x[0]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return [(k, v.tolist()) for k, v in enumerate(x)] + [(300 + k, v) for k, v in enumerate(odd)]


def test_near_duplicates(spark, rows):
    x = np.array([v for _, v in rows[:300]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(300)
    for _ in range(20):
        label = np.where(near, label, 999).min(axis=1)
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[k].n_links for k in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(300)] == label.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(300, 304))


def test_buckets_that_span_several_batches(spark):
    x = 1 + np.random.default_rng(5).normal(size=(20, 16)) * 0.01
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        found = near_vectors.near_duplicate_vectors(table).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(tuple(r) for r in found) == [(k, 19, 0, k == 0) for k in range(20)]


def test_top_products(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_vectors.top_products(table.where("vec_id % 10 = 0"), table, query_block=8, data_block=100).collect()
    ids = [*range(300), 301]
    x = np.floor(np.array([rows[k][1] for k in ids]) * 1024)
    expected = set()
    for at in [k for k, i in enumerate(ids) if i % 10 == 0]:
        ranked = sorted((-(x[at] @ x[k]), i) for k, i in enumerate(ids) if k != at)[:10]
        expected |= {(ids[at], r, i, int(-s)) for r, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.near_duplicate_vectors(empty).count() == 0
    assert top_vectors.top_products(empty, empty).count() == 0
