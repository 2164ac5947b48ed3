"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms); its hash is the coordinate axis it then lies closest to.  Each
table joins two such hashes, and every vector is also filed under its next best
axes.  Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.components import connected_components
from repolens.storage import save

TABLES, PROBES, BLOCK = 10, 3, 1024


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform."""
    size = 1 << max(int(np.ceil(np.log2(max(x.shape[1], 2)))), 1)
    rng = np.random.default_rng(seed)
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    for _ in range(3):
        y *= rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = y.reshape(len(y), -1, 2, step)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(y), size)
            step *= 2
        y /= np.sqrt(size)
    return y


def codes(x: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket codes, tables x PROBES for each vector."""
    out = np.zeros((len(x), tables, PROBES), np.int64)
    rows = np.arange(len(x))
    for table in range(tables):
        axes = []
        for half in range(2):
            y = rotated(x, 2 * table + half)
            order = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            swap = np.abs(y[rows, order[:, 0]]) < np.abs(y[rows, order[:, 1]])
            order[swap] = order[swap][:, ::-1]
            axes.append([2 * order[:, k] + (y[rows, order[:, k]] < 0) for k in range(2)])
        (a, a2), (b, b2) = axes
        for probe, (one, other) in enumerate(((a, b), (a2, b), (a, b2))):
            out[:, table, probe] = (table << 48) + (one << 24) + other
    return out


def _linked(x: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    return x @ other.T >= least


def _compare(code: int, a: pd.DataFrame, b: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """Links within one block of a bucket, or between two.

    A pair that shares several buckets counts only in its first.  Of all links,
    one path to the smallest vector that each can reach here is passed on."""
    both = a if b is None else pd.concat([a, b])
    x, ids, copies = np.stack(both.unit), both.id.to_numpy(), both.copies.to_numpy()
    near = _linked(x, x, least)
    np.fill_diagonal(near, False)
    if b is not None:
        near[:len(a), :len(a)] = near[len(a):, len(a):] = False
    i, j = np.nonzero(near)
    links = np.zeros(len(ids), np.int64)
    filed = np.stack(both.codes).reshape(len(ids), -1, PROBES)
    table = code >> 48
    for part in np.array_split(np.arange(len(i)), len(i) // 200_000 + 1):
        one, two = filed[i[part]], filed[j[part]]
        same = (one[:, :, :, None] == two[:, :, None, :]).any(axis=3)
        first = same.any(axis=2).argmax(axis=1)
        rows = np.arange(len(part))
        smallest = np.where(same[rows, first], one[rows, first], np.iinfo(np.int64).max).min(axis=1)
        counts = (first == table) & (smallest == code)
        links += np.bincount(i[part][counts], copies[j[part][counts]], len(ids)).astype(np.int64)
    label = ids.copy()
    while len(i):
        new = label.copy()
        np.minimum.at(new, i, label[j])
        if (new == label).all():
            break
        label = new
    some = near.any(axis=1)
    return pd.DataFrame({"id": ids[some], "links": links[some], "least": label[some]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding).

    Vectors are linked when their cosine is at least ``least``, in double
    precision.  n_links counts the other vectors linked directly, component_id
    is the smallest vec_id reachable, and kept marks it.  A vector that is null,
    zero, or has a null or non-finite component links with nothing.  Vectors of
    different lengths never link.  Equal vectors are compared once.  Buckets of
    any size are compared in blocks, each pair of blocks in a task of its own."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    sound = (F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("x", lambda v: v != 0))
    classes = save(rows.where(sound).groupBy("x").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    def file(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for size, group in part.groupby(part.x.map(len)):
                x = np.stack(group.x)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame({"id": group.id.to_numpy(), "copies": group.copies.to_numpy(), "size": size, "unit": list(x),
                                    "codes": list(codes(x).reshape(len(x), -1))})

    filed = save(classes.mapInPandas(file, "id long, copies long, size int, unit array<double>, codes array<long>"), "filed")
    entries = filed.select("id", "size", F.explode(F.array_distinct("codes")).alias("code"))
    full = (entries.groupBy("size", "code").agg(F.count("*").alias("n")).where("n > 1")
            .select("size", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = (entries.join(full, ["size", "code"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        keys = ["size", "code", "low", "high"]
        for part in parts:
            held = pd.concat([held, part], ignore_index=True) if len(held) else part
            change = (held[keys] != held[keys].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(change)
            if len(starts) > 1:  # the last group may go on in the next part
                yield from solve(held.iloc[:starts[-1]], starts[:-1])
                held = held.iloc[starts[-1]:]
        if len(held):
            yield from solve(held, np.array([0]))

    def solve(rows_: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        out = []
        for a, b in zip(starts, np.append(starts[1:], len(rows_)), strict=True):
            group = rows_.iloc[a:b]
            if b - a < 2:
                continue
            code, low, high = (int(group[c].iloc[0]) for c in ("code", "low", "high"))
            if low == high:
                found = _compare(code, group, None, least)
            else:
                found = _compare(code, group[group.block == low], group[group.block == high], least)
            if len(found):
                out.append(found)
        if out:
            yield pd.concat(out)

    pairs = (placed.join(filed, "id").repartition("code", "low", "high").sortWithinPartitions("size", "code", "low", "high")
             .select("id", "copies", "size", "unit", "codes", "code", "block", "low", "high"))
    found = save(pairs.mapInPandas(compare, "id long, links long, least long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("component")))
    return (rows.withColumn("x", F.when(sound, F.col("x"))).join(known, "x", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
