"""Exact top-k search by inner product with two cover trees.

Queries and data are cut into blocks of bounded size.  For each pair of blocks a
tree of nested balls indexes both sides; a pair of nodes is skipped when even
its best possible score is below the k-th best of every query in the group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.storage import save


class CoverTree:
    """Nested balls: each level's centres cover their rows within half the
    radius of the level above.  Nodes of at most ``leaf`` rows aren't split."""

    def __init__(self, x: np.ndarray, rows: np.ndarray | None = None, reach: float | None = None, leaf: int = 64):
        self.rows = np.arange(len(x)) if rows is None else rows
        self.centre = x[self.rows[0]]
        away = np.linalg.norm(x[self.rows] - self.centre, axis=1)
        self.radius, self.length = float(away.max()), float(np.linalg.norm(self.centre))
        self.children: list[CoverTree] = []
        if len(self.rows) <= leaf or self.radius == 0:
            return
        reach, left, small = min(reach or np.inf, self.radius) / 2, self.rows, []
        while len(left):
            near = np.linalg.norm(x[left] - x[left[0]], axis=1) <= reach
            near[0] = True
            group, left = left[near], left[~near]
            if len(group) * 4 >= leaf:
                self.children.append(CoverTree(x, group, reach, leaf))
            else:
                small.append(group)
        # Thin balls are joined into leaves of a useful size.
        loose = np.concatenate(small) if small else left
        if len(loose) == len(self.rows):
            self.children = []
            return
        self.children += [CoverTree(x, part, reach, len(part)) for part in np.array_split(loose, -(-len(loose) // leaf)) if len(part)]

    def bound(self, other: CoverTree) -> float:
        """Largest inner product of any row here with any row of ``other``."""
        return (float(self.centre @ other.centre) + self.length * other.radius + other.length * self.radius
                + self.radius * other.radius) * (1 + 1e-12) + 1e-6


class Search:
    """Best rows of one data block for each query of one query block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.q, self.qid, self.x, self.ids, self.k = queries, query_ids, data, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(CoverTree(queries), [CoverTree(data)])

    def _visit(self, group: CoverTree, nodes: list[CoverTree]) -> None:
        if group.children:
            finer = [child for node in nodes for child in (node.children or [node])]
            worst = self.scores[group.rows, -1].min()
            finer = [node for node in finer if group.bound(node) >= worst]
            for child in group.children:
                self._visit(child, finer)
            return
        waiting = sorted(((group.bound(node), k, node) for k, node in enumerate(nodes)), reverse=True)
        while waiting:
            bound, _, node = waiting.pop(0)
            if bound < self.scores[group.rows, -1].min():
                continue
            if node.children:
                waiting += [(group.bound(child), k, child) for k, child in enumerate(node.children)]
                waiting.sort(key=lambda entry: -entry[0])
            else:
                self._score(group.rows, node.rows)

    def _score(self, rows: np.ndarray, data: np.ndarray) -> None:
        scores = self.q[rows] @ self.x[data].T
        scores[self.qid[rows][:, None] == self.ids[data][None, :]] = -np.inf
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.found[rows], np.broadcast_to(self.ids[data], (len(rows), len(data)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024,
                 query_block: int = 1024, data_block: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with
    the largest inner product of the components floor(scale * x), ties to the
    smaller vec_id, without the query itself.

    Both tables have vec_id and embedding.  Vectors that are null or have a null
    or non-finite component take no part, and neither do vectors of another
    length than the query.  Scores are exact while they stay below 2**53."""
    def whole(rows: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (rows.where(F.col("embedding").isNotNull() & sound & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"),
                        F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("x")))

    asked, data = whole(queries), whole(vectors)
    query_blocks = max(1, math.ceil(asked.count() / query_block))
    data_blocks = max(1, math.ceil(data.count() / data_block))
    side = lambda rows, own, blocks, other, others: rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    keys = ["size", "data_block", "query_block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids = left.vec_id.to_numpy()
        found = Search(np.stack(left.x), ids, np.stack(right.x), right.vec_id.to_numpy(), k)
        there = np.isfinite(found.scores)
        return pd.DataFrame({"query_id": np.repeat(ids, there.sum(axis=1)), "vec_id": found.found[there],
                             "score": found.scores[there].astype(np.int64)})

    found = (side(asked, "query_block", query_blocks, "data_block", data_blocks).groupBy(*keys)
             .cogroup(side(data, "data_block", data_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (save(found, "block-results").withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten best matches of every embedding whose vec_id is divisible by 100
    among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
