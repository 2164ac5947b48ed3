"""Jaccard join of word n-gram sets: minimum signatures, then rarest shingles.

Each set is described by groups of minimum hashes.  Similar sets share at least
one group but for odds of about 1e-9, and most other sets share none.  Sets that
share a group are first compared with one central set each.  Where that leaves a
group in several components, its sets are compared by their shingles in one common
order, rarest first: sets that reach the threshold have an early shingle in common.
Copies of one text with different edits don't, so they never become all their
pairs.  Whatever is found is verified on the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.components import connected_components
from repolens.llm.hashing import ByteRanges, mixed, word_bounds
from repolens.llm.texts import batches
from repolens.storage import save


def signature_shape(percent: int) -> tuple[int, int]:
    """How many signatures a set has, and of how many minimum hashes each: sets
    at the threshold share none with odds of 1e-9."""
    alike = min(percent / 100, 0.999)
    width = max(1, min(6, int(math.log(0.4) / math.log(alike))))
    return math.ceil(math.log(1e-9) / math.log1p(-alike**width)), width


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of several hash functions."""
    values, found = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for low in range(0, len(values), 2048):
        hashed = np.multiply.outer(factors, values[low:low + 2048])
        hashed += offsets[:, None]
        np.minimum(found, hashed.min(axis=1), out=found)
    return found


def _shingles(parts: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of documents and the 64-bit hashes of their distinct shingles."""
    for part in parts:
        ids, at = part.column(0), 0
        for texts in batches(text.as_py() for text in part.column(1)):
            own, at = ids.slice(at, len(texts)), at + len(texts)
            data, starts, ends, first = word_bounds(texts, lower=True)
            ranges, found = ByteRanges(data), []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                last = max(min(a + words, b), a)  # fewer words: one shingle
                tail = ends[last - 1:b] if b > a else ends[:0]
                found.append(np.unique(ranges.of(starts[a:a + len(tail)], tail)))
            yield own.cast(pa.int64()), found


def _described(words: int, percent: int):
    """Map documents to the size, a 128-bit digest and the signatures of their
    shingle sets."""
    count, width = signature_shape(percent)
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, count * width, np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 1 << 32, count * width, np.uint32)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingles(parts, words):
            sizes = np.array([len(x) for x in sets])
            full, every = np.flatnonzero(sizes), np.concatenate(sets)
            digests, begin = np.zeros((2, len(sets)), np.uint64), (np.cumsum(sizes) - sizes)[full]
            found = np.zeros((len(full), count), np.uint64) + mixed(np.arange(1, count + 1, dtype=np.uint64))
            if len(full):
                for digest, salt in zip(digests, (0, 0x5851F42D4C957F2D), strict=True):
                    digest[full] = np.add.reduceat(mixed(every ^ np.uint64(salt)), begin)
                least = np.stack([minima(sets[k], factors, offsets) for k in full.tolist()])
                for k in range(width):
                    found = mixed(found ^ least[:, k * count:(k + 1) * count])
            bounds = np.append(0, np.cumsum(sizes > 0) * count).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(sizes, pa.int64()), *(pa.array(digest.view(np.int64)) for digest in digests),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "low", "high", "signatures"])
    return rows


def _listed(words: int):
    """Map documents to their shingles."""
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingles(parts, words):
            bounds = np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(bounds), values)], ["doc_id", "shingles"])
    return rows


def shingle_set(text: str, words: int) -> set:
    """Distinct word n-grams of a text; a shorter text is one shingle."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*(found[k:] for k in range(words)), strict=False))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out, seen, known = [], None, set()
        for one, other in zip(left, right, strict=True):
            if one != seen:
                seen, known = one, shingle_set(one, words)
            both = shingle_set(other, words)
            shared = len(known & both)
            out.append(100 * shared >= percent * (len(known) + len(both) - shared))
        return pd.Series(out, dtype=bool)

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return save(pairs.join(right, "b").join(left, "a").where(similar("left", "right")).select("a", "b"), "similar-pairs")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``percent`` / 100; component_id is the
    smallest doc_id reachable by links.  Words are runs free of ASCII white
    space with A-Z in lower case.  A text with fewer words is one shingle; a
    null text or one without words has none and links with nothing, and neither
    does a null doc_id, which keeps a null component_id.

    Equal sets are one class from the start.  The others that share a signature
    are compared with the most central set that they share one with; only sets
    that are still in different components are compared after that, if they have
    a rare shingle in common."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sets = save(source.mapInArrow(_described(words, percent), "doc_id long, n_shingles long, low long, high long, "
                                  "signatures array<long>"), "shingle-sets")
    real = sets.where("n_shingles > 0 and doc_id is not null")
    classes = save(real.groupBy("low", "high").agg(F.min("doc_id").alias("class"), F.max("n_shingles").alias("size")),
                   "set-classes")
    signed = (real.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
              .select(F.explode("signatures").alias("signature"), "doc_id").distinct())
    alike = Window.partitionBy("signature")
    groups = save(signed.withColumn("n", F.count("*").over(alike)).where("n > 1"), "signature-groups")

    central = groups.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    led = (groups.join(central, "doc_id")
           .withColumn("leader", F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).over(alike)))
    closest = (led.select("doc_id", (-F.col("leader.id")).alias("leader"), F.col("leader.weight").alias("weight"))
               .where("leader != doc_id").groupBy("doc_id", "leader").agg(F.count("*").alias("n"), F.max("weight").alias("weight"))
               .groupBy("doc_id").agg(F.max_by("leader", F.struct("n", "weight", -F.col("leader"))).alias("a"))
               .select("a", F.col("doc_id").alias("b")))
    members = save(groups.select("doc_id").distinct(), "candidates")
    texts = save(source.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    sizes = classes.select(F.col("class").alias("doc_id"), "size")
    links = _verified(_plausible(closest, sizes, percent), texts, words, percent)

    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = (groups.join(found, "doc_id", "left")
              .select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    apart = (placed.withColumn("x", F.min("component").over(alike)).withColumn("y", F.max("component").over(alike))
             .where("x < y").select("doc_id", "component").distinct())
    rest = _verified(_with_rare_shingle(texts, save(apart, "open-sets"), words, percent), texts, words, percent)
    joined = connected_components(links.union(rest)).withColumnRenamed("node", "class")

    named = classes.join(joined, "class", "left").select("low", "high", F.coalesce("component", "class").alias("found"))
    return (sets.drop("signatures").join(named, ["low", "high"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("found"))
                           .otherwise(F.col("doc_id"))).alias("component_id")))


def _with_rare_shingle(texts: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that may reach the threshold.

    All sets are read in one order, rarest shingle first.  What stands before the
    first common shingle of two sets is missing in the other set, and their sizes
    say how much may be missing on either side."""
    listed = texts.join(places, "doc_id", "left_semi").mapInArrow(_listed(words), "doc_id long, shingles array<long>")
    counted = (listed.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
               .withColumn("n", F.count("*").over(Window.partitionBy("shingle"))))
    early = (counted.withColumn("before", F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle")) - 1)
             .where(F.col("n") > 1).where(100 * F.col("before") <= (100 - percent) * F.col("size"))
             .join(places, "doc_id").select("shingle", "doc_id", "size", "before", "component"))
    early = save(early, "early-shingles")

    def side(name: str) -> DataFrame:
        return early.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "size", "before", "component")))

    def fits(one: str, other: str) -> Column:
        differ = F.expr(f"(size_a + size_b) * {100 - percent} div {100 + percent}")
        return 2 * F.col(f"before_{one}") <= F.col(f"size_{one}") - F.col(f"size_{other}") + differ

    return (side("a").join(side("b"), "shingle")
            .where("doc_id_a < doc_id_b and component_a != component_b").where(fits("a", "b") & fits("b", "a"))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def _plausible(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes alone allow the similarity."""
    return (pairs.join(sizes.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a")), "a")
            .join(sizes.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b")), "b")
            .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b"))


def link_documents(spark, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least
    90 % alike."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest
    doc_id.  Documents without an id or without words stay."""
    later = jaccard_components(docs, words, percent).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
