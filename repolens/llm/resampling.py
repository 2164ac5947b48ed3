"""Importance resampling: draw the documents that read most like a target.

Every run of one to three words is a feature, and features fall into a fixed
number of buckets.  A bucket gains weight by being more frequent in the target
texts than in the corpus; a document's weight is the sum over its features.
Random noise that depends on the document alone turns the ranking by weight
into a draw without replacement.

The ranking is a parallel sort by regular sampling: every task sorts its own
run and reports evenly spaced keys, these give the splitters between segments,
segments are exchanged and merged, and the segments' sizes turn a place within
a segment into the exact rank.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.storage import save

#: Lower-cases A-Z and turns every other ASCII character but letters and digits
#: into a space; bytes of other characters stay as they are.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Most segments of the parallel sort, and evenly spaced keys taken for each of
#: them: together they bound what the driver sees.
MOST_SEGMENTS, KEYS_PER_SEGMENT = 4096, 16


def feature_buckets(text: str | None, buckets: int) -> tuple[int, Iterator[np.ndarray]]:
    """Number of words of the text, and the buckets of its features in parts of
    bounded size."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()

    def parts(size: int = 1 << 18) -> Iterator[np.ndarray]:
        for start in range(0, len(words), size):
            own = words[start:start + size]
            following = [b" " + word for word in words[start + 1:start + size + 2]]
            sums = list(map(crc32, own))
            found = [sums]
            for k in range(2):
                sums = list(map(crc32, following[k:], sums))
                found.append(sums)
            yield np.concatenate([np.array(part, np.int64) for part in found]) % buckets

    return len(words), parts()


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket.
    Every task adds up its own texts first."""
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in parts:
            for text in part.column(0):
                for found in feature_buckets(text.as_py(), buckets)[1]:
                    counts += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, rounded down,
    with one feature added to every bucket."""
    share = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * share[0] / ((s + 1) * share[1])))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of standard Gumbel noise, fixed by the seed and the id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                n_words, found = feature_buckets(text.as_py(), len(gains))
                weight = sum(int(gains[buckets].sum()) for buckets in found)
                n_features = n_words + max(n_words - 1, 0) + max(n_words - 2, 0)
                rows.append((doc_id, n_words, n_features, weight, weight + noise(seed, doc_id)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weighed, ", ".join(f"{n} long" for n in names))


def splitters(keys: DataFrame, n: int, segments: int) -> list[tuple[int, int]]:
    """At most ``segments`` - 1 keys that cut the ``n`` rows of ``keys`` (down,
    doc_id) into segments of nearly equal size.  Each task sorts its own rows
    and gives every ``step``-th key."""
    step = max(1, n // (segments * KEYS_PER_SEGMENT))

    def regular(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for part in parts:
            first = -seen % step
            seen += part.num_rows
            if first < part.num_rows:
                yield part.take(pa.array(range(first, part.num_rows, step)))

    sampled = keys.sortWithinPartitions("down", "doc_id").mapInArrow(regular, keys.schema)
    ordered = sorted((row.down, row.doc_id) for row in sampled.collect())
    return sorted({ordered[len(ordered) * k // segments] for k in range(1, segments)}) if ordered else []


def ranked(rows: DataFrame, n: int, share: tuple[int, int], segment_rows: int = 1 << 20) -> DataFrame:
    """``rows`` (a written table with doc_id, score and drawable) with rank:
    1, 2, 3... by falling score, ties to the smaller doc_id, for the first
    ``share`` (a fraction) of the ``n`` drawable rows, and null for all others."""
    wanted = n * share[0] // share[1]
    rows = rows.withColumn("down", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    cuts = splitters(rows.where("drawable").select("down", F.col("id").alias("doc_id")), n,
                     min(MOST_SEGMENTS, max(1, math.ceil(n / segment_rows))))

    @F.udf("int", useArrow=True)
    def segment_of(down, doc_id):
        return bisect_left(cuts, (down, doc_id))

    # One segment needs no lookup.
    segment = F.when(F.col("drawable"), segment_of("down", "id") if cuts else F.lit(0))
    placed = save(rows.withColumn("segment", segment), "segments")
    sizes = {row.segment: row.n for row in placed.where("drawable").groupBy("segment").agg(F.count("*").alias("n")).collect()}
    before = [0, *accumulate(sizes.get(k, 0) for k in range(len(cuts) + 1))]
    # Segments that begin beyond the last wanted rank need no exchange.
    reached = sum(start < wanted for start in before[:-1])
    offsets = F.array(*[F.lit(start).cast("long") for start in before[:max(reached, 1)]])
    order = Window.partitionBy("segment").orderBy("down", "id")
    rank = F.row_number().over(order) + F.get(offsets, F.col("segment"))
    drawn = placed.where(F.col("segment") < reached).withColumn("rank", rank)
    rest = placed.where(F.col("segment").isNull() | (F.col("segment") >= reached)).withColumn("rank", F.lit(None).cast("long"))
    return drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(rest).drop("down", "id", "segment")


def resample(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), buckets: int = 10_000,
             least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; the rank is
    null for documents that aren't drawn.

    ``docs`` has doc_id and text, ``target`` has text; other columns are left
    out.  Words are runs of ASCII letters and digits and of all characters
    beyond ASCII, with A-Z in lower case.  ``share`` of the documents with at
    least ``least_words`` words is drawn, rounded down.  A null text has no
    features; a null doc_id counts as an empty one in the noise and comes first
    among ties; repeated rows are drawn one by one."""
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    weighed = save(weigh(docs, gains, seed).withColumn("drawable", F.col("n_words") >= least_words), "weights")
    found = ranked(weighed, weighed.where("drawable").count(), share)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def resample_documents(spark, data_dir: str) -> DataFrame:
    """Draw 5 % of the documents by their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
