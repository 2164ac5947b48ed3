"""Compression of vectors to short codes: each part of a vector is replaced by
the nearest entry of that part's codebook.

Codebooks are learned by rounds of assigning all parts and averaging.  Between
rounds every part keeps its closest entries with lower bounds on their
distances, in rising order, and one outer bound for all other entries.  Once
the entries have moved, the bounds show for most parts that the nearest entry is
unchanged; only uncertain parts are compared again, in whole numbers.  How many
entries are kept adapts to how many the last round had to look at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.storage import save

#: Bounds are written as 32-bit numbers; this margin covers all rounding.
_MARGIN = 1e-6


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with x, the components floor(scale * x), without rows whose
    embedding is null or holds null or non-finite components."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & sound)
            .withColumn("x", F.transform(x, lambda v: F.floor(v * scale).cast("long"))).drop("embedding"))


def distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of one part to all entries.  Every term is
    a whole number below 2**53, so the result is exact."""
    x, book = x.astype(float), book.astype(float)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)


class Bounds:
    """What is known of many rows of one part.

    ``near`` holds the closest entries of each row, the assigned one first.
    ``low[:, i]`` is a lower bound on the distance of every entry beyond the
    first i + 1 of them, so its last column is the outer bound for all entries
    not in ``near``.  ``looked`` counts the entries that the last assignment
    had to compare (1: the assigned one alone was certain)."""

    def __init__(self, near: np.ndarray, low: np.ndarray, looked: np.ndarray):
        self.near, self.low, self.looked = near, low, looked

    @classmethod
    def exact(cls, x: np.ndarray, book: np.ndarray, kept: int) -> Bounds:
        """From the distances to all entries; ties go to the lower index."""
        squared = distances(x, book)
        order = np.argsort(squared, axis=1, kind="stable")[:, :kept + 1]
        low = np.full((len(x), kept), np.inf)
        low[:, :order.shape[1] - 1] = np.sqrt(np.take_along_axis(squared, order[:, 1:], axis=1))
        return cls(order[:, :kept].astype(np.uint8), low, np.full(len(x), len(book)))

    def moved(self, x: np.ndarray, book: np.ndarray, moves: np.ndarray) -> Bounds:
        """After the entries have moved by the distances ``moves``."""
        kept = self.near.shape[1]
        low = self.low - np.hstack([moves[self.near[:, 1:]], np.full((len(x), 1), moves.max())])
        low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        own = book[self.near[:, 0]] - x
        beyond = (np.sqrt((own * own).sum(axis=1)) * (1 + _MARGIN) + _MARGIN)[:, None] < low
        looked = np.where(beyond.any(axis=1), beyond.argmax(axis=1) + 1, len(book))
        out = Bounds(self.near.copy(), low, looked)

        some = np.flatnonzero((looked > 1) & (looked <= kept))
        if len(some):  # the nearest is among the kept entries
            entries = self.near[some]
            away = book[entries] - x[some][:, None, :]
            squared = (away * away).sum(axis=2)
            order = np.lexsort((entries, squared), axis=1)
            out.near[some] = np.take_along_axis(entries, order, axis=1)
            found = np.sqrt(np.take_along_axis(squared, order[:, 1:], axis=1))
            out.low[some, :-1] = np.minimum(found, low[some, -1:])
        rest = np.flatnonzero(looked > kept)
        if len(rest):
            fresh = Bounds.exact(x[rest], book, kept)
            out.near[rest], out.low[rest] = fresh.near, fresh.low
        return out


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """A binary column of equally long values as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def assign(state: DataFrame, books: np.ndarray, moves: np.ndarray | None, kept: int, next_kept: int) -> DataFrame:
    """``state`` (row, x) with the nearest entry of every part: code, error (sum
    of the squared distances), near, low and looked.

    With ``moves`` the bounds of the last assignment, with ``kept`` entries for
    each part, are used; ``next_kept`` of them are written."""
    parts, _, width = books.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch.column("x"), np.int64, parts, width)
            if moves is not None:
                near = _matrix(batch.column("near"), np.uint8, parts, kept)
                low = _matrix(batch.column("low"), np.float32, parts, kept).astype(float)
            found, error = [], np.zeros(n, np.int64)
            for k in range(parts):
                part = x[:, k]
                bounds = (Bounds.exact(part, books[k], kept) if moves is None else
                          Bounds(near[:, k], low[:, k], np.zeros(n, int)).moved(part, books[k], moves[k]))
                away = books[k][bounds.near[:, 0]] - part
                error += (away * away).sum(axis=1)
                found.append(bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("x"), _binary(np.stack([b.near[:, 0] for b in found], axis=1)), pa.array(error),
                _binary(np.stack([b.near[:, :next_kept] for b in found], axis=1)),
                _binary((np.stack([b.low[:, :next_kept] for b in found], axis=1) * (1 - _MARGIN)).astype(np.float32)),
                _binary(np.stack([np.minimum(b.looked, 255) for b in found], axis=1).astype(np.uint8)),
            ], ["row", "x", "code", "error", "near", "low", "looked"])

    kind = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(assigned, f"row {kind}, x binary, code binary, error long, near binary, low binary, looked binary")


def averages(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks of the assigned parts' averages, rounded down (unused entries
    stay), and how many parts compared 0, 1, 2... entries.  Tasks add up their
    own rows, so one row for each entry and count reaches the driver."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries + 256, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, code = _matrix(batch.column(0), np.int64, parts, width), _matrix(batch.column(1), np.uint8, parts)
            place = (code.astype(np.int64) + np.arange(parts) * entries).ravel()
            np.add.at(sums[:, 1:], place, x.reshape(-1, width))
            sums[:, 0] += np.bincount(place, minlength=len(sums))
            sums[parts * entries:, 0] += np.bincount(np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8), minlength=256)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["place", "sums"])

    totals = (state.select("x", "code", "looked").mapInArrow(summed, "place long, sums array<long>").groupBy("place")
              .agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)]).alias("sums")))
    new, looked = books.reshape(-1, width).copy(), np.zeros(256, np.int64)
    for row in totals.collect():
        if row.place < len(new):
            new[row.place] = [total // row.sums[0] for total in row.sums[1:]]
        else:
            looked[row.place - len(new)] = row.sums[0]
    return new.reshape(books.shape), looked


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             kept: int = 8) -> tuple[DataFrame, np.ndarray]:
    """The codes of all ``vectors`` (vec_id, embedding) and the codebooks, an
    array of whole numbers by part, entry and component.

    Components become floor(scale * x), and vectors are cut into ``parts`` equal
    parts.  The codebooks (at most 256 ``entries``) start as the parts of the
    vectors with the smallest ids and are averaged ``rounds`` times.  The codes
    keep all columns but the embedding and add code (one byte for each part) and
    error (squared distance).

    Vectors that are null or hold null or non-finite components are left out,
    and so are vectors of another length than the first.  With fewer vectors
    than entries the codebooks are shorter; repeated rows count each; without
    any vector there are no codes.  Exact while components stay below 2**24."""
    names = [c for c in vectors.columns if c not in ("embedding", "x", "code", "error")]
    rows = integer_vectors(vectors.select(*names, "embedding"), scale)
    first = rows.where(F.size("x") > 0).orderBy("vec_id", "x").limit(entries).select("x").collect()
    width = len(first[0].x) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = [row.x for row in first if len(row.x) == width]
    books = np.array(start, np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([batch.column("row"), _binary(x)], ["row", "x"])

    own = rows.where(F.size("x") == width).select(F.struct(*names).alias("row"), "x")
    state = own.mapInArrow(packed, f"row {own.schema['row'].dataType.simpleString()}, x binary")
    kept, moves = min(kept, max(len(start), 1)), None
    next_kept = kept
    for _ in range(rounds):
        state = save(assign(state, books, moves, kept, next_kept), "vector-parts")
        new, looked = averages(state, books)
        moves = np.sqrt(((new - books) ** 2).sum(axis=2))
        books, kept = new, next_kept
        if looked[min(len(start), 255)] < looked.sum():
            # Enough entries for nine parts in ten; the others are compared with the whole codebook.
            next_kept = min(kept, max(2, int(np.searchsorted(np.cumsum(looked), 0.9 * looked.sum()))))
    coded = save(assign(state, books, moves, kept, 1).select("row.*", "code", "error"), "vector-codes")
    return coded, books


def compress_embeddings(spark, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with the
    same label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = save(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
