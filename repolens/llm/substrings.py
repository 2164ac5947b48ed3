"""Removal of word sequences that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Every window has a minimiser, the
smallest value among its runs of five words; consecutive windows with the same minimiser
(a super-k-mer) travel together as one packed string to the minimiser's bucket.
Equal windows have equal minimisers, so each bucket can sort its windows and
find for each the smallest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.hashing import ByteRanges, mixed, word_bounds
from repolens.llm.texts import batches
from repolens.storage import save

WINDOW = 13
#: Words of which a minimiser is the fingerprint: so many are rarely shared by chance.
PIECE = 5
#: Longest run of windows in one packed string.
RUN = 64


def _runs(window: int):
    """Map documents to their runs of windows with one minimiser: its bucket, the
    document, the run's first word and its number of windows."""
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, at = part.column(0).to_numpy(zero_copy_only=False), 0
            for texts in batches(text.as_py() for text in part.column(1)):
                own, at = ids[at:at + len(texts)], at + len(texts)
                data, starts, ends, first = word_bounds(texts)
                counts = np.diff(first)
                text = np.repeat(np.arange(len(texts)), counts)
                place = np.arange(len(starts)) - first[text]
                heads = np.flatnonzero(place + window <= counts[text])
                if not len(heads):
                    continue
                size = min(PIECE, window)
                least = ByteRanges(data).of(starts[:len(starts) - size + 1], ends[size - 1:])
                span, covered = window - size + 1, 1
                while covered < span:
                    step = min(covered, span - covered)
                    least = np.minimum(least[:-step], least[step:])
                    covered += step
                least = least[heads]
                fresh = np.ones(len(heads), bool)
                fresh[1:] = (least[1:] != least[:-1]) | (heads[1:] != heads[:-1] + 1)
                run = np.flatnonzero(fresh)
                inside = np.arange(len(heads)) - np.repeat(run, np.diff(np.append(run, len(heads))))
                run = np.flatnonzero(inside % RUN == 0)
                head = heads[run]
                yield pa.RecordBatch.from_arrays([
                    pa.array(mixed(least[run]).view(np.int64)), pa.array(own[text[head]]), pa.array(place[head].astype(np.int32)),
                    pa.array(np.diff(np.append(run, len(heads))).astype(np.int32))], ["bucket", "doc_id", "place", "size"])
    return rows


def _strings(part: pa.RecordBatch, window: int):
    """For each run of the documents (doc_id, text, runs): its document, first
    word, bucket, fingerprint and string.  Runs of large buckets fall into single
    windows, each with a bucket of its own."""
    ids, runs, at = part.column(0).to_numpy(zero_copy_only=False), part.column(2), 0
    for texts in batches(text.as_py() for text in part.column(1)):
        own, some, at = ids[at:at + len(texts)], runs.slice(at, len(texts)), at + len(texts)
        text = np.repeat(np.arange(len(texts)), some.value_lengths().to_numpy(zero_copy_only=False))
        place, size, bucket, large = (column.to_numpy(zero_copy_only=False) for column in some.flatten().flatten())
        times = np.where(large, size, 1)
        one = np.repeat(np.arange(len(text)), times)
        text, place = text[one], place[one] + np.arange(len(one)) - np.repeat(np.cumsum(times) - times, times)
        data, starts, ends, first = word_bounds(texts)
        head = first[text] + place
        begin, end = starts[head], ends[head + np.where(large, 1, size)[one] + window - 2]
        key = ByteRanges(data).of(begin, end)
        yield data, own[text], place, np.where(large[one], mixed(key).view(np.int64), bucket[one]), key, begin, end


def _packed_rows(window: int):
    """Map documents to distinct packed strings with the smallest and largest
    document that has each."""
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for data, doc, _, bucket, key, begin, end in _strings(part, window):
                order = np.argsort(key, kind="stable")
                head = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
                one = order[head]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[one]), pa.array(key[one].view(np.int64)),
                    pa.array([data[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist(), strict=True)], pa.binary()),
                    pa.array(np.minimum.reduceat(doc[order], head)), pa.array(np.maximum.reduceat(doc[order], head)),
                ], ["bucket", "key", "packed", "first", "last"])
    return rows


def _first_documents(window: int):
    """Map buckets, in order, to the first document of each window of those
    packed strings that hold a window repeated from an earlier document."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        bucket, key, first, last = (table[c].to_numpy() for c in ("bucket", "key", "first", "last"))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1])
        head = np.flatnonzero(new)
        first, last = np.minimum.reduceat(first, head), np.maximum.reduceat(last, head)
        strings = table["packed"].take(pa.array(head)).combine_chunks()
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.chunk(0)
        offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        spaces = np.flatnonzero(data == 32)
        ends = np.sort(np.concatenate([spaces, offsets[1:]]))
        words = np.diff(np.searchsorted(ends, offsets[1:], side="right"), prepend=0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        begin = np.cumsum(words) - words
        starts[begin] = offsets[:-1]
        owner = np.repeat(np.arange(len(words)), words)
        at = np.flatnonzero(np.arange(len(ends)) + window <= (begin + words)[owner])
        owner, a, b = owner[at], starts[at], ends[at + window - 1]
        one, two = ByteRanges(data).of(a, b) ^ mixed(bucket[head].view(np.uint64))[owner], ByteRanges(data, 1).of(a, b)
        order = np.argsort(one)
        group = np.flatnonzero(np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)))
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(first[owner[order]], group), np.diff(np.append(group, len(order))))
        size = words - window + 1
        edge = np.cumsum(size) - size
        wanted = np.minimum.reduceat(least, edge) < last
        kept = np.repeat(wanted, size)
        return pa.RecordBatch.from_arrays([
            pa.array(bucket[head][wanted]), pa.array(key[head][wanted]),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size[wanted])), pa.int32()), pa.array(least[kept])),
        ], ["bucket", "key", "firsts"])

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for part in parts:
            if not part.num_rows:
                continue
            held.append(part)
            size += part.nbytes
            if size < 1 << 21:
                continue
            table = pa.Table.from_batches(held)
            bucket = table["bucket"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if cut:
                yield solve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held) if cut else 0
        if held:
            yield solve(pa.Table.from_batches(held))
    return rows


def _occurrences(window: int):
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, doc, place, bucket, key, _, _ in _strings(part, window):
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(key.view(np.int64)), pa.array(doc),
                                                  pa.array(place.astype(np.int32))], ["bucket", "key", "doc_id", "place"])
    return rows


def repeated_windows(docs: DataFrame, window: int = WINDOW, large: int = 1 << 17) -> DataFrame:
    """(doc_id, places): the first words of those windows of each document that
    also start in a document with a smaller doc_id.

    Only the places of runs are compared at first; strings travel for buckets
    that two documents share.  A bucket of more than ``large`` runs, such as that
    of a phrase which many texts contain, is dealt out window by window."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    runs = texts.mapInArrow(_runs(window), "bucket long, doc_id long, place int, size int")
    shared = save(runs.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                  .where("first < last").select("bucket", (F.col("n") > large).alias("large")), "shared-buckets")
    wanted = (runs.join(shared, "bucket").groupBy("doc_id")
              .agg(F.collect_list(F.struct("place", "size", "bucket", "large")).alias("runs")))
    chosen = save(texts.join(wanted, "doc_id"), "texts-in-shared-buckets")
    packed = chosen.mapInArrow(_packed_rows(window), "bucket long, key long, packed binary, first long, last long")
    firsts = save(packed.repartition("bucket").sortWithinPartitions("bucket", "key")
                  .mapInArrow(_first_documents(window), "bucket long, key long, firsts array<long>"), "window-firsts")
    found = chosen.mapInArrow(_occurrences(window), "bucket long, key long, doc_id long, place int")
    earlier = F.filter(F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), i + F.col("place"))),
                       lambda place: place.isNotNull())
    return save(found.join(firsts, ["bucket", "key"]).select("doc_id", earlier.alias("places"))
                .where(F.size("places") > 0)
                .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")), "repeated-windows")


def remove_repeats(docs: DataFrame, window: int = WINDOW, respace: bool = True) -> DataFrame:
    """``docs`` with every word removed that is covered by a window which also
    starts in a document with a smaller doc_id.

    ``docs`` has an integer doc_id and text; other columns stay as they are.
    The text becomes the kept words joined by one space (without ``respace``,
    only where words were removed); n_words and n_removed are added (and replace columns of those names).  Words are runs free of
    ASCII white space, compared unchanged.  All windows are judged on the input.
    A null text stays null, with no words; a document with fewer words than a
    window, or with a null doc_id, keeps all of them.  Rows that repeat a doc_id
    must be copies; they are never repeats of one another."""
    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, places, strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            total, removed = len(words), 0
            if starts is not None and len(starts):
                edges = np.zeros(total + 1, np.int64)
                starts = np.unique(starts)
                edges[starts] += 1
                edges[starts + window] -= 1
                left = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                removed = total - len(left)
                words = [words[k] for k in left.tolist()]
            if text is not None and (respace or removed):
                text = b" ".join(words).decode("utf-8", "surrogatepass")
            out.append((text, total, removed))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # Other columns travel in a struct, where no name can clash.
    rows = docs.select("doc_id", "text", F.struct(*names).alias("row"))
    joined = (rows.join(repeated_windows(docs, window), "doc_id", "left")
              # Otherwise a filter on its columns would process every text a second time, in further Python workers.
              .select("row", kept.asNondeterministic()("text", "places").alias("kept")))
    return joined.select(*[F.col("kept.text") if c == "text" else F.col("row")[c].alias(c) for c in names],
                         "kept.n_words", "kept.n_removed")


def deduplicate_documents(spark, data_dir: str) -> DataFrame:
    """Word counts and the digest of what stays of every document after
    removing word sequences that an earlier document has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
