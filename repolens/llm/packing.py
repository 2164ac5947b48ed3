"""Packing of tokenized documents into sequences of bounded length.

Documents are tokenized where they lie; only the lengths of their pieces are
shuffled, in groups of bounded size.  Within a group the longest pieces come
first, and each goes to the open sequence with the least sufficient space.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.prefix_tables import PrefixTables, gathered
from repolens.llm.texts import batches, slices
from repolens.storage import save

#: A Latin word with punctuation around it: the tokenizer folds its case and
#: encodes the three parts separately.
_MARK = r"[!-&(-/:-@\[-`{-~]*"
_PLAIN = rf"\A(?P<before>{_MARK})(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<after>{_MARK})\z"
#: Texts of more characters are encoded in parts.
LONG = 1 << 20
#: Characters of texts that are encoded together.
GROUP = 1 << 21


def word_tables(path: str) -> PrefixTables:
    """Tables of a tokenizer file whose merges end words with ``</w>``: a byte
    that ends a word is another symbol (256 higher) than the byte elsewhere."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids = model["vocab"]
    # The file writes printable bytes as they are, and the others from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    tokens: list[tuple[int, ...]] = [()] * (512 + len(merged))
    for byte, letter in letters.items():
        tokens[ids[letter]], tokens[ids[letter + "</w>"]] = (byte,), (byte + 256,)
    halves, merges = np.full((len(tokens), 2), -1), {}
    for a, b in merged:
        left, right, whole = ids[a], ids[b], ids[a + b]
        tokens[whole] = tokens[left] + tokens[right]
        halves[whole] = left, right
        merges[left, right] = whole
    return PrefixTables(tokens, halves, merges)


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The tokenizer never joins across white space, so equal runs of other
    characters are encoded once for a group of texts: Latin words and
    punctuation by tables, the rest by the tokenizer itself.  Up to ``KEPT`` runs
    that a group has more than once are remembered for later groups; most others
    never come again.  Runs are split, told apart and remembered as Arrow arrays,
    so only new ones become Python objects."""

    KEPT = 1 << 18

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.tables = Tokenizer.from_file(path), word_tables(path)
        self.tokenizer.encode_special_tokens = True
        self.places = pd.arrays.ArrowExtensionArray(pa.array([], pa.large_string()))
        self.tokens, self.counts = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different runs side by side, and how many each has."""
        short = pc.if_else(pc.less_equal(pc.binary_length(runs), 100), runs, pa.scalar(None, runs.type))
        found = pc.extract_regex(short, _PLAIN)
        plain = found.is_valid()
        parts = pa.concat_arrays([pc.utf8_lower(part) for part in found.filter(plain).flatten()]).dictionary_encode()
        pieces = parts.dictionary.cast(pa.large_binary()).to_pylist()
        tokens, starts, counts = self.tables.encode_all(pieces, last_symbol=256)
        others = runs.filter(pc.invert(plain)).to_pylist()
        own = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        # Each run has three parts; the last entry stands for a part that it doesn't have.
        starts = np.concatenate([starts, len(tokens) + np.cumsum(sizes) - sizes, [0]])
        counts = np.concatenate([counts, sizes, [0]])
        tokens = np.concatenate([tokens, np.fromiter(chain.from_iterable(own), np.int64, sizes.sum())]).astype("<u4")
        table, plain = np.full((len(runs), 3), len(counts) - 1), plain.to_numpy(zero_copy_only=False)
        table[plain] = parts.indices.to_numpy().reshape(3, -1).T
        table[~plain, 0] = len(pieces) + np.arange(len(own))
        order = table.ravel()
        return gathered(tokens, starts[order], counts[order]), counts[table].sum(axis=1)

    def _group(self, texts: list[str]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        ends, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
        # ASCII folds one to one, so it can be folded before runs are compared.
        runs = coded.dictionary
        folded = pc.if_else(pc.string_is_ascii(runs), pc.ascii_lower(runs), runs).dictionary_encode()
        order = folded.indices.to_numpy()[coded.indices.to_numpy()]
        runs, known = folded.dictionary, pa.array(self.places)
        places = pc.index_in(runs, value_set=known)
        fresh = runs.filter(places.is_null())
        tokens, counts = (np.concatenate(both) for both in zip((self.tokens, self.counts), self._runs(fresh), strict=True))
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(known) + np.arange(len(fresh))
        order = places[order]
        starts = np.cumsum(counts) - counts
        bounds = np.concatenate([[0], np.cumsum(counts[order])])[ends].tolist()
        flat = gathered(tokens, starts[order], counts[order])

        often = np.flatnonzero(np.bincount(order, minlength=len(counts))[len(known):] > 1)[:self.KEPT - len(known)]
        if len(often):
            kept = np.concatenate([np.arange(len(known)), len(known) + often])
            self.places = pd.arrays.ArrowExtensionArray(pa.concat_arrays([known, fresh.take(pa.array(often))]))
            self.tokens, self.counts = gathered(tokens, starts[kept], counts[kept]), counts[kept]
        return [flat[low:high].tobytes() for low, high in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text (null: none)."""
        for group in batches(texts, GROUP):
            short = iter(self._group([text for text in group if len(text) <= LONG]))
            for text in group:
                yield next(short) if len(text) <= LONG else b"".join([self._group([part])[0] for part in slices(text)])


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1, ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document: doc_id, piece
    (from 0), start, length, ids_crc32 and, if asked for, the token ids.

    Every document ends with the token ``end``; a null text is an empty one.
    Only documents longer than ``length`` are cut."""
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = chunk_encoder(tokenizer).encode, np.array([end], "<u4").tobytes()
        for part in parts:
            out = []
            texts = (text.as_py() for text in part.column(1))
            for doc, data in zip(part.column(0).to_pylist(), encode(texts), strict=True):
                data += last
                for k in range(0, len(data), 4 * length):
                    piece = data[k:k + 4 * length]
                    out.append((doc, k // (4 * length), k // 4, len(piece) // 4, zlib.crc32(piece))
                               + ((np.frombuffer(piece, "<u4").astype(np.int32),) if ids else ()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)
        pa.default_memory_pool().release_unused()

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def best_fit(lengths: np.ndarray, capacity: int, most_open: int) -> tuple[np.ndarray, np.ndarray]:
    """Online best fit with a bounded number of open bins: bin and offset of
    each length, in the order given.

    Open bins are kept by their free space, and a bit set holds which amounts of
    free space occur; the lowest bit from the length on is the best fit.  When
    too many bins are open, the fullest one closes."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs, opened, next_bin = 0, 0, 0
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        fitting = occurs >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            place = free[space].pop()
            if not free[space]:
                occurs ^= 1 << space
            opened -= 1
        else:
            space, place = capacity, next_bin
            next_bin += 1
        bins[k], offsets[k] = place, capacity - space
        if space > length:
            free[space - length].append(place)
            occurs |= 1 << (space - length)
            opened += 1
            if opened > most_open:
                fullest = (occurs & -occurs).bit_length() - 1
                free[fullest].pop()
                if not free[fullest]:
                    occurs ^= 1 << fullest
                opened -= 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 4096, most_open: int = 2048, group: int = 8192) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies in a
    sequence of at most ``capacity`` tokens, without gaps from offset 0.

    ``pieces`` has doc_id, piece and length; other columns stay.  They are
    packed in groups of about ``group`` pieces, each in one task; a group leaves
    about one sequence that isn't full.  Repeated rows are packed once each."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = save(pieces.select(names), "token-pieces")
    groups = max(1, math.ceil(pieces.count() / group))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, rows["offset"] = best_fit(rows["length"].to_numpy(), capacity, most_open)
        rows["sequence_id"] = rows["_group"] * (1 << 32) + bins
        return rows.drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, f"{schema}, offset long, sequence_id long"))


def pack_documents(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens.

    ``tokenizer`` is a tokenizer file; the default is word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_corpus(docs, tokenizer)


def pack_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Placement of the pieces of ``docs``; see :func:`pack_documents`."""
    import os

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
