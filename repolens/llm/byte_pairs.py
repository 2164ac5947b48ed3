"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that can end its
encoding.  That token is the one whose predecessor (the last token of the
shorter prefix) may stand before it.  The table of last tokens encodes the
piece, grows with an append, and stays valid up to an edit.  Texts fill the
tables of all their new pieces together.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.prefix_tables import PrefixTables, gathered
from repolens.llm.texts import batches, slices

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters are encoded in parts.
LONG = 1 << 20


class PrefixEncoder:
    """Encoder for one table of ranks (token bytes to id; all 256 single bytes
    are tokens, and a lower id merges first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[bytes, tuple[list[bytes], list[bytes]]] = {}
        self._valid: dict[tuple[bytes, bytes], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge made ``token``."""
        own, parts = self.ranks[token], [bytes([b]) for b in token]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, own) for a, b in zip(parts, parts[1:], strict=False)]
            at = merges.index(min(merges))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edges(self, token: bytes) -> tuple[list[bytes], list[bytes]]:
        """The tokens at the left and at the right edge while ``token`` forms,
        from a single byte to the whole token."""
        if token not in self._edges:
            if len(token) == 1:
                self._edges[token] = ([token], [token])
            else:
                left, right = self._halves(token)
                self._edges[token] = ([*self.edges(left)[0], token], [*self.edges(right)[1], token])
        return self._edges[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of both together keeps them apart: at no time
        is the merge across their border due before the next merge inside."""
        key = (left, right)
        if key not in self._valid:
            if len(self._valid) > 1_000_000:
                self._valid.clear()
            self._valid[key] = self._stay_apart(self.edges(left)[1], self.edges(right)[0])
        return self._valid[key]

    def _stay_apart(self, before: list[bytes], after: list[bytes]) -> bool:
        i = j = 0
        never = len(self.ranks) + 1
        while True:
            across = self.ranks.get(before[i] + after[j], never)
            grow_left = self.ranks[before[i + 1]] if i + 1 < len(before) else never
            grow_right = self.ranks[after[j + 1]] if j + 1 < len(after) else never
            if across < grow_left and across <= grow_right and across != never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def extend(self, piece: bytes, last: list[bytes]) -> list[bytes]:
        """Complete the table of last tokens of ``piece``; ``last`` holds those
        of a prefix (an empty list to start).  After an edit, pass the part of
        the table before it."""
        ranks, valid = self.ranks, self._valid
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in ranks:
                    if start:
                        fits = valid.get((last[start - 1], token))
                        if fits is None:
                            fits = self.may_follow(last[start - 1], token)
                        if not fits:
                            continue
                    last.append(token)
                    break
        return last

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, at, out = self.extend(piece, []), len(piece), []
        while at:
            out.append(self.ranks[last[at - 1]])
            at -= len(last[at - 1])
        return out[::-1]

    def tables(self) -> PrefixTables:
        """The same encoder for many pieces at once."""
        ranks, tokens = self.ranks, [self.tokens[rank] for rank in range(len(self.ranks))]
        halves = np.array([[ranks[half] for half in self._halves(token)] if len(token) > 1 else [-1, -1] for token in tokens])
        splits = ((token[:k], token[k:], rank) for rank, token in enumerate(tokens) for k in range(1, len(token)))
        merges = {(ranks[a], ranks[b]): rank for a, b, rank in splits if a in ranks and b in ranks}
        return PrefixTables(tokens, halves, merges)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> PrefixEncoder:
    """Encoder of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class TextEncoder:
    """Encodes whole texts; equal pieces of a group of texts are encoded once."""

    def __init__(self, path: str, longest: int = 256):
        import regex

        self.encoder, self.split, self.longest = load(path), regex.compile(PATTERN), longest
        self.tables = self.encoder.tables()
        self.tokens = [self.encoder.tokens[rank] for rank in range(len(self.encoder.tokens))]
        self.decimals = [b"%d" % rank for rank in range(len(self.tokens))]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        pieces, ends = [], []
        for text in texts:
            pieces += self.split.findall(text)
            ends.append(len(pieces))
        index = {piece: k for k, piece in enumerate(dict.fromkeys(pieces))}
        data = [piece.encode("utf-8", "replace") for piece in index]
        tokens, starts, counts = self.tables.encode_all([piece if len(piece) <= self.longest else b"" for piece in data])
        more: list[int] = []
        for k in [k for k, piece in enumerate(data) if len(piece) > self.longest]:
            own = self.encoder.encode(data[k])
            starts[k], counts[k] = len(tokens) + len(more), len(own)
            more += own
        tokens = np.concatenate([tokens, np.array(more, np.int64)])
        which = np.fromiter(map(index.__getitem__, pieces), np.int64, len(pieces))
        bounds = np.concatenate([[0], np.cumsum(counts[which])])[[0, *ends]].tolist()
        flat = gathered(tokens, starts[which], counts[which]).tolist()
        return [flat[low:high] for low, high in zip(bounds, bounds[1:], strict=False)]

    def digests(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str, str]]:
        """Token count and digests of the decimal ids and of the decoded bytes
        of each text (null: empty).  Very long texts go in parts."""
        for group in batches(texts):
            short = iter(self.ids([text for text in group if len(text) <= LONG]))
            for text in group:
                yield self._digest([next(short)] if len(text) <= LONG else (self.ids([part])[0] for part in slices(text)))

    def _digest(self, parts: Iterable[list[int]]) -> tuple[int, str, str]:
        total, digest, decoded = 0, hashlib.sha256(), hashlib.sha256()
        for ids in parts:
            if total and ids:
                digest.update(b" ")
            total += len(ids)
            digest.update(b" ".join(map(self.decimals.__getitem__, ids)))
            decoded.update(b"".join(map(self.tokens.__getitem__, ids)))
        return total, digest.hexdigest(), decoded.hexdigest()


@lru_cache(maxsize=2)
def _text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encoded(text: Column, ranks: str) -> Column:
    """Struct of the token ids of a text and the text decoded from them (null:
    empty)."""
    @F.pandas_udf("ids array<int>, decoded binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        known = _text_encoder(ranks)
        rows = [ids for group in batches(texts) for ids in known.ids(group)]
        decoded = [b"".join(map(known.tokens.__getitem__, ids)) for ids in rows]
        return pd.DataFrame({"ids": rows, "decoded": decoded})

    return encode(text)


def encode_documents(spark, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the decoded bytes of
    every document.

    ``ranks`` is a rank file; the default is byte_bpe_50k.tiktoken in the folder
    that the environment variable TOKENIZER_DIR names."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        known = _text_encoder(path)
        return pd.DataFrame(list(known.digests(texts)),
                            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
