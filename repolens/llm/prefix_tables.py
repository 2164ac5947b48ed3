"""Tables of last tokens for many pieces at once.

The encoding of every prefix of a piece ends with exactly one token: the one
that may stand behind the last token of the shorter prefix.  All pieces advance
together, one symbol at a time, so each step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Slots of the table that remembers which tokens may follow each other.
_SLOTS_LOG = 20


class PrefixTables:
    """``tokens`` holds each token's symbols (numbers below 2**10), by its rank:
    lower ranks merge first.  ``halves`` holds the two tokens that merge into
    each (-1 for single symbols), and ``merges`` maps two neighbours to the token
    that they become."""

    def __init__(self, tokens: Sequence[Sequence[int]], halves: np.ndarray, merges: dict[tuple[int, int], int]):
        self.count = len(tokens)
        self._build_tree(tokens)
        pairs = np.array([a * self.count + b for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._merged = pairs[order], np.fromiter(merges.values(), np.int64, len(pairs))[order]
        self._left, self._right = self._edges(halves[:, 0]), self._edges(halves[:, 1])
        self._asked = np.full(1 << _SLOTS_LOG, -1, np.int64)
        self._answer = np.zeros(1 << _SLOTS_LOG, bool)

    def _build_tree(self, tokens: Sequence[Sequence[int]]) -> None:
        """Prefix tree of all tokens: (node, symbol) leads to a node, and a node
        may be a token."""
        steps: dict[int, int] = {}
        ends = []
        for token in tokens:
            node = 0
            for symbol in token:
                node = steps.setdefault(node << 10 | symbol, len(steps) + 1)
            ends.append(node)
        keys = np.fromiter(steps, np.int64, len(steps))
        order = np.argsort(keys)
        self._steps, self._nodes = keys[order], (order + 1).astype(np.int64)
        self._token = np.full(len(steps) + 1, -1, np.int64)
        self._token[ends] = np.arange(len(tokens))

    def _edges(self, half: np.ndarray) -> np.ndarray:
        """For each token the tokens at one of its edges while it forms, from a
        single symbol to the whole; ``count`` fills up the rows."""
        chain = [np.arange(self.count)]
        while (chain[-1] >= 0).any():
            chain.append(np.where(chain[-1] >= 0, half[chain[-1]], -1))
        edges = np.stack(chain[::-1], axis=1)
        order = np.argsort(edges < 0, axis=1, kind="stable")
        edges = np.take_along_axis(edges, order, axis=1)
        return np.where(edges < 0, self.count, edges).astype(np.int32)

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def _stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the merge across the border of two tokens is never due before
        the next merge inside one of them."""
        apart = np.ones(len(before), bool)
        rows = np.arange(len(before))
        i, j = np.zeros_like(rows), np.zeros_like(rows)
        while len(rows):
            a, b = before[rows], after[rows]
            across = self._find(self._pairs, self._merged, self._left_of(a, i) * self.count + self._right_of(b, j), self.count)
            grow_a, grow_b = self._left_of(a, i + 1), self._right_of(b, j + 1)
            joined = (across < grow_a) & (across <= grow_b) & (across < self.count)
            apart[rows[joined]] = False
            open_ = ~joined & ((grow_a < self.count) | (grow_b < self.count))
            first = grow_a <= grow_b
            rows, i, j = rows[open_], (i + first)[open_], (j + ~first)[open_]
        return apart

    def _left_of(self, token: np.ndarray, step: np.ndarray) -> np.ndarray:
        """What stands left of the border: the right edge of the token before."""
        return self._right[token, step].astype(np.int64)

    def _right_of(self, token: np.ndarray, step: np.ndarray) -> np.ndarray:
        return self._left[token, step].astype(np.int64)

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the encoding of two tokens' symbols keeps the two apart."""
        keys = before * self.count + after
        slots = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS_LOG)).view(np.int64)
        known, answer = self._asked[slots] == keys, self._answer[slots]
        if not known.all():
            fresh, where = np.unique(keys[~known], return_inverse=True)
            found = self._stay_apart(fresh // self.count, fresh % self.count)
            answer[~known] = found[where]
            # One key a slot: the key and its answer must be of the same pair.
            taken, one = np.unique(slots[~known], return_index=True)
            self._asked[taken], self._answer[taken] = keys[~known][one], found[where][one]
        return answer

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in order, and how many each piece has;
        ``symbols`` has one piece a row, of which the first ``sizes`` columns
        count."""
        if not sizes.any():
            return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
        rows, starts = np.nonzero(np.arange(symbols.shape[1]) < sizes[:, None])
        nodes, ends, found = np.zeros(len(rows), np.int64), starts.copy(), []
        while len(rows):
            nodes = self._find(self._steps, self._nodes, nodes << 10 | symbols[rows, ends], -1)
            ends = ends + 1
            there = nodes >= 0
            rows, starts, ends, nodes = rows[there], starts[there], ends[there], nodes[there]
            tokens = self._token[nodes]
            whole = tokens >= 0
            found.append((rows[whole], starts[whole], ends[whole], tokens[whole]))
            more = ends < sizes[rows]
            rows, starts, ends, nodes = rows[more], starts[more], ends[more], nodes[more]
        rows, starts, ends, tokens = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(ends.astype(np.uint16) if symbols.shape[1] < 1 << 16 else ends, kind="stable")
        rows, starts, tokens = rows[order], starts[order], tokens[order]
        bounds = np.searchsorted(ends[order], np.arange(1, symbols.shape[1] + 2))
        last = np.full((len(symbols), symbols.shape[1] + 1), -1, np.int64)
        begin = np.zeros_like(last)
        for end, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
            row, start, token = rows[low:high], starts[low:high], tokens[low:high]
            fits = start == 0
            later = np.flatnonzero(~fits)
            before = last[row[later], start[later]]
            fits[later] = self.may_follow(before, token[later])
            last[row[fits], end], begin[row[fits], end] = token[fits], start[fits]
        return self._collected(last, begin, sizes)

    @staticmethod
    def _collected(last: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the tables of all pieces from their ends to their starts."""
        rows, at, found = np.flatnonzero(sizes), sizes[sizes > 0], []
        while len(rows):
            found.append((rows, last[rows, at]))
            at = begin[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        rows, tokens = (np.concatenate(part)[::-1] for part in zip(*found, strict=True))
        return tokens[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(sizes))

    def encode_all(self, pieces: list[bytes], last_symbol: int = 0, group: int = 16_384) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of pieces whose symbols are their bytes: all tokens, and where
        each piece's begin and how many they are.  ``last_symbol`` is added to
        the last symbol of each piece.  Long pieces go in smaller groups."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        tokens, counts, low = [np.zeros(0, np.int64)], np.zeros(len(pieces), np.int64), 0
        while low < len(order):
            high = min(len(order), low + group)
            while high - low > 1 and (high - low) * sizes[order[high - 1]] > 64 * group:
                high = low + (high - low) // 2
            part = order[low:high]
            width = max(1, int(sizes[part[-1]]))
            data = b"".join([pieces[k].ljust(width, b"\0") for k in part.tolist()])
            symbols = np.frombuffer(data, np.uint8).reshape(-1, width).astype(np.int64)
            if last_symbol:
                filled = np.flatnonzero(sizes[part])
                symbols[filled, sizes[part][filled] - 1] += last_symbol
            found, counts[part] = self.encode(symbols, sizes[part])
            tokens.append(found)
            low = high
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(tokens), starts, counts


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after another."""
    return values[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
