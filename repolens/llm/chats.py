"""Formatting of conversations as training texts of bounded length.

A conversation becomes one or more windows of whole turns.  Prefix sums of the
turns' token counts choose each window: it opens with the conversation's system
turn, repeats a limited history for context, and goes on with as many new turns
as fit.  Only the assistant's new texts count in training: every one of them is
under the loss mask of exactly one window.

The template marks turns as ``<|turn|>role<|says|>text<|end|>``.  Control
strings inside roles and texts, of this template and of other common ones, get
a backslash after their first character, and one more if they have some there
already, so reading back restores every text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.byte_pairs import TextEncoder
from repolens.llm.texts import batches, slices
from repolens.storage import save

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of a control string.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_UNSAFE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)

#: Turn numbers in one stretch: longer conversations are formatted in stretches,
#: in different tasks.  So many turns before a stretch are at hand as history.
STRETCH, CONTEXT = 1024, 32
_NO_TURN = -(1 << 53)


def escape(text: str) -> str:
    return _UNSAFE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def _encoder(ranks: str) -> TextEncoder:
    return TextEncoder(ranks)


def token_counts(texts: list[str], ranks: str) -> list[int]:
    """Tokens of each text; very long texts are encoded in parts."""
    parts = [(k, part) for k, text in enumerate(texts) for part in slices(text)]
    counts, owners = [0] * len(texts), iter(parts)
    for group in batches(part for _, part in parts):
        for ids, (k, _) in zip(_encoder(ranks).ids(group), owners, strict=False):
            counts[k] += len(ids)
    return counts


def choose_windows(sizes: list[int], answers: list[bool], opening: bool, start: int, budget: int,
                   history: int) -> Iterator[tuple[int, int, int]]:
    """Windows over the turns from ``start`` on, as (first repeated turn, first
    new turn, end).  ``opening``: turn 0 is repeated in every window besides.

    A window ends after an answer if it holds one and isn't the last."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    new = start
    while new < len(sizes):
        room = budget - (sizes[0] if opening and new else 0)
        spare = max(0, min(history, room - sizes[new]))
        low = min(new, max(int(np.searchsorted(sums, sums[new] - spare)), int(opening and new > 0)))
        end = max(new + 1, int(np.searchsorted(sums, sums[low] + room, side="right")) - 1)
        if end < len(sizes):
            end = next((k + 1 for k in range(end - 1, new - 1, -1) if answers[k]), end)
        yield low, new, end
        new = end


def _stretches(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, stretch, kind, turn, role, text) from which each stretch of
    a conversation can be formatted alone.  Kind 2: its own turns, 1: turns just
    before it, 0: the conversation's system turn, if that lies farther back."""
    rows = turns.select("conv_id", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(_NO_TURN)).cast("long").alias("stretch"),
                        F.lit(2).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Few conversations have several stretches; Spark broadcasts these tables only if they are small.
    several = save(rows.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"))
                   .where("first < last").select("long_id", "first"), "long-conversations")
    long = rows.join(several, F.col("conv_id").eqNullSafe(F.col("long_id")))
    opening = save(long.where(F.col("stretch") == F.col("first")).groupBy("long_id", "first")
                   .agg(F.min(F.struct("turn", "role", "text")).alias("system")).where("system.role = 'system'"), "system-turns")
    carried = (rows.select("conv_id", "stretch").join(opening, F.col("conv_id").eqNullSafe(F.col("long_id")))
               .where("stretch > first").select("conv_id", "stretch", F.lit(0).alias("kind"), "system.*").distinct())
    context = rows.where((F.pmod("turn", F.lit(STRETCH)) >= STRETCH - CONTEXT)).join(
        several, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi").withColumns(
        {"stretch": F.col("stretch") + 1, "kind": F.lit(1)})
    return rows.unionByName(context).unionByName(carried)


def format_conversations(conversations: DataFrame, budget: int = 4096, history: int = 1024,
                         ranks: str | None = None) -> DataFrame:
    """Windows of all ``conversations`` (conv_id, turn, role, text): conv_id,
    stretch and window (their order), text, loss (start and length in characters
    of what counts in training), n_turns, n_repeated (how many turns at the
    window's begin an earlier window has as well) and n_tokens.

    A window has at most ``budget`` tokens, of which at most ``history`` are
    repeated turns besides the system turn.  Turns are never cut: one that
    doesn't fit makes a longer window of its own.  The first turn is repeated if
    its role is ``system``; texts of the role ``assistant`` count in training.

    Turns go by number, ties by role and text; null numbers come first, repeated
    rows stay, null roles and texts are empty, rows with a null conv_id form one
    conversation.  ``ranks`` is a rank file for counting tokens; the default is
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                        ("loss", pa.list_(span)), ("n_turns", pa.int32()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64())])

    def windows(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
        """``turns``: kind, role, rendered turn, tokens."""
        start = sum(kind < 2 for kind, *_ in turns)
        sizes, roles = [size for *_, size in turns], [role for _, role, _, _ in turns]
        # The conversation's first turn is here as a carried one or as the first of its own.
        first = turns[0][0] == 0 or (turns[0][0] == 2 and roles[0] == "system")
        answers = [role == "assistant" for role in roles]
        for k, (low, new, end) in enumerate(choose_windows(sizes, answers, first, start, budget, history)):
            chosen = [0] * (first and new > 0) + list(range(low, end))
            text, loss, at = [], [], 0
            for turn in chosen:
                rendered = turns[turn][2]
                if turn >= new and answers[turn]:
                    head = len(TURN) + len(escape(roles[turn])) + len(SAYS)
                    loss.append({"start": at + head, "length": len(rendered) - head - len(END)})
                text.append(rendered)
                at += len(rendered)
            yield (*key, k, "".join(text), loss, len(chosen), len(chosen) - (end - new), sum(sizes[turn] for turn in chosen))

    def formatted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

        for part in parts:
            ids, stretches, kinds, roles, texts = (part.column(name).to_pylist() for name in ("conv_id", "stretch", "kind", "role", "text"))
            rendered = [f"{TURN}{escape(role)}{SAYS}{escape(text)}{END}" for role, text in zip(roles, texts, strict=True)]
            out = []
            for *own, kind, role, text, size in zip(ids, stretches, kinds, roles, rendered, token_counts(rendered, path), strict=True):
                if own != key and held:
                    out += windows(key, held)
                    held = []
                key = own
                held.append((kind, role, text, size))
            yield batch(out)
        if held:
            yield batch(list(windows(key, held)))

    rows = _stretches(conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"))
    return (rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "kind", "turn", "role", "text")
            .mapInArrow(formatted, "conv_id long, stretch long, window int, text string, "
                                   "loss array<struct<start: long, length: long>>, n_turns int, n_repeated int, n_tokens long"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), unescape(said)) for role, said in _TURNS.findall(text)]


def summarize(windows: DataFrame) -> DataFrame:
    """What the formatted ``windows`` say, read back from their texts: for each
    conversation n_turns, turns_sha256 (of role, line end, text, line end for
    every turn), loss_chars and loss_sha256 (of all texts under the loss mask,
    without escapes) and formatted_chars (of all windows).

    A digest needs its texts in order, so each conversation passes through one
    task, window by window; nothing but the running digests is held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> tuple:
            return conv_id, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars

        conv_id, turns = None, None
        for part in parts:
            out = []
            for own, text, spans, repeated in zip(*(part.column(name).to_pylist() for name in ("conv_id", "text", "loss", "n_repeated")), strict=True):
                if turns is None or own != conv_id:
                    if turns is not None:
                        out.append(row())
                    conv_id, turns, loss, n_turns, n_loss, n_chars = own, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                new = read_turns(text)[repeated:]
                turns.update("".join(f"{role}\n{said}\n" for role, said in new).encode("utf-8", "surrogatepass"))
                learned = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in spans)
                loss.update(learned.encode("utf-8", "surrogatepass"))
                n_turns, n_loss, n_chars = n_turns + len(new), n_loss + len(learned), n_chars + len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [[]] * 6, kinds, strict=True)], names)
        if turns is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row(), kinds, strict=True)], names)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
            .select("conv_id", "text", "loss", "n_repeated")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
