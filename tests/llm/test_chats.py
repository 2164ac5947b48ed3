"""Formatting of invented conversations and reading them back."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from repolens.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, stretch string"
#: Made-up fragments: control strings, whole and half, and escapes of them.
FRAGMENTS = ["<|end|>", "<\\|end|>", "<|", "<", "[", "\\", "|", "[INST]", "[/INST]", "[\\INST]", "<s>", "</s>", "<<SYS>>",
             "<|turn|>", "assistant", "<|says|>", "\n", " ok ", "é"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12), st.lists(st.sampled_from(FRAGMENTS), max_size=12))
def test_escapes_are_reversible(role, text):
    role, text = "".join(role), "".join(text)
    formatted = f"{chats.TURN}{chats.escape(role)}{chats.SAYS}{chats.escape(text)}{chats.END}"
    assert chats.read_turns(formatted * 2) == [(role, text)] * 2
    assert not any(mark in chats.escape(text) for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def invented():
    """Made-up conversations, one of them over several stretches."""
    rng = random.Random(8)
    rows = []
    for conv, length in [(k, rng.randint(1, 12)) for k in range(40)] + [(100, 2500), (101, 1030)]:
        for turn in range(length):
            role = "system" if turn == 0 and conv % 3 else ("assistant" if turn % 2 else "user")
            rows.append((conv, turn, role, " ".join(rng.choices(["lorem", "ipsum", "<|end|>", "[INST]"], k=rng.choice([1, 9, 60]))), "x"))
    rows += [(200, 0, None, None, "x"), (200, None, "assistant", "", "x"), (200, 0, None, None, "x"), (200, 5000, "assistant", "far", "x"),
             (None, 1, "assistant", "no id", "x"), (201, 0, "assistant", "word " * 3000, "x"), (201, 1, "assistant", "next", "x")]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(5).cache()


def test_digests_equal_the_input(table):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in invented():
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = {r.conv_id: r for r in chats.summarize(chats.format_conversations(table, budget=300, history=80)).collect()}
    assert found.keys() == turns.keys()
    for conv, rows in turns.items():
        rows.sort()
        said = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        learned = "".join(text for _, role, text in rows if role == "assistant")
        assert found[conv][1:5] == (len(rows), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                                    hashlib.sha256(learned.encode()).hexdigest())


def test_windows_keep_budget_system_turn_and_history(table):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    windows = chats.format_conversations(table, budget=700, history=300).collect()
    for row in windows:
        turns = chats.read_turns(row.text)
        parts = [part + chats.END for part in row.text.split(chats.END)[:-1]]
        assert len(turns) == len(parts) == row.n_turns
        sizes = chats.token_counts(parts, ranks)
        assert sum(sizes) == row.n_tokens
        opened = row.conv_id in (100, 101) and row.conv_id % 3 > 0
        assert row.n_tokens <= 700 or row.n_turns - row.n_repeated == 1
        if opened and row.n_repeated:
            assert turns[0][0] == "system"
        assert sum(sizes[int(turns[0][0] == "system"):row.n_repeated]) <= 300
        assert [row.text[s.start:s.start + s.length] for s in row.loss] == [
            chats.escape(text) for role, text in turns[row.n_repeated:] if role == "assistant"]
    long = [row for row in windows if row.conv_id == 100]
    assert {row.stretch for row in long} == {0, 1, 2}
    assert all(row.n_repeated >= 2 for row in long if (row.stretch, row.window) in ((1, 0), (2, 0)))


def test_window_choice():
    # Five turns of 10 tokens with answers at 1 and 3; turn 0 is the system turn.
    answers = [False, False, True, False, True]
    assert list(chats.choose_windows([10] * 5, answers, True, 0, 40, 10)) == [(0, 0, 3), (2, 3, 5)]
    assert list(chats.choose_windows([10] * 5, answers, False, 0, 1000, 10)) == [(0, 0, 5)]
    assert list(chats.choose_windows([10, 99, 10], [False] * 3, True, 0, 40, 10)) == [(0, 0, 1), (1, 1, 2), (2, 2, 3)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chats.summarize(chats.format_conversations(empty)).count() == 0
