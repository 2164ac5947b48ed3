"""Importance resampling against a plain version on small invented texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from repolens.llm import resampling

SCHEMA = "doc_id long, text string, rank string, segment string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain(docs, target, buckets, share, least_words, seed):
    """The same result, computed in one place."""
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for text in texts for f in features(text)[1])

    s, t = counts(text for _, text in docs), counts(target)
    total_s, total_t = s.total() + buckets, t.total() + buckets
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
                     for b in (crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, n_words >= least_words))
    order = sorted((-score, doc_id) for doc_id, _, _, score, able in rows if able)
    rank = {doc_id: k for k, (_, doc_id) in enumerate(order[:len(order) * share[0] // share[1]], 1)}
    return {(*row[:4], rank.get(row[0])) for row in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÉdé1", k=rng.randint(1, 5))) for _ in range(200)]
    rows = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.choice([2, 19, 20, 80]))) for _ in range(300)]
    rows[7] = rows[8] = rows[9]
    return [*rows, None, "", " ... ", "Ａ Ünder_score ÀB[c]", "word " * 5000]


def test_equals_plain_version(spark, texts):
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(*row, "x", "y") for row in docs], SCHEMA).repartition(5)
    target = spark.createDataFrame([(text,) for text in [*texts[::9], None]], "text string")
    found = resampling.resample(table, target, share=(20, 100), buckets=97, least_words=20, seed=3)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == plain(docs, texts[::9], 97, (20, 100), 20, 3)


def test_ranks_across_segments(spark):
    """Many segments, equal scores and repeated rows give gapless exact ranks."""
    rng = random.Random(1)
    rows = [(k, rng.randrange(40), k % 10 > 0) for k in range(3000)]
    rows += [(5, rows[5][1], True)] * 4
    table = spark.createDataFrame(rows, "doc_id long, score long, drawable boolean").repartition(6)
    n = sum(row[2] for row in rows)
    found = resampling.ranked(table, n, (1, 2), segment_rows=100).collect()
    order = sorted((-score, doc_id) for doc_id, score, able in rows if able)
    assert sorted((r["rank"], r.doc_id) for r in found if r["rank"]) == [
        (k, doc_id) for k, (_, doc_id) in enumerate(order[:n // 2], 1)]
    assert len(found) == len(rows)


def test_regular_splitters_give_even_segments(spark):
    keys = spark.range(20_000).selectExpr("id * 7919 % 20011 as down", "id as doc_id").repartition(7)
    cuts = resampling.splitters(keys, 20_000, 10)
    places = sorted(row.down for row in keys.collect())
    bounds = [0, *[sum(p <= down for p in places) for down, _ in cuts], 20_000]
    assert len(cuts) == 9 and max(b - a for a, b in zip(bounds, bounds[1:], strict=False)) < 2600


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c " * 20)], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    assert [r["rank"] for r in resampling.resample(some, empty).collect()] == [None]
    assert [r["rank"] for r in resampling.resample(some, empty, share=(1, 1)).collect()] == [1]
