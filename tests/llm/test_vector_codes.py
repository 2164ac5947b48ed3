"""Vector codes against a plain version that compares every part with every entry."""

import numpy as np
import pytest

from repolens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(ids, vectors, parts, entries, rounds, scale=256):
    x = np.floor(np.array(vectors, np.float32).astype(float) * scale).astype(np.int64)
    x = x[np.argsort(ids)].reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        away = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = nearest()
        for p in range(parts):
            for e in set(code[:, p].tolist()):
                own = x[code[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    code, error = nearest()
    return dict(zip(sorted(ids), zip([bytes(c) for c in code.astype(np.uint8)], error.tolist(), strict=True), strict=True)), books


@pytest.mark.parametrize("rounds", [0, 1, 2, 6])
def test_equals_plain_version(spark, rounds):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = np.round(centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 16)) * 0.2, 2)  # many equal distances
    x[300:340] = x[0]
    ids = rng.permutation(5000)[:700]
    odd = [(9001, None, 1, ""), (9002, [float("nan")] * 16, 1, ""), (9003, [None] + [1.0] * 15, 1, ""),
           (9004, [float("inf")] * 16, 1, ""), (9005, [1.0] * 8, 1, ""), (9006, [], 1, "")]
    rows = [(int(i), v.tolist(), int(i) % 3 or None, "clash") for i, v in zip(ids, x, strict=True)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    coded, books = vector_codes.compress(table, parts=4, entries=32, rounds=rounds)
    codes, expected = plain(ids.tolist(), x.tolist(), 4, 32, rounds)
    assert (books == expected).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes
    assert coded.columns == ["vec_id", "label", "code", "error"]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, 1, ""), (2, [0.25] * 8, None, ""), (2, [0.25] * 8, None, "")], SCHEMA)
    coded, books = vector_codes.compress(few, parts=4, entries=64)
    assert books.shape == (4, 3, 2) and [r.error for r in coded.collect()] == [0, 0, 0]
    coded, books = vector_codes.compress(few.limit(0), parts=4)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(few, parts=3)
