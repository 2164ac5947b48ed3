"""Size-bounded chunks against a sequential statement of the rule."""

import random

from repolens.operators.chunks import size_bounded_chunks


def sequential(sizes, limit):
    out, chunk, total = [], 0, 0
    for s in sizes:
        out.append(chunk)
        total += s
        if total >= limit:
            chunk, total = chunk + 1, 0
    return out


def test_matches_sequential_rule(spark, scratch_dir):
    rng = random.Random(7)
    for case, (n, limit) in enumerate([(1, 10), (40, 50), (200, 120), (300, 1000)]):
        sizes = [rng.choice([1, 2, 5, 30, 80, 200]) for _ in range(n)]
        df = spark.createDataFrame([(i * 3, s) for i, s in enumerate(sizes)], "position bigint, bytes bigint")

        def materialize(name, d, case=case):
            path = f"{scratch_dir}/c{case}/{name}"
            d.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        got = [r.chunk for r in size_bounded_chunks(df, limit, materialize).orderBy("position").collect()]
        assert got == sequential(sizes, limit)
