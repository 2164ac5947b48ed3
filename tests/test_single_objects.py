"""Lines count as valid only when they are exactly one JSON object."""

from pyspark.sql import functions as F

from repolens.functions.columns import single_json_object
from repolens.operators.search import top_hits
from repolens.sources.dump import repair_escaped_json


def test_trailing_text_is_not_an_object(spark):
    rows = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{"a":1} junk', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"w":{}',
            '[1]', "null", "", '{"a":', None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "k int, t string")
    found = table.where(single_json_object(F.col("t")).isNotNull())
    assert sorted(r.k for r in found.collect()) == [0, 1]


def test_repaired_documents(spark):
    lines = [b'{"id":7,"name":"a\\\\"b"}', b'{"id":8,"name":"\xffc"}', b'{"id":9} junk', b'{"id":1,"n":1,"n":2}']
    dump = spark.createDataFrame([(k, bytearray(t)) for k, t in enumerate(lines)], "position long, line binary")
    found = {r.position: (r.repository_id, r.ok) for r in repair_escaped_json(dump).collect()}
    assert found == {0: (7, True), 1: (8, True), 2: (None, False), 3: (1, True)}


def test_nearly_equal_scores_are_ties(spark):
    hits = spark.createDataFrame([(1, 20, 10.0), (1, 10, 9.999999999999998), (1, 30, 1.000000004), (1, 25, 1.0)],
                                 "request_id long, repository_id long, score double")
    best = top_hits(hits, spark.createDataFrame([(1, 10)], "request_id long, size int"))
    assert [r.repository_id for r in best.orderBy("rank").collect()] == [10, 20, 30, 25]
