"""Calendar histograms and statistics over matching children.

Counts are aggregated per bucket first (a small table with one row per
non-empty bucket); the dense calendar between the first and last bucket is
generated from that small table and left-joined, so gaps read as zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_bucket, epoch_millis

_STEP = {"day": "interval 1 day", "month": "interval 1 month", "year": "interval 1 year"}


def _dense(buckets: DataFrame, unit: str) -> DataFrame:
    """Fill the calendar between the first and last bucket.  The per-bucket
    table has one row per non-empty calendar unit (bounded by the time span,
    not by the data), so it is gathered into one map and the dense calendar is
    read from it in a single projection, without a join."""
    values = [c for c in buckets.columns if c != "bucket"]
    span = buckets.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"),
                       F.map_from_entries(F.collect_list(F.struct("bucket", F.struct(*values)))).alias("m"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        "m", F.explode(F.sequence("lo", "hi", F.expr(_STEP[unit]))).alias("bucket"))
    return calendar.select("bucket", *[F.element_at("m", F.col("bucket"))[v].alias(v) for v in values])


def date_histogram(rows: DataFrame, ts_col: str, unit: str) -> DataFrame:
    """(key_as_string, key, doc_count) per UTC calendar ``unit`` of ``ts_col``,
    from the first to the last non-empty bucket."""
    counts = (rows.where(F.col(ts_col).isNotNull())
              .groupBy(calendar_bucket(F.col(ts_col), unit).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("doc_count")))
    dense = _dense(counts, unit)
    return dense.select(F.date_format("bucket", "yyyy-MM-dd").alias("key_as_string"),
                        epoch_millis("bucket").alias("key"),
                        F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"))


def stats_columns(value: str):
    v = F.col(value).cast("double")
    return [F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("avg"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("sum")]


def date_histogram_stats(rows: DataFrame, ts_col: str, unit: str, value: str) -> DataFrame:
    """Like ``date_histogram`` with count, min, max, avg and sum of ``value``
    per bucket (an empty bucket has count 0, sum 0 and NULL otherwise)."""
    per = (rows.where(F.col(ts_col).isNotNull())
           .groupBy(calendar_bucket(F.col(ts_col), unit).alias("bucket"))
           .agg(F.count(F.lit(1)).alias("doc_count"), *stats_columns(value)))
    dense = _dense(per, unit)
    return dense.select(F.date_format("bucket", "yyyy-MM-dd").alias("key_as_string"),
                        epoch_millis("bucket").alias("key"),
                        F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "min", "max", "avg",
                        F.coalesce("sum", F.lit(0.0)).alias("sum"))


def stats(rows: DataFrame, value: str) -> DataFrame:
    """One row: count, min, max, avg and sum of ``value`` (a plain aggregate,
    so empty input still gives its row)."""
    return rows.agg(*stats_columns(value)).select(F.col("count").cast("bigint"), "min", "max", "avg", "sum")
