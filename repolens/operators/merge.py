"""Conflict rules of the normalized tables, as aggregations over arrival order.

A table keeps, per key, the first arriving values of some columns and the last
arriving values of others.  Both are one ``groupBy`` with ``min_by`` /
``max_by`` over the arrival sequence; these aggregates combine partially on
the map side, so a hot key is reduced inside every task before the shuffle.
``max_by`` of a struct keeps a last value even when it is NULL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_rows(rows: DataFrame, key: str, first_cols, last_cols=(), order_col: str = "seq",
               keep_order: bool = False) -> DataFrame:
    """One row per ``key``: ``first_cols`` from the earliest row by ``order_col``,
    ``last_cols`` from the latest.  With ``keep_order`` the first and last order
    values are kept as ``_first_seq`` / ``_last_seq`` so that merged state and new
    rows can be merged again by the same rule."""
    first_cols, last_cols = list(first_cols), list(last_cols)
    aggs = []
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), order_col).alias("_first"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*last_cols), order_col).alias("_last"))
    if keep_order:
        aggs += [F.min(order_col).alias("_first_seq"), F.max(order_col).alias("_last_seq")]
    out = rows.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in last_cols]
    if keep_order:
        cols += [F.col("_first_seq"), F.col("_last_seq")]
    return out.select(*cols)


def keep_first(rows: DataFrame, key: str, cols, order_col: str = "seq") -> DataFrame:
    """First arriving row per key; later rows never change it."""
    return merge_rows(rows, key, [c for c in cols if c != key], (), order_col)
