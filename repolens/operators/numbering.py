"""Gapless numbering of rows in a total order, without a single-partition sort.

Rows are grouped into ordered blocks of bounded size.  Block sizes are counted
with a distributed aggregation; the running offsets are computed over the
small table of blocks (one row per block), and each row's number is its
block's offset plus its rank inside the block.  No task ever holds more than
one block, so the job scales with the data whatever the key distribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, block_cols, order_cols, out_col: str, start=1,
                block_order=None) -> DataFrame:
    """Add ``out_col`` numbering the rows of ``df`` from ``start`` without gaps.

    The order is ``block_order`` (default ``block_cols``) then ``order_cols``;
    ``block_cols`` must be a coarse prefix of that order (rows of one block are
    contiguous in it).  ``start`` may be a column, e.g. one more than the largest
    existing id of a table being appended to.
    """
    block_cols = list(block_cols)
    block_order = list(block_order) if block_order is not None else [F.col(c) for c in block_cols]
    counts = df.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *block_cols, F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_block_offset"))
    within = Window.partitionBy(*block_cols).orderBy(*order_cols)
    start_col = start if not isinstance(start, (int,)) else F.lit(start)
    return (df.join(offsets, block_cols)
            .withColumn(out_col, (F.col("_block_offset") + F.row_number().over(within) - 1 + start_col)
                        .cast("bigint"))
            .drop("_block_offset"))
