"""Split ordered lines into load requests of bounded byte size.

Each line joins the open chunk; when the chunk's byte total reaches the limit,
the chunk closes after that line.  The rule is sequential (every chunk restarts
its count), so it is computed as a parallel list walk:

1. prefix byte sums over the line order (block offsets, no global sort);
2. for every line, the end of a chunk that would start there: line ends and the
   byte positions sought are sorted together within byte buckets of size
   ``limit``, and each position takes the next line end;
3. the chunk starts reachable from the first line, by pointer doubling: each
   round squares the "next start" function with one join, and the set of
   starts grows by joining it with the doubled tables (about log2(chunks)
   rounds);
4. each line's chunk number is the count of starts up to it.

Every intermediate table is written before the next round, cutting lineage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .numbering import number_rows

BLOCK = 1 << 20


def _prefix_sums(lines: DataFrame, order_col: str, bytes_col: str) -> DataFrame:
    """Index ``i`` (1-based) and inclusive byte prefix ``cs`` per line."""
    indexed = number_rows(lines.withColumn("_b", F.floor(F.col(order_col) / F.lit(BLOCK))), ["_b"],
                          [F.col(order_col)], "i")
    blk = indexed.withColumn("_blk", F.floor((F.col("i") - 1) / F.lit(BLOCK)))
    sums = blk.groupBy("_blk").agg(F.sum(bytes_col).alias("_s"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_blk", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_blk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (blk.join(offsets, "_blk")
            .withColumn("cs", (F.col("_off") + F.sum(bytes_col).over(within)).cast("bigint"))
            .drop("_blk", "_off", "_b"))


def size_bounded_chunks(lines: DataFrame, limit: int, materialize, order_col: str = "position",
                        bytes_col: str = "bytes") -> DataFrame:
    """Add ``chunk`` (from 0) to ``lines`` ordered by ``order_col``.

    ``materialize(name, df)`` writes an intermediate table and returns it read
    back (a workspace table), so each doubling round starts from files."""
    pre = materialize("prefix", _prefix_sums(lines, order_col, bytes_col))
    n_lines = pre.count()
    if n_lines == 0:
        return pre.select(order_col, bytes_col, F.lit(0).cast("bigint").alias("chunk"))
    # Chunk starting at line i ends at the line j whose byte range
    # (cs_j - bytes_j, cs_j] holds target = cs_i - bytes_i + limit; past the
    # total, it ends at the last line.
    none = F.lit(None).cast("bigint")
    line_ends = pre.where(F.col(bytes_col) > 0).select(F.col("cs").alias("at"), "i", none.alias("start"))
    targets = pre.select((F.col("cs") - F.col(bytes_col) + F.lit(limit)).alias("at"), none.alias("i"),
                         F.col("i").alias("start"))
    places = line_ends.unionByName(targets).withColumn("bucket", F.floor((F.col("at") - 1) / F.lit(limit)))
    backwards = (Window.partitionBy("bucket").orderBy(F.desc("at"), F.asc_nulls_last("i"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    after = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = (places.groupBy("bucket").agg(F.min("i").alias("_i"))  # one row per ``limit`` bytes
             .select("bucket", F.last("_i", ignorenulls=True).over(after).alias("later")))
    ends = (places.withColumn("end", F.last("i", ignorenulls=True).over(backwards))
            .where(F.col("start").isNotNull()).join(later, "bucket"))
    nxt = materialize("next_0", ends.select(
        F.col("start").alias("i"), (F.coalesce(F.col("end"), F.col("later"), F.lit(n_lines)) + 1).alias("nxt")))
    # Pointer doubling: tables[r] maps i to the start 2^r chunks later.
    tables = [nxt]
    terminal = n_lines + 1
    r = 0
    while True:
        reach = tables[-1].where(F.col("i") == 1).first()
        if reach is None or reach["nxt"] >= terminal or (1 << r) >= n_lines:
            break
        cur = tables[-1]
        step = cur.alias("a").join(cur.alias("b"), F.col("a.nxt") == F.col("b.i"), "left").select(
            F.col("a.i").alias("i"), F.coalesce(F.col("b.nxt"), F.lit(terminal)).alias("nxt"))
        r += 1
        tables.append(materialize(f"next_{r}", step))
    starts = pre.sparkSession.createDataFrame([(1,)], "i bigint")
    for level in reversed(range(len(tables))):
        jumped = starts.join(tables[level], "i").select(F.col("nxt").alias("i")).where(F.col("i") < terminal)
        starts = materialize(f"starts_{level}", starts.unionByName(jumped).distinct())
    flagged = pre.join(starts.withColumn("_start", F.lit(1)), "i", "left")
    blk = flagged.withColumn("_blk", F.floor((F.col("i") - 1) / F.lit(BLOCK)))
    counts = blk.groupBy("_blk").agg(F.count("_start").alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_blk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (blk.join(offsets, "_blk")
            .select(order_col, bytes_col,
                    (F.col("_off") + F.count("_start").over(within) - 1).cast("bigint").alias("chunk")))
