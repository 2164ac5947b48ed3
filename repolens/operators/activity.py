"""Reports on the activity itself: deliveries, issue histories, trends and the
health of repositories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_bucket, parse_utc

HOUR = 3600


def file_hour(archive_file) -> F.Column:
    """UTC hour that a file name starts with (``YYYY-MM-DD-H``), in hours since
    1970; NULL when it starts with none."""
    day = F.regexp_extract(archive_file, r"^(\d{4}-\d\d-\d\d)-(\d+)", 1)
    hour = F.regexp_extract(archive_file, r"^(\d{4}-\d\d-\d\d)-(\d+)", 2)
    start = F.try_to_timestamp(F.concat(day, F.lit("T00:00:00Z")))
    return F.when((F.length(hour) <= 2) & (hour.try_cast("int") < 24),
                  F.unix_seconds(start) / HOUR + hour.try_cast("int")).cast("bigint")


def deliveries(events: DataFrame) -> DataFrame:
    """(hour, files, lines, invalid_lines, redelivered_lines, late_lines,
    missing) for every hour from the first to the last with an archive file, and
    one row with a NULL hour for files whose name starts with none.

    ``events`` are parsed archive lines.  Which lines repeat an earlier event is
    counted as a file's lines less the events that it delivered first, so no
    line is joined with any other."""
    hour = file_hour(F.col("archive_file"))
    late = F.unix_micros(parse_utc("created_at")) < hour * HOUR * 1_000_000
    lines = events.groupBy("archive_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("event_id").alias("events"), F.count_if(~F.col("ok")).alias("invalid_lines"),
        F.count_if(late).alias("late_lines"))
    first = (events.where(F.col("event_id").isNotNull()).groupBy("event_id")
             .agg(F.min_by("archive_file", "seq").alias("archive_file")).groupBy("archive_file").agg(F.count(F.lit(1)).alias("first")))
    hours = (lines.join(first, "archive_file", "left").groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("invalid_lines").alias("invalid_lines"),
        F.sum(F.col("events") - F.coalesce("first", F.lit(0))).alias("redelivered_lines"), F.sum("late_lines").alias("late_lines")))
    low, high = hours.agg(F.min("h"), F.max("h")).first()
    spark = events.sparkSession
    calendar = spark.range(0 if low is None else low, 0 if low is None else high + 1).withColumnRenamed("id", "h")
    counts = ["files", "lines", "invalid_lines", "redelivered_lines", "late_lines"]
    dense = calendar.join(hours, "h", "left").unionByName(hours.where(F.col("h").isNull()))
    return dense.select(F.timestamp_seconds(F.col("h") * HOUR).alias("hour"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                        F.col("files").isNull().alias("missing"))


def issue_states(snapshots: DataFrame) -> DataFrame:
    """(issue_id, period, state, valid_from, valid_to): the periods in which an
    issue kept its state, from ``snapshots`` (seq, issue_id, state, updated_at).

    Snapshots count by the time they describe, not by arrival; of several for
    the same time the last arriving one counts."""
    latest = (snapshots.where(F.col("updated_at").isNotNull()).groupBy("issue_id", "updated_at")
              .agg(F.max_by(F.struct("state"), "seq").alias("s")).select("issue_id", "updated_at", "s.state"))
    order = Window.partitionBy("issue_id").orderBy("updated_at")
    before = F.lag(F.struct("state")).over(order)
    changes = latest.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state")))
    return changes.select("issue_id", F.row_number().over(order).alias("period"), "state", F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(order).alias("valid_to"))


def trending(watches: DataFrame, n: int, window: int) -> DataFrame:
    """(day, rank, repository_id, watchers): for every day the ``n`` repositories
    with most distinct accounts in ``watches`` (actor_id, repository_id,
    created_at) on that day or the ``window`` - 1 days before.

    An account counts for a repository from the day it watches until the window
    has passed or it watches again; only the begins and ends of these spans are
    added up, so rows don't multiply with the window."""
    days = (watches.select("repository_id", "actor_id", day_bucket(parse_utc("created_at")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    last = days.agg(F.max("day")).first()[0]
    again = F.lead("day").over(Window.partitionBy("repository_id", "actor_id").orderBy("day"))
    end = F.least(F.date_add("day", window), again)
    changes = (days.withColumn("end", end)
               .select("repository_id", F.explode(F.array(F.struct("day", F.lit(1).alias("n")),
                                                          F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))).alias("c"))
               .groupBy("repository_id", "c.day").agg(F.sum("c.n").alias("n")))
    order = Window.partitionBy("repository_id").orderBy("day")
    levels = changes.select("repository_id", "day", F.sum("n").over(order).alias("watchers"), F.lead("day").over(order).alias("next"))
    until = F.least(F.date_sub("next", 1), F.lit(last))
    daily = (levels.where((F.col("watchers") > 0) & (F.col("day") <= F.lit(last)))
             .select("repository_id", "watchers", F.explode(F.sequence("day", until)).alias("day")))
    best = Window.partitionBy("day").orderBy(F.desc("watchers"), "repository_id")
    return (daily.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("day", "rank", "repository_id", "watchers"))


def smallest_majority(counts: DataFrame) -> DataFrame:
    """(repository_id, bus_factor): the fewest accounts that together hold at
    least half of a repository's ``counts`` (repository_id, actor_id, n).

    Accounts with equal counts are taken together.  Different counts are few,
    even in a repository with millions of accounts."""
    levels = counts.groupBy("repository_id", "n").agg(F.count(F.lit(1)).alias("accounts"))
    order = Window.partitionBy("repository_id").orderBy(F.desc("n"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("n") * F.col("accounts")
    placed = levels.select("repository_id", "n", "accounts", F.coalesce(F.sum(held).over(before), F.lit(0)).alias("held"),
                           F.coalesce(F.sum("accounts").over(before), F.lit(0)).alias("others"),
                           F.sum(held).over(Window.partitionBy("repository_id")).alias("total"))
    # The level at which half is reached, and how many of its accounts are needed.
    needed = F.ceil((F.col("total") - 2 * F.col("held")) / (2 * F.col("n")))
    return (placed.where((2 * F.col("held") < F.col("total")) & (2 * (F.col("held") + held) >= F.col("total")))
            .select("repository_id", (F.col("others") + needed).cast("bigint").alias("bus_factor")))


def exact_medians(values: DataFrame, keys: list[str], width: int) -> DataFrame:
    """``keys`` and median: the exact median of the whole numbers in column
    ``value``, the mean of the middle two for an even number.

    Values are counted in ranges of ``width`` first, and only the ranges that
    hold the middle are looked into, so no group is sorted in one task."""
    counts = (values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("value") / width)))

    def running(rows: DataFrame, parts: list[str], order: str) -> DataFrame:
        return rows.withColumn("upto", F.sum("n").over(Window.partitionBy(*parts).orderBy(order)))

    ranges = running(counts.groupBy(*keys, "range").agg(F.sum("n").alias("n")), keys, "range").withColumn(
        "total", F.sum("n").over(Window.partitionBy(*keys)))
    # The middle places, counted from 1: equal for an odd number of values.
    middle = (ranges.select(*keys, "range", "n", "upto", F.explode(F.array(
        F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1)).alias("place"))
              .where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("n")))
              .select(*keys, "range", (F.col("place") - F.col("upto") + F.col("n")).alias("place")))
    inside = running(counts.join(middle.select(*keys, "range").distinct(), [*keys, "range"]), [*keys, "range"], "value")
    return (inside.join(middle, [*keys, "range"]).where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("n")))
            .groupBy(*keys).agg((F.sum("value") / 2).alias("median")))


def repository_health(t: dict, lineage: DataFrame) -> DataFrame:
    """One row per loaded repository: its commits, how few accounts made half of
    them, its issues and pull requests, and the median hours until issues close
    and pull requests are merged and first reviewed."""
    made = (lineage.join(t["pushes"].select(F.col("id").alias("push_id"), "actor_id"), "push_id")
            .groupBy("repository_id", "actor_id").agg(F.count(F.lit(1)).alias("n")))
    issues, prs = t["issues"], t["pull_requests"]
    reviewed = t["pull_request_reviews"].groupBy(F.col("pull_request_id").alias("id")).agg(F.min("submitted_at").alias("end"))
    spans = [issues.select("repository_id", F.lit("hours_to_close").alias("measure"), "created_at", F.col("closed_at").alias("end")),
             prs.select("repository_id", F.lit("hours_to_merge").alias("measure"), "created_at", F.col("merged_at").alias("end")),
             prs.join(reviewed, "id").select("repository_id", F.lit("hours_to_review").alias("measure"), "created_at", "end")]
    lasting = spans[0].unionByName(spans[1]).unionByName(spans[2]).select(
        "repository_id", "measure", (F.unix_micros("end") - F.unix_micros("created_at")).alias("value"))
    hour = HOUR * 1_000_000
    medians = exact_medians(lasting, ["repository_id", "measure"], hour).groupBy("repository_id").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("median") / hour)).alias(m)
        for m in ("hours_to_close", "hours_to_merge", "hours_to_review")])
    parts = [made.groupBy("repository_id").agg(F.sum("n").alias("commits")),
             t["contributors"].groupBy("repository_id").agg(F.count(F.lit(1)).alias("contributors")),
             smallest_majority(made),
             issues.groupBy("repository_id").agg(F.count_if(F.col("closed_at").isNull()).alias("open_issues"),
                                                 F.count("closed_at").alias("closed_issues")),
             prs.groupBy("repository_id").agg(F.count("merged_at").alias("merged_pull_requests")), medians]
    out = t["repositories"].select(F.col("id").alias("repository_id"), "name")
    for part in parts:
        out = out.join(part, "repository_id", "left")
    counted = ["commits", "contributors", "open_issues", "closed_issues", "merged_pull_requests"]
    return out.withColumns({c: F.coalesce(c, F.lit(0)) for c in counted}).select(
        "repository_id", "name", "commits", "contributors", "bus_factor", "open_issues", "closed_issues", "merged_pull_requests",
        "hours_to_close", "hours_to_merge", "hours_to_review")
