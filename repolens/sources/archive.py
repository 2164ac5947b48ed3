"""The event archive: scan lines in arrival order and parse their payloads.

Arrival order decides every later conflict: archive files are ordered by name
(digit runs compared as numbers), lines within a file by line number.  Each
distinct line gets ``seq``, its 1-based position in that order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import JSON_OPTIONS, natural_sort_key, single_json_object
from ..operators.numbering import number_rows
from ..schemas import PAYLOAD_SCHEMA

# Lines per numbering block; bounds the rows any one task ranks.
BLOCK_LINES = 1 << 14

# Event types whose payload feeds tables beyond actors and repositories.
ROUTED_TYPES = (
    "PushEvent", "ReleaseEvent", "WatchEvent", "IssuesEvent", "IssueCommentEvent",
    "PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent",
)

# Payload values each event type must carry; the envelope needs type,
# actor_id, actor_login and repo_id for every type.
REQUIRED_PAYLOAD = {
    "PushEvent": ["p.push_id", "p.ref"],
    "ReleaseEvent": ["p.release.id"],
    "IssuesEvent": ["p.issue.id"],
    "IssueCommentEvent": ["p.comment.id"],
    "PullRequestEvent": ["p.pull_request.id"],
    "PullRequestReviewEvent": ["p.review.id", "p.pull_request.id"],
    "PullRequestReviewCommentEvent": ["p.comment.id"],
}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive table: one row per received line."""
    return spark.read.parquet(path)


def scan_event_archive(archive: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Distinct lines of the archive with their arrival position ``seq``.

    Rows repeated with the same file and line are one line.  One shuffle, on
    (file, block of lines), serves both the de-duplication and the ranking."""
    blocked = archive.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    lines = (blocked.repartition("archive_file", "_block")
             .dropDuplicates(["archive_file", "_block", "line_no"]))
    file_key = natural_sort_key(F.col("archive_file"))
    numbered = number_rows(lines, ["archive_file", "_block"], [F.col("line_no")], "seq",
                           block_order=[file_key, F.col("archive_file"), F.col("_block")])
    return numbered.drop("_block")


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line's payload under the declared schema and validate it.

    Adds ``p`` (the parsed payload), ``ok`` and ``reason``: ``bad_json`` when the
    payload is not one JSON object, ``missing_field`` when a required value is
    absent or NULL.  The payload text is kept only for lines that fail."""
    parsed = lines.withColumn("p", F.from_json("payload", PAYLOAD_SCHEMA, JSON_OPTIONS))
    bad_json = F.col("p").isNull() | single_json_object(F.col("payload")).isNull()
    envelope_ok = (F.col("type").isNotNull() & F.col("actor_id").isNotNull()
                   & F.col("actor_login").isNotNull() & F.col("repo_id").isNotNull())
    payload_ok = F.lit(True)
    for event_type, fields in REQUIRED_PAYLOAD.items():
        present = F.lit(True)
        for f in fields:
            present = present & F.col(f).isNotNull()
        payload_ok = F.when(F.col("type") == event_type, present).otherwise(payload_ok)
    comment_issue_ok = ~((F.col("type") == "IssueCommentEvent") & F.col("p.issue").isNotNull()
                         & F.col("p.issue.id").isNull())
    reason = (F.when(bad_json, F.lit("bad_json"))
              .when(~(envelope_ok & payload_ok & comment_issue_ok), F.lit("missing_field")))
    return (parsed.withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull())
            .withColumn("payload", F.when(~F.col("ok"), F.col("payload"))))
