"""Conflict rules of the loaded tables on small archives built here.

All events, accounts and texts below are made up for the test."""

import json

import pytest
from events import archive_frame, issue, line, push
from pyspark.sql import functions as F

from repolens.operators import extract
from repolens.plans import documents, ingest

@pytest.fixture
def archive(spark, scratch_dir):
    rows = [
        line("2023-08-01-9-000.json.gz", 1, "ForkEvent", {"forkee": {}}, repo_name="first/name"),
        line("2023-08-01-10-000.json.gz", 1, "ForkEvent", {"forkee": {}}, repo_name="second/name"),
        line("2023-08-01-9-000.json.gz", 2, "PushEvent", push(7)),
        line("2023-08-01-10-000.json.gz", 2, "PushEvent", push(7), event_id="again"),
        line("2023-08-01-10-000.json.gz", 2, "PushEvent", push(7), event_id="again"),  # exact repeated row
        line("2023-08-01-9-000.json.gz", 3, "IssueCommentEvent",
             {"issue": issue("closed", "2023-08-01T01:00:00Z"), "comment": {"id": 900, "body": ""}}, actor=2,
             login="bob"),
        line("2023-08-01-9-000.json.gz", 4, "IssuesEvent",
             {"issue": issue("open", None, "a\u0000b", ["bug", "", "x" * 60])}),
        line("2023-08-01-9-000.json.gz", 5, "ReleaseEvent",
             {"release": {"id": 70, "tag_name": "", "name": "", "body": "old", "draft": True}}),
        line("2023-08-01-10-000.json.gz", 3, "ReleaseEvent",
             {"release": {"id": 70, "tag_name": "v2", "name": "n", "body": "new", "draft": False}}),
        line("2023-08-01-10-000.json.gz", 4, "PushEvent", '{"push_id": 8, "ref": "x'),
        line("2023-08-01-10-000.json.gz", 5, "IssueCommentEvent", {"comment": {"id": 901, "body": " "}}),
    ]
    archive_frame(spark, rows).write.parquet(f"{scratch_dir}/archive_events.parquet")
    return scratch_dir


def test_first_file_by_number_wins(spark, archive):
    repo = ingest.load_repositories(spark, archive).collect()
    assert [(r.id, r.name) for r in repo] == [(10, "first/name")]


def test_redelivered_push_adds_commits_again(spark, archive):
    assert ingest.load_pushes(spark, archive).count() == 1
    assert ingest.load_contributors(spark, archive).count() == 1
    commits = sorted(r.id for r in ingest.load_commits(spark, archive).collect())
    assert commits == [1, 2, 3, 4]


def test_issue_first_actor_last_state(spark, archive):
    (row,) = ingest.load_issues(spark, archive).collect()
    assert row.actor_id == 2
    assert row.state == "open" and row.closed_at is None
    assert row.title == "a�b"
    assert row.labels == ["bug", None, "x" * 50]
    assert json.loads(row.reactions) == {"+1": 1}
    (comment,) = ingest.load_issue_comments(spark, archive).collect()
    assert comment.id == 900 and comment.body is None


def test_release_keeps_first_text_and_last_flags(spark, archive):
    (rel,) = ingest.load_releases(spark, archive).collect()
    assert rel.body == "old" and rel.tag_name == "" and rel.release_name is None
    assert rel.is_draft is False


def test_bad_lines_are_quarantined(spark, archive):
    bad = {(r.line_no, r.reason) for r in ingest.quarantine_bad_events(spark, archive).collect()}
    assert bad == {(4, "bad_json")}
    counts = {r.table_name: r.rows for r in ingest.load_event_archive(spark, archive).collect()}
    assert counts["pushes"] == 1 and counts["commits"] == 4 and counts["issue_comments"] == 1


def test_long_texts_load_and_nan_is_no_json(spark, scratch_dir):
    long = push(5, commits=1)
    long["commits"][0]["message"] = "x" * 30_000_000
    rows = [line("f-1.json.gz", 1, "PushEvent", long), line("f-1.json.gz", 2, "PushEvent", '{"push_id":1,"ref":"x","z":NaN}')]
    archive_frame(spark, rows).write.parquet(f"{scratch_dir}/archive_events.parquet")
    assert [r.reason for r in ingest.parse_events_report(spark, scratch_dir).orderBy("line_no").collect()] == [None, "bad_json"]
    assert ingest.load_commits(spark, scratch_dir).selectExpr("length(message)").first()[0] == 30_000_000


def test_scan_is_gapless_in_natural_file_order(spark, archive):
    rows = ingest.scan_event_archive(spark, archive).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert [r.archive_file for r in rows][:5] == ["2023-08-01-9-000.json.gz"] * 5


def test_cap_keeps_newest_commits_after_empty_pushes(spark, scratch_dir):
    rows = [line("f-1.json.gz", 1, "PushEvent", push(1, commits=5)),
            line("f-1.json.gz", 2, "PushEvent", push(2, commits=0)),
            line("f-1.json.gz", 3, "PushEvent", push(3, commits=0))]
    archive_frame(spark, rows).write.parquet(f"{scratch_dir}/archive_events.parquet")
    kept = documents.document_tables(spark, scratch_dir, n=1, k=4)["capped"].collect()
    assert [r.commit_id for r in kept] == [5]
    kept = documents.document_tables(spark, scratch_dir, n=1, k=6)["capped"].collect()
    assert sorted(r.commit_id for r in kept) == [3, 4, 5]


def test_numbering_is_shared_by_several_tasks(spark):
    """A table of many commits isn't sorted in one task, and its ids have no gaps."""
    rows = spark.range(60_000).select(F.col("id").alias("seq"), F.lit(0).alias("pos"), *[
        F.col("id").cast("string").alias(c) for c in ("push_id", "author_name", "author_email", "message", "sha")])
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        found = extract.number_commits(rows).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.count_if(F.col("id") == F.col("push_id").cast("long") + 1).alias("right")).collect()
    finally:
        spark.conf.unset(key)
    assert len(found) > 1
    assert sum(r.n for r in found) == sum(r.right for r in found) == 60_000
