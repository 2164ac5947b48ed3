"""Ingest jobs: from the raw event archive to the fourteen normalized tables.

Flow: scan lines in arrival order -> parse and validate payloads (one parse,
staged as Parquet partitioned by event type) -> quarantine failing lines ->
extract candidate rows per table -> reduce by each table's conflict rule ->
write tables -> audit foreign keys and column domains.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import json_row
from ..operators import audit, extract
from ..operators.merge import merge_rows
from ..schemas import TABLE_NAMES
from ..sources.archive import ROUTED_TYPES, parse_events, scan_event_archive as scan_lines
from ..streaming.archive_ingest import ingest_archive_stream, land_new_files
from .workspace import build_concurrently, workspace


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct archive line with ``seq``, parsed payload ``p``, ``ok`` and
    ``reason``; written once, partitioned by event type."""
    ws = workspace(spark, data_dir)
    return ws.table("staged_events", lambda: parse_events(scan_lines(ws.input("archive_events"))),
                    partition_by="type")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_events(spark, data_dir).where(F.col("ok"))


def scan_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archive lines with their 1-based arrival position ``seq``."""
    return staged_events(spark, data_dir).select("archive_file", "line_no", "seq", "event_id", "type",
                                                 "created_at")


def parse_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: whether its payload parsed and validated, and why not."""
    return staged_events(spark, data_dir).select("archive_file", "line_no", "seq", "type", "ok", "reason")


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail validation, set aside with their reason and payload."""
    ws = workspace(spark, data_dir)
    return ws.table("quarantine", lambda: staged_events(spark, data_dir).where(~F.col("ok")).select(
        "archive_file", "line_no", "event_id", "type", "reason", "payload"))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per type, and whether the type feeds entity tables beyond
    actors and repositories."""
    return (valid_events(spark, data_dir).groupBy("type").agg(F.count(F.lit(1)).alias("events"))
            .withColumn("routed", F.col("type").isin(list(ROUTED_TYPES))))


def union_issue_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue snapshots of issue events and issue comment events, in arrival order."""
    events = valid_events(spark, data_dir)
    snaps = events.where((F.col("type") == "IssuesEvent")
                         | ((F.col("type") == "IssueCommentEvent") & F.col("p.issue").isNotNull()))
    return snaps.select("seq", F.col("type").alias("source"), F.col("p.issue.id").alias("issue_id"),
                        "actor_id", F.col("repo_id").alias("repository_id"),
                        F.col("p.issue.number").alias("number"), F.col("p.issue.state").alias("state"),
                        F.try_to_timestamp(F.col("p.issue.updated_at")).alias("updated_at"))


def build_table(events: DataFrame, name: str) -> DataFrame:
    """The table ``name`` built from validated events by its conflict rule."""
    if name == "commits":
        return extract.number_commits(extract.commit_rows(events))
    if name == "watch_events":
        return extract.number_watches(extract.watch_rows(events))
    rows, first, last = extract.TABLE_RULES[name]
    return merge_rows(rows(events), "id", first, last)


def loaded_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the fourteen normalized tables, loaded from the archive once."""
    ws = workspace(spark, data_dir)
    return ws.table(f"tables/{name}", lambda: build_table(valid_events(spark, data_dir), name))


def loaded_tables(spark: SparkSession, data_dir: str) -> dict:
    return {name: loaded_table(spark, data_dir, name) for name in TABLE_NAMES}


def _table_job(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return loaded_table(spark, data_dir, name)
    job.__name__ = f"load_{name}"
    job.__doc__ = f"The {name} table, built from the archive by its conflict rule."
    return job


load_actors = _table_job("actors")
load_repositories = _table_job("repositories")
load_branches = _table_job("branches")
load_pushes = _table_job("pushes")
load_commits = _table_job("commits")
load_watch_events = _table_job("watch_events")
load_contributors = _table_job("contributors")
load_releases = _table_job("releases")
load_issues = _table_job("issues")
load_issue_comments = _table_job("issue_comments")
load_pull_requests = _table_job("pull_requests")
load_pr_members = _table_job("pull_request_members")
load_pr_reviews = _table_job("pull_request_reviews")
load_review_comments = _table_job("pull_request_review_comments")


def table_counts(tables: dict) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts per foreign key of the loaded tables."""
    ws = workspace(spark, data_dir)
    return ws.table("audit/foreign_keys", lambda: audit.audit_foreign_keys(loaded_tables(spark, data_dir)))


def audit_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, length and member-type checks of the loaded tables."""
    ws = workspace(spark, data_dir)
    return ws.table("audit/column_domains",
                    lambda: audit.audit_column_domains(loaded_tables(spark, data_dir)))


def load_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load: stage and validate every line, quarantine failures, write the
    fourteen tables, audit them, and report each table's row count.  If the
    archive's files have changed since an earlier load, everything is built anew."""
    workspace(spark, data_dir).refresh("archive_events")
    staged_events(spark, data_dir)
    build_concurrently([lambda: quarantine_bad_events(spark, data_dir)]
                       + [lambda n=n: loaded_table(spark, data_dir, n) for n in TABLE_NAMES])
    build_concurrently([lambda: audit_foreign_keys(spark, data_dir), lambda: audit_column_domains(spark, data_dir)])
    return table_counts(loaded_tables(spark, data_dir))


def merge_new_files(spark: SparkSession, data_dir: str, files_per_batch: int, state_dir: str | None) -> dict:
    """The fourteen tables after merging all archive files that are new since
    the last call with the same ``state_dir``."""
    ws = workspace(spark, data_dir)
    state = state_dir.rstrip("/") if state_dir else ws.path("ingest")
    land_new_files(ws.input("archive_events"), f"{state}/landing")
    return ingest_archive_stream(spark, f"{state}/landing", f"{state}/tables", f"{state}/checkpoint",
                                 files_per_batch).tables()


def ingest_new_archive_files(spark: SparkSession, data_dir: str, files_per_batch: int = 256,
                             state_dir: str | None = None) -> DataFrame:
    """Incremental load: new archive files land as one folder each and a file
    stream merges them into the tables batch by batch.  Returns each table's
    row count.

    ``state_dir``, a shared folder, keeps tables and progress: a later
    application that names it again takes only files that are new since.
    Without it they last as long as the application."""
    return table_counts(merge_new_files(spark, data_dir, files_per_batch, state_dir))


def merged_table_contents(spark: SparkSession, data_dir: str, files_per_batch: int = 256,
                          state_dir: str | None = None) -> DataFrame:
    """Every row of the incrementally merged tables as (table_name, id, content),
    for comparing loads and for handing tables to systems that read JSON.

    ``state_dir`` keeps the tables as in :func:`ingest_new_archive_files`."""
    return table_contents(merge_new_files(spark, data_dir, files_per_batch, state_dir))


def table_contents(tables: dict) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"), json_row(df.schema).alias("content"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
