"""Activity reports over the event archive and the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, documents
from .ingest import loaded_table, loaded_tables, staged_events, union_issue_snapshots, valid_events
from .workspace import workspace


def archive_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived in every hour of the archive, and which hours are missing
    and must be fetched again."""
    return activity.deliveries(staged_events(spark, data_dir))


def issue_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each issue was open or closed, rebuilt from all its snapshots."""
    ws = workspace(spark, data_dir)
    return ws.table("reports/issue_state_history", lambda: activity.issue_states(union_issue_snapshots(spark, data_dir)))


def trending_repositories(spark: SparkSession, data_dir: str, n: int = 10, window: int = 7) -> DataFrame:
    """For every day, the ``n`` repositories that most accounts began to watch
    in the past ``window`` days."""
    watches = valid_events(spark, data_dir).where(F.col("type") == "WatchEvent").select(
        "actor_id", F.col("repo_id").alias("repository_id"), "created_at")
    names = loaded_table(spark, data_dir, "repositories").select(F.col("id").alias("repository_id"), "name")
    return activity.trending(watches, n, window).join(names, "repository_id", "left").select(
        "day", "rank", "repository_id", "name", "watchers")


def repository_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How active each repository is, how much it depends on few people, and how
    fast its issues and pull requests are handled."""
    tables = loaded_tables(spark, data_dir)
    return activity.repository_health(tables, documents.commit_lineage(tables))
