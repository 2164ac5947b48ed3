"""Integrity audits of the loaded tables, run after loading.

Orphans and domain violations are counted and reported; rows stay in their
tables.  Each check is an anti-join or a conditional count, so the audit is a
handful of distributed aggregations, never a scan on the driver.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Foreign keys of the filled tables: (child table, column, parent table).
FOREIGN_KEYS = [
    ("branches", "repository_id", "repositories"),
    ("releases", "repository_id", "repositories"),
    ("issues", "repository_id", "repositories"),
    ("pull_requests", "repository_id", "repositories"),
    ("watch_events", "repository_id", "repositories"),
    ("contributors", "repository_id", "repositories"),
    ("pushes", "actor_id", "actors"),
    ("watch_events", "actor_id", "actors"),
    ("releases", "actor_id", "actors"),
    ("issues", "actor_id", "actors"),
    ("issue_comments", "actor_id", "actors"),
    ("pull_requests", "actor_id", "actors"),
    ("pull_request_reviews", "actor_id", "actors"),
    ("pull_request_review_comments", "actor_id", "actors"),
    ("pull_request_members", "actor_id", "actors"),
    ("contributors", "actor_id", "actors"),
    ("pushes", "branch_id", "branches"),
    ("commits", "push_id", "pushes"),
    ("issue_comments", "issue_id", "issues"),
    ("pull_request_reviews", "pull_request_id", "pull_requests"),
    ("pull_request_members", "pull_request_id", "pull_requests"),
    ("pull_request_review_comments", "pull_request_review_id", "pull_request_reviews"),
]

# Declared string lengths, in code points: (table, column, limit).
MAX_LENGTHS = [
    ("actors", "login", 255), ("actors", "display_login", 255), ("repositories", "name", 255),
    ("branches", "name", 255), ("commits", "author_name", 255), ("commits", "author_email", 255),
    ("commits", "sha", 100), ("releases", "tag_name", 50), ("releases", "release_name", 50),
    ("issues", "state", 50), ("pull_requests", "state", 50), ("pull_request_reviews", "state", 50),
]

# Allowed pull request member types (case matters).
MEMBER_TYPES = ["OWNER", "CONTRIBUTOR", "COLLABORATOR", "NONE", "MEMBER"]


def audit_foreign_keys(tables: dict) -> DataFrame:
    """One row per constraint ``child.column->parent`` with the number of child
    rows whose non-NULL reference has no parent row."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        refs = tables[child].select(F.col(column).alias("ref")).where(F.col("ref").isNotNull())
        orphans = refs.join(tables[parent].select(F.col("id").alias("ref")), "ref", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(f"{child}.{column}->{parent}").alias("constraint_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def audit_column_domains(tables: dict) -> DataFrame:
    """Key, length and enum checks: (table_name, column_name, check_name, violations)."""
    parts = []
    for name, df in tables.items():
        keyed = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(keyed.agg(
            F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("id_null"),
            F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("id_repeated"),
        ).select(F.lit(name).alias("table_name"), F.lit("id").alias("column_name"),
                 F.explode(F.array(
                     F.struct(F.lit("id_null").alias("check_name"), F.col("id_null").alias("violations")),
                     F.struct(F.lit("id_repeated").alias("check_name"), F.col("id_repeated").alias("violations")),
                 )).alias("c")).select("table_name", "column_name", "c.check_name",
                                       F.coalesce(F.col("c.violations"), F.lit(0)).cast("bigint").alias("violations")))
    for name, column, limit in MAX_LENGTHS:
        parts.append(tables[name].agg(F.count_if(F.length(column) > limit).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("max_length").alias("check_name"), F.col("violations").cast("bigint")))
    members = tables["pull_request_members"]
    parts.append(members.agg(F.count_if(F.col("member_type").isNotNull()
                                        & ~F.col("member_type").isin(MEMBER_TYPES)).alias("violations")).select(
        F.lit("pull_request_members").alias("table_name"), F.lit("member_type").alias("column_name"),
        F.lit("enum").alias("check_name"), F.col("violations").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)
