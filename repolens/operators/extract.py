"""Event routing and extraction: candidate rows for the fourteen tables.

Every function takes validated events (``parse_events`` rows with ``ok``) and
returns one candidate row per occurrence, carrying the arrival ``seq``.  The
conflict rules of each table (``TABLE_RULES``) then reduce candidates to one
row per key.  ``actor_id`` is always the event's actor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_text, empty_to_null, label_names, parse_utc, replace_nul, truncate
from .numbering import number_rows

# Arrival positions per numbering block when appending commits and watches; one
# task sorts a block with its texts.
BLOCK_SEQ = 1 << 14


def of_type(events: DataFrame, *types) -> DataFrame:
    return events.where(F.col("type").isin(list(types)))


def branch_id() -> F.Column:
    """Repository id as decimal text followed directly by the full ref."""
    return F.concat(F.col("repo_id").cast("string"), F.col("p.ref"))


def actor_rows(events):
    return events.select("seq", F.col("actor_id").alias("id"),
                         F.col("actor_gravatar_id").alias("gravatar"), F.col("actor_login").alias("login"),
                         F.col("actor_display_login").alias("display_login"), F.col("actor_url").alias("url"),
                         F.col("actor_avatar_url").alias("avatar_url"))


def repository_rows(events):
    return events.select("seq", F.col("repo_id").alias("id"), F.col("repo_name").alias("name"),
                         F.col("repo_url").alias("url"))


def branch_rows(events):
    return of_type(events, "PushEvent").select(
        "seq", branch_id().alias("id"), F.col("repo_id").alias("repository_id"),
        truncate("p.ref", 255).alias("name"))


def push_rows(events):
    return of_type(events, "PushEvent").select(
        "seq", F.col("p.push_id").alias("id"), branch_id().alias("branch_id"), "actor_id",
        F.col("p.size").alias("size"), F.col("p.distinct_size").alias("distinct_size"),
        parse_utc("created_at").alias("created_at"))


def contributor_rows(events):
    return of_type(events, "PushEvent").select(
        "seq", F.concat_ws("_", F.col("actor_id").cast("string"), F.col("repo_id").cast("string")).alias("id"),
        "actor_id", F.col("repo_id").alias("repository_id"))


def release_rows(events):
    r = "p.release"
    return of_type(events, "ReleaseEvent").select(
        "seq", F.col(f"{r}.id").alias("id"), "actor_id", F.col("repo_id").alias("repository_id"),
        parse_utc(f"{r}.created_at").alias("created_at"), parse_utc(f"{r}.published_at").alias("published_at"),
        F.col(f"{r}.draft").alias("is_draft"), F.col(f"{r}.prerelease").alias("is_prerelease"),
        truncate(replace_nul(f"{r}.tag_name"), 50).alias("tag_name"),
        empty_to_null(truncate(replace_nul(f"{r}.name"), 50)).alias("release_name"),
        clean_text(f"{r}.body").alias("body"))


def issue_snapshot_rows(events):
    """Issue snapshots of issue events and of issue comment events that carry
    their issue, in arrival order."""
    snaps = events.where((F.col("type") == "IssuesEvent")
                         | ((F.col("type") == "IssueCommentEvent") & F.col("p.issue").isNotNull()))
    i = "p.issue"
    return snaps.select(
        "seq", F.col("type").alias("source"), F.col(f"{i}.id").alias("id"), "actor_id",
        F.col("repo_id").alias("repository_id"), parse_utc(f"{i}.created_at").alias("created_at"),
        parse_utc(f"{i}.updated_at").alias("updated_at"), parse_utc(f"{i}.closed_at").alias("closed_at"),
        F.col(f"{i}.number").alias("number"), clean_text(f"{i}.title").alias("title"),
        clean_text(f"{i}.body").alias("body"), F.col(f"{i}.reactions").alias("reactions"),
        truncate(f"{i}.state", 50).alias("state"), label_names(f"{i}.labels").alias("labels"))


def issue_comment_rows(events):
    c = "p.comment"
    return events.where((F.col("type") == "IssueCommentEvent") & F.col("p.issue").isNotNull()).select(
        "seq", F.col(f"{c}.id").alias("id"), "actor_id", F.col("p.issue.id").alias("issue_id"),
        parse_utc(f"{c}.created_at").alias("created_at"), parse_utc(f"{c}.updated_at").alias("updated_at"),
        clean_text(f"{c}.body").alias("body"), F.col(f"{c}.reactions").alias("reactions"))


def pull_request_rows(events):
    pr = "p.pull_request"
    return of_type(events, "PullRequestEvent").select(
        "seq", F.col(f"{pr}.id").alias("id"), "actor_id", F.col("repo_id").alias("repository_id"),
        parse_utc(f"{pr}.created_at").alias("created_at"), parse_utc(f"{pr}.updated_at").alias("updated_at"),
        parse_utc(f"{pr}.closed_at").alias("closed_at"), parse_utc(f"{pr}.merged_at").alias("merged_at"),
        clean_text(f"{pr}.title").alias("title"), F.col(f"{pr}.number").alias("number"),
        clean_text(f"{pr}.body").alias("body"), F.col(f"{pr}.additions").alias("additions"),
        F.col(f"{pr}.deletions").alias("deletions"), F.col(f"{pr}.changed_files").alias("changed_files"),
        empty_to_null(truncate(replace_nul(f"{pr}.state"), 50)).alias("state"),
        label_names(f"{pr}.labels").alias("labels"))


def pr_member_rows(events):
    return of_type(events, "PullRequestEvent").select(
        "seq", F.concat_ws(":", F.col("p.pull_request.id").cast("string"), F.col("actor_login")).alias("id"),
        "actor_id", F.col("p.pull_request.id").alias("pull_request_id"),
        F.col("p.pull_request.author_association").alias("member_type"))


def pr_review_rows(events):
    r = "p.review"
    return of_type(events, "PullRequestReviewEvent").select(
        "seq", F.col(f"{r}.id").alias("id"), "actor_id", F.col("p.pull_request.id").alias("pull_request_id"),
        parse_utc(f"{r}.submitted_at").alias("submitted_at"), clean_text(f"{r}.body").alias("body"),
        truncate(f"{r}.state", 50).alias("state"))


def review_comment_rows(events):
    c = "p.comment"
    return of_type(events, "PullRequestReviewCommentEvent").select(
        "seq", F.col(f"{c}.id").alias("id"), "actor_id",
        F.col(f"{c}.pull_request_review_id").alias("pull_request_review_id"),
        parse_utc(f"{c}.created_at").alias("created_at"), parse_utc(f"{c}.updated_at").alias("updated_at"),
        clean_text(f"{c}.body").alias("body"), F.col(f"{c}.path").alias("path"),
        F.col(f"{c}.reactions").alias("reactions"))


# Merged tables: candidate extractor, first-value columns, last-value columns.
TABLE_RULES = {
    "actors": (actor_rows, ["gravatar", "login", "display_login", "url", "avatar_url"], []),
    "repositories": (repository_rows, ["name", "url"], []),
    "branches": (branch_rows, ["repository_id", "name"], []),
    "pushes": (push_rows, ["branch_id", "actor_id", "size", "distinct_size", "created_at"], []),
    "contributors": (contributor_rows, ["actor_id", "repository_id"], []),
    "releases": (release_rows, ["actor_id", "repository_id", "created_at", "tag_name", "release_name", "body"],
                 ["published_at", "is_draft", "is_prerelease"]),
    "issues": (issue_snapshot_rows, ["actor_id", "repository_id", "created_at", "number"],
               ["updated_at", "closed_at", "title", "body", "reactions", "state", "labels"]),
    "issue_comments": (issue_comment_rows, ["actor_id", "issue_id", "created_at"],
                       ["updated_at", "body", "reactions"]),
    "pull_requests": (pull_request_rows, ["actor_id", "repository_id", "created_at", "number"],
                      ["updated_at", "closed_at", "merged_at", "title", "body", "additions", "deletions",
                       "changed_files", "state", "labels"]),
    "pull_request_members": (pr_member_rows, ["actor_id", "pull_request_id", "member_type"], []),
    "pull_request_reviews": (pr_review_rows, ["actor_id", "pull_request_id", "submitted_at"], ["body", "state"]),
    "pull_request_review_comments": (review_comment_rows,
                                     ["actor_id", "pull_request_review_id", "created_at", "path"],
                                     ["updated_at", "body", "reactions"]),
}


def commit_rows(events: DataFrame) -> DataFrame:
    """One row per element of each push delivery's commit list, in arrival
    order then list order (``seq``, ``pos``)."""
    pushes = of_type(events, "PushEvent").select("seq", F.col("p.push_id").alias("push_id"),
                                                 F.posexplode("p.commits").alias("pos", "c"))
    return pushes.select(
        "seq", "pos", "push_id", truncate("c.author.name", 255).alias("author_name"),
        truncate("c.author.email", 255).alias("author_email"), clean_text("c.message").alias("message"),
        F.col("c.sha").alias("sha"))


def number_commits(rows: DataFrame, start=1) -> DataFrame:
    """Commits numbered from ``start`` without gaps in (seq, pos) order."""
    blocked = rows.withColumn("_block", F.floor(F.col("seq") / F.lit(BLOCK_SEQ)))
    out = number_rows(blocked, ["_block"], [F.col("seq"), F.col("pos")], "id", start=start)
    return out.select("id", "push_id", "author_name", "author_email", "message", "sha")


def watch_rows(events: DataFrame) -> DataFrame:
    return of_type(events, "WatchEvent").select("seq", "actor_id", F.col("repo_id").alias("repository_id"))


def number_watches(rows: DataFrame, start=1) -> DataFrame:
    blocked = rows.withColumn("_block", F.floor(F.col("seq") / F.lit(BLOCK_SEQ)))
    out = number_rows(blocked, ["_block"], [F.col("seq")], "id", start=start)
    return out.select("id", "actor_id", "repository_id")
