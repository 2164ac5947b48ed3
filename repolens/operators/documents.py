"""Repository documents: select the most active repositories, cap their
commits, and lay out the flat per-path tables that the documents hold.

The flat tables carry their ancestors' ids and hold exactly the rows of the
nested documents: commits kept by the cap, pushes and branches that still hold
a commit, all releases, issues that have a comment, reviews that have a
comment, and pull requests that have such a review.  Search and aggregations
run on these flat tables; ``document_parts`` nests them for export.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def commit_lineage(t: dict) -> DataFrame:
    """Commits whose push, branch and repository all exist (inner chain)."""
    commits = t["commits"].select(F.col("id").alias("commit_id"), "push_id")
    pushes = t["pushes"].select(F.col("id").alias("push_id"), "branch_id")
    branches = t["branches"].select(F.col("id").alias("branch_id"), "repository_id")
    repos = t["repositories"].select(F.col("id").alias("repository_id"))
    return (commits.join(pushes, "push_id").join(branches, "branch_id")
            .join(repos, "repository_id", "left_semi")
            .select("repository_id", "branch_id", "push_id", "commit_id"))


def commits_per_repository(t: dict) -> DataFrame:
    """Commit rows per repository (a re-delivered push counts its commits again)."""
    return commit_lineage(t).groupBy("repository_id").agg(F.count(F.lit(1)).alias("commit_count"))


def top_repositories(t: dict, n: int = 1000) -> DataFrame:
    """The ``n`` repositories with most commit rows; ties go to the smaller id."""
    order = [F.desc("commit_count"), F.asc("repository_id")]
    top = commits_per_repository(t).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ensure_group_limit(spark: SparkSession, k: int) -> None:
    """Let the optimizer apply a rank filter below ``k`` inside each map task
    (before the shuffle), so a repository with a huge history sends at most
    ``k`` rows per task instead of all of them."""
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < k:
        spark.conf.set(key, str(k))


def cap_commits(t: dict, top: DataFrame, k: int = 10000) -> DataFrame:
    """Rank each selected repository's rows (branch, push, commit; a push or
    branch without commits gives one row without a commit) by commit id
    descending, rows without a commit first, SQL ``rank``; keep commits ranked
    below ``k``.  Returns the kept commits with their text columns.

    Only ids of the selected repositories are joined and ranked; texts are
    fetched for the kept commits alone."""
    ensure_group_limit(top.sparkSession, k)
    selected = F.broadcast(top.select("repository_id"))  # at most n rows
    branches = (t["branches"].select(F.col("id").alias("branch_id"), "repository_id")
                .join(selected, "repository_id", "left_semi"))
    pushes = t["pushes"].select(F.col("id").alias("push_id"), "branch_id")
    commits = t["commits"].select(F.col("id").alias("commit_id"), "push_id")
    held = pushes.join(branches, "branch_id")
    rows = (commits.join(held, "push_id")
            .unionByName(held.join(commits.select("push_id").distinct(), "push_id", "left_anti"), True)
            .unionByName(branches.join(pushes.select("branch_id").distinct(), "branch_id", "left_anti"), True))
    w = Window.partitionBy("repository_id").orderBy(F.desc_nulls_first("commit_id"))
    ranked = rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") < k)
    texts = t["commits"].select(F.col("id").alias("commit_id"), "message", "author_name", "author_email")
    return ranked.where(F.col("commit_id").isNotNull()).join(texts, "commit_id").select(
        "repository_id", "branch_id", "push_id", "commit_id", F.col("rank").cast("int"), "message",
        "author_name", "author_email")


def with_login(df: DataFrame, actors: DataFrame) -> DataFrame:
    """Resolve ``actor_id`` to the actor's login; an unknown actor gives NULL."""
    logins = actors.select(F.col("id").alias("actor_id"), F.col("login").alias("actor_login"))
    return df.join(logins, "actor_id", "left")


def document_pushes(t: dict, doc_commits: DataFrame) -> DataFrame:
    held = doc_commits.select("push_id").distinct()
    pushes = t["pushes"].select(F.col("id").alias("push_id"), "branch_id", "actor_id", "size",
                                "distinct_size", "created_at")
    branches = t["branches"].select(F.col("id").alias("branch_id"), "repository_id")
    rows = pushes.join(held, "push_id", "left_semi").join(branches, "branch_id")
    return with_login(rows, t["actors"]).select("repository_id", "branch_id", "push_id", "actor_login",
                                                "size", "distinct_size", "created_at")


def document_branches(t: dict, doc_pushes: DataFrame) -> DataFrame:
    held = doc_pushes.select("branch_id").distinct()
    return (t["branches"].select("repository_id", F.col("id").alias("branch_id"), "name")
            .join(held, "branch_id", "left_semi").select("repository_id", "branch_id", "name"))


def document_releases(t: dict, doc_repos: DataFrame) -> DataFrame:
    rel = t["releases"].join(F.broadcast(doc_repos), "repository_id", "left_semi")
    return with_login(rel, t["actors"]).select(
        "repository_id", F.col("id").alias("release_id"), "actor_login", "is_prerelease", "is_draft",
        "published_at", "created_at", "body", "tag_name", "release_name")


def document_issue_comments(t: dict, doc_repos: DataFrame) -> DataFrame:
    issues = (t["issues"].select(F.col("id").alias("issue_id"), "repository_id")
              .join(F.broadcast(doc_repos), "repository_id", "left_semi"))
    comments = t["issue_comments"].select(F.col("id").alias("comment_id"), "issue_id", "actor_id", "body",
                                          "reactions", "created_at", "updated_at").join(issues, "issue_id")
    return with_login(comments, t["actors"]).select(
        "repository_id", "issue_id", "comment_id", "actor_login", "body", "reactions", "created_at", "updated_at")


def document_issues(t: dict, doc_repos: DataFrame, doc_issue_comments: DataFrame) -> DataFrame:
    commented = doc_issue_comments.select("issue_id").distinct()
    issues = (t["issues"].withColumnRenamed("id", "issue_id")
              .join(F.broadcast(doc_repos), "repository_id", "left_semi")
              .join(commented, "issue_id", "left_semi"))
    return with_login(issues, t["actors"]).select(
        "repository_id", "issue_id", "actor_login", "title", "number", "created_at", "updated_at",
        "closed_at", "body", "reactions", "labels", "state")


def document_review_comments(t: dict, doc_repos: DataFrame) -> DataFrame:
    prs = (t["pull_requests"].select(F.col("id").alias("pull_request_id"), "repository_id")
           .join(F.broadcast(doc_repos), "repository_id", "left_semi"))
    reviews = (t["pull_request_reviews"].select(F.col("id").alias("review_id"), "pull_request_id")
               .join(prs, "pull_request_id"))
    comments = (t["pull_request_review_comments"]
                .select(F.col("id").alias("comment_id"), F.col("pull_request_review_id").alias("review_id"),
                        "actor_id", "body", "path", "reactions", "created_at", "updated_at")
                .join(reviews, "review_id"))
    return with_login(comments, t["actors"]).select(
        "repository_id", "pull_request_id", "review_id", "comment_id", "actor_login", "body", "path",
        "reactions", "created_at", "updated_at")


def document_reviews(t: dict, doc_review_comments: DataFrame) -> DataFrame:
    held = doc_review_comments.select("review_id", "pull_request_id", "repository_id").distinct()
    reviews = (t["pull_request_reviews"].select(F.col("id").alias("review_id"), "actor_id", "body",
                                                "submitted_at", "state")
               .join(held, "review_id"))
    return with_login(reviews, t["actors"]).select(
        "repository_id", "pull_request_id", "review_id", "actor_login", "body", "submitted_at", "state")


def document_pull_requests(t: dict, doc_reviews: DataFrame) -> DataFrame:
    held = doc_reviews.select("pull_request_id").distinct()
    prs = (t["pull_requests"].withColumnRenamed("id", "pull_request_id")
           .join(held, "pull_request_id", "left_semi"))
    return with_login(prs, t["actors"]).select(
        "repository_id", "pull_request_id", "actor_login", "title", "number", "body", "created_at",
        "updated_at", "closed_at", "merged_at", "additions", "deletions", "changed_files", "state", "labels")


def _count_by_repo(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("repository_id").agg(F.count(F.lit(1)).alias(name))


def document_summary(t: dict, d: dict) -> DataFrame:
    """One row per document with its name and collection sizes (NULL for a
    missing collection, as in the nested document)."""
    repos = d["branches"].select("repository_id").distinct()
    names = t["repositories"].select(F.col("id").alias("repository_id"), "name")
    out = repos.join(names, "repository_id", "left")
    for path, col in [("branches", "n_branches"), ("pushes", "n_pushes"), ("commits", "n_commits"),
                      ("releases", "n_releases"), ("issues", "n_issues"), ("issue_comments", "n_issue_comments"),
                      ("pull_requests", "n_pull_requests"), ("reviews", "n_reviews"),
                      ("review_comments", "n_review_comments")]:
        out = out.join(_count_by_repo(d[path], col), "repository_id", "left")
    return out


def document_ordinals(summary: DataFrame) -> DataFrame:
    """0-based position of each document by repository id (the index ids).
    Runs over the bounded list of document ids only."""
    return summary.select("repository_id", (F.row_number().over(Window.orderBy("repository_id")) - 1)
                          .cast("bigint").alias("ordinal"))


#: The trees that documents hold, from their leaves up: list name, flat table
#: and id column of each level.
TREES = {
    "branches": [("commits", "commits", "commit_id"), ("pushes", "pushes", "push_id"), ("branches", "branches", "branch_id")],
    "releases": [("releases", "releases", "release_id")],
    "issues": [("issue_comments", "issue_comments", "comment_id"), ("issues", "issues", "issue_id")],
    "pull_requests": [("pull_request_review_comments", "review_comments", "comment_id"),
                      ("pull_request_reviews", "reviews", "review_id"), ("pull_requests", "pull_requests", "pull_request_id")],
}


def number_parts(leaves: DataFrame, order: list, size: int, most_rows: int = 1 << 20) -> DataFrame:
    """``leaves`` with part: at most ``size`` rows of a repository, next to one
    another in ``order``.  A repository of more than about ``most_rows`` rows is
    first dealt into shares, which are numbered in different tasks."""
    counts = leaves.groupBy("repository_id").agg(F.ceil(F.count(F.lit(1)) / most_rows).alias("_shares"))
    dealt = leaves.join(F.broadcast(counts), "repository_id").withColumn(  # one row for each document
        "_share", F.pmod(F.xxhash64(order[-1]), F.col("_shares")))
    place = F.row_number().over(Window.partitionBy("repository_id", "_share").orderBy(*order))
    return dealt.withColumn("part", F.col("_share") * most_rows + F.floor((place - 1) / size)).drop("_shares", "_share")


def _with_objects(value, kind) -> F.Column:
    """``value`` with all ``reactions``, JSON texts in the tables, as objects."""
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return F.transform(value, lambda x: _with_objects(x, kind.elementType))
    for field in kind if isinstance(kind, T.StructType) else []:
        if field.name == "reactions":
            value = value.withField(field.name, F.try_parse_json(value[field.name]))
        elif isinstance(field.dataType, T.ArrayType):
            value = value.withField(field.name, _with_objects(value[field.name], field.dataType))
    return value


def document_parts(t: dict, d: dict, size: int = 1000) -> DataFrame:
    """Repository documents in parts: (repository_id, collection, part, document).

    ``document`` is a JSON object with id, name and one nested collection, which
    holds at most ``size`` commits, releases, issue comments or review comments.
    What contains them is repeated in each part, so no part grows with the
    repository's history, and the parts of a repository together hold exactly
    the rows of its flat tables."""
    names = t["repositories"].select(F.col("id").alias("repository_id"), "name")
    out = None
    for collection, levels in TREES.items():
        ids = [id_column for _, _, id_column in levels]
        rows = number_parts(d[levels[0][1]], ids[::-1], size)
        for k, (name, table, id_column) in enumerate(levels):
            above = ids[k + 1:]
            if k:
                rows = rows.join(d[table].drop("repository_id", *above), id_column)
            fields = [F.col(id_column).alias("id")] + [c for c in rows.columns if c not in ("repository_id", "part", id_column, *above)]
            rows = rows.groupBy("repository_id", "part", *above).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        nested = _with_objects(F.col(collection), rows.schema[collection].dataType).alias(collection)
        document = F.to_json(F.struct(F.col("repository_id").alias("id"), "name", nested), {
            "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss", "timeZone": "UTC"})
        parts = rows.join(names, "repository_id", "left").select("repository_id", F.lit(collection).alias("collection"), "part",
                                                                 document.alias("document"))
        out = parts if out is None else out.unionByName(parts)
    return out
