"""Document jobs: select the most active repositories and build the flat
per-path tables of their documents, the document summary, ordinals and the
nested JSON export.

Defaults: the 1,000 repositories with most commit rows; commits ranked below
10,000 per repository.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents as docs
from .ingest import loaded_tables
from .workspace import build_concurrently, workspace

TOP_N = 1000
RANK_BOUND = 10000

PATHS = ["commits", "pushes", "branches", "releases", "issues", "issue_comments", "pull_requests", "reviews",
         "review_comments"]


def _prefix(n, k):
    return f"documents/n{n}_k{k}"


def top_repositories_table(spark, data_dir, n=TOP_N) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ws.table(f"documents/top_n{n}", lambda: docs.top_repositories(loaded_tables(spark, data_dir), n))


def document_tables(spark: SparkSession, data_dir: str, n: int = TOP_N, k: int = RANK_BOUND) -> dict:
    """The nine flat document tables, written once per (n, k)."""
    ws = workspace(spark, data_dir)
    t = loaded_tables(spark, data_dir)
    p = _prefix(n, k)
    d = {}
    d["capped"] = ws.table(f"{p}/capped", lambda: docs.cap_commits(t, top_repositories_table(spark, data_dir, n), k))
    d["commits"] = d["capped"].drop("rank")
    d["pushes"] = ws.table(f"{p}/pushes", lambda: docs.document_pushes(t, d["commits"]))
    d["branches"] = ws.table(f"{p}/branches", lambda: docs.document_branches(t, d["pushes"]))
    repos = d["branches"].select("repository_id").distinct()

    def issue_side():
        comments = ws.table(f"{p}/issue_comments", lambda: docs.document_issue_comments(t, repos))
        return comments, ws.table(f"{p}/issues", lambda: docs.document_issues(t, repos, comments))

    def review_side():
        comments = ws.table(f"{p}/review_comments", lambda: docs.document_review_comments(t, repos))
        reviews = ws.table(f"{p}/reviews", lambda: docs.document_reviews(t, comments))
        return comments, reviews, ws.table(f"{p}/pull_requests", lambda: docs.document_pull_requests(t, reviews))

    releases, (ic, issues), (rc, reviews, prs) = build_concurrently([
        lambda: ws.table(f"{p}/releases", lambda: docs.document_releases(t, repos)), issue_side, review_side])
    d.update(releases=releases, issue_comments=ic, issues=issues, review_comments=rc, reviews=reviews,
             pull_requests=prs)
    return d


def document_table(spark, data_dir, path, n=TOP_N, k=RANK_BOUND) -> DataFrame:
    return document_tables(spark, data_dir, n, k)[path]


def summary_table(spark, data_dir, n=TOP_N, k=RANK_BOUND) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ws.table(f"{_prefix(n, k)}/summary", lambda: docs.document_summary(
        loaded_tables(spark, data_dir), document_tables(spark, data_dir, n, k)))


def commit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded commit with its push, branch and repository (inner chain)."""
    return docs.commit_lineage(loaded_tables(spark, data_dir))


def commits_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows per repository: the activity measure behind document selection."""
    return docs.commits_per_repository(loaded_tables(spark, data_dir))


def top_repositories(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The repositories with most commits, ranked; they become documents."""
    return top_repositories_table(spark, data_dir, n)


def cap_commits_per_repository(spark: SparkSession, data_dir: str, n: int = TOP_N,
                               k: int = RANK_BOUND) -> DataFrame:
    """The most recently loaded commits of each selected repository, ranked below ``k``."""
    return document_tables(spark, data_dir, n, k)["capped"].select(
        "repository_id", "branch_id", "push_id", "commit_id", "rank")


def _doc_job(path, doc):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return document_table(spark, data_dir, path)
    job.__name__ = f"document_{path}"
    job.__doc__ = doc
    return job


document_commits = _doc_job("commits", "Commits held by the documents, with their ancestors' ids.")
document_pushes = _doc_job("pushes", "Pushes held by the documents, with the pusher's login.")
document_branches = _doc_job("branches", "Branches held by the documents.")
document_releases = _doc_job("releases", "All releases of the document repositories.")
document_issues = _doc_job("issues", "Issues held by the documents: those that have a comment.")
document_issue_comments = _doc_job("issue_comments", "Comments of the issues held by the documents.")
document_pull_requests = _doc_job("pull_requests", "Pull requests held by the documents: those with a "
                                                   "commented review.")
document_reviews = _doc_job("reviews", "Reviews held by the documents: those that have a comment.")
document_review_comments = _doc_job("review_comments", "Review comments held by the documents.")


def document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: name and the size of each nested collection."""
    return summary_table(spark, data_dir)


def document_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents numbered from zero by repository id: their index ids."""
    return docs.document_ordinals(summary_table(spark, data_dir))


def export_repository_documents(spark: SparkSession, data_dir: str, n: int = TOP_N, k: int = RANK_BOUND,
                                size: int = 1000) -> DataFrame:
    """Nest the document repositories into JSON documents, in parts of at most
    ``size`` commits, releases or comments each, and write them as a table.
    Returns (repository_id, ordinal, collection, part, document)."""
    ws = workspace(spark, data_dir)
    parts = ws.table(f"{_prefix(n, k)}/export_{size}", lambda: docs.document_parts(
        loaded_tables(spark, data_dir), document_tables(spark, data_dir, n, k), size))
    ordinals = docs.document_ordinals(summary_table(spark, data_dir, n, k))
    return (parts.join(F.broadcast(ordinals), "repository_id")  # one row for each document
            .select("repository_id", "ordinal", "collection", "part", "document"))
