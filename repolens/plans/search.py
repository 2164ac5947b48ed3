"""Text index, search and report jobs over the repository documents.

Index (written once): English terms, shingles, n-grams, postings, the vocabulary
and BM25 weights.  Per request batch: query analysis, fuzzy expansion, multi-match
scores, the issue-number gate, repository scores, top hits and inner hits.
Reports: the four calendar histograms of the aggregation request.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import buckets, search as S, terms as T
from .documents import document_tables, summary_table
from .workspace import build_concurrently, workspace

DEFAULT_TEXT = S.DEFAULT_TEXT
DEFAULT_GLOB = S.DEFAULT_GLOB
DEFAULT_BOUND = S.DEFAULT_BOUND


def _spread(df: DataFrame) -> DataFrame:
    """Tokenizing is CPU-bound: when the input arrives in fewer partitions than
    there are cores (small tables, one file each), spread the rows over all
    cores first.  Large inputs already have more partitions and are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def english_terms_table(spark, data_dir):
    ws = workspace(spark, data_dir)
    return ws.table("index/english_terms",
                    lambda: T.english_terms_of(_spread(T.prose_values(document_tables(spark, data_dir)))))


def shingle_terms_table(spark, data_dir):
    ws = workspace(spark, data_dir)
    return ws.table("index/shingle_terms",
                    lambda: T.shingle_terms_of(_spread(T.prose_values(document_tables(spark, data_dir)))))


def _by_text(values: DataFrame, size: int = 16 << 20) -> DataFrame:
    """``values`` partitioned by text, about ``size`` bytes each, so that the terms
    of a partition fit a task's memory however large the input is."""
    found = values.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(found // size + 1, values.sparkSession.sparkContext.defaultParallelism)
    return values.repartition(parts, "field", "entity_id")


def postings_table(spark, data_dir):
    ws = workspace(spark, data_dir)
    return ws.table("index/postings", lambda: T.postings(_by_text(T.prose_values(document_tables(spark, data_dir)))),
                    partition_by="field")


def statistics_table(spark, data_dir):
    """The vocabulary of every field, with what weights need to know of a term."""
    ws = workspace(spark, data_dir)
    return ws.table("index/terms", lambda: T.term_statistics(postings_table(spark, data_dir))
                    .withColumn("chars", F.length("term")))


def bm25_table(spark, data_dir):
    ws = workspace(spark, data_dir)
    return ws.table("index/bm25", lambda: T.bm25_weights(postings_table(spark, data_dir), statistics_table(spark, data_dir)))


def gate_table(spark, data_dir):
    """(repository_id, max_issue_number) for every document repository."""
    ws = workspace(spark, data_dir)
    d = document_tables(spark, data_dir)

    def build():
        top_numbers = d["issues"].groupBy("repository_id").agg(F.max("number").alias("max_issue_number"))
        return summary_table(spark, data_dir).select("repository_id").join(top_numbers, "repository_id", "left")
    return ws.table("search/gate", build)


def _params_key(*params) -> str:
    return hashlib.sha1(json.dumps(params, default=str).encode()).hexdigest()[:16]


class SearchRun:
    """One batch of requests against the document index of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, requests: DataFrame, key: str):
        self.spark, self.data_dir = spark, data_dir
        self.ws = workspace(spark, data_dir)
        self.requests = requests
        self.key = key
        self.d = document_tables(spark, data_dir)

    def _t(self, name, build):
        return self.ws.table(f"search/{self.key}/{name}", build)

    def query_terms(self):
        return self._t("query_terms", lambda: S.analyze_queries(self.requests))

    def expansion(self):
        return self._t("expansion", lambda: S.fuzzy_expansion(
            statistics_table(self.spark, self.data_dir).select("field", "term", F.col("chars").alias("len")), self.query_terms()))

    def weights(self):
        """BM25 weights of the terms that the requests match."""
        found = self._t("matched_terms", lambda: statistics_table(self.spark, self.data_dir).join(
            self.expansion().select("field", "term").distinct(), ["field", "term"], "left_semi"))
        return T.bm25_weights(postings_table(self.spark, self.data_dir), found)

    def scores(self):
        return self._t("multi_match", lambda: S.multi_match(self.weights(), self.expansion()))

    def search(self):
        return S.search(self.d, gate_table(self.spark, self.data_dir), self.scores(), self.requests)

    def hits(self):
        return self._t("hits", lambda: self.search()["hits"])

    def top(self):
        return self._t("top_hits", lambda: S.top_hits(self.hits(), self.requests))

    def inner(self):
        return self._t("inner_hits", lambda: S.inner_hits(self.d, self.search(), self.scores(), self.top(),
                                                          self.requests))

    def qualifying(self):
        return self._t("qualifying", lambda: S.qualifying_commits(self.d, self.scores(), self.requests))


def default_run(spark, data_dir, text=DEFAULT_TEXT, bound=DEFAULT_BOUND, inclusive=True, glob=DEFAULT_GLOB,
                size=10, inner_size=3) -> SearchRun:
    return SearchRun(spark, data_dir, S.single_request(spark, text, bound, inclusive, glob, size, inner_size),
                     _params_key(text, bound, inclusive, glob, size, inner_size))


# ---- index jobs -------------------------------------------------------------

def english_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned, stemmed English word terms of the nine prose fields."""
    return english_terms_table(spark, data_dir)


def shingle_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single words and neighbour pairs of the prose fields, unstemmed."""
    return shingle_terms_table(spark, data_dir)


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 3- and 4-grams of the ten identifier fields."""
    ws = workspace(spark, data_dir)

    def build():
        d = dict(document_tables(spark, data_dir))
        d["summary"] = summary_table(spark, data_dir)
        return T.ngram_terms(d)
    return ws.table("index/ngram_terms", build)


def bm25_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-field term statistics and BM25 weights."""
    return bm25_table(spark, data_dir)


def fuzzy_term_expansion(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Indexed terms of each field within one edit of the analyzed query terms."""
    return default_run(spark, data_dir, text).expansion().select("field", "query_term", "term",
                                                                 F.col("edits").cast("int"))


def multi_match_scores(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Score of each document child against the query over its path's fields."""
    return default_run(spark, data_dir, text).scores().select("path", "entity_id", "score")


def email_wildcard_filter(spark: SparkSession, data_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Document commits whose author email has a 3/4-gram matching the glob."""
    d = document_tables(spark, data_dir)
    rows = d["commits"].withColumn("like", F.lit(S.glob_like(glob)).cast("string"))
    return rows.where(F.col("author_email").isNotNull() & S.email_ok()).select(
        "repository_id", "push_id", "commit_id", "author_email")


def issue_number_gate(spark: SparkSession, data_dir: str, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Whether each document repository passes the search gate (>= bound) and
    the aggregation gate (> bound) on its largest commented issue number."""
    g = gate_table(spark, data_dir)
    n = F.col("max_issue_number")
    return g.select("repository_id", n.cast("int").alias("max_issue_number"),
                    F.coalesce(n >= bound, F.lit(False)).alias("passes_search"),
                    F.coalesce(n > bound, F.lit(False)).alias("passes_aggregation"))


# ---- search jobs ------------------------------------------------------------

def nested_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document pushes with one commit matching both the text and the email glob."""
    return S.nested_exists(default_run(spark, data_dir).qualifying()).select("repository_id", "push_id")


def nested_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, the mean score over all its qualifying commits."""
    return S.nested_score(default_run(spark, data_dir).qualifying()).select("repository_id", "score", "commits")


def search_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gated repository with its score (commits + releases + issues + PRs)."""
    return default_run(spark, data_dir).hits().select("repository_id", "score")


def top_hits(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The best-scoring repositories of the search."""
    return default_run(spark, data_dir, size=size).top().select("repository_id", "score", "rank")


def inner_hits(spark: SparkSession, data_dir: str, inner_size: int = 3) -> DataFrame:
    """The best matching children of each top hit, per nested path and parent."""
    return default_run(spark, data_dir, inner_size=inner_size).inner().select(
        "repository_id", "path", "parent_id", "child_id", "score", "rank")


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored search request (its own text, gate, glob and size)
    in one batch."""
    ws = workspace(spark, data_dir)
    requests = ws.input("search_requests").select(
        "request_id", "query_text", "min_issue_number", "gate_inclusive", "email_glob", "size", "inner_size")
    return SearchRun(spark, data_dir, requests, "stored_requests").top().select("request_id", "rank", "repository_id", "score")


def phrase_match(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_TEXT, slop: int = 1,
                 field: str = "commits.message") -> DataFrame:
    """Entities of a prose field containing a two-word phrase within ``slop``."""
    english = english_terms_table(spark, data_dir)
    q = spark.createDataFrame([(0, phrase)], "request_id bigint, text string")
    terms = [r["term"] for r in T.english_terms_of(q, keep=("request_id",)).orderBy("position").collect()]
    if len(terms) != 2:
        return english.where(F.lit(False)).select("field", "entity_id")
    return S.phrase_match(english, terms[0], terms[1], field, slop)


def weighted_rescore(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_TEXT, weight: float = 20.0,
                     slop: int = 1) -> DataFrame:
    """Search scores multiplied by the weights of matching filters: a
    repository with a commit message containing the phrase gets ``weight``,
    others 1.  Returns (repository_id, score, weight, rescored)."""
    hits = search_repositories(spark, data_dir)
    matched = phrase_match(spark, data_dir, phrase, slop, "commits.message")
    commits = document_tables(spark, data_dir)["commits"].select("commit_id", "repository_id")
    repos = (matched.select(F.col("entity_id").alias("commit_id")).join(commits, "commit_id")
             .select("repository_id").distinct().withColumn("w", F.lit(float(weight))))
    out = hits.join(repos, "repository_id", "left").withColumn("weight", F.coalesce("w", F.lit(1.0)))
    return out.select("repository_id", "score", "weight", (F.col("score") * F.col("weight")).alias("rescored"))


# ---- aggregation report jobs ------------------------------------------------

def _aggregation_scope(spark, data_dir, bound):
    gated = issue_number_gate(spark, data_dir, bound).where("passes_aggregation").select("repository_id")
    return F.broadcast(gated)  # at most the number of documents


def hit_totals(spark: SparkSession, data_dir: str, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Number of repositories the aggregation request matches, and their best
    (constant) score."""
    g = issue_number_gate(spark, data_dir, bound)
    return g.agg(F.count_if("passes_aggregation").alias("total")).select(
        "total", F.when(F.col("total") > 0, F.lit(1.0)).alias("max_score"))


def _matching_issues(spark, data_dir, text, bound):
    run = default_run(spark, data_dir, text)
    d = run.d
    m = run.scores()
    direct = S.matches(m, "issues", "issue_id").select("issue_id")
    via = (S.matches(m, "issue_comments", "comment_id")
           .join(d["issue_comments"].select("comment_id", "issue_id"), "comment_id").select("issue_id"))
    hit = direct.unionByName(via).distinct()
    return (d["issues"].join(_aggregation_scope(spark, data_dir, bound), "repository_id", "left_semi")
            .join(hit, "issue_id", "left_semi"))


def issues_by_year(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT,
                   bound: int = DEFAULT_BOUND) -> DataFrame:
    """Matching discussed issues of gated repositories per year, with number statistics."""
    return buckets.date_histogram_stats(_matching_issues(spark, data_dir, text, bound), "created_at", "year",
                                        "number")


def issue_number_stats(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT,
                       bound: int = DEFAULT_BOUND) -> DataFrame:
    """Statistics of the numbers of all matching issues of the yearly histogram."""
    rows = _matching_issues(spark, data_dir, text, bound).where(F.col("created_at").isNotNull())
    return buckets.stats(rows, "number")


def pushes_by_day(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT, bound: int = DEFAULT_BOUND,
                  glob: str = DEFAULT_GLOB) -> DataFrame:
    """Pushes of gated repositories holding a commit matching text and glob, per day."""
    run = default_run(spark, data_dir, text, glob=glob)
    pushes = S.nested_exists(run.qualifying()).select("push_id")
    rows = (run.d["pushes"].join(_aggregation_scope(spark, data_dir, bound), "repository_id", "left_semi")
            .join(pushes, "push_id", "left_semi"))
    return buckets.date_histogram(rows, "created_at", "day")


def releases_by_month(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT,
                      bound: int = DEFAULT_BOUND) -> DataFrame:
    """Matching releases of gated repositories per month of creation."""
    run = default_run(spark, data_dir, text)
    hit = S.matches(run.scores(), "releases", "release_id").select("release_id")
    rows = (run.d["releases"].join(_aggregation_scope(spark, data_dir, bound), "repository_id", "left_semi")
            .join(hit, "release_id", "left_semi"))
    return buckets.date_histogram(rows, "created_at", "month")


def pull_requests_by_month(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT,
                           bound: int = DEFAULT_BOUND) -> DataFrame:
    """Pull requests of gated repositories matching themselves or through a
    review or review comment, per month of creation."""
    run = default_run(spark, data_dir, text)
    d, m = run.d, run.scores()
    direct = S.matches(m, "pull_requests", "pull_request_id").select("pull_request_id")
    rev = (S.matches(m, "reviews", "review_id").join(d["reviews"].select("review_id", "pull_request_id"),
                                                     "review_id").select("pull_request_id"))
    rc = (S.matches(m, "review_comments", "comment_id")
          .join(d["review_comments"].select("comment_id", "pull_request_id"), "comment_id").select("pull_request_id"))
    hit = direct.unionByName(rev).unionByName(rc).distinct()
    rows = (d["pull_requests"].join(_aggregation_scope(spark, data_dir, bound), "repository_id", "left_semi")
            .join(hit, "pull_request_id", "left_semi"))
    return buckets.date_histogram(rows, "created_at", "month")


def activity_report(spark: SparkSession, data_dir: str, text: str = DEFAULT_TEXT, bound: int = DEFAULT_BOUND,
                    glob: str = DEFAULT_GLOB) -> DataFrame:
    """The aggregation request: the four histograms together, labelled."""
    ws = workspace(spark, data_dir)
    key = _params_key(text, bound, glob)
    jobs = [("issues_by_year", lambda: issues_by_year(spark, data_dir, text, bound)),
            ("pushes_by_day", lambda: pushes_by_day(spark, data_dir, text, bound, glob)),
            ("releases_by_month", lambda: releases_by_month(spark, data_dir, text, bound)),
            ("pull_requests_by_month", lambda: pull_requests_by_month(spark, data_dir, text, bound))]
    # The four histograms are independent: run them as concurrent jobs.
    tables = build_concurrently([lambda name=name, job=job: ws.table(f"reports/{key}/{name}", job)
                                 for name, job in jobs])
    out = None
    for (name, _), df in zip(jobs, tables):
        df = df.select(F.lit(name).alias("aggregation"), "key_as_string", "key", "doc_count")
        out = df if out is None else out.unionByName(df)
    return out
