"""Fuzzy, relevance-ranked search over the document tables.

Every operator works on a batch of requests at once (a ``requests`` DataFrame
with ``request_id``, ``query_text``, ``min_issue_number``, ``gate_inclusive``,
``email_glob``, ``size``, ``inner_size``), so answering many stored requests
costs one set of distributed joins instead of one job per request.  After the
query terms are expanded against the vocabulary, every join is an equi-join on
entity ids; scores roll up with partially-aggregated sums that don't depend on
the order of addition, so equal texts always score alike.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import exact_mean, exact_sum
from ..functions.text import glob_to_like, ngrams
from .terms import PROSE_FIELDS, SHINGLE_SUFFIX, english_terms_of, shingle_terms_of

ENGLISH_FIELDS = [f for f, _, _, _ in PROSE_FIELDS]
SHINGLE_FIELDS = [f + SHINGLE_SUFFIX for f in ENGLISH_FIELDS]

# Fields matched for each nested path (scores of the fields are added).
# Reviews and review comments are matched on the plain body only.
PATH_FIELDS = {
    "commits": ["commits.message", "commits.message.shingles"],
    "releases": ["releases.body", "releases.body.shingles"],
    "issues": ["issues.title", "issues.body", "issues.title.shingles", "issues.body.shingles"],
    "issue_comments": ["issue_comments.body", "issue_comments.body.shingles"],
    "pull_requests": ["pull_requests.title", "pull_requests.body", "pull_requests.title.shingles",
                      "pull_requests.body.shingles"],
    "reviews": ["reviews.body"],
    "review_comments": ["review_comments.body"],
}

DEFAULT_TEXT = "few bugs"
DEFAULT_GLOB = "*.com"
DEFAULT_BOUND = 100


def single_request(spark, text=DEFAULT_TEXT, bound=DEFAULT_BOUND, inclusive=True, glob=DEFAULT_GLOB,
                   size=10, inner_size=3, request_id=0) -> DataFrame:
    """A requests frame holding one request."""
    return spark.createDataFrame(
        [(request_id, text, bound, inclusive, glob, size, inner_size)],
        "request_id bigint, query_text string, min_issue_number int, gate_inclusive boolean, "
        "email_glob string, size int, inner_size int")


def glob_like(glob):
    """The lower-cased glob as a LIKE pattern (None stays None)."""
    return None if glob is None else glob_to_like(glob.lower())


def like_patterns(requests: DataFrame) -> DataFrame:
    """(request_id, like): the lower-cased email glob as a LIKE pattern, NULL
    when the request has no email condition."""
    glob = F.lower(F.col("email_glob"))
    like = F.regexp_replace(F.regexp_replace(F.regexp_replace(glob, r"([%_\\])", r"\\$1"), r"\*", "%"), r"\?", "_")
    return requests.select("request_id", like.alias("like"))


def analyze_queries(requests: DataFrame) -> DataFrame:
    """(request_id, field, query_term): each request's text analyzed as each
    field is indexed (English rules for plain fields, shingles for
    ``.shingles`` fields)."""
    q = requests.select("request_id", F.col("query_text").alias("text"))
    eng = english_terms_of(q, keep=("request_id",)).select("request_id", F.col("term").alias("query_term"))
    eng = eng.distinct().select("request_id", F.explode(F.array(*[F.lit(f) for f in ENGLISH_FIELDS]))
                                .alias("field"), "query_term")
    sh = shingle_terms_of(q, keep=("request_id",), suffix=False).select("request_id",
                                                                         F.col("term").alias("query_term"))
    sh = sh.distinct().select("request_id", F.explode(F.array(*[F.lit(f) for f in SHINGLE_FIELDS]))
                              .alias("field"), "query_term")
    return eng.unionByName(sh)


def deletion_keys(term) -> F.Column:
    """The term and every string made by deleting one of its code points.
    Two strings within one edit always share one of these keys."""
    t = F.col(term) if isinstance(term, str) else term
    n = F.length(t)
    dels = F.when(n >= 1, F.transform(F.sequence(F.lit(1), n),
                                      lambda i: F.concat(F.substring(t, F.lit(1), i - 1),
                                                         F.substring(t, i + 1, n))))
    return F.array_distinct(F.concat(F.array(t), F.coalesce(dels, F.array().cast("array<string>"))))


def outer_parts(size, term: str) -> list:
    """size, head and tail: the first and the last code points of ``term`` that
    one edit can't both change, given the ``size`` of the term compared with.
    Between them lies room for two swapped neighbours."""
    part = F.greatest(F.floor((size - 2) / 2).cast("int"), F.lit(0))
    return [size.alias("size"), F.substring(term, F.lit(1), part).alias("head"),
            F.when(part > 0, F.substring(term, F.length(term) - part + 1, part)).otherwise("").alias("tail")]


def within_one_edit(a, b) -> F.Column:
    """True when ``a`` and ``b`` differ by at most one inserted, deleted or
    substituted code point, or by one swap of neighbouring code points."""
    a, b = F.col(a), F.col(b)
    n = F.length(a)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, n)) == b)
    return (F.levenshtein(a, b, 1) >= 0) | ((n == F.length(b)) & (n >= 2) & swapped)


def fuzzy_expansion(vocabulary: DataFrame, query_terms: DataFrame) -> DataFrame:
    """(request_id, field, query_term, term, edits) for every indexed term of
    the field within one edit of a query term.

    Only vocabulary terms whose length is within one of a query term's length,
    and that begin or end like it, are expanded into deletion keys; the keys then
    meet on an equi-join and candidates are verified exactly.  The query side
    grows with the requests, so Spark chooses these joins by their measured
    sizes."""
    ends = (query_terms.select("field", F.explode(F.sequence(F.length("query_term") - 1, F.length("query_term") + 1)).alias("len"),
                               *outer_parts(F.length("query_term"), "query_term")))
    lengths = ends.select("field", "len", "size").distinct()  # a few rows per field and length
    sized = vocabulary.join(F.broadcast(lengths), ["field", "len"]).select(
        "field", "term", "len", *outer_parts(F.col("size"), "term"))
    keys = ["field", "len", "size"]
    candidates = (sized.join(ends.select(*keys, "head").distinct(), [*keys, "head"], "left_semi").select("field", "term")
                  .union(sized.join(ends.select(*keys, "tail").distinct(), [*keys, "tail"], "left_semi").select("field", "term"))
                  .distinct())
    vkeys = candidates.select("field", "term", F.explode(deletion_keys("term")).alias("key"))
    qkeys = query_terms.select("request_id", "field", "query_term",
                               F.explode(deletion_keys("query_term")).alias("key"))
    pairs = vkeys.join(qkeys, ["field", "key"]).select(
        "request_id", "field", "query_term", "term").distinct()
    return (pairs.where(within_one_edit("query_term", "term"))
            .withColumn("edits", F.when(F.col("query_term") == F.col("term"), 0).otherwise(1)))


def path_of_field() -> F.Column:
    pairs = [(f, p) for p, fs in PATH_FIELDS.items() for f in fs]
    m = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return F.element_at(m, F.col("field"))


def multi_match(weights: DataFrame, expansion: DataFrame) -> DataFrame:
    """(request_id, path, entity_id, score): for each child, the sum over its
    path's fields and matching expansions of the BM25 weight of the matched
    term, scaled by ``1 - edits / min(len(query_term), len(term))``."""
    listed = [f for fs in PATH_FIELDS.values() for f in fs]
    exp = (expansion.where(F.col("field").isin(listed))
           .withColumn("factor", F.lit(1.0) - F.col("edits") / F.least(F.length("query_term"), F.length("term"))))
    joined = weights.select("field", "entity_id", "term", "weight").join(exp, ["field", "term"])
    return (joined.withColumn("path", path_of_field())
            .groupBy("request_id", "path", "entity_id")
            .agg(exact_sum(F.col("weight") * F.col("factor")).alias("score")))


def matches(m: DataFrame, path: str, id_col: str) -> DataFrame:
    return m.where(F.col("path") == path).select("request_id", F.col("entity_id").alias(id_col), "score")


def email_ok(like_col="like", email_col="author_email") -> F.Column:
    """No email condition, or some 3/4-gram of the lower-cased email matches
    the pattern as a whole."""
    grams = ngrams(F.col(email_col))
    return F.col(like_col).isNull() | F.coalesce(
        F.exists(grams, lambda g: F.like(g, F.col(like_col))), F.lit(False))


def qualifying_commits(d: dict, m: DataFrame, requests: DataFrame) -> DataFrame:
    """Document commits that match the text and, when given, the email glob:
    (request_id, repository_id, push_id, commit_id, author_email, score).  An
    address is compared once with each glob, however many commits it has."""
    commits = d["commits"].select("commit_id", "repository_id", "push_id", "author_email")
    rows = matches(m, "commits", "commit_id").join(commits, "commit_id")
    rows = rows.join(like_patterns(requests), "request_id")
    accepted = (rows.where("like is not null").select("like", "author_email").distinct()
                .withColumn("accepted", email_ok()))
    return rows.join(accepted, ["like", "author_email"], "left").where("like is null or accepted").select("request_id", "repository_id", "push_id", "commit_id", "author_email",
                                         "score")


def nested_score(qualifying: DataFrame) -> DataFrame:
    """Mean score of all qualifying commits of a repository at once (the
    branch and push levels are skipped, not averaged in between)."""
    return qualifying.groupBy("request_id", "repository_id").agg(
        exact_mean("score").alias("score"), F.count(F.lit(1)).alias("commits"))


def nested_exists(qualifying: DataFrame) -> DataFrame:
    """Pushes holding at least one qualifying commit."""
    return qualifying.select("request_id", "repository_id", "push_id").distinct()


def issue_parts(d: dict, m: DataFrame) -> DataFrame:
    """(request_id, repository_id, issue_id, score) for issues that match or
    have a matching comment: m(issue) plus the mean m of its matching comments."""
    issues = d["issues"].select("issue_id", "repository_id")
    mi = matches(m, "issues", "issue_id").withColumnRenamed("score", "mi")
    mc = (matches(m, "issue_comments", "comment_id")
          .join(d["issue_comments"].select("comment_id", "issue_id"), "comment_id")
          .groupBy("request_id", "issue_id").agg(exact_mean("score").alias("mc")))
    both = mi.join(mc, ["request_id", "issue_id"], "full").join(issues, "issue_id")
    return both.select("request_id", "repository_id", "issue_id",
                       (F.coalesce("mi", F.lit(0.0)) + F.coalesce("mc", F.lit(0.0))).alias("score"))


def pull_request_parts(d: dict, m: DataFrame) -> DataFrame:
    """(request_id, repository_id, pull_request_id, score) for pull requests
    that match or have a matching review or review comment: m(pull request)
    plus the mean m of its matching reviews plus the mean m of all its
    matching review comments."""
    prs = d["pull_requests"].select("pull_request_id", "repository_id")
    mp = matches(m, "pull_requests", "pull_request_id").withColumnRenamed("score", "mp")
    mr = (matches(m, "reviews", "review_id").join(d["reviews"].select("review_id", "pull_request_id"), "review_id")
          .groupBy("request_id", "pull_request_id").agg(exact_mean("score").alias("mr")))
    mrc = (matches(m, "review_comments", "comment_id")
           .join(d["review_comments"].select("comment_id", "pull_request_id"), "comment_id")
           .groupBy("request_id", "pull_request_id").agg(exact_mean("score").alias("mrc")))
    keys = ["request_id", "pull_request_id"]
    both = mp.join(mr, keys, "full").join(mrc, keys, "full").join(prs, "pull_request_id")
    total = F.coalesce("mp", F.lit(0.0)) + F.coalesce("mr", F.lit(0.0)) + F.coalesce("mrc", F.lit(0.0))
    return both.select("request_id", "repository_id", "pull_request_id", total.alias("score"))


def gate_hits(gate: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, repository_id) for repositories passing each request's
    issue-number gate.  ``gate`` has one row for each document, of which there are
    a fixed number, so it is broadcast; the output is the hit list itself."""
    r = requests.select("request_id", "min_issue_number", "gate_inclusive")
    cond = F.when(r["gate_inclusive"], gate["max_issue_number"] >= r["min_issue_number"]).otherwise(
        gate["max_issue_number"] > r["min_issue_number"])
    return r.join(F.broadcast(gate), cond).select("request_id", "repository_id")


def search(d: dict, gate: DataFrame, m: DataFrame, requests: DataFrame) -> dict:
    """Scores of every gated repository per request, with the parts used by
    inner hits.  Returns a dict with ``hits`` (request_id, repository_id, score)
    and the child-level frames."""
    qual = qualifying_commits(d, m, requests)
    c = nested_score(qual).select("request_id", "repository_id", F.col("score").alias("c"))
    r = (matches(m, "releases", "release_id").join(d["releases"].select("release_id", "repository_id"),
                                                   "release_id")
         .groupBy("request_id", "repository_id").agg(exact_mean("score").alias("r")))
    issues = issue_parts(d, m)
    i = issues.groupBy("request_id", "repository_id").agg(exact_mean("score").alias("i"))
    prs = pull_request_parts(d, m)
    p = prs.groupBy("request_id", "repository_id").agg(exact_mean("score").alias("p"))
    keys = ["request_id", "repository_id"]
    hits = gate_hits(gate, requests)
    for part in (c, r, i, p):
        hits = hits.join(part, keys, "left")
    score = sum(F.coalesce(F.col(x), F.lit(0.0)) for x in ("c", "r", "i", "p"))
    return {"hits": hits.select("request_id", "repository_id", score.alias("score")),
            "qualifying": qual, "issues": issues, "pull_requests": prs}


def top_hits(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``size`` best hits of each request.  Neighbouring scores within a
    relative 1e-9 of each other are equal, and ties go to the smaller repository
    id.  Each request's hits are bounded by the document count."""
    by_score = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("repository_id"))
    above, score = F.lag("score").over(by_score), F.col("score")
    lower = F.coalesce(above - score > F.greatest(F.abs(above), F.abs(score)) * 1e-9, F.lit(True))
    tied = hits.withColumn("_lower", lower.cast("int")).withColumn("_level", F.sum("_lower").over(
        by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = Window.partitionBy("request_id").orderBy("_level", "repository_id")
    sizes = requests.select("request_id", "size")
    ranked = tied.withColumn("rank", F.row_number().over(best).cast("int")).join(sizes, "request_id")
    return ranked.where(F.col("rank") <= F.col("size")).select("request_id", "rank", "repository_id", "score")


def inner_hits(d: dict, parts: dict, m: DataFrame, top: DataFrame, requests: DataFrame) -> DataFrame:
    """For each top hit, the best ``inner_size`` children per nested path and
    parent (score descending, then child id)."""
    sizes = requests.select("request_id", "inner_size")
    top_repos = top.select("request_id", "repository_id")

    def best(df, path):
        w = Window.partitionBy("request_id", "parent_id").orderBy(F.desc("score"), F.asc("child_id"))
        out = (df.join(sizes, "request_id").withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= F.col("inner_size")))
        return out.select("request_id", "repository_id", F.lit(path).alias("path"), "parent_id", "child_id",
                          "score", "rank")

    def per_repo(df, id_col):
        return df.join(top_repos, ["request_id", "repository_id"], "left_semi").select(
            "request_id", "repository_id", F.col("repository_id").alias("parent_id"),
            F.col(id_col).alias("child_id"), "score")

    commits = best(per_repo(parts["qualifying"], "commit_id"), "commits")
    releases = best(per_repo(matches(m, "releases", "release_id").join(
        d["releases"].select("release_id", "repository_id"), "release_id"), "release_id"), "releases")
    issues = best(per_repo(parts["issues"], "issue_id"), "issues")
    prs = best(per_repo(parts["pull_requests"], "pull_request_id"), "pull_requests")
    listed_issues = issues.select("request_id", "repository_id", F.col("child_id").alias("issue_id"))
    comments = (matches(m, "issue_comments", "comment_id")
                .join(d["issue_comments"].select("comment_id", "issue_id"), "comment_id")
                .join(listed_issues, ["request_id", "issue_id"])
                .select("request_id", "repository_id", F.col("issue_id").alias("parent_id"),
                        F.col("comment_id").alias("child_id"), "score"))
    listed_prs = prs.select("request_id", "repository_id", F.col("child_id").alias("pull_request_id"))
    reviews = (matches(m, "reviews", "review_id")
               .join(d["reviews"].select("review_id", "pull_request_id"), "review_id")
               .join(listed_prs, ["request_id", "pull_request_id"])
               .select("request_id", "repository_id", F.col("pull_request_id").alias("parent_id"),
                       F.col("review_id").alias("child_id"), "score"))
    review_comments = (matches(m, "review_comments", "comment_id")
                       .join(d["review_comments"].select("comment_id", "pull_request_id"), "comment_id")
                       .join(listed_prs, ["request_id", "pull_request_id"])
                       .select("request_id", "repository_id", F.col("pull_request_id").alias("parent_id"),
                               F.col("comment_id").alias("child_id"), "score"))
    parts_out = [commits, releases, issues, prs, best(comments, "issue_comments"), best(reviews, "reviews"),
                 best(review_comments, "review_comments")]
    return reduce(DataFrame.unionByName, parts_out)


def phrase_match(english: DataFrame, t1: str, t2: str, field: str, slop: int = 1) -> DataFrame:
    """Entities of ``field`` with ``t1`` at p and ``t2`` at q, p != q and
    |q - p - 1| <= slop.  Each occurrence of ``t1`` proposes its few allowed
    positions for ``t2``, which then meet on an equi-join (no pairing of all
    occurrences)."""
    f = english.where(F.col("field") == field)
    first = f.where(F.col("term") == t1).select(
        "entity_id", "position", F.explode(F.sequence(F.col("position") + 1 - slop,
                                                      F.col("position") + 1 + slop)).alias("q"))
    first = first.where(F.col("q") != F.col("position")).select("entity_id", F.col("q").alias("position"))
    second = f.where(F.col("term") == t2).select("entity_id", "position")
    return (first.join(second, ["entity_id", "position"], "left_semi").select("entity_id").distinct()
            .select(F.lit(field).alias("field"), "entity_id"))
