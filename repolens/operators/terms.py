"""Text indexing of the document tables: word terms, shingles, character
n-grams and BM25 term weights, each a DataFrame job over the flat tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_stop_word, ngrams, stem, tokens

# Prose fields: (field, document path, entity id column, text column).
PROSE_FIELDS = [
    ("commits.message", "commits", "commit_id", "message"),
    ("releases.body", "releases", "release_id", "body"),
    ("issues.title", "issues", "issue_id", "title"),
    ("issues.body", "issues", "issue_id", "body"),
    ("issue_comments.body", "issue_comments", "comment_id", "body"),
    ("pull_requests.title", "pull_requests", "pull_request_id", "title"),
    ("pull_requests.body", "pull_requests", "pull_request_id", "body"),
    ("reviews.body", "reviews", "review_id", "body"),
    ("review_comments.body", "review_comments", "comment_id", "body"),
]

# Identifier fields indexed as character n-grams: (field, path, id column, value column).
IDENTIFIER_FIELDS = [
    ("repositories.name", "summary", "repository_id", "name"),
    ("branches.name", "branches", "branch_id", "name"),
    ("pushes.actor_login", "pushes", "push_id", "actor_login"),
    ("commits.author_name", "commits", "commit_id", "author_name"),
    ("commits.author_email", "commits", "commit_id", "author_email"),
    ("releases.actor_login", "releases", "release_id", "actor_login"),
    ("issues.actor_login", "issues", "issue_id", "actor_login"),
    ("issue_comments.actor_login", "issue_comments", "comment_id", "actor_login"),
    ("pull_requests.actor_login", "pull_requests", "pull_request_id", "actor_login"),
    ("reviews.actor_login", "reviews", "review_id", "actor_login"),
]

SHINGLE_SUFFIX = ".shingles"


def prose_values(d: dict) -> DataFrame:
    """(field, entity_id, text) for the nine prose fields; NULL text dropped."""
    parts = [d[path].select(F.lit(field).alias("field"), F.col(id_col).alias("entity_id"),
                            F.col(text_col).alias("text"))
             for field, path, id_col, text_col in PROSE_FIELDS]
    return reduce(DataFrame.unionByName, parts).where(F.col("text").isNotNull())


def english_terms_of(values: DataFrame, keep=("field", "entity_id")) -> DataFrame:
    """Positioned English word terms: tokens numbered from 0, stop words
    dropped (positions keep their gaps), plural suffixes stemmed."""
    exploded = values.select(*keep, F.posexplode(tokens("text")).alias("position", "token"))
    return (exploded.where(~is_stop_word(F.col("token")))
            .select(*keep, F.col("position").cast("int"), stem(F.col("token")).alias("term")))


def shingle_terms_of(values: DataFrame, keep=("field", "entity_id"), suffix=True) -> DataFrame:
    """Unstemmed single words (size 1) and space-joined neighbour pairs
    (size 2, at the position of the first word); stop words kept."""
    toks = values.select(*keep, tokens("text").alias("toks"))
    exploded = toks.select(*keep, "toks", F.posexplode("toks").alias("position", "token"))
    pair = F.concat(F.col("token"), F.lit(" "), F.try_element_at("toks", F.col("position") + 2))
    both = exploded.select(*keep, F.col("position").cast("int"), F.inline(F.array(
        F.struct(F.lit(1).alias("size"), F.col("token").alias("term")),
        F.struct(F.lit(2).alias("size"), pair.alias("term")))))
    out = both.where(F.col("term").isNotNull())
    if suffix and "field" in keep:
        out = out.withColumn("field", F.concat(F.col("field"), F.lit(SHINGLE_SUFFIX)))
    return out


def ngram_terms(d: dict) -> DataFrame:
    """Distinct (field, entity, gram) for every 3- and 4-code-point run of each
    lower-cased identifier value."""
    parts = [d[path].select(F.lit(field).alias("field"), F.col(id_col).cast("string").alias("entity"),
                            F.explode(ngrams(F.col(val_col))).alias("gram"))
             for field, path, id_col, val_col in IDENTIFIER_FIELDS]
    return reduce(DataFrame.unionByName, parts)


def postings(values: DataFrame) -> DataFrame:
    """(field, entity_id, term, tf, len, head): how often each text of
    ``values`` holds each of its word terms and shingles, and how many it has in
    all; head marks one term of each text, the first.

    ``values`` has one row for each field and entity_id.  When it is partitioned
    by them, terms are counted where their text lies and never shuffled, and no
    text's terms are sorted: their number is known before they are listed."""
    text = ["field", "entity_id"]
    toks = values.select(*text, tokens("text").alias("toks"))

    def counted(terms: DataFrame) -> DataFrame:
        return terms.groupBy(*text, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"), F.max("len").alias("len"),
                                                F.max("head").alias("head"))

    words = toks.select(*text, F.filter("toks", lambda token: ~is_stop_word(token)).alias("words"))
    english = (words.select(*text, F.size("words").alias("len"), F.posexplode("words").alias("position", "token"))
               .select(*text, stem("token").alias("term"), "len", (F.col("position") == 0).alias("head")))
    singles = toks.select(*text, "toks", (2 * F.size("toks") - 1).alias("len"), F.posexplode("toks").alias("position", "token"))
    pair = F.concat("token", F.lit(" "), F.try_element_at("toks", F.col("position") + 2))
    shingles = singles.select(*text, "len", F.inline(F.array(
        F.struct(F.col("token").alias("term"), (F.col("position") == 0).alias("head")),
        F.struct(pair.alias("term"), F.lit(False).alias("head"))))).where("term is not null")
    return counted(english).unionByName(
        counted(shingles).withColumn("field", F.concat("field", F.lit(SHINGLE_SUFFIX))))


def term_statistics(postings: DataFrame) -> DataFrame:
    """(field, term, df, n_docs, avg_len) for every term of every field."""
    fields = postings.groupBy("field").agg(F.count_if("head").alias("n_docs"),
                                           (F.sum("tf") / F.count_if("head")).alias("avg_len"))
    dfs = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return dfs.join(F.broadcast(fields), "field")  # one row per field


def bm25_weights(postings: DataFrame, statistics: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 weights, with what they derive from, of the postings whose term is in
    ``statistics``: those of all terms, or of the terms that a search needs."""
    out = postings.join(statistics, ["field", "term"])
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.col("tf") + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("len") / F.col("avg_len"))
    weight = idf * F.col("tf") * F.lit(k1 + 1) / norm
    return out.select("field", "entity_id", "term", "tf", "df", "n_docs", "len", "avg_len",
                      weight.alias("weight"))
