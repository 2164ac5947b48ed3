"""Declared schemas: event payloads, normalized tables and repository documents."""

from pyspark.sql import types as T

_LABELS = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# One struct that can read the payload of every event type: the payloads of
# different types use disjoint or compatible keys.  Objects that are only
# carried through (``reactions``) are declared as strings, so ``from_json``
# keeps their JSON text.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("push_id", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("distinct_size", T.IntegerType()),
    T.StructField("commits", T.ArrayType(T.StructType([
        T.StructField("sha", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("author", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
        ])),
    ]))),
    T.StructField("release", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("draft", T.BooleanType()),
        T.StructField("prerelease", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("published_at", T.StringType()),
    ])),
    T.StructField("issue", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("labels", _LABELS),
        T.StructField("reactions", T.StringType()),
    ])),
    T.StructField("comment", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("reactions", T.StringType()),
        T.StructField("pull_request_review_id", T.LongType()),
        T.StructField("path", T.StringType()),
    ])),
    T.StructField("pull_request", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("merged_at", T.StringType()),
        T.StructField("additions", T.IntegerType()),
        T.StructField("deletions", T.IntegerType()),
        T.StructField("changed_files", T.IntegerType()),
        T.StructField("author_association", T.StringType()),
        T.StructField("labels", _LABELS),
    ])),
    T.StructField("review", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("submitted_at", T.StringType()),
    ])),
])

# Columns of one raw archive line, as received.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("archive_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("actor_display_login", T.StringType()),
    T.StructField("actor_gravatar_id", T.StringType()),
    T.StructField("actor_url", T.StringType()),
    T.StructField("actor_avatar_url", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("repo_url", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("payload", T.StringType()),
])

# The fourteen normalized tables, in load order, as Spark DDL.
TABLE_DDL = {
    "actors": "id bigint, gravatar string, login string, display_login string, url string, avatar_url string",
    "repositories": "id bigint, name string, url string",
    "branches": "id string, repository_id bigint, name string",
    "pushes": "id bigint, branch_id string, actor_id bigint, size int, distinct_size int, created_at timestamp",
    "commits": "id bigint, push_id bigint, author_name string, author_email string, message string, sha string",
    "watch_events": "id bigint, actor_id bigint, repository_id bigint",
    "contributors": "id string, actor_id bigint, repository_id bigint",
    "releases": "id bigint, actor_id bigint, repository_id bigint, created_at timestamp, published_at timestamp, "
                "is_draft boolean, is_prerelease boolean, tag_name string, release_name string, body string",
    "issues": "id bigint, actor_id bigint, repository_id bigint, created_at timestamp, updated_at timestamp, "
              "closed_at timestamp, number int, title string, body string, reactions string, state string, "
              "labels array<string>",
    "issue_comments": "id bigint, actor_id bigint, issue_id bigint, created_at timestamp, updated_at timestamp, "
                      "body string, reactions string",
    "pull_requests": "id bigint, actor_id bigint, repository_id bigint, created_at timestamp, updated_at timestamp, "
                     "closed_at timestamp, merged_at timestamp, title string, number int, body string, "
                     "additions int, deletions int, changed_files int, state string, labels array<string>",
    "pull_request_members": "id string, actor_id bigint, pull_request_id bigint, member_type string",
    "pull_request_reviews": "id bigint, actor_id bigint, pull_request_id bigint, submitted_at timestamp, "
                            "body string, state string",
    "pull_request_review_comments": "id bigint, actor_id bigint, pull_request_review_id bigint, "
                                    "created_at timestamp, updated_at timestamp, body string, path string, "
                                    "reactions string",
}

TABLE_NAMES = list(TABLE_DDL)

# The repository document: a tree of nested collections, as exported and as
# read back from a dump.
_COMMIT = "struct<id:bigint, message:string, author_name:string, author_email:string>"
_PUSH = (f"struct<id:bigint, actor_login:string, size:int, distinct_size:int, created_at:timestamp, "
         f"commits:array<{_COMMIT}>>")
_BRANCH = f"struct<id:string, name:string, pushes:array<{_PUSH}>>"
_RELEASE = ("struct<id:bigint, actor_login:string, is_prerelease:boolean, is_draft:boolean, "
            "published_at:timestamp, created_at:timestamp, body:string, tag_name:string, release_name:string>")
_ISSUE_COMMENT = ("struct<id:bigint, actor_login:string, body:string, reactions:string, "
                  "created_at:timestamp, updated_at:timestamp>")
_ISSUE = (f"struct<id:bigint, actor_login:string, title:string, number:int, created_at:timestamp, "
          f"updated_at:timestamp, closed_at:timestamp, body:string, reactions:string, labels:array<string>, "
          f"state:string, issue_comments:array<{_ISSUE_COMMENT}>>")
_REVIEW_COMMENT = ("struct<id:bigint, actor_login:string, body:string, path:string, reactions:string, "
                   "created_at:timestamp, updated_at:timestamp>")
_REVIEW = (f"struct<id:bigint, actor_login:string, body:string, submitted_at:timestamp, state:string, "
           f"pull_request_review_comments:array<{_REVIEW_COMMENT}>>")
_PULL_REQUEST = (f"struct<id:bigint, actor_login:string, title:string, number:int, body:string, "
                 f"created_at:timestamp, updated_at:timestamp, closed_at:timestamp, merged_at:timestamp, "
                 f"additions:int, deletions:int, changed_files:int, state:string, labels:array<string>, "
                 f"pull_request_reviews:array<{_REVIEW}>>")
DOCUMENT_DDL = (f"id bigint, name string, branches array<{_BRANCH}>, releases array<{_RELEASE}>, "
                f"issues array<{_ISSUE}>, pull_requests array<{_PULL_REQUEST}>")
