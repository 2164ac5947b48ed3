"""Repository documents, their exported parts and the audits on a small archive
whose results are written by hand.

All events, accounts and repositories below are made up for the test."""

import json

import pytest
from events import archive_frame, issue, line, push

from repolens.operators.documents import TREES
from repolens.plans import documents, ingest

FILE = "2023-08-01-9-000.json.gz"


def pull(id, **more):
    return {"id": id, "number": id, "title": "p", "body": None, "state": "open", "created_at": "2023-08-01T00:00:00Z",
            "author_association": "OWNER", "labels": [{"name": "l"}], "additions": 3, **more}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Repository 10 has everything; 20 has one commit; 30 has no commits."""
    events = [
        ("PushEvent", push(1, commits=3), 1, 10), ("PushEvent", push(2, "refs/heads/dev", commits=1), 2, 10),
        ("PushEvent", push(3, "refs/heads/empty", commits=0), 2, 10), ("PushEvent", push(4, commits=1), 1, 20),
        ("ReleaseEvent", {"release": {"id": 70, "tag_name": "v1", "created_at": "2023-08-01T00:00:00Z"}}, 2, 10),
        ("IssuesEvent", {"issue": issue(id=500)}, 1, 10), ("IssuesEvent", {"issue": issue(id=501)}, 1, 10),
        *[("IssueCommentEvent", {"issue": issue(id=500), "comment": {"id": 900 + k, "body": "c", "reactions": {"heart": k}}}, 2, 10)
          for k in range(5)],
        ("IssueCommentEvent", {"issue": issue(id=502), "comment": {"id": 950, "body": "c"}}, 2, 30),
        ("PullRequestEvent", {"pull_request": pull(40)}, 1, 10), ("PullRequestEvent", {"pull_request": pull(41)}, 1, 10),
        ("PullRequestEvent", {"pull_request": pull(40, state="closed", title="new", author_association="NONE")}, 2, 10),
        ("PullRequestReviewEvent", {"review": {"id": 60, "body": "r", "state": "old"}, "pull_request": {"id": 40}}, 2, 10),
        ("PullRequestReviewEvent", {"review": {"id": 60, "body": "", "state": "approved"}, "pull_request": {"id": 40}}, 1, 10),
        ("PullRequestReviewEvent", {"review": {"id": 61, "body": "r"}, "pull_request": {"id": 41}}, 2, 10),
        ("PullRequestReviewEvent", {"review": {"id": 62, "body": "r"}, "pull_request": {"id": 4000}}, 2, 10),
        ("PullRequestReviewCommentEvent", {"comment": {"id": 80, "pull_request_review_id": 60, "path": "a.py", "body": "x"}}, 2, 10),
        ("PullRequestReviewCommentEvent", {"comment": {"id": 81, "pull_request_review_id": 6000, "path": "a.py"}}, 2, 10),
        ("PullRequestReviewCommentEvent", {"comment": {"id": 82, "pull_request_review_id": None, "path": "a.py"}}, 2, 10),
    ]
    logins = {1: "alice", 2: "bob"}
    rows = [line(FILE, k, etype, payload, actor=actor, login=logins[actor], repo=repo, repo_name=f"o/{repo}")
            for k, (etype, payload, actor, repo) in enumerate(events)]
    rows.append(line(FILE, 90, "PullRequestEvent", {"pull_request": pull(41, author_association="MANNEQUIN")}, actor=3, login="x" * 300))
    folder = str(tmp_path_factory.mktemp("documents"))
    archive_frame(spark, rows).write.parquet(f"{folder}/archive_events.parquet")
    return folder


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_selection(spark, archive):
    assert values(documents.commits_per_repository(spark, archive), "repository_id", "commit_count") == [(10, 4), (20, 1)]
    assert values(documents.top_repositories(spark, archive), "rank", "repository_id") == [(1, 10), (2, 20)]
    assert values(documents.commit_lineage(spark, archive), "commit_id", "push_id", "branch_id", "repository_id") == [
        (1, 1, "10refs/heads/main", 10), (2, 1, "10refs/heads/main", 10), (3, 1, "10refs/heads/main", 10),
        (4, 2, "10refs/heads/dev", 10), (5, 4, "20refs/heads/main", 20)]


def test_flat_document_tables(spark, archive):
    expected = {
        "commits": (["repository_id", "push_id", "commit_id", "message"],
                    [(10, 1, 1, "m0"), (10, 1, 2, "m1"), (10, 1, 3, "m2"), (10, 2, 4, "m0"), (20, 4, 5, "m0")]),
        "pushes": (["push_id", "actor_login", "size"], [(1, "alice", 3), (2, "bob", 1), (4, "alice", 1)]),
        "branches": (["branch_id", "name"], [("10refs/heads/dev", "refs/heads/dev"), ("10refs/heads/main", "refs/heads/main"),
                                             ("20refs/heads/main", "refs/heads/main")]),
        "releases": (["release_id", "actor_login", "tag_name"], [(70, "bob", "v1")]),
        "issues": (["issue_id", "actor_login"], [(500, "alice")]),
        "issue_comments": (["issue_id", "comment_id"], [(500, 900 + k) for k in range(5)]),
        "pull_requests": (["pull_request_id", "title", "state", "actor_login"], [(40, "new", "closed", "alice")]),
        "reviews": (["review_id", "pull_request_id", "state", "actor_login"], [(60, 40, "approved", "bob")]),
        "review_comments": (["comment_id", "review_id", "pull_request_id", "path"], [(80, 60, 40, "a.py")]),
    }
    for path, (columns, rows) in expected.items():
        assert values(getattr(documents, f"document_{path}")(spark, archive), *columns) == rows, path


def test_summary_and_ordinals(spark, archive):
    rows = {r.repository_id: tuple(r)[1:] for r in documents.document_summary(spark, archive).collect()}
    assert rows == {10: ("o/10", 2, 2, 4, 1, 1, 5, 1, 1, 1), 20: ("o/20", 1, 1, 1, *[None] * 6)}
    assert values(documents.document_ordinals(spark, archive), "repository_id", "ordinal") == [(10, 0), (20, 1)]


def test_exported_parts_hold_the_flat_tables(spark, archive):
    parts = documents.export_repository_documents(spark, archive, size=2).collect()
    assert {(r.repository_id, r.ordinal, r.collection, r.part) for r in parts} == {
        (10, 0, "branches", 0), (10, 0, "branches", 1), (20, 1, "branches", 0), (10, 0, "releases", 0), (10, 0, "issues", 0),
        (10, 0, "issues", 1), (10, 0, "issues", 2), (10, 0, "pull_requests", 0)}
    flat = documents.document_tables(spark, archive)
    for collection, levels in TREES.items():
        found = {name: set() for name, _, _ in levels}
        for part in (json.loads(r.document) for r in parts if r.collection == collection):
            assert part.keys() == {"id", "name", collection} and part["name"] == f"o/{part['id']}"
            elements = part[collection]
            for depth, (name, _, _) in enumerate(levels[::-1]):
                found[name] |= {e["id"] for e in elements}
                if depth < len(levels) - 1:
                    elements = [child for e in elements for child in e[levels[-2 - depth][0]]]
            assert len(elements) <= 2
        assert found == {name: {r[0] for r in flat[table].select(id).collect()} for name, table, id in levels}
    (first,) = [json.loads(r.document)["issues"][0] for r in parts if r.collection == "issues" and r.part == 0]
    assert first["reactions"] == {"+1": 1} and first["created_at"] == "2023-07-01T00:00:00" and first["closed_at"] is None
    assert [c["reactions"] for c in first["issue_comments"]] == [{"heart": 0}, {"heart": 1}]


def test_remaining_loads(spark, archive):
    assert values(ingest.load_branches(spark, archive), "id", "repository_id", "name")[1] == (
        "10refs/heads/empty", 10, "refs/heads/empty")
    assert values(ingest.load_pull_requests(spark, archive), "id", "actor_id", "state", "title", "additions") == [
        (40, 1, "closed", "new", 3), (41, 1, "open", "p", 3)]
    assert values(ingest.load_pr_members(spark, archive), "id", "actor_id", "pull_request_id", "member_type") == [
        ("40:alice", 1, 40, "OWNER"), ("40:bob", 2, 40, "NONE"), ("41:alice", 1, 41, "OWNER"),
        ("41:" + "x" * 300, 3, 41, "MANNEQUIN")]
    reviews = {r.id: (r.actor_id, r.pull_request_id, r.body, r.state) for r in ingest.load_pr_reviews(spark, archive).collect()}
    assert reviews == {60: (2, 40, None, "approved"), 61: (2, 41, "r", None), 62: (2, 4000, "r", None)}
    comments = {r.id: r.pull_request_review_id for r in ingest.load_review_comments(spark, archive).collect()}
    assert comments == {80: 60, 81: 6000, 82: None}


def test_audits_count_orphans_and_odd_values(spark, archive):
    keys = {r.constraint_name: r.violations for r in ingest.audit_foreign_keys(spark, archive).collect()}
    assert len(keys) == 22 and {name: n for name, n in keys.items() if n} == {
        "pull_request_reviews.pull_request_id->pull_requests": 1,
        "pull_request_review_comments.pull_request_review_id->pull_request_reviews": 1}
    checks = {tuple(r)[:3]: r.violations for r in ingest.audit_column_domains(spark, archive).collect()}
    assert len(checks) == 41 and {check: n for check, n in checks.items() if n} == {
        ("actors", "login", "max_length"): 1, ("actors", "display_login", "max_length"): 1,
        ("pull_request_members", "member_type", "enum"): 1}
