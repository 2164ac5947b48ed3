"""Activity reports on small archives whose results are written by hand.

All events, accounts and repositories below are made up for the test."""

import json
import random
from collections import defaultdict
from datetime import date, datetime
from statistics import median

import pytest
from events import archive_frame, issue, line, push
from pyspark.sql import functions as F

from repolens.operators import activity
from repolens.plans import activity as reports
from repolens.plans import dump


@pytest.fixture
def load(spark, scratch_dir):
    def write(rows):
        archive_frame(spark, rows).write.parquet(f"{scratch_dir}/archive_events.parquet")
        return scratch_dir
    return write


def utc(*parts):
    return datetime(*parts)


def test_deliveries_with_missing_hours_and_odd_names(spark, load):
    nine, eleven = "2023-08-01-9-000.json.gz", "2023-08-01-11-001.json.gz"
    folder = load([
        line(nine, 1, "WatchEvent", {}, event_id="a", ts="2023-08-01T09:10:00Z"),
        line(nine, 2, "WatchEvent", {}, event_id="b", ts="2023-08-01T08:59:59Z"),  # late
        line("2023-08-01-9-001.json.gz", 1, "WatchEvent", {}, event_id="a", ts="2023-08-01T09:10:00Z"),  # again
        line(eleven, 1, "PushEvent", "{", event_id="b", ts="not a time"),  # again and invalid
        line(eleven, 1, "PushEvent", "{", event_id="b", ts="not a time"),  # the same line twice
        line("2023-08-01-24-000.json.gz", 1, "WatchEvent", {}, event_id="c"),
        line("notes.json", 1, "WatchEvent", {}, event_id="c"),
    ])
    found = {r.hour and r.hour.hour: tuple(r)[1:] for r in reports.archive_delivery_report(spark, folder).collect()}
    assert found == {9: (2, 3, 0, 1, 1, False), 10: (0, 0, 0, 0, 0, True), 11: (1, 1, 1, 1, 0, False),
                     None: (2, 2, 0, 1, 0, False)}


def test_no_deliveries(spark, load):
    assert reports.archive_delivery_report(spark, load([])).count() == 0


def test_issue_states_by_time_not_by_arrival(spark, load):
    def at(k, file_hour, state, time, id=500, etype="IssuesEvent"):
        payload = {"issue": issue(state, id=id, updated=time)}
        if etype == "IssueCommentEvent":
            payload["comment"] = {"id": k}
        return line(f"2023-08-01-{file_hour}-000.json.gz", k, etype, payload)

    folder = load([
        at(1, 9, "open", "2023-08-01T01:00:00Z"),
        at(2, 9, "open", "2023-08-01T02:00:00Z", etype="IssueCommentEvent"),
        at(3, 9, "closed", "2023-08-01T05:00:00Z"),
        at(1, 10, "open", "2023-08-01T03:00:00Z"),  # arrives late, changes nothing
        at(2, 10, "closed", "2023-08-01T04:00:00Z"),  # arrives late, moves the change
        at(3, 10, "open", "2023-08-01T06:00:00Z"), at(4, 10, "closed", "2023-08-01T06:00:00Z"),  # last one counts
        at(5, 10, "open", None), at(6, 10, None, "2023-08-01T01:00:00Z", id=7), at(7, 10, None, "2023-08-01T02:00:00Z", id=7),
        at(8, 10, "open", "2023-08-01T03:00:00Z", id=7),
    ])
    found = [tuple(r) for r in reports.issue_state_history(spark, folder).orderBy("issue_id", "period").collect()]
    assert found == [(7, 1, None, utc(2023, 8, 1, 1), utc(2023, 8, 1, 3)), (7, 2, "open", utc(2023, 8, 1, 3), None),
                     (500, 1, "open", utc(2023, 8, 1, 1), utc(2023, 8, 1, 4)), (500, 2, "closed", utc(2023, 8, 1, 4), None)]


def test_trending_counts_each_account_once(spark):
    """Random watches against a plain count over every window."""
    rng = random.Random(6)
    rows = [(rng.randrange(12), rng.randrange(6), f"2023-08-{rng.choice([1, 2, 3, 9, 20, 21]):02}T{rng.randrange(24):02}:00:00Z")
            for _ in range(120)] + [(1, 1, "no time"), (1, 1, None)]
    table = spark.createDataFrame(rows, "actor_id long, repository_id long, created_at string").repartition(3)
    expected = set()
    for day in range(1, 22):
        watchers = defaultdict(set)
        for actor, repo, time in rows[:-2]:
            if 0 <= day - int(time[8:10]) < 7:
                watchers[repo].add(actor)
        best = sorted((-len(who), repo) for repo, who in watchers.items())[:3]
        expected |= {(date(2023, 8, day), rank, repo, -count) for rank, (count, repo) in enumerate(best, 1)}
    assert {tuple(r) for r in activity.trending(table, 3, 7).collect()} == expected
    assert activity.trending(table.limit(0), 3, 7).count() == 0


def test_trending_reads_watches_of_late_files(spark, load):
    folder = load([line("2023-08-05-1-000.json.gz", 1, "WatchEvent", {}, ts="2023-08-01T23:59:59Z", repo_name="a/b"),
                   line("2023-08-05-1-000.json.gz", 2, "ForkEvent", {}, ts="2023-08-20T00:00:00Z")])
    assert [tuple(r) for r in reports.trending_repositories(spark, folder).collect()] == [(date(2023, 8, 1), 1, 10, "a/b", 1)]


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {k: [rng.randrange(-50, 400) for _ in range(size)] for k, size in enumerate([1, 2, 3, 10, 101, 500])}
    groups[9] = [7] * 6
    rows = [(k, v) for k, values in groups.items() for v in values] + [(77, None), (1, None)]
    found = activity.exact_medians(spark.createDataFrame(rows, "k long, value long").repartition(4), ["k"], 20).collect()
    assert {r.k: r.median for r in found} == {k: median(values) for k, values in groups.items()}


def test_smallest_majority(spark):
    rng = random.Random(4)
    groups = {k: [rng.choice([1, 2, 2, 3, 9]) for _ in range(k)] for k in range(1, 25)}
    rows = [(k, actor, n) for k, counts in groups.items() for actor, n in enumerate(counts)]
    found = activity.smallest_majority(spark.createDataFrame(rows, "repository_id long, actor_id long, n long")).collect()
    for repo, counts in groups.items():
        ordered = sorted(counts, reverse=True)
        needed = next(k for k in range(1, len(counts) + 1) if 2 * sum(ordered[:k]) >= sum(counts))
        assert [r.bus_factor for r in found if r.repository_id == repo] == [needed]


def test_repository_health(spark, load):
    file = "2023-08-01-9-000.json.gz"

    def pull(id, merged):
        return {"pull_request": {"id": id, "number": id, "created_at": "2023-08-01T00:00:00Z", "merged_at": merged,
                                 "author_association": "NONE"}}

    def review(id, pr, time):
        return {"review": {"id": id, "submitted_at": time}, "pull_request": {"id": pr}}

    events = [("PushEvent", push(1, commits=3), 1), ("PushEvent", push(2, commits=2), 2), ("PushEvent", push(3, commits=1), 3),
              ("IssuesEvent", {"issue": issue("closed", "2023-07-01T02:00:00Z", id=1)}, 1),
              ("IssuesEvent", {"issue": issue("closed", "2023-07-01T05:00:00Z", id=2)}, 1),
              ("IssuesEvent", {"issue": issue("open", None, id=3)}, 1),
              ("PullRequestEvent", pull(4, "2023-08-01T01:30:00Z"), 1), ("PullRequestEvent", pull(5, None), 1),
              ("PullRequestReviewEvent", review(6, 5, "2023-08-01T08:00:00Z"), 1),
              ("PullRequestReviewEvent", review(7, 5, "2023-08-01T04:00:00Z"), 1),
              ("PullRequestReviewEvent", review(8, 99, "2023-08-01T04:00:00Z"), 1)]
    rows = [line(file, k, etype, payload, actor=actor) for k, (etype, payload, actor) in enumerate(events)]
    rows.append(line(file, 50, "ForkEvent", {}, repo=11, repo_name="quiet/one"))
    found = {r.repository_id: tuple(r)[1:] for r in reports.repository_health_report(spark, load(rows)).collect()}
    assert found == {10: ("o/r", 6, 3, 1, 1, 2, 1, 3.5, 1.5, 4.0), 11: ("quiet/one", 0, 0, None, 0, 0, 0, None, None, None)}


def test_unnested_documents_keep_all_fields(spark, scratch_dir):
    commit = {"id": 9, "message": "a\\b \U0001f600", "extra": [1, {"x": None}]}
    document = {"id": 1, "name": None, "labels": ["a", None], "releases": None, "issues": [],
                "branches": [{"id": "1refs/x", "pushes": [{"id": 5, "size": 1.5, "commits": [commit, commit, None]}]}, {"id": "b"}],
                "pull_requests": [{"id": 3, "pull_request_reviews": [{"id": 4, "pull_request_review_comments": [
                    {"id": 6, "reactions": {"+1": 2}}]}]}]}
    texts = [json.dumps(document), json.dumps(document), "{", '{"n":1,"n":2}', json.dumps({"id": 8, "releases": [{"tag_name": "x" * 25_000_000}]})]
    lines = [(k, bytearray(t.replace("\\", "\\\\").encode())) for k, t in enumerate(texts)]
    spark.createDataFrame(lines, "position long, line binary").write.parquet(f"{scratch_dir}/document_dump.parquet")
    flat = dump.unnest_document_dump(spark, scratch_dir)
    found = sorted((r.path, r.id, r.parent_id, json.loads(r.content)) for r in flat.where("position = 1").collect() if r.path != "commits")
    assert found == [
        ("branches", "1refs/x", "1", {"id": "1refs/x"}), ("branches", "b", "1", {"id": "b"}),
        ("pull_request_review_comments", "6", "4", {"id": 6, "reactions": {"+1": 2}}), ("pull_request_reviews", "4", "3", {"id": 4}),
        ("pull_requests", "3", "1", {"id": 3}), ("pushes", "5", "1refs/x", {"id": 5, "size": 1.5}),
        ("repositories", "1", None, {"id": 1, "name": None, "labels": ["a", None]})]
    commits = flat.where("path = 'commits'").orderBy("position").collect()
    assert [(r.position, r.parent_id, json.loads(r.content)) for r in commits] == [(k, "5", commit) for k in (0, 0, 1, 1)]
    assert [(r.path, r.id, r.n) for r in flat.where("position > 1").groupBy("path", "id", "position").agg(
        F.max(F.length("content")).alias("n")).orderBy("position", "path").collect()] == [
        ("repositories", None, 8), ("releases", None, 25_000_016), ("repositories", "8", 9)]
    assert [r.position for r in dump.invalid_lines(spark, scratch_dir).collect()] == [2]
