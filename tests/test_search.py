"""Search and reports against a plain version of their scoring on a small archive.

All events, accounts and texts below are made up for the test."""

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest
from events import archive_frame, issue, line

from repolens.operators import terms
from repolens.operators.search import fuzzy_expansion, qualifying_commits
from repolens.plans import search

FILE = "2023-08-01-9-000.json.gz"
#: Document texts by field and id.
COMMITS = {1: "few bugs here", 2: "few bugs here", 3: "fix bug", 4: "nothing", 5: "few words", 6: "some few new bugs", 7: "few bugs"}
TEXTS = {
    "releases.body": {70: "few bugs", 71: "notes", 72: "bugs"},
    "issues.title": {500: "crash", 501: "few bugs", 502: "crash", 503: "bugs"},
    "issues.body": {500: "b", 501: "b", 502: "few", 503: "b"},
    "issue_comments.body": {900: "few", 901: "bugs", 902: "x", 903: "fine", 904: "fine"},
    "pull_requests.title": {40: "p", 41: "few p"}, "pull_requests.body": {40: "q", 41: "q"},
    "reviews.body": {60: "few", 61: "ok"}, "review_comments.body": {80: "bugz", 81: "ok"},
}
#: Repository of each release, issue and so on; parents of comments and reviews.
OWNER = {"commits": {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3}, "releases": {70: 1, 71: 1, 72: 2},
         "issues": {500: 1, 501: 1, 502: 2, 503: 1}, "pull_requests": {40: 1, 41: 1}}
PARENT = {"issue_comments": {900: 500, 901: 500, 902: 501, 903: 502, 904: 503}, "reviews": {60: 40, 61: 41},
          "review_comments": {80: 40, 81: 41}}
ORG_MAIL = {3}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = []

    def add(etype, payload, repo):
        rows.append(line(FILE, len(rows), etype, payload, repo=repo, ts=f"2023-08-0{repo}T10:00:00Z"))

    for push, ids in enumerate([(1, 2), (3, 4), (5, 6), (7,)], 1):
        add("PushEvent", {"push_id": push, "ref": "main", "size": 1, "commits": [
            {"sha": "s", "message": COMMITS[c], "author": {"name": "n", "email": "e@x.org" if c in ORG_MAIL else "E@X.com"}}
            for c in ids]}, OWNER["commits"][ids[0]])
    for release, repo in OWNER["releases"].items():
        add("ReleaseEvent", {"release": {"id": release, "body": TEXTS["releases.body"][release],
                                         "created_at": f"2023-0{8 if release == 70 else 5}-01T00:00:00Z"}}, repo)
    for comment, parent in PARENT["issue_comments"].items():
        number, year = {500: (120, 2020), 501: (7, 2023), 502: (100, 2020), 503: (8, 2020)}[parent]
        add("IssueCommentEvent", {"issue": {**issue(id=parent, number=number, title=TEXTS["issues.title"][parent],
                                                    created=f"{year}-07-01T00:00:00Z"), "body": TEXTS["issues.body"][parent]},
                                  "comment": {"id": comment, "body": TEXTS["issue_comments.body"][comment]}},
            OWNER["issues"][parent])
    for pr in OWNER["pull_requests"]:
        add("PullRequestEvent", {"pull_request": {"id": pr, "number": pr, "title": TEXTS["pull_requests.title"][pr], "body": "q",
                                                  "created_at": f"2023-0{pr - 37}-01T00:00:00Z"}}, 1)
    for review, pr in PARENT["reviews"].items():
        add("PullRequestReviewEvent", {"review": {"id": review, "body": TEXTS["reviews.body"][review]}, "pull_request": {"id": pr}}, 1)
    for comment in PARENT["review_comments"]:
        add("PullRequestReviewCommentEvent", {"comment": {"id": comment, "pull_request_review_id": comment - 20,
                                                          "body": TEXTS["review_comments.body"][comment]}}, 1)
    folder = str(tmp_path_factory.mktemp("search"))
    archive_frame(spark, rows).write.parquet(f"{folder}/archive_events.parquet")
    spark.createDataFrame([
        (1, "  FEW bugs", 100, True, "*.com", 10, 3), (2, "few bugs", 100, False, None, 10, 3), (3, "the", 0, True, None, 1, 3),
    ], "request_id long, query_text string, min_issue_number int, gate_inclusive boolean, email_glob string, size int, "
       "inner_size int").write.parquet(f"{folder}/search_requests.parquet")
    return folder


def weights():
    """BM25 weight and statistics by (field, id, term)."""
    found = {}
    for field, texts in {"commits.message": COMMITS, **TEXTS}.items():
        for shingles in (False, True):
            terms = {}
            for key, text in texts.items():
                words = text.split()
                terms[key] = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)] if shingles else [
                    {"bugs": "bug", "words": "word", "notes": "note"}.get(w, w) for w in words]
            average = mean(map(len, terms.values()))
            df = Counter(t for own in terms.values() for t in set(own))
            for key, own in terms.items():
                for term, tf in Counter(own).items():
                    idf = math.log(1 + (len(terms) - df[term] + 0.5) / (df[term] + 0.5))
                    found[field + ".shingles" * shingles, key, term] = idf * tf * 2.2 / (
                        tf + 1.2 * (0.25 + 0.75 * len(own) / average))
    return found


def edits(a, b):
    """0, 1 or None: within one insertion, deletion, substitution or swap."""
    if a == b:
        return 0
    cuts = [(a[:k], a[k:]) for k in range(len(a) + 1)]
    near = any(b in (x + y[1:], x + y[1:2] + y[:1] + y[2:]) or (b[:len(x)] == x and b[len(x) + 1:] in (y, y[1:])) for x, y in cuts)
    return 1 if near and abs(len(a) - len(b)) < 2 else None


def scores():
    """Multi-match score by path and id for the text ``few bugs``."""
    found = defaultdict(dict)
    for (field, key, term), weight in weights().items():
        path = field.split(".")[0]
        if path in ("reviews", "review_comments") and field.endswith("shingles"):
            continue
        for asked in ("few", "bugs", "few bugs") if field.endswith("shingles") else ("few", "bug"):
            if edits(asked, term) is not None:
                found[path].setdefault(key, 0)
                found[path][key] += weight * (1 - edits(asked, term) / min(len(asked), len(term)))
    return found


def children(m, path, parent):
    return mean([s for key, s in m[path].items() if PARENT[path][key] == parent] or [0])


def summands(m):
    """What issues and pull requests add to their repository."""
    issues = {k: m["issues"].get(k, 0) + children(m, "issue_comments", k) for k in OWNER["issues"]
              if k in m["issues"] or any(PARENT["issue_comments"][c] == k for c in m["issue_comments"])}
    prs = {k: m["pull_requests"].get(k, 0) + children(m, "reviews", k) + children(m, "review_comments", k)
           for k in OWNER["pull_requests"]}
    return issues, prs


def total(m, repo, mails=True):
    issues, prs = summands(m)
    commits = {k: s for k, s in m["commits"].items() if not mails or k not in ORG_MAIL}
    return sum(mean([s for k, s in part.items() if OWNER[path][k] == repo] or [0]) for path, part in
               [("commits", commits), ("releases", m["releases"]), ("issues", issues), ("pull_requests", prs)])


def test_term_weights(spark, archive):
    found = {(r.field, r.entity_id, r.term): r.weight for r in search.bm25_term_weights(spark, archive).collect()}
    assert found == pytest.approx(weights())


def test_multi_match(spark, archive):
    found = {(r.path, r.entity_id): r.score for r in search.multi_match_scores(spark, archive).collect()}
    assert found == pytest.approx({(path, key): s for path, own in scores().items() for key, s in own.items()})


def test_gate_search_and_top_hits(spark, archive):
    gate = {r.repository_id: tuple(r)[1:] for r in search.issue_number_gate(spark, archive).collect()}
    assert gate == {1: (120, True, True), 2: (100, True, False), 3: (None, False, False)}
    m = scores()
    expected = {repo: total(m, repo) for repo in (1, 2)}
    assert {r.repository_id: r.score for r in search.search_repositories(spark, archive).collect()} == pytest.approx(expected)
    (best,) = search.top_hits(spark, archive, size=1).collect()
    assert best.repository_id == max(expected, key=expected.get) and best["rank"] == 1
    assert tuple(search.hit_totals(spark, archive).first()) == (1, 1.0)
    assert tuple(search.hit_totals(spark, archive, bound=120).first()) == (0, None)


def test_nested_conditions_hold_for_one_commit(spark, archive):
    pushes = {r.push_id for r in search.nested_exists(spark, archive).collect()}
    assert pushes == {1, 3, 4}  # push 2 has a match without .com and a .com without a match
    m = scores()["commits"]
    found = {r.repository_id: (r.score, r.commits) for r in search.nested_score(spark, archive).collect()}
    assert {k: n for k, (_, n) in found.items()} == {1: 2, 2: 2, 3: 1}
    assert {k: s for k, (s, _) in found.items()} == pytest.approx({1: mean([m[1], m[2]]), 2: mean([m[5], m[6]]), 3: m[7]})


def test_inner_hits_order_equal_texts_by_id(spark, archive):
    m = scores()
    rows = defaultdict(list)
    for r in search.inner_hits(spark, archive, inner_size=2).orderBy("rank").collect():
        rows[r.path, r.parent_id].append((r.child_id, pytest.approx(r.score)))
    issues, prs = summands(m)
    ordered = sorted(((k, s) for k, s in issues.items() if OWNER["issues"][k] == 1), key=lambda x: (-x[1], x[0]))[:2]
    assert rows["commits", 1] == [(1, m["commits"][1]), (2, m["commits"][2])]
    assert rows["issues", 1] == ordered and rows["releases", 1] == [(70, m["releases"][70])]
    assert rows["pull_requests", 1] == sorted(prs.items(), key=lambda x: -x[1])
    assert rows["reviews", 40] == [(60, m["reviews"][60])] and ("issue_comments", 501) not in rows


def test_phrases(spark, archive):
    def ids(**more):
        return sorted(r.entity_id for r in search.phrase_match(spark, archive, **more).collect())

    assert ids() == [1, 2, 6, 7] and ids(slop=0) == [1, 2, 7]
    assert ids(phrase="bugs few") == [] and ids(phrase="bugs few", slop=2) == [1, 2, 7] and ids(phrase="bugs") == []
    rescored = {r.repository_id: r.rescored / r.score for r in search.weighted_rescore(spark, archive, slop=0).collect()}
    assert rescored == pytest.approx({1: 20, 2: 1})


def test_stored_requests(spark, archive):
    m = scores()
    found = {(r.request_id, r.repository_id): r.score for r in search.run_search_requests(spark, archive).collect()}
    assert found == pytest.approx({(1, 1): total(m, 1), (1, 2): total(m, 2), (2, 1): total(m, 1, mails=False), (3, 1): 0.0})


def test_histograms_fill_gaps(spark, archive):
    years = [tuple(r)[:1] + tuple(r)[2:] for r in search.issues_by_year(spark, archive).orderBy("key").collect()]
    assert years == [("2020-01-01", 2, 2, 8.0, 120.0, 64.0, 128.0), ("2021-01-01", 0, 0, None, None, None, 0.0),
                     ("2022-01-01", 0, 0, None, None, None, 0.0), ("2023-01-01", 1, 1, 7.0, 7.0, 7.0, 7.0)]
    assert tuple(search.issue_number_stats(spark, archive).first()) == (3, 7.0, 120.0, 45.0, 135.0)
    assert tuple(search.issue_number_stats(spark, archive, text="zzzz").first()) == (0, None, None, None, 0.0)
    report = sorted((r.aggregation, r.key_as_string, r.doc_count) for r in search.activity_report(spark, archive).collect())
    assert report == [
        *[("issues_by_year", f"{y}-01-01", n) for y, n in [(2020, 2), (2021, 0), (2022, 0), (2023, 1)]],
        ("pull_requests_by_month", "2023-03-01", 1), ("pull_requests_by_month", "2023-04-01", 1),
        ("pushes_by_day", "2023-08-01", 1), ("releases_by_month", "2023-08-01", 1)]
    assert search.issues_by_year(spark, archive, text="zzzz").count() == 0


def test_terms_are_counted_where_their_text_lies(spark, capsys):
    """Only texts are shuffled for the index, not the many terms made of them, and
    nothing is sorted."""
    values = spark.createDataFrame([("a", 1, "few bugs few"), ("a", 2, "the"), ("b", 1, "bug")], "field string, entity_id long, text string")
    found = terms.postings(values.repartition(3, "field", "entity_id"))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2
    assert "Sort" not in plan and "Window" not in plan
    assert sorted(tuple(r)[:5] for r in found.collect()) == [
        ("a", 1, "bug", 1, 3), ("a", 1, "few", 2, 3), ("a.shingles", 1, "bugs", 1, 5), ("a.shingles", 1, "bugs few", 1, 5),
        ("a.shingles", 1, "few", 2, 5), ("a.shingles", 1, "few bugs", 1, 5), ("a.shingles", 2, "the", 1, 1),
        ("b", 1, "bug", 1, 1), ("b.shingles", 1, "bug", 1, 1)]
    assert {(r.field, r.term): (r.df, r.n_docs, r.avg_len) for r in terms.term_statistics(found).where("term = 'few'").collect()} == {
        ("a", "few"): (1, 1, 3.0), ("a.shingles", "few"): (1, 2, 3.0)}


def test_fuzzy_expansion_equals_a_full_comparison(spark):
    """Every made-up word of up to five letters, against all words within one edit."""
    words = ["".join(w) for n in range(1, 6) for w in product("ab", repeat=n)] + ["few bugs", "fwe bugs", "few bgus", "ew bugs", "few bugss"]
    asked = ["a", "ab", "abb", "abab", "aabba", "few bugs"]

    def near(a, b):
        swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        cuts = [{w[:i] + w[i + 1:] for i in range(len(w))} for w in (a, b)]
        changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return changed or b in swaps or b in cuts[0] or a in cuts[1]

    vocabulary = spark.createDataFrame([("f", w, len(w)) for w in words], "field string, term string, len int")
    queries = spark.createDataFrame([(1, "f", w) for w in asked], "request_id long, field string, query_term string")
    found = fuzzy_expansion(vocabulary, queries).collect()
    assert sorted((r.query_term, r.term, r.edits) for r in found) == sorted(
        (a, b, int(a != b)) for a in asked for b in words if near(a, b))


def test_an_address_is_compared_once_with_each_glob(spark, capsys):
    """The addresses are made up for the test."""
    mails = {1: "a@x.com", 2: "a@x.com", 3: "b@x.org", 4: None}
    commits = spark.createDataFrame([(k, 1, 1, mail) for k, mail in mails.items()],
                                    "commit_id long, repository_id long, push_id long, author_email string")
    scores = spark.createDataFrame([(r, "commits", k, 1.0) for r in (1, 2, 3) for k in mails],
                                   "request_id long, path string, entity_id long, score double")
    requests = spark.createDataFrame([(1, "*.com"), (2, None), (3, "*.net")], "request_id long, email_glob string")
    found = qualifying_commits({"commits": commits}, scores, requests)
    found.explain("formatted")
    conditions = [row for row in capsys.readouterr().out.splitlines() if row.startswith("Condition")]
    assert conditions and not any("LIKE" in row for row in conditions)
    assert sorted((r.request_id, r.commit_id) for r in found.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 4)]
