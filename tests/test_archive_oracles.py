"""The archive jobs against DuckDB statements of their results."""

import duckdb
import pytest

from repolens.plans import ingest
from repolens.plans.oracles import ORACLE_SQL

JOBS = {
    "scan_event_archive": ingest.scan_event_archive,
    "parse_events": ingest.parse_events_report,
    "route_events": ingest.route_events,
    "load_actors": ingest.load_actors,
    "load_repositories": ingest.load_repositories,
    "load_watch_events": ingest.load_watch_events,
    "load_contributors": ingest.load_contributors,
}


def _norm(rows):
    return sorted(tuple("" if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, small_dir, name):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW archive_events AS SELECT * FROM '{small_dir}/archive_events.parquet'")
    expected = con.sql(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, small_dir).collect()]
    assert len(got) == len(expected)
    assert _norm(got) == _norm(expected)
