"""DuckDB statements that state the results of the archive queries directly
over the raw ``archive_events`` table; the tests compare the Spark jobs with
them."""

from pathlib import Path

_HERE = Path(__file__).parent
_ARCHIVE_LINES = (_HERE / "archive_lines.sql").read_text()

ORACLE_SQL = {
    name: _ARCHIVE_LINES + (_HERE / f"{name}.sql").read_text()
    for name in ["scan_event_archive", "parse_events", "route_events", "load_actors", "load_repositories",
                 "load_watch_events", "load_contributors"]
}
