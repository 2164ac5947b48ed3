"""Loads in several steps give what one load gives, wherever they stop.

All events below are made up for the test."""

import json

import pytest
from events import archive_frame, issue, line, push

from repolens.plans import dump, ingest
from repolens.schemas import TABLE_NAMES
from repolens.streaming import document_load
from repolens.streaming.archive_ingest import ArchiveIngest, land_new_files
from repolens.streaming.progress import recorded


def rows_of(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def hour(k):
    """Events of one archive file; ids repeat across files."""
    file = f"2023-08-01-{k}-000.json.gz"
    return [line(file, 1, "PushEvent", push(k // 2, commits=k)), line(file, 2, "WatchEvent", {}, actor=k),
            line(file, 3, "IssuesEvent", {"issue": issue("open" if k % 2 else "closed", title=f"title {k}")}),
            line(file, 4, "PushEvent", '{"push_id": 8, "ref": "x')]


def contents(tables):
    return {(r.table_name, r.id): json.loads(r.content) for r in ingest.table_contents(tables).collect()}


def test_archive_in_several_loads_and_mixed_order(spark, scratch_dir):
    target, state = f"{scratch_dir}/archive_events.parquet", f"{scratch_dir}/state"
    archive_frame(spark, hour(9) + hour(11)).write.parquet(target)
    first = {r.table_name: r.rows for r in ingest.load_event_archive(spark, scratch_dir).collect()}
    ingest.ingest_new_archive_files(spark, scratch_dir, 1, state)
    archive_frame(spark, hour(10)).write.mode("append").parquet(target)
    ingest.ingest_new_archive_files(spark, scratch_dir, 1, state)
    ingest.ingest_new_archive_files(spark, scratch_dir, 1, state)  # nothing new

    second = {r.table_name: r.rows for r in ingest.load_event_archive(spark, scratch_dir).collect()}
    assert (first["commits"], second["commits"]) == (20, 30) and set(second) == set(TABLE_NAMES)
    whole = contents(ingest.loaded_tables(spark, scratch_dir))
    ingested = ArchiveIngest(spark, f"{state}/tables", most_parts=1)
    assert contents(ingested.tables()) == whole
    assert whole["issues", "500"]["reactions"] == {"+1": 1} and whole["issues", "500"]["title"] == "title 11"
    assert whole["issues", "500"]["created_at"] == "2023-07-01T00:00:00" and whole["issues", "500"]["closed_at"] is None
    ingested.compact()
    assert len(ingested.complete()) == 1 and contents(ingested.tables()) == whole


def test_repeated_lines_land_once(spark, scratch_dir):
    archive = archive_frame(spark, hour(3) + hour(4) + hour(3))
    for _ in range(2):  # the second time nothing is new
        land_new_files(archive, f"{scratch_dir}/landing")
        landed = spark.read.parquet(f"{scratch_dir}/landing")
        assert landed.count() == 8 and landed.select("archive_file", "line_no").distinct().count() == 8
    ingested = ArchiveIngest(spark, f"{scratch_dir}/tables")
    ingested.merge_batch(landed, 0)
    assert ingested.tables()["commits"].count() == 7


def test_a_stopped_batch_is_seen_in_no_table(spark, scratch_dir, monkeypatch):
    """Stop after the pushes are written and before the commits are."""
    ingested = ArchiveIngest(spark, scratch_dir)
    assert all(table.count() == 0 for table in ingested.tables().values())
    ingested.merge_batch(archive_frame(spark, hour(2)), 0)
    before, put = contents(ingested.tables()), ArchiveIngest._put

    def stopping(self, name, part, rows):
        if name == "commits":
            raise InterruptedError
        return put(self, name, part, rows)

    monkeypatch.setattr(ArchiveIngest, "_put", stopping)
    with pytest.raises(InterruptedError):
        ingested.merge_batch(archive_frame(spark, hour(7)), 1)
    assert contents(ingested.tables()) == before
    monkeypatch.undo()
    for _ in range(2):  # the second run finds the batch on record
        ingested.merge_batch(archive_frame(spark, hour(7)), 1)
        tables = ingested.tables()
        assert sorted(r.id for r in tables["commits"].collect()) == list(range(1, 10))
        assert tables["pushes"].count() == 2


def test_a_stopped_document_load_keeps_whole_requests(spark, scratch_dir, monkeypatch):
    """Twelve invented documents in requests of three; 4 is in the index already,
    7 is no document.  The load stops while it writes its third request."""
    lines = [(k, bytearray(b'{"id":%d}' % (k * 10) if k != 7 else b"{")) for k in range(12)]
    spark.createDataFrame(lines, "position long, line binary").write.parquet(f"{scratch_dir}/document_dump.parquet")
    spark.createDataFrame([("4", 1), ("x", 2)], "doc_id string, repository_id long").write.parquet(
        f"{scratch_dir}/indexed_documents.parquet")
    state, save = f"{scratch_dir}/state", document_load.record

    def stopping(spark, folder, number, part):
        if number == 2:
            raise InterruptedError
        save(spark, folder, number, part)

    monkeypatch.setattr(document_load, "record", stopping)
    with pytest.raises(InterruptedError):
        dump.resumable_document_load(spark, scratch_dir, batch_lines=3, state_dir=state)
    assert ids(document_load.loaded_documents(spark, state)) == ["0", "1", "2", "3", "5"]
    monkeypatch.undo()
    for _ in range(2):  # the second run finds nothing new
        found = dump.resumable_document_load(spark, scratch_dir, batch_lines=3, state_dir=state)
        assert ids(found) == sorted(["0", "1", "10", "11", "2", "3", "4", "5", "6", "8", "9", "x"])
        assert rows_of(found, found.columns) == rows_of(dump.create_only_load(spark, scratch_dir), found.columns)
    assert {r.doc_id: r.repository_id for r in found.collect()}["4"] == 1
    part = dump.index_document_dump(spark, scratch_dir, offset=9, limit=20, state_dir=f"{state}-2")
    assert ids(part) == ["10", "11", "4", "9", "x"]
    assert len(recorded(spark, f"{state}-2/progress")) == 2  # 9-10 and 11: a request closes once it holds 20 bytes


def ids(df):
    return sorted(r.doc_id for r in df.collect())
