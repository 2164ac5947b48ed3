"""Incremental ingest: merge newly arrived archive files into the tables.

Archive files are read as a file stream, a few files per micro-batch.  Each
batch is parsed once, and adds its own part to every table:

* merged tables get one row per key of the batch, with the first and last
  arrival keys it saw there (``_first_key`` / ``_last_key``); reading a table
  reduces the parts with the same ``min_by`` / ``max_by`` rule, so first and
  last values carry across batches whatever the batch boundaries;
* commits and watch events are appended with their arrival keys and numbered
  when read.

The arrival key is (file name with digit runs as numbers, file name, line
number), so the tables do not depend on the order in which the stream picks up
files.  No batch rewrites earlier parts: writes grow with the new files alone.
A batch counts once its record is written, after its parts; a replayed batch
that is on record is left out, so nothing is added twice.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.columns import natural_sort_key
from ..operators import extract
from ..operators.numbering import number_rows
from ..plans.workspace import build_concurrently
from ..schemas import ARCHIVE_SCHEMA, TABLE_DDL, TABLE_NAMES
from ..sources.archive import BLOCK_LINES, parse_events
from .progress import record, recorded

# Appended tables: candidate rows, order within an archive file, columns after the id.
APPENDED = {
    "commits": (extract.commit_rows, ["seq.n", "pos"],
                ["push_id", "author_name", "author_email", "message", "sha"]),
    "watch_events": (extract.watch_rows, ["seq.n"], ["actor_id", "repository_id"]),
}

#: What every batch writes.
PART_NAMES = [*TABLE_NAMES, "quarantine"]


def _arrival_key() -> F.Column:
    return F.struct(natural_sort_key(F.col("archive_file")).alias("k"), F.col("archive_file").alias("f"),
                    F.col("line_no").alias("n"))


def _reduce(rows: DataFrame, first, last) -> DataFrame:
    aggs = [F.min("_first_key").alias("_first_key"), F.max("_last_key").alias("_last_key")]
    if first:
        aggs.append(F.min_by(F.struct(*first), "_first_key").alias("_f"))
    if last:
        aggs.append(F.max_by(F.struct(*last), "_last_key").alias("_l"))
    out = rows.groupBy("id").agg(*aggs)
    return out.select("id", *[F.col(f"_f.{c}").alias(c) for c in first], *[F.col(f"_l.{c}").alias(c) for c in last],
                      "_first_key", "_last_key")


class ArchiveIngest:
    """The fourteen tables under ``state_dir``, as parts that batches add.

    A batch's parts count only from the moment its record is written, after all
    of them.  Readers follow the records, so they see a batch in every table or
    in none; parts of an attempt that stopped halfway are never read."""

    def __init__(self, spark: SparkSession, state_dir: str, most_parts: int = 64):
        self.spark, self.state_dir, self.most_parts = spark, state_dir.rstrip("/"), most_parts

    def complete(self) -> dict[str, int]:
        """Folder and last batch of all parts that together hold the tables: the
        latest compacted part and one for each batch after it."""
        records = recorded(self.spark, f"{self.state_dir}/complete")
        whole = max([(r.number, r.part) for r in records if r.joined], default=(-1, None))
        # A batch that was recorded, but not checkpointed, may have a second record.
        single = {r.number: r.part for r in records if not r.joined and r.number > whole[0]}
        return ({whole[1]: whole[0]} if whole[1] else {}) | {part: batch for batch, part in single.items()}

    def _put(self, name: str, part: str, rows: DataFrame) -> DataFrame:
        path = f"{self.state_dir}/{name}/{part}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the lines of ``batch``, each of which it has once."""
        if batch_id in self.complete().values():
            return
        part = f"batch-{batch_id}-{uuid.uuid4().hex}"
        staged = self._put("events", part, parse_events(batch.withColumn("seq", _arrival_key())))
        valid = staged.where("ok")

        def candidates(name: str) -> DataFrame:
            if name == "quarantine":
                return staged.where(~F.col("ok")).select("archive_file", "line_no", "event_id", "type", "reason", "payload")
            if name in APPENDED:
                return APPENDED[name][0](valid)
            extractor, first, last = extract.TABLE_RULES[name]
            keyed = extractor(valid).withColumns({"_first_key": F.col("seq"), "_last_key": F.col("seq")})
            return _reduce(keyed, first, last)

        build_concurrently([lambda name=name: self._put(name, part, candidates(name)) for name in PART_NAMES])
        record(self.spark, f"{self.state_dir}/complete", batch_id, part)

    def _parts(self, name: str, parts: dict[str, int]) -> DataFrame:
        rows = self.spark.read.parquet(*[f"{self.state_dir}/{name}/{part}" for part in parts])
        if name in APPENDED or name == "quarantine":
            return rows
        _, first, last = extract.TABLE_RULES[name]
        return _reduce(rows, first, last)

    def compact(self) -> None:
        """Join the parts of every table into one, once there are many, so that
        reading stays cheap however many batches arrive."""
        parts = self.complete()
        if len(parts) <= self.most_parts:
            return
        part = f"joined-{uuid.uuid4().hex}"
        build_concurrently([lambda name=name: self._put(name, part, self._parts(name, parts)) for name in PART_NAMES])
        record(self.spark, f"{self.state_dir}/complete", max(parts.values()), part, joined=True)

    def _table(self, name: str, parts: dict[str, int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], TABLE_DDL[name])
        rows = self._parts(name, parts)
        if name not in APPENDED:
            return rows.drop("_first_key", "_last_key")
        _, order, columns = APPENDED[name]
        file, block = F.col("_file"), F.col("_block")
        blocked = rows.withColumns({"_file": F.col("seq.f"), "_block": F.floor(F.col("seq.n") / F.lit(BLOCK_LINES))})
        numbered = number_rows(blocked, ["_file", "_block"], [F.col(c) for c in order], "id",
                               block_order=[natural_sort_key(file), file, block])
        return numbered.select("id", *columns)

    def tables(self) -> dict:
        """All tables over the batches that are complete now."""
        parts = self.complete()
        return {name: self._table(name, parts) for name in TABLE_NAMES}


def land_new_files(archive: DataFrame, landing_dir: str) -> None:
    """Add the archive files that have not landed yet, one folder each.  Lines that
    came repeatedly land once: here all lines of a file are together anyway, so
    that batches need not shuffle their payloads again."""
    try:
        landed = archive.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(landing_dir)
    except AnalysisException as exc:  # nothing has landed before
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        seen = landed.select(F.col("archive_file").alias("_landed")).distinct()
        archive = archive.join(seen, F.col("archive_file").eqNullSafe(F.col("_landed")), "left_anti")
    lines = archive.repartition("archive_file").dropDuplicates(["archive_file", "line_no"])
    lines.write.mode("append").partitionBy("archive_file").parquet(landing_dir)


def ingest_archive_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 256) -> ArchiveIngest:
    """Merge every archive file in ``landing_dir`` not yet processed, a few
    files per batch, then stop; progress lives in ``checkpoint_dir``."""
    ingest = ArchiveIngest(spark, state_dir)
    query = (spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir)
             .writeStream.foreachBatch(ingest.merge_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    ingest.compact()
    return ingest
