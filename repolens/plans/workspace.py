"""Per-application workspace of intermediate tables.

Jobs that build on one another (staged events, loaded tables, documents, term
indexes) write each intermediate table once as Parquet and read it back.  The
written table cuts the lineage, survives the loss of executors, and lets later
jobs prune columns and push filters into the scan.

The workspace lives under the session's ``spark.checkpoint.dir`` (a shared
folder; a cluster without one is an error, see :mod:`repolens.storage`).  Each
Spark application gets its own sub-folder, so a new application never reads
tables written by an older version of the code.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..storage import shared_folder

_LOCK = threading.RLock()
_WORKSPACES: dict[tuple[str, str], "Workspace"] = {}


def _normalize(path: str) -> str:
    return path.rstrip("/")


class Workspace:
    """Intermediate tables derived from one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = _normalize(data_dir).rstrip("/")
        digest = hashlib.sha1(self.data_dir.encode()).hexdigest()[:16]
        app = spark.sparkContext.applicationId
        self.root = f"{shared_folder(spark)}/repolens-{app}/{digest}"
        self._written: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._stamps: dict[str, tuple] = {}
        self._lock = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    def refresh(self, name: str) -> None:
        """Forget all derived tables if the files of the input ``name`` (paths,
        sizes, times) differ from those of the last call.  New tables go to a new
        folder, so that running readers keep theirs."""
        files = self.spark.read.format("binaryFile").load(self.input_path(name))
        stamp = tuple(files.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())
        with self._lock:
            if self._written and self._stamps.get(name) != stamp:
                self.root = f"{self.root.partition('/at-')[0]}/at-{uuid.uuid4().hex}"
                self._written.clear()
            self._stamps[name] = stamp

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.input_path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, build, partition_by=None) -> DataFrame:
        """The intermediate table ``name``, written by ``build()`` on first use.

        Safe to call from several threads: each table is written once, and
        different tables can be written concurrently as separate Spark jobs."""
        with self._lock:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._written:
                df = build()
                writer = df.write.mode("overwrite")
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                writer.parquet(self.path(name))
                self._schemas[name] = df.schema  # an empty partitioned table has no file to tell it
                self._written.add(name)
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        return name in self._written

    def mark_written(self, name: str) -> None:
        self._written.add(name)


def build_concurrently(builders, workers: int = 8) -> list:
    """Run independent table builds as concurrent Spark jobs (small jobs then
    share the executors instead of waiting for one another)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda build: build(), builders))


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The workspace of ``data_dir`` for the running application."""
    key = (spark.sparkContext.applicationId, _normalize(data_dir).rstrip("/"))
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = _WORKSPACES[key] = Workspace(spark, data_dir)
        return ws
