"""Document dump jobs: repair an outside dump, read its documents, and load
them into the search index create-only, in size-bounded requests, resuming
from recorded progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.chunks import size_bounded_chunks as chunk_lines
from ..sources import dump as D
from ..streaming.document_load import load_create_only
from .workspace import workspace

CHUNK_LIMIT = 70254592  # 67 MiB


def repaired_table(spark, data_dir) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ws.table("dump/repaired", lambda: D.repair_escaped_json(ws.input("document_dump")))


def repair_escaped_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump line repaired and, when it is one JSON object, re-serialized.
    The repaired documents are written as JSON lines."""
    ws = workspace(spark, data_dir)
    rep = repaired_table(spark, data_dir)
    if not ws.has("dump/repaired_json"):
        rep.where("ok").select("document").write.mode("overwrite").text(ws.path("dump/repaired_json"))
        ws.mark_written("dump/repaired_json")
    return rep


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired documents read under the document schema, with the size of
    each nested collection."""
    return D.document_shapes(repaired_table(spark, data_dir))


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the dump lines that are no JSON object even after repair."""
    ws = workspace(spark, data_dir)
    return ws.table("dump/invalid_lines", lambda: repaired_table(spark, data_dir).where(~F.col("ok")).select("position"))


def unnest_document_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump's nested documents as flat tables, one for each nesting path
    (written as the partitions of one table); invalid lines are reported apart."""
    ws = workspace(spark, data_dir)
    invalid_lines(spark, data_dir)
    flat = ws.table("dump/unnested", lambda: D.unnest_documents(repaired_table(spark, data_dir)), partition_by="path")
    return flat.select("position", "path", "id", "parent_id", "content")


def create_only_load(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """The index after adding every valid dump line at or past ``offset`` whose
    index id (its position as text) is not present yet."""
    ws = workspace(spark, data_dir)
    existing = ws.input("indexed_documents").select("doc_id", "repository_id")
    sent = (repaired_table(spark, data_dir).where(F.col("ok") & (F.col("position") >= offset))
            .select(F.col("position").cast("string").alias("doc_id"), "repository_id", "document"))
    new = ws.table(f"dump/create_only_{offset}", lambda: sent.join(existing, "doc_id", "left_anti"))
    return (existing.select("doc_id", "repository_id", F.lit("existing").alias("source"))
            .unionByName(new.select("doc_id", "repository_id", F.lit("loaded").alias("source"))))


def chunk_table(spark, data_dir, limit=CHUNK_LIMIT) -> DataFrame:
    ws = workspace(spark, data_dir)

    def materialize(name, df):
        return ws.table(f"dump/chunks_{limit}/{name}", lambda: df)

    return ws.table(f"dump/chunks_{limit}/result", lambda: chunk_lines(
        ws.input("document_dump").select("position", F.octet_length("line").cast("bigint").alias("bytes")),
        limit, materialize))


def size_bounded_chunks(spark: SparkSession, data_dir: str, limit: int = CHUNK_LIMIT) -> DataFrame:
    """Each dump line's byte size and the load request (chunk) it belongs to."""
    return chunk_table(spark, data_dir, limit).select("position", "bytes", "chunk")


def resumable_document_load(spark: SparkSession, data_dir: str, offset: int = 0, batch_lines: int = 1024,
                            state_dir: str | None = None) -> DataFrame:
    """Load the valid dump lines from ``offset`` into the index, create-only, in
    position order, ``batch_lines`` at a time; progress is saved after each batch.

    ``state_dir``, a shared folder, keeps what has been loaded: a later
    application that names it again continues where the last one stopped."""
    ws = workspace(spark, data_dir)
    existing = ws.input("indexed_documents").select("doc_id", "repository_id")
    rows = (repaired_table(spark, data_dir).where(F.col("ok") & (F.col("position") >= offset))
            .select("position", "repository_id", "document",
                    F.floor(F.col("position") / F.lit(batch_lines)).alias("request")))
    return load_create_only(rows, existing, state_dir or ws.path(f"dump/resumable_{offset}"))


def index_document_dump(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = CHUNK_LIMIT,
                        state_dir: str | None = None) -> DataFrame:
    """Repair the dump, report lines that stay invalid, and load the valid
    ones from ``offset`` create-only in size-bounded requests; ``state_dir``
    keeps the progress as in :func:`resumable_document_load`."""
    ws = workspace(spark, data_dir)
    repaired = repair_escaped_json(spark, data_dir)
    invalid_lines(spark, data_dir)
    existing = ws.input("indexed_documents").select("doc_id", "repository_id")
    chunks = chunk_table(spark, data_dir, limit).select("position", F.col("chunk").alias("request"))
    rows = (repaired.where(F.col("ok") & (F.col("position") >= offset)).join(chunks, "position")
            .select("position", "repository_id", "document", "request"))
    return load_create_only(rows, existing, state_dir or ws.path(f"dump/index_{offset}_{limit}"))
