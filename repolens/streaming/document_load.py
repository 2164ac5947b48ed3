"""Create-only, resumable loading of documents into the search index.

Documents whose index id is already present are left out once, before anything
is sent.  The rest goes in requests, in position order, and progress is saved
after each: wherever a load stops, the index holds exactly the requests up to
some point.  The next load with the same folder, also from a new application,
continues after it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .progress import record, recorded


def loaded_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """Documents of all requests whose progress is saved."""
    parts = [f"{state_dir}/loaded/{r.part}" for r in recorded(spark, f"{state_dir}/progress")]
    schema = "doc_id string, repository_id bigint, document string"
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return rows.select("doc_id", "repository_id")


def load_create_only(rows: DataFrame, existing: DataFrame, state_dir: str, requests_at_once: int = 1) -> DataFrame:
    """Send ``rows`` (position, repository_id, document, request) that are
    neither in ``existing`` nor loaded before, and return the index: existing
    documents unchanged, plus every loaded one.

    ``requests_at_once`` neighbouring requests can share one step and its saved
    progress, for dumps of very many requests."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    present = existing.select("doc_id").unionByName(loaded_documents(spark, state_dir).select("doc_id"))
    new = (rows.select(F.col("position").cast("string").alias("doc_id"), "repository_id", "document",
                       F.col("request").cast("bigint"))
           .join(present, "doc_id", "left_anti"))
    new.repartition("request").write.partitionBy("request").parquet(f"{state_dir}/waiting/{run}")
    waiting = spark.read.schema(new.schema).parquet(f"{state_dir}/waiting/{run}")
    # One number for each request, which is many documents.
    requests = sorted(r.request for r in waiting.select("request").distinct().collect())
    for k in range(0, len(requests), requests_at_once):
        step = requests[k:k + requests_at_once]
        part = f"{run}-{step[0]}"
        (waiting.where(F.col("request").between(step[0], step[-1])).select("doc_id", "repository_id", "document")
         .write.parquet(f"{state_dir}/loaded/{part}"))
        record(spark, f"{state_dir}/progress", step[-1], part)
    old = existing.select("doc_id", "repository_id", F.lit("existing").alias("source"))
    return old.unionByName(loaded_documents(spark, state_dir).withColumn("source", F.lit("loaded")))
