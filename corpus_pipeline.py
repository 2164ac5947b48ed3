"""Preparation of a training corpus: from raw documents to packed sequences.

Documents of low quality and toxic documents go, one document of each group of
near copies stays, word sequences that an earlier document has are removed, and
what remains is placed in sequences of bounded length.

Each stage takes (spark, docs, data_dir) and returns a table; all but the last
return the columns of documents.  The labels that the classifiers learn from
are read from data_dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import packing, quality, similar_sets, substrings, toxicity
from repolens.storage import save


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs, _labels(spark, data_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that aren't toxic."""
    return toxicity.drop_toxic(docs, _labels(spark, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies."""
    return similar_sets.keep_one_of_each(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove word sequences that an earlier document has.  A document of which
    nothing is left goes; n_chars follows the text.  Texts without repeats keep
    their white space."""
    cleaned = substrings.remove_repeats(docs, respace=False).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
    return cleaned.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of at most 4096 tokens."""
    return packing.pack_corpus(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
