"""Which parts of a growing table are complete.

A part is a folder of its own.  Its record is one row in a new file, written
after the part, so a part appears at once or, if its writer stopped, never.
"""

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

RECORD = "number long, part string, joined boolean"


def recorded(spark: SparkSession, folder: str) -> list:
    """All records in ``folder``: number, part and whether the part joins all
    earlier ones; none if nothing was recorded yet."""
    try:
        return sorted(spark.read.schema(RECORD).parquet(folder).collect())
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def record(spark: SparkSession, folder: str, number: int, part: str, joined: bool = False) -> None:
    spark.createDataFrame([(number, part, joined)], RECORD).coalesce(1).write.mode("append").parquet(folder)
