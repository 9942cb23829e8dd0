"""Tab-separated prediction files: ``user+1<TAB>item+1<TAB>score``, no header.

Scores are written with Spark's double-to-text conversion, which emits the
shortest text that parses back to the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators.ratings import rebase_ids


def write_prediction_files(predictions: DataFrame, path: str, id_offset: int = 1) -> None:
    """Write (user_id, item_id, prediction) as text lines with file-form ids."""
    rebased = rebase_ids(predictions.select("user_id", "item_id", "prediction"), id_offset)
    line = F.concat_ws("\t", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
                       F.col("prediction").cast("string"))
    rebased.select(line.alias("value")).write.mode("overwrite").text(path)


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse prediction files back into (user_id, item_id, prediction), ids as written."""
    f = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.get(f, 0).cast("long").alias("user_id"),
        F.get(f, 1).cast("long").alias("item_id"),
        F.get(f, 2).cast("double").alias("prediction"),
    )
