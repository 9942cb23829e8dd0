"""Explicit schemas of the recommender's tables and a reader for them.

Tables are Parquet files named ``<table>.parquet`` inside one folder. The
schemas are declared, never inferred, so a stream source and a batch read
see the same columns and a changed file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()
FEATURES = T.ArrayType(T.DoubleType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RATING_LOG = _struct(
    ("seq", LONG), ("user_id", LONG), ("item_id", LONG), ("rating", DOUBLE),
    ("rated_at", TS), ("arrived_at", TS), ("batch_no", LONG),
)
RATING_LINES = _struct(("file_name", T.StringType()), ("line_no", LONG), ("line", T.StringType()))
RATING_QUERIES = _struct(
    ("query_id", LONG), ("user_id", LONG), ("item_id", LONG), ("asked_at", TS), ("batch_no", LONG),
)
HOLDOUT_RATINGS = _struct(("user_id", LONG), ("item_id", LONG), ("rating", DOUBLE), ("rated_at", TS))
USER_FACTORS = _struct(("user_id", LONG), ("version", LONG), ("features", FEATURES), ("saved_at", TS))
ITEM_FACTORS = _struct(("item_id", LONG), ("version", LONG), ("features", FEATURES), ("saved_at", TS))
MODEL_VERSIONS = _struct(
    ("version", LONG), ("started_at", TS), ("finished_at", TS), ("through_batch", LONG),
    ("rank", T.IntegerType()), ("num_blocks", T.IntegerType()),
    ("step_size", DOUBLE), ("user_reg", DOUBLE), ("item_reg", DOUBLE), ("init_key", LONG),
)

SCHEMAS: dict[str, T.StructType] = {
    "rating_log": RATING_LOG,
    "rating_lines": RATING_LINES,
    "rating_queries": RATING_QUERIES,
    "holdout_ratings": HOLDOUT_RATINGS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "model_versions": MODEL_VERSIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
