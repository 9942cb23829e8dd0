"""Small helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII spaces."""

BUCKETS = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: later steps and retries after a lost executor read
    the files instead of computing the table again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def not_null_key(column: Column) -> Column:
    """The value as text that is never null, so that nulls join and group like one more value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def hash_bucket(column: str) -> Column:
    """The top 12 bits of a 64-bit hash: 4,096 buckets that keep the order of the hash."""
    return F.shiftright(F.col(column), 52).cast("int")


def with_start(rows: DataFrame, part: str, bucket: str, order: list[str], weight: str) -> DataFrame:
    """Add ``start``, the weight of all rows before this one in its part, and ``total``, the part's weight.

    ``bucket`` must follow ``order``. Only the few bucket totals of a part meet in
    one task; the rows themselves are numbered within their buckets, so a part
    that holds most of the table is spread like any other.
    """
    totals = rows.groupBy(part, bucket).agg(F.sum(weight).alias("_weight"))
    whole = Window.partitionBy(part)
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part, bucket, F.coalesce(F.sum("_weight").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_weight").over(whole).alias("total"))
    inside = Window.partitionBy(part, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, [part, bucket])
            .withColumn("start", F.col("_before") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .drop("_before"))


def unpacked(df: DataFrame, columns: list[str], added: list[str]) -> DataFrame:
    """Input columns out of the struct ``row``, then the added ones; an added name replaces an equal input name."""
    new = {name.lower() for name in added}
    return df.select(*[F.col("row")[name].alias(name) for name in columns if name.lower() not in new], *added)
