"""The training corpus from raw documents: language, near copies, benchmark leaks, mixture, shards.

Every stage takes the documents that the stage before it kept, as (spark, docs, tables_dir).
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm import decontamination, jaccard_join, language_id, mixture, sharding
from factorflow.llm.common import table, written

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that fit no language better than the others."""
    packed = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    found = language_id.identify(packed, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixture.draw(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``, with a written table after each but the last."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
