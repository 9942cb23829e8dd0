"""Profiles of ratings, queries and blocks: activity, skew, lateness, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.ratings import is_real_rating


def seq_copies(log: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Collapse replayed copies: one row per ``key`` with its copy count."""
    return log.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols])


def rating_value_histogram(log: DataFrame, min_abs_rating: float = 1.0) -> DataFrame:
    """Rows per raw rating value (one per distinct seq); NaN and NULL each form a group."""
    distinct = log.dropDuplicates(["seq"])
    return (distinct.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("is_observed", is_real_rating("rating", min_abs_rating)))


def rating_profile() -> list:
    return [
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
    ]


def user_rating_stats(observed: DataFrame) -> DataFrame:
    """Per user: observed pairs, mean and population spread, first and last rating time."""
    return observed.groupBy("user_id").agg(
        *rating_profile(),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


def total_of(counts: DataFrame, count_col: str = "ratings") -> DataFrame:
    """One row: the sum of per-key pair counts, i.e. all observed pairs.

    Summing an aggregate already computed lets the plan reuse its shuffle
    instead of aggregating the rating log a second time.
    """
    return counts.agg(F.sum(count_col).cast("long").alias("total"))


def with_share(rows: DataFrame, counts: DataFrame, count_col: str = "ratings") -> DataFrame:
    """Add ``share = count / all observed pairs`` via a one-row broadcast join;
    ``counts`` holds one count per key over every observed pair."""
    return (rows.join(F.broadcast(total_of(counts, count_col)), how="inner")
            .withColumn("share", F.col(count_col) / F.col("total")).drop("total"))


def item_rating_stats(observed: DataFrame) -> DataFrame:
    """Per item: observed pairs, mean, population spread and share of all pairs."""
    stats = observed.groupBy("item_id").agg(*rating_profile())
    return with_share(stats, stats)


def item_popularity_top_n(observed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` items with most observed pairs, ties by smaller id, with share.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so only
    ``n`` rows per partition travel.
    """
    counts = observed.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = counts.orderBy(F.desc("ratings"), F.asc("item_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ratings"), F.asc("item_id"))).cast("int"))
    return with_share(ranked, counts).select("rank", "item_id", "ratings", "share")


def batch_volume_report(log: DataFrame, min_abs_rating: float = 1.0) -> DataFrame:
    """Per daily batch: rows landed, distinct seq, null ids, missing values,
    late (client time more than 24 h before arrival) and future events."""
    per_seq = seq_copies(log, "seq", ["batch_no", "user_id", "item_id", "rating", "rated_at", "arrived_at"])
    late = F.col("rated_at") < F.col("arrived_at") - F.expr("INTERVAL 24 HOURS")
    return per_seq.groupBy("batch_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.count_if(F.col("user_id").isNull() | F.col("item_id").isNull()).alias("null_ids"),
        F.count_if(~is_real_rating("rating", min_abs_rating)).alias("missing"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.coalesce(F.col("rated_at") > F.col("arrived_at"), F.lit(False))).alias("future"),
    )


def rating_matrix_summary(observed: DataFrame) -> DataFrame:
    """One row: distinct users and items, pairs, density, rating mean and spread."""
    s = observed.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("pairs"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    cells = F.col("users").cast("double") * F.col("items").cast("double")
    return s.select("users", "items", "pairs",
                    F.when(cells > 0, F.col("pairs") / cells).alias("density"),
                    "mean_rating", "stddev_rating", "min_rating", "max_rating")


def log2_bucket(x: F.Column) -> F.Column:
    return F.floor(F.log2(x)).cast("int")


def degree_distribution(observed: DataFrame) -> DataFrame:
    """How many users and items have each power-of-two range of degree."""
    def side(kind: str, col: str) -> DataFrame:
        deg = observed.groupBy(col).agg(F.count(F.lit(1)).alias("degree"))
        return deg.select(F.lit(kind).alias("kind"), log2_bucket(F.col("degree")).alias("bucket"), "degree")
    both = side("u", "user_id").unionByName(side("i", "item_id"))
    return both.groupBy("kind", "bucket").agg(
        F.count(F.lit(1)).alias("ids"), F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"))


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Per arrival batch: events with a client time, the largest lag, and how
    many arrive over an hour, over a day, or before their client time."""
    rows = log.dropDuplicates(["seq"]).where(F.col("rated_at").isNotNull())
    lag = F.expr("timestampdiff(MICROSECOND, rated_at, arrived_at)") / F.lit(1e6)
    rows = rows.withColumn("lag", lag)
    return rows.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > 3600).alias("over_1h"),
        F.count_if(F.col("lag") > 86400).alias("over_1d"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


def query_load_report(queries: DataFrame) -> DataFrame:
    """Per hourly query batch: rows, distinct queries, distinct pairs, null ids."""
    per_query = seq_copies(queries, "query_id", ["batch_no", "user_id", "item_id"])
    return per_query.groupBy("batch_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("queries"),
        F.count_distinct("user_id", "item_id").alias("distinct_pairs"),
        F.count_if(F.col("user_id").isNull() | F.col("item_id").isNull()).alias("null_ids"),
    )


def block_occupancy(blocked: DataFrame, num_blocks: int) -> DataFrame:
    """Observed pairs and distinct ids per block cell, block row and block column.

    Each id is reduced to one row with its ratings per opposite block, so
    distinct ids are plain counts of these rows. An id lies in one block of its
    own kind, so the items of a block row are those of its cells added up, and
    likewise the users of a block column.
    """
    def by_id(id: str, own: str, other: str, name: str) -> tuple[DataFrame, DataFrame]:
        n = [f"n{b}" for b in range(num_blocks)]
        ids = blocked.groupBy(id, own).agg(*[F.count_if(F.col(other) == b).alias(n[b]) for b in range(num_blocks)])
        cells = [F.struct(F.sum(c).alias("ratings"), F.count_if(F.col(c) > 0).alias(name)) for c in n]
        blocks = ids.groupBy(own).agg(F.count(F.lit(1)).alias(name), F.array(*cells).alias("cells"))
        flat = blocks.select(own, F.posexplode("cells").alias(other, "cell")).select(own, other, "cell.*")
        return blocks.drop("cells"), flat.where(F.col("ratings") > 0)

    users, user_cells = by_id("user_id", "user_block", "item_block", "users")
    items, item_cells = by_id("item_id", "item_block", "user_block", "items")
    cells = user_cells.join(item_cells.drop("ratings"), ["user_block", "item_block"])
    rows = cells.groupBy("user_block").agg(F.sum("ratings").alias("ratings"), F.sum("items").alias("items")).join(users, "user_block")
    cols = cells.groupBy("item_block").agg(F.sum("ratings").alias("ratings"), F.sum("users").alias("users")).join(items, "item_block")
    levels = [part.withColumn("level", F.lit(level)) for level, part in (("cell", cells), ("row", rows), ("col", cols))]
    both = levels[0].unionByName(levels[1], allowMissingColumns=True).unionByName(levels[2], allowMissingColumns=True)
    return both.select("level", "user_block", "item_block", "ratings", "users", "items")


def stratum_balance(observed: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Per candidate block count B and stratum: pairs, occupied blocks and the
    fullest block, to choose B. ``block_counts`` has one small column
    ``num_blocks``; its few rows are broadcast."""
    b = F.col("num_blocks")
    pairs = observed.select("user_id", "item_id").join(F.broadcast(block_counts), how="inner")
    cells = pairs.select(
        "num_blocks",
        F.pmod("user_id", b).alias("ub"), F.pmod("item_id", b).alias("ib"),
    ).groupBy("num_blocks", "ub", "ib").agg(F.count(F.lit(1)).alias("n"))
    return cells.withColumn("stratum", F.pmod(F.col("ib") - F.col("ub"), b).cast("int")).groupBy(
        "num_blocks", "stratum").agg(
        F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("blocks"), F.max("n").alias("max_block_ratings"))


def hot_item_partition_report(observed: DataFrame, num_blocks: int) -> DataFrame:
    """Items whose observed pairs exceed one block's even share, total / B^2."""
    counts = observed.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"))
    j = counts.join(F.broadcast(total_of(counts)), how="inner")
    return (j.where(F.col("ratings") > F.col("total") / F.lit(num_blocks * num_blocks))
            .select("item_id", "ratings", (F.col("ratings") / F.col("total")).alias("share"),
                    F.pmod("item_id", F.lit(num_blocks)).cast("int").alias("item_block")))
