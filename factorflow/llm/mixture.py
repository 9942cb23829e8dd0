"""Mixing sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.llm.common import BUCKETS, hash_bucket, n_words, not_null_key, unpacked, with_start

GOLDEN = 1327217885
"""The golden ratio's fraction times 2^31, made odd: its multiples modulo 2^31 spread evenly."""
CELLS = 4096


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target words per source from (part, source, source_size).

    Sources in code point order, null last, take the weights in turn and share the
    words of the whole table. No target exceeds ``max_repeats`` times its source; the
    excess goes to the others by weight until none is above its limit.
    """
    everything = Window.partitionBy(F.lit(0))
    nth = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * max_repeats)
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "part")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    # With the sources of the lowest limits full, each unit of weight left gets this many words.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    holds = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.col("level"))
    # The first level that its source's limit allows is the right one, and the highest such level.
    final = F.max(holds).over(everything)
    return levels.select("part", "source_size", F.least(
        F.col("limit").cast("double"), F.coalesce(final, F.col("limit") / F.col("weight")) * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: (position, part, pass, block, until), one block of words each.

    Point number i of the golden-ratio sequence falls into one source's share of
    0 to 1, so any stretch of the schedule holds the sources near their weights. The
    n-th slot of a source reads block n of its shuffled words, again from the start
    after the last. A source takes exactly its target: slots beyond it are left out,
    missing ones follow at the end, and ``until`` cuts the last block.
    """
    need = targets.where("source_size > 0 and round(target) > 0").select(
        "part", "source_size", F.round("target").cast("long").alias("words"),
        F.expr(f"(source_size + {block_words - 1}) div {block_words}").alias("blocks"))
    need = need.withColumn("slots", F.expr(
        f"(words div source_size) * blocks + (words % source_size + {block_words - 1}) div {block_words}"))
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    shares = need.select("*", F.sum("slots").over(everything).alias("n"), F.sum("slots").over(upto).alias("high"))
    shares = shares.withColumn("from", (F.col("high") - F.col("slots")) / F.col("n")).withColumn("to", F.col("high") / F.col("n"))
    in_cells = shares.select("part", "from", "to", F.explode(F.expr(
        f"sequence(cast(floor(from * {CELLS}) as int), cast(least(floor(to * {CELLS}), {CELLS - 1}) as int))")).alias("cell"))

    # Numbers 0 to n - 1, made in parallel from one row per thousand.
    points = (shares.agg(F.max("n").alias("n")).where("n > 0")
              .select("n", F.explode(F.expr("sequence(0, (n - 1) div 1000)")).alias("thousand"))
              .repartition("thousand")
              .select("n", F.explode(F.expr("sequence(thousand * 1000, least(thousand * 1000 + 999, n - 1))")).alias("position")))
    points = points.withColumn("point", F.expr(f"((position % 2147483648) * {GOLDEN}L % 2147483648) / 2147483648D"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
    hits = points.join(in_cells, "cell").where("point >= from and point < to").select(
        "part", "position", F.lit(1).alias("one"), F.expr(f"cast(position * {BUCKETS} div n as int)").alias("bucket"))
    ranked = with_start(hits, "part", "bucket", ["position"], "one").select("part", "position", F.col("start").alias("nth"))
    found = ranked.groupBy("part").agg(F.count("*").alias("found"))
    missing = (need.join(found, "part", "left").where("coalesce(found, 0) < slots")
               .select("part", F.lit(None).cast("long").alias("position"),
                       F.explode(F.expr("sequence(coalesce(found, 0), slots - 1)")).alias("nth")))
    return (ranked.unionByName(missing).join(need, "part").where("nth < slots")
            .select("part", "position", F.expr("nth div blocks").alias("pass"), F.expr("nth % blocks").alias("block"),
                    F.expr("if(nth div blocks < words div source_size, source_size, words % source_size)").alias("until")))


def mix(docs: DataFrame, source: str = "source", text: str = "text", size: str | None = None, block_words: int = 512,
        weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 29) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``taken`` (words of the document in the mix) to every row.

    The documents of a source are shuffled by a seeded hash and laid end to end;
    the schedule then takes equal blocks of words from that stream. ``taken``
    counts repeats: 2 * size is a document read twice. Reruns give the same mix.

    Pass ``size`` to name a column that already holds the word counts. A null source
    is a source of its own; a document without words takes no part and has taken 0.
    Equal rows are placed one by one. Input columns with an added name are replaced.
    """
    words = F.col(size).cast("long") if size else n_words(text)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), words.alias("size"))
    rows = rows.withColumn("part", not_null_key(F.col("source"))).withColumn("shuffle", F.xxhash64(F.lit(seed), "row"))
    rows = rows.withColumn("bucket", hash_bucket("shuffle"))
    targets = source_targets(rows.groupBy("part").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size")), weights, max_repeats)

    placed = with_start(rows.where("size > 0"), "part", "bucket", ["shuffle"], "size")
    pieces = placed.select("part", "start", "size", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    taken = (pieces.join(schedule(targets, block_words), ["part", "block"])
             .select("part", "start", F.expr(
                 f"least(start + size, (block + 1) * {block_words}, until) - greatest(start, block * {block_words})").alias("words"))
             .where("words > 0").groupBy("part", "start").agg(F.sum("words").alias("taken")))
    mixed = placed.select("row", "part", "start", "size").join(taken, ["part", "start"], "left").select("row", "part", "size", "taken")
    mixed = mixed.unionByName(rows.where("size = 0").select("row", "part", "size", F.lit(0).cast("long").alias("taken")))
    mixed = mixed.join(targets, "part").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return unpacked(mixed, docs.columns, ["size", "source_size", "target", "taken"])


def draw(docs: DataFrame, source: str = "source", text: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as it is read, with their own columns only.

    A document that the mix reads in part is kept if at least half of it is read. Options are those of ``mix``.
    """
    packed = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), n_words(text).alias("words"))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mixed = mix(packed, size="words", **options).select("document", times.alias("times")).where("times > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")
