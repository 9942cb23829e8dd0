"""Allow and block lists of URL prefixes, looked up through a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PROBES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Canonical parts of a URL: the host with A-Z in lower case, and the path without query and fragment.

    The host follows the first ``://``. Both parts are empty for null or a URL without ``://``.
    """
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _bit_mask(key: Column) -> Column:
    """The bits that a key sets in its 64-bit block."""
    second = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for probe in range(PROBES):
        position = F.shiftrightunsigned(second, 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return mask


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def bloom_filter(listed: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """One row with ``blocks``, an array of ``n_blocks`` 64-bit words.

    All bits of a key lie in one word, so a lookup reads one word. The size is
    fixed by ``n_blocks`` (8 bytes each), however long the list is.
    """
    words = listed.groupBy(_block(F.col(key), n_blocks).alias("block")).agg(F.bit_or(_bit_mask(F.col(key))).alias("word"))
    every = listed.sparkSession.range(n_blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    return filled.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "word"))), lambda x: x["word"]).alias("blocks"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", n_blocks: int = 4096, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` lists canonical URL prefixes: (host, path, verdict). A rule fits its
    host and all subdomains where the path starts with the rule's path. The longest
    fitting rule decides, at equal length the one with the longer host. Without one,
    rule is null and the verdict is ``default``.

    A URL can only fit a rule whose host is one of its parent domains and whose
    folder is one of its parent folders. These few prefixes are tried in the Bloom
    filter of the list; only possible hits go on to the exact join, which removes the
    filter's false positives. Choose ``n_blocks`` at about a quarter of the length of
    the list; fewer blocks cost time but never change a result.

    Null or malformed URLs have empty host and path and fit no rule. Repeated rows and
    equal URLs are judged one by one. Rules with a null part are left out. Input
    columns with an added name are replaced.
    """
    listed = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).dropna().dropDuplicates(["rule_host", "rule_path"])
    folder = F.regexp_extract("rule_path", "^(.*/)?", 0)
    listed = listed.withColumn("key", F.concat("rule_host", F.lit(" "), folder))
    depth = listed.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)).alias("parts"))

    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"), host.alias("host"), path.alias("path"))
    split = rows.select(
        "id", "host", "path", F.split("host", r"\.").alias("labels"), F.split("path", "/").alias("parts"),
        depth.select("labels").scalar().alias("max_labels"), depth.select("parts").scalar().alias("max_parts"))
    domains = F.transform(F.expr("sequence(1, greatest(1, least(size(labels), max_labels)))"),
                          lambda n: F.array_join(F.slice("labels", -n, n), "."))
    folders = F.transform(F.expr("sequence(1, greatest(1, least(size(parts), max_parts)))"), lambda n: F.when(
        n == 1, F.lit("")).otherwise(F.concat(F.array_join(F.slice("parts", 1, n - 1), "/"), F.lit("/"))))
    tried = split.select("id", "path", domains.alias("domains"), folders.alias("folders")).select(
        "id", "path", F.explode("domains").alias("domain"), "folders").select(
        "id", "path", "domain", F.explode("folders").alias("folder")).select(
        "id", "path", F.concat("domain", F.lit(" "), "folder").alias("key"))
    word = F.element_at(bloom_filter(listed, "key", n_blocks).scalar(), _block(F.col("key"), n_blocks) + 1)
    possible = tried.where(word.bitwiseAND(_bit_mask(F.col("key"))) == _bit_mask(F.col("key")))
    hits = possible.join(listed, "key").where(F.startswith("path", F.col("rule_path")))
    best = hits.groupBy("id").agg(F.max(F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    judged = rows.join(best, "id", "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    return unpacked(judged, pages.columns, ["host", "path", "rule", "verdict"])
