"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm import byte_pairs, decontamination, hard_negatives, jaccard_join, language_id, mixture, quality, sharding, source_divergence, substring_dedup, url_filter, warc
from factorflow.llm.common import n_words, table, written
from factorflow.llm.line_dedup import LineIndex
from factorflow.session import fresh_dir

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 of the same source mixture, for even training reads."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    rows = table(spark, tables_dir, "documents").select("doc_id", "source", n_words("text").alias("words"))
    # The mix reads its input several times; this way the texts are read and counted once.
    return mixture.mix(written(rows, "word-counts"), size="words").select("doc_id", "size", "source_size", "target", "taken")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be fetched, by the longest rule that fits its URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item, with the item."""
    return decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).select(
        "doc_id", "item_id", "n_shared", "n_shingles")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like normal text of their language, with the figures behind it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are taken out.

    The documents enter the index in two batches, as a growing corpus would.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark)
    held, second = written(index.held_by(docs), "line-references"), F.xxhash64("doc_id") < 0
    index.add_held(held.where(~second))
    index.add_held(held.where(second))
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it stands in WARC archives that store equal payloads once."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    records = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "archives")))
    id_of = lambda column: F.expr(f"cast(nullif(substring({column}, 10), '') as long)")
    return records.select(id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", id_of("refers_to").alias("refers_to"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.link_documents(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur twice."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def round_trip_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to compare tokenizer versions.

    ``vocabulary`` is a rank file; by default the public 50k one in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = byte_pairs.read_ranks(vocabulary or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    codec = byte_pairs.BytePairs(spark, ranks)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, codec), codec)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(byte_pairs.joined_ids("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("payload", 256).alias("decoded_sha256"))


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with one label in seven moved on so that labels and clusters differ."""
    rows = table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's ten leading terms."""
    return source_divergence.audit(table(spark, tables_dir, "documents"))
