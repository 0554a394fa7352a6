"""The corpus operators applied to whole tables, with production parameters.

Each query takes ``(spark, tables_dir)``, a folder holding ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (alignment, embeddings, grading, html, lines, mixing, packing, quality, sharding, simhash, substrings,
                           wavelet)
from tallyflow.llm.common import staged, word_count
from tallyflow.sources.tables import read_table

#: Sources weigh 3, 1 and 2 in turn; the heaviest are wanted late in training, the next early.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SOURCE_SHAPES = [mixing.RISING, mixing.FALLING, mixing.STEADY]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over 16 shards of equal row counts.

    Sizes and checksums are taken before the shuffle, so no text is moved.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as unpadded sequences of at most 1024 tokens, one row per sequence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket")


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half epochs takes, in training order."""
    docs = read_table(spark, tables_dir, "documents")
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mix = mixing.plan_mix(sized, "doc_id", SOURCE_WEIGHTS, shapes=SOURCE_SHAPES)
    words = F.aggregate("takes.words", F.lit(0).cast("long"), lambda total, x: total + x)
    return mix.select("doc_id", "size", "source_size", "target", words.alias("taken"),
                      F.get("takes.position", F.lit(0)).alias("position")).orderBy("position", "doc_id")


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents and whether their quality is good."""
    return read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether base rules and isolation forest keep it."""
    docs = read_table(spark, tables_dir, "documents")
    stats = staged(quality.rule_statistics(docs, "doc_id"), "statistics")
    return quality.judge_quality(stats, good_labels(spark, tables_dir), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_echo_words", "n_capitals", "score")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.simhash_groups(docs, "doc_id", shingle=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def grade_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; good ones are kept."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
        .when(F.col("quality") == 1, 2).alias("grade"))
    return grading.grade_documents(read_table(spark, tables_dir, "documents"), labels, "doc_id")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more, in whole lines, that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, "doc_id", min_words=50)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding at cosine 0.9 or more; the first of each group is kept."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return embeddings.near_vectors(vectors, "vec_id", "embedding", least=0.9).select(
        "vec_id", "n_links", F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extract_text(pages, "page_id").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return substrings.remove_repeated_strings(docs, "doc_id", length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document.

    ``n_best`` and ``count_sum`` judge a document's linked ids by their links in the whole corpus.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staged(alignment.align_tokens(docs).withColumn("groups_sha256", written).drop("groups"), "aligned")
    scores = alignment.score_links(aligned, "row")
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ids of every document stand in the corpus's token files, read back from them."""
    path = wavelet.write_token_files(read_table(spark, tables_dir, "documents"), "doc_id")
    return wavelet.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
