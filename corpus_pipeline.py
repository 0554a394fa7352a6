"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame, which is stored and read back as the next one's ``docs``; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import lines, mixing, packing, quality, simhash
from tallyflow.llm.common import staged, stored_place, word_count
from tallyflow.llm.queries import SOURCE_SHAPES, SOURCE_WEIGHTS, good_labels
from tallyflow.sources.tables import read_table


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``; null is an id like any other."""
    chosen = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_chosen"]), "left_semi")


def keep_sound_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the others go."""
    stats = staged(quality.rule_statistics(docs, "doc_id"), "statistics")
    return only(docs, quality.judge_quality(stats, good_labels(spark, tables_dir), "doc_id").filter("kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of passages; those of which nothing is left go."""
    cut = lines.drop_repeated_lines(docs, "doc_id", min_words=50)
    return (cut.filter((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.simhash_groups(docs, "doc_id", shingle=4, max_bits=4)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component")))
    return only(docs, first).dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixing.in_training_order(docs, mixing.plan_mix(sized, "doc_id", SOURCE_WEIGHTS, shapes=SOURCE_SHAPES), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, without padding; sorted by ``place`` and ``start`` they are in training order.

    ``docs`` must be read from the files that the mixed documents were written to.
    """
    return packing.pack_documents(docs.select("doc_id", "source", "text", stored_place(docs).alias("place")))


STAGES = [
    ("quality rules", keep_sound_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
