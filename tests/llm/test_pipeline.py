"""The stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyflow.llm import mixing, sharding, lines
from tallyflow.llm.common import staged, word_count
from tallyflow.llm.queries import SOURCE_SHAPES, SOURCE_WEIGHTS
from tallyflow.sources.tables import new_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    return lambda n: " ".join(rng.choices(words, k=n))


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return staged(spark.createDataFrame(rows, COLUMNS), "t-documents")


def test_quality_stage_drops_what_the_rules_reject(spark, prose):
    docs = documents(spark, [prose(60) for _ in range(50)] + ["too short", None, "again and again " * 40])
    root = new_work_dir(spark, "t-labels")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(root + "/labels.parquet")
    kept = corpus_pipeline.keep_sound_documents(spark, docs, root)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and ids <= set(range(50)) and len(ids) > 47


def test_line_stage_cuts_later_copies_and_drops_empty_documents(spark, prose):
    passage, own = prose(60), prose(30)
    docs = documents(spark, [f"{passage}\n{prose(20)}", f"{own}\n{passage}", passage, "short"])
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cut.collect()}
    assert cut.columns == docs.columns and set(got) == {0, 1, 3} and got[1] == (own, len(own))


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark, prose):
    base = prose(400)
    docs = documents(spark, [base, prose(400), base, base + " end", prose(400)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4]


def test_packed_sequences_keep_the_training_order(spark, prose):
    docs = documents(spark, [prose(5 + i % 40) for i in range(400)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    packed = staged(corpus_pipeline.pack_sequences(spark, staged(mixed, "t-mixed"), ""), "t-packed")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    takes = mixing.plan_mix(sized, "doc_id", SOURCE_WEIGHTS, shapes=SOURCE_SHAPES).select("doc_id", F.explode("takes.position").alias("at"))
    want = [r["doc_id"] for r in takes.orderBy("at", "doc_id").collect()]
    assert [r["doc_id"] for r in packed.filter("start = 0").orderBy("place").collect()] == want
    assert packed.select("place", "start").distinct().count() == packed.count()


def test_columns_may_have_the_names_of_helpers(spark, prose):
    names = ["_id", "_runs", "_lines", "_kept", "_place", "_number", "_bucket", "_start", "_inside", "_taken", "_position"]
    docs = documents(spark, [prose(60)] * 3).withColumns({n: F.lit(n) for n in names})
    mix = mixing.plan_mix(docs.select("doc_id", "source", F.lit(60).cast("long").alias("size")), "doc_id", [1.0])
    for made in (lines.drop_repeated_lines(docs, "doc_id"), sharding.shuffle_into_shards(docs, ["doc_id"], 2), mixing.in_training_order(docs, mix, "doc_id")):
        assert all(r[n] == n for r in made.collect() for n in names)
