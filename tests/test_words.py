"""Words, text metrics, whole-word patterns and multiset checks."""

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import quality, words

# Made-up text lines with the separators and scripts the tokenizer must handle.
TEXT = ["We can, we will.", "", " \t", "cannot William Can", "don't re-use x2y_z",
        "café 你好世界", "éa \U0001F600"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(TEXT)],
                                 "source_file string, line_no long, line string")


def test_words_are_letter_runs(lines):
    got = [r["word"] for r in words.extract_words(lines, keep=["line_no"], position=True)
           .orderBy("line_no", "position").collect()]
    assert got == ["We", "can", "we", "will", "cannot", "William", "Can", "don", "t", "re", "use",
                   "x", "y", "z", "café", "你好世界", "e", "a"]


def test_counts_and_metrics(lines):
    counts = words.count_words(lines)
    assert counts.count() == 18
    assert counts.agg(F.sum("count")).first()[0] == 18
    m = quality.line_length_stats(lines).first()
    assert (m["n_lines"], m["total_length"], m["min_length"], m["max_length"]) == (7, 69, 0, 18)
    assert quality.empty_line_count(lines).first()["empty_lines"] == 2


def test_blank_means_only_controls_and_spaces(spark):
    df = spark.createDataFrame([(s,) for s in [" ", "　", "\x00\x1f ", "\r"]], "line string")
    assert quality.empty_line_count(df).first()["empty_lines"] == 2


def test_whole_word_pattern(lines):
    counts = words.count_words(lines)
    kept = sorted((r["word"], r["count"]) for r in words.filter_by_pattern(counts, "can|will").collect())
    assert kept == [("can", 1), ("will", 1)]
    pm = quality.pattern_match_counts(counts, "can|will").first()
    assert (pm["matched"], pm["unmatched"]) == (2, 16)


def test_pattern_is_anchored_against_trailing_newline(spark):
    df = spark.createDataFrame([("can\n", 1), ("can", 1)], "word string, count long")
    assert words.filter_by_pattern(df, "can").count() == 1


def test_multiset_difference_and_assertion(spark):
    actual = spark.createDataFrame([("can", 1), ("will", 1)], "word string, count long")
    same = spark.createDataFrame([("will", 1), ("can", 1)], "word string, count long")
    quality.assert_same_multiset(actual, same)
    other = spark.createDataFrame([("can", 1), ("can", 1), ("will", 2)], "word string, count long")
    diff = {(r["side"], r["word"], r["count"], r["copies"])
            for r in quality.multiset_difference(actual, other).collect()}
    assert diff == {("expected", "can", 1, 1), ("actual", "will", 1, 1), ("expected", "will", 2, 1)}
    with pytest.raises(quality.MultisetMismatch):
        quality.assert_same_multiset(actual, other)


def test_counts_do_not_depend_on_partitioning(lines):
    a = sorted(words.count_words(lines).collect())
    b = sorted(words.count_words(lines.repartition(5)).collect())
    assert a == b
