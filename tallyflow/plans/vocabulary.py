"""Queries about the vocabulary of the corpus: where words are used, which are probably misspelt, and which documents share them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import matches_whole, words
from tallyflow.operators.similarity import closest_documents
from tallyflow.plans.corpus import WORDS_SQL, corpus, count_words, word_counts_per_source

#: Successive lines of a document whose words one task puts in order.
BLOCK_LINES = 10_000


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def concordance_job(spark: SparkSession, tables_dir: str, pattern: str = "can|will", width: int = 5) -> DataFrame:
    """Every occurrence of the words that ``pattern`` matches as a whole, with up to ``width`` words on both sides.

    Contexts run on over line ends, not into other documents. A line needs at most ``width`` lines
    with words around it, and a block of lines as many blocks, so long documents are split.
    """
    lines = (corpus(spark, tables_dir).select("source_file", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), words("line").alias("w"))
             .where(F.size("w") > 0))
    above, below = (-width, -1), (1, width)
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no")
    in_file = Window.partitionBy("source_file").orderBy("block")

    def around(tail: Column, head: Column, order) -> tuple[Column, Column]:
        return (_last(F.flatten(F.collect_list(tail).over(order.rowsBetween(*above))), width),
                F.slice(F.flatten(F.collect_list(head).over(order.rowsBetween(*below))), 1, width))

    before, after = around(_last(F.col("w"), width), F.slice("w", 1, width), in_block)
    lines = lines.withColumns({"before": before, "after": after})
    blocks = lines.groupBy("source_file", "block").agg(
        F.max_by(_last(F.concat("before", "w"), width), "line_no").alias("tail"),
        F.min_by(F.slice(F.concat("w", "after"), 1, width), "line_no").alias("head"))
    before, after = around(F.col("tail"), F.col("head"), in_file)
    blocks = blocks.select("source_file", "block", before.alias("blocks_before"), after.alias("blocks_after"))
    found = F.filter(F.sequence(F.lit(1), F.size("w")), lambda i: matches_whole(F.get("w", i - 1), pattern))
    at = F.col("position")
    left = _last(F.concat("blocks_before", "before", F.slice("w", F.lit(1), at - 1)), width)
    right = F.slice(F.concat(F.slice("w", at + 1, F.size("w")), F.col("after"), F.col("blocks_after")), 1, width)
    return (lines.where(F.exists("w", lambda x: matches_whole(x, pattern))).join(blocks, ["source_file", "block"])
            .withColumn("position", F.explode(found))
            .select("source_file", "line_no", "position", F.array_join(left, " ").alias("left_context"),
                    F.get("w", at - 1).alias("word"), F.array_join(right, " ").alias("right_context")))


def spelling_suggestion_job(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """Words with another one slip away that is at least ``factor`` times as frequent, and the most frequent such word.

    A slip adds, leaves out or replaces one character or swaps two neighbours. Words are never compared in
    pairs: all words that differ in one place share a form with a gap there, and only the two most
    frequent ones of a form can be suggestions.
    """
    counts = (count_words(spark, tables_dir).groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("count")))
    n = F.length("word")
    places = F.sequence(F.lit(1), n)

    def without(i: Column, put: str = "", skip: int = 1) -> Column:
        return F.concat(F.substring("word", F.lit(1), i - 1), F.lit(put), F.substring("word", i + skip, n))

    # The better of two suggestions comes first in this order: more frequent, then earlier in code point order.
    this = F.struct((-F.col("count")).alias("less"), F.col("word").alias("suggestion"))
    known = counts.select(F.col("word").alias("form"), this.alias("best"))

    gaps = counts.select("word", this.alias("own"), F.explode(F.transform(places, lambda i: without(i, "\0"))).alias("form"))
    best = gaps.groupBy("form").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    second = (gaps.join(best, "form").where(F.col("own") != F.col("first")).groupBy("form").agg(F.min("own").alias("second")))
    replaced = gaps.join(best.join(second, "form"), "form").select(
        "word", F.when(F.col("own") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("best"))

    shorter = counts.where(n > 1).select("word", this.alias("own"), F.explode(F.array_distinct(F.transform(places, lambda i: without(i)))).alias("form"))
    left_out = shorter.join(known, "form").select("word", "best")
    added = (shorter.groupBy("form").agg(F.min("own").alias("best")).join(known.select("form"), "form")
             .select(F.col("form").alias("word"), "best"))

    def swapped(i: Column) -> Column:
        return F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.lit(1)), F.substring("word", i, F.lit(1)),
                        F.substring("word", i + 2, n))

    swaps = counts.where(n > 1).select("word", F.explode(F.transform(F.sequence(F.lit(1), n - 1), swapped)).alias("form"))
    exchanged = swaps.where("form != word").join(known, "form").select("word", "best")
    nearest = reduce(DataFrame.unionByName, [replaced, left_out, added, exchanged]).groupBy("word").agg(F.min("best").alias("best"))
    return (counts.join(nearest, "word").where(-F.col("best.less") >= F.col("count") * factor)
            .select("word", "count", "best.suggestion", (-F.col("best.less")).alias("suggestion_count")))


def related_documents_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every document the ``k`` others closest to it in vocabulary, as further reading."""
    return closest_documents(word_counts_per_source(spark, tables_dir), k)


# --- independent statements of the results, in DuckDB SQL -------------------------------

CONCORDANCE_SQL = r"""
WITH w AS (SELECT source_file, line_no, unnest(regexp_extract_all(line, '\p{L}+')) AS word,
                  generate_subscripts(regexp_extract_all(line, '\p{L}+'), 1) AS position FROM corpus_lines),
c AS (SELECT *, coalesce(array_to_string(list(word) OVER (o ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), ' '), '') AS left_context,
             coalesce(array_to_string(list(word) OVER (o ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), ' '), '') AS right_context
      FROM w WINDOW o AS (PARTITION BY source_file ORDER BY line_no, position))
SELECT source_file, line_no, CAST(position AS INTEGER) AS position, left_context, word, right_context FROM c WHERE word IN ('can', 'will')"""

# Two words are one slip apart if their common beginning and end leave at most one character of each, or two that
# are swapped. The edit distance counts bytes, up to eight for a slip: it only rules out most pairs.
MISSPELT_WORDS_SQL = WORDS_SQL + """,
v AS (SELECT lower(word) AS word, CAST(sum(count) AS BIGINT) AS count FROM counts GROUP BY 1),
pairs AS (SELECT a.word AS a, b.word AS b, a.count, b.count AS suggestion_count, length(a.word) AS m, length(b.word) AS n
          FROM v a JOIN v b ON a.word != b.word AND abs(length(a.word) - length(b.word)) <= 1 AND b.count >= 10 * a.count
               AND damerau_levenshtein(a.word, b.word) <= 8),
shared AS (SELECT *, len(list_filter(range(1, m + 1), lambda i: left(a, i) = left(b, i))) AS p,
                  len(list_filter(range(1, m + 1), lambda i: right(a, i) = right(b, i))) AS s FROM pairs),
near AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY suggestion_count DESC, b) AS place FROM shared
         WHERE p + s >= greatest(m, n) - 1
               OR m = n AND p + s = n - 2 AND a[p + 1] = b[p + 2] AND a[p + 2] = b[p + 1])
SELECT a AS word, count, b AS suggestion, suggestion_count FROM near WHERE place = 1"""

RELATED_DOCUMENTS_SQL = WORDS_SQL + """,
tf AS (SELECT source_file, word, count(*) AS n FROM occ GROUP BY ALL),
df AS (SELECT word, count(*) AS held FROM tf GROUP BY word),
weights AS (SELECT source_file, word, n * ln((SELECT count(DISTINCT source_file) FROM tf) / held) AS w FROM tf JOIN df USING (word)),
norms AS (SELECT source_file, sqrt(sum(w * w)) AS norm FROM weights GROUP BY source_file),
dots AS (SELECT a.source_file, b.source_file AS related_file, sum(a.w * b.w) AS dot
         FROM weights a JOIN weights b ON a.word = b.word AND a.source_file <> b.source_file WHERE a.w > 0 GROUP BY ALL),
near AS (SELECT d.source_file, related_file, round(dot / (x.norm * y.norm), 6) AS similarity
         FROM dots d JOIN norms x ON x.source_file = d.source_file JOIN norms y ON y.source_file = related_file),
ranked AS (SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY similarity DESC, related_file) AS INTEGER) AS rank,
                  related_file, similarity FROM near WHERE similarity > 0)
SELECT * FROM ranked WHERE rank <= 5"""
