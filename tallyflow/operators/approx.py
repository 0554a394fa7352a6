"""Approximate distinct counts, quantiles and frequent items.

The sketches are mergeable partial aggregates, so hot keys are reduced map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), rsd: float = 0.01,
                    out: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group; ``rsd`` is the target error."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10_000, names: Sequence[str] | None = None) -> DataFrame:
    """Values of ``col`` at the given ranks per group, plus exact ``n``.

    Each result is a value of the group; its rank is within ``n / accuracy`` of the target.
    """
    names = list(names) if names is not None else [f"p{int(p * 100)}" for p in probs]
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


#: Sketches are merged in so many groups first, then these.
SKETCH_GROUPS = 256


def item_sketches(df: DataFrame, col: str, error: float) -> DataFrame:
    """Frequent-items sketches of ``col``: ``sketch, items``, one row for each of at most ``SKETCH_GROUPS`` groups of input splits.

    A sketch tracks a fixed number of values, however many there are, and ``error`` bounds what it
    misses as a share of all items, also after merging. Stored sketches of different days or files can
    be merged later by ``frequent_in_sketches``.
    """
    tracked = sketch_size(error)
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("_group")
    items = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_item"), group)
    return items.groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(_item, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("items")).drop("_group")


def sketch_size(error: float) -> int:
    """Values to track for an error share of ``error``: a sketch of 2^k slots, three quarters full, misses at most 3.5 / 2^k."""
    slots = 1 << math.ceil(math.log2(3.5 / error))
    if slots * 3 // 4 > 1_000_000:
        raise ValueError("the error is too small for a sketch")
    return slots * 3 // 4


def frequent_in_sketches(sketches: DataFrame, col: str, support: float, error: float, out: str = "approx_count") -> DataFrame:
    """Values with at least ``support`` of all items in ``sketches``, with counts at most ``error`` of all items too high.

    No value with that share is missed, and none below ``support - error`` is reported.
    """
    if not 0 < error < support <= 1:
        raise ValueError("error and support must be in (0, 1], error below support")
    most = math.ceil(1 / (support - error))
    # Grouped by a constant, since no sketches at all cannot be combined.
    merged = sketches.groupBy(F.lit(0).alias("_all")).agg(F.expr(f"approx_top_k_combine(sketch, {sketch_size(error)})").alias("sketch"), F.sum("items").alias("items"))
    found = merged.where("items > 0").select("items", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"))
    return found.where(F.col("found.count") >= F.col("items") * F.lit(support)).select(
        F.col("found.item").alias(col), F.col("found.count").alias(out))


def frequent_items(df: DataFrame, col: str, support: float, error: float | None = None, out: str = "approx_count") -> DataFrame:
    """Values making up at least ``support`` of all non-null rows, with estimated counts.

    Values are not counted one by one: each task keeps a sketch of fixed size. ``error`` is a share of all
    rows, a tenth of ``support`` by default.
    """
    error = support / 10 if error is None else error
    return frequent_in_sketches(item_sketches(df, col, error), col, support, error, out)
