"""Results tables holding revisions: latest-revision reads and key-based merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_revisions(revisions: DataFrame, keys: Sequence[str], order: str = "batch_id",
                     values: Sequence[str] = ("total_score", "written_at"),
                     count_as: str | None = "revisions") -> DataFrame:
    """The revision with the largest ``order`` per key; never a sum of revisions.

    Rows repeated by a retried batch are identical, so taking the values at the largest
    ``order`` is safe, and the distinct count of ``order`` values counts each batch once.
    Both steps aggregate map-side before their shuffle (first per key and batch, then per
    key), so a key with very many revisions is reduced before it reaches one task.
    """
    aggs = [F.max_by(F.col(v), F.col(order)).alias(v) for v in values]
    aggs.append(F.max(order).alias(order))
    if count_as:
        aggs.append(F.countDistinct(order).alias(count_as))
    out = revisions.groupBy(*keys).agg(*aggs)
    cols = [*keys, *values, order] + ([count_as] if count_as else [])
    return out.select(*cols)


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Upsert: the update where a key is in ``updates``, else the existing row.

    ``updates`` must hold one row per key. Applying the same updates twice gives the same
    result, so a retried merge is harmless.
    """
    e = existing.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in values])
    u = updates.select(*keys, F.lit(True).alias("_new"), *[F.col(v).alias(f"_new_{v}") for v in values])
    joined = e.join(u, on=list(keys), how="full_outer")
    return joined.select(*keys, *[
        F.when(F.col("_new").isNotNull(), F.col(f"_new_{v}")).otherwise(F.col(f"_old_{v}")).alias(v)
        for v in values])
