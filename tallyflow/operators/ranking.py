"""Top-k lists and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k first.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task sorts the whole input. The rank is numbered over
    those k rows only.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    head = df.orderBy(*order).limit(int(k))
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])


def rank_within(df: DataFrame, partition: Sequence[str], order: Column,
                out: str = "rank") -> DataFrame:
    """Competition rank (ties share a rank, the next one is skipped) within each group."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(out, F.rank().over(w).cast("int"))
