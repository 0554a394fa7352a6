"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get gapless global numbers, and a keyed Feistel permutation of those numbers gives each
row its place in the shuffled order. Place p lies in shard ``p % shards`` at slot
``p // shards``, so where any row number lies can be computed without looking it up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import number_rows, unused

FEISTEL_ROUNDS = 6


def grid_for(n: int) -> tuple[int, int]:
    """Sides (a, b) of a near-square grid of at least ``n`` cells with few cells to spare."""
    root = max(1, math.isqrt(n))
    sides = ((a, -(-n // a)) for a in range(max(1, root - 512), root + 1))
    return min(sides, key=lambda ab: (ab[0] * ab[1] - n, -ab[0]))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a keyed permutation of 0 .. n-1.

    A Feistel network permutes the cells of a grid: each round shifts one coordinate by a hash
    of the other. Cells beyond ``n`` are walked on from until the cycle returns into the range,
    which takes at most as many steps as there are such cells.
    """
    a, b = grid_for(n)

    def network(x: Column) -> Column:
        def one_round(at: Column, key: Column) -> Column:
            row = F.pmod(at["row"] + F.pmod(F.xxhash64(at["col"], key), F.lit(a)), F.lit(a))
            return F.struct(
                row.alias("row"),
                F.pmod(at["col"] + F.pmod(F.xxhash64(row, key), F.lit(b)), F.lit(b)).alias("col"))

        cell = F.struct(F.floor(x / F.lit(b)).cast("long").alias("row"), F.pmod(x, F.lit(b)).cast("long").alias("col"))
        keys = F.array(*[F.lit(seed * FEISTEL_ROUNDS + i).cast("long") for i in range(FEISTEL_ROUNDS)])
        return F.aggregate(keys, cell, one_round, lambda at: at["row"] * F.lit(b) + at["col"])

    place = network(number.cast("long"))
    spare = a * b - n
    if not spare:
        return place
    return F.aggregate(F.sequence(F.lit(1), F.lit(spare)), place,
                       lambda at, _: F.when(at < F.lit(n), at).otherwise(network(at)))


def shuffle_into_shards(df: DataFrame, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most. The result depends on the rows and ``seed``
    alone. ``identity`` names columns that tell rows apart (see ``number_rows``); null values in
    them are values like any other. Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty table.
    """
    df = df.drop("shard", "slot")
    n = max(1, df.count())
    number, place = unused(df, "_number"), unused(df, "_place")
    return (number_rows(df, identity, number).withColumn(place, permuted(F.col(number), n, seed))
            .withColumns({"shard": F.pmod(place, F.lit(shards)).cast("int"),
                          "slot": F.floor(F.col(place) / F.lit(shards)).cast("long")})
            .drop(number, place))
