"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are rotated onto their principal axes and sorted by the grid cell, of side epsilon,
that they lie in on the leading axes. The sorted sequence is cut into blocks; pairs of intervals
are halved again and again, and those whose bounding boxes are further apart than epsilon are
dropped, which proves that none of their vectors are close. Remaining block pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import hashed_sample, staged
from tallyflow.llm.components import connected_components

#: Vectors of one block, axes that are gridded, and rows that the principal axes are fitted on.
BLOCK, GRID_AXES, FIT_ROWS = 4096, 6, 10_000


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, the one of largest variance first."""
    return np.linalg.eigh(np.cov(vectors, rowvar=False))[1][:, ::-1] if len(vectors) > 1 else np.eye(vectors.shape[1])


def linked_groups(close: np.ndarray) -> np.ndarray:
    """A group number for each row of a symmetric boolean matrix, -1 for rows without links."""
    group, n = np.full(len(close), -1), 0
    for seed in np.flatnonzero(close.any(1)):
        if group[seed] < 0:
            front = np.array([seed])
            while len(front):
                group[front] = n
                front = np.flatnonzero(close[front].any(0) & (group < 0))
            n += 1
    return group


def block_links(at: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``at`` that may have links, and the symmetric matrix of the links between them.

    ``left`` and ``right`` name the rows of two blocks, or both all rows of one block.
    """
    same = left is right
    # Single precision rules out most vectors; those near the limit are compared in double precision.
    rough = at[left].astype(np.float32) @ at[right].astype(np.float32).T
    if same:
        np.fill_diagonal(rough, -1.0)
    left, right = left[rough.max(1) > least - 1e-4], right[rough.max(0) > least - 1e-4]
    found = at[left] @ at[right].T >= least
    near = np.union1d(left, right) if same else np.concatenate([left, right])
    close = np.zeros((len(near), len(near)), bool)
    if same:
        close[np.ix_(np.searchsorted(near, left), np.searchsorted(near, right))] = found
        close |= close.T
        np.fill_diagonal(close, False)
    else:  # links only cross from one block to the other, so a quarter of the matrix is turned, not all of it
        close[:len(left), len(left):] = found
        close[len(left):, :len(left)] = found.T
    return near, close


def _sorted_blocks(df: DataFrame, n: int, side: float) -> DataFrame:
    """``id``, ``copies``, rotated unit vector ``at`` and ``block`` of vectors of length ``n``, numbered along the grid order."""
    sample = np.array([r["vector"] for r in hashed_sample(df.select("id", "vector"), "id", FIT_ROWS).collect()])
    axes = principal_axes(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, n)
            at = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes
            arrays = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), n).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), arrays], ["id", "copies", "at"])

    rotated = df.mapInArrow(rotate, "id LONG, copies LONG, at ARRAY<DOUBLE>")
    cells = [F.floor(F.col("at")[i] / F.lit(side)) for i in range(min(GRID_AXES, n))]
    place = F.monotonically_increasing_id()  # partition and row number, kept by writing the table
    return (rotated.repartitionByRange(*cells, "id").sortWithinPartitions(*cells, "id")
            .withColumn("block", F.shiftright(place, 33) * (1 << 21) + F.floor(place.bitwiseAND(F.lit((1 << 33) - 1)) / BLOCK)))


def close_blocks(blocks: DataFrame, side: float) -> DataFrame:
    """Pairs (``a`` <= ``b``) of blocks whose bounding boxes on the grid axes are within ``side``."""
    axes = range(GRID_AXES)
    low = F.array(*[F.min(F.get("at", F.lit(i))) for i in axes])
    high = F.array(*[F.max(F.get("at", F.lit(i))) for i in axes])
    boxes = (blocks.groupBy("block").agg(low.alias("low"), high.alias("high"))
             .withColumn("i", F.row_number().over(Window.orderBy("block")) - 1)).checkpoint()
    n = boxes.count()
    pairs = blocks.sparkSession.range(1).select(F.lit(0).alias("a"), F.lit(0).alias("b")) if n else None
    for level in range(math.ceil(math.log2(max(n, 1))) - 1, -1, -1):
        at = boxes.groupBy(F.shiftright("i", level).alias("i")).agg(
            F.array(*[F.min(F.col("low")[k]) for k in axes]).alias("low"),
            F.array(*[F.max(F.col("high")[k]) for k in axes]).alias("high"))
        halves = F.explode(F.array(*[F.struct((2 * F.col("a") + x).alias("a"), (2 * F.col("b") + y).alias("b"))
                                     for x in (0, 1) for y in (0, 1)]))
        gap = sum(F.pow(F.greatest(F.lit(0.0), F.coalesce(F.col("low_b")[k] - F.col("high_a")[k], F.lit(0.0)),
                                   F.coalesce(F.col("low_a")[k] - F.col("high_b")[k], F.lit(0.0))), 2) for k in axes)
        pairs = (pairs.select(halves.alias("h")).select("h.*").filter("a <= b")
                 .join(at.toDF("a", "low_a", "high_a"), "a").join(at.toDF("b", "low_b", "high_b"), "b")
                 .filter(gap <= side * side * (1 + 1e-9)).select("a", "b"))
    if pairs is None:
        return boxes.select(F.col("block").alias("a"), F.col("block").alias("b"))
    return (pairs.join(boxes.select(F.col("i").alias("a"), F.col("block").alias("block_a")), "a")
            .join(boxes.select(F.col("i").alias("b"), F.col("block").alias("block_b")), "b")
            .select(F.col("block_a").alias("a"), F.col("block_b").alias("b")))


def _links(classes: DataFrame, n: int, side: float, least: float) -> DataFrame:
    """(``id``, ``links``, ``root``) for every vector of length ``n`` and pair of blocks in which it has links."""
    blocks = staged(_sorted_blocks(classes.filter(F.size("vector") == n), n, side), "blocks")
    pairs = close_blocks(blocks, side).checkpoint()
    sides = pairs.select("a", "b", F.col("a").alias("block")).unionByName(
        pairs.filter("a != b").select("a", "b", F.col("b").alias("block")))

    def compare(table: pa.Table) -> pa.Table:
        at = table["at"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        first = table["block"].to_numpy() == table["a"][0].as_py()
        left = np.flatnonzero(first)
        near, close = block_links(at, left, left if first.all() else np.flatnonzero(~first), least)
        ids, copies = table["id"].to_numpy()[near], table["copies"].to_numpy()[near]
        group = linked_groups(close)
        linked = group >= 0
        lowest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, group[linked], ids[linked])
        links = np.einsum("ij,j->i", close, copies)  # whole numbers, and no copy of the matrix
        return pa.table({"id": ids[linked], "links": links[linked], "root": lowest[group[linked]]})

    return (blocks.join(sides, "block").groupBy("a", "b")
            .applyInArrow(compare, "id LONG, links LONG, root LONG").checkpoint())


def near_vectors(df: DataFrame, identity: str, vector: str, least: float = 0.9) -> DataFrame:
    """(``identity``, ``n_links``, ``component``) of every row: its links at cosine ``least`` or more.

    ``n_links`` counts the other vectors linked directly, ``component`` is the smallest identity (a long)
    reachable over links. Equal vectors are compared once. Vectors that are null, zero, or with a null
    or non-finite component link with nothing; others are compared with those of their own length,
    one length after the other. Every link is found and checked in double precision, but only counts
    and one edge per vector and block pair leave a task.
    """
    side = math.sqrt(2 - 2 * least) * (1 + 1e-9)
    rows = df.select(F.col(identity).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                         & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    classes = staged(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    lengths = classes.groupBy(F.size("vector").alias("n")).count().filter("count > 1").orderBy("n").collect()
    none = df.sparkSession.createDataFrame([], "id long, links long, root long")
    found = reduce(DataFrame.unionByName, [_links(classes, r["n"], side, least) for r in lengths], none)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    grouped = (classes.join(links, "id", "left").join(roots, classes["id"] == roots["node"], "left")
               .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component")))
    return (rows.join(grouped, (F.col("vector") == F.col("_vector")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(identity), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
