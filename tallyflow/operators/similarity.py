"""Documents with the most similar vocabulary.

Words weigh more the fewer documents hold them. Any two documents may be the closest, so all are compared, a
block of them with another at a time. Each task multiplies the vectors of two blocks and keeps only the
closest documents of each one: neither the pairs nor the words they share are ever stored.
The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.sources.tables import new_work_dir

#: The most common words of two tiles are compared as one matrix, the others word by word.
FIRST_WORDS = 1000
#: Documents on each side of a tile, which bounds the memory for their similarities.
TILE = 1024
#: Words of all documents in a block: blocks start small, so that many tasks share the work, and grow once there are
#: ``SPREAD`` of them, as each block is sent to as many tasks as there are blocks.
SMALL_BLOCK, LARGE_BLOCK, SPREAD = 250_000, 4_000_000, 8


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _equal_documents(counts: DataFrame) -> DataFrame:
    """``source_file, doc``: the first in code point order of the documents that use the same words equally often."""
    sums = counts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("word", "count").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("count", "word").cast("bigint")).alias("h2"))
    firsts = sums.groupBy("n", "h1", "h2").agg(F.min("source_file").alias("doc"))
    return sums.join(firsts, ["n", "h1", "h2"]).select("source_file", "doc")


@dataclass
class _Tile:
    """Some documents of a block: for each word in ``words`` the rows of those that hold it, and its weight there."""
    start: int
    size: int
    words: np.ndarray
    rows: list[np.ndarray]
    weights: list[np.ndarray]


def _tiles(block: pa.Table, size: int) -> list[_Tile]:
    tiles = []
    for start in range(0, block.num_rows, size):
        part = block.slice(start, size).combine_chunks()
        sizes = part["words"].combine_chunks().value_lengths().to_numpy()
        words = part["words"].combine_chunks().flatten().to_numpy()
        order = np.argsort(words, kind="stable")
        rows = np.repeat(np.arange(len(sizes)), sizes)
        weights = part["weights"].combine_chunks().flatten().to_numpy() / part["norm"].to_numpy()[rows]
        words, firsts = np.unique(words[order], return_index=True)
        tiles.append(_Tile(start, len(sizes), words, np.split(rows[order], firsts[1:]), np.split(weights[order], firsts[1:])))
    return tiles


def _cosines(a: _Tile, b: _Tile, first_words: int) -> np.ndarray:
    _, left, right = np.intersect1d(a.words, b.words, assume_unique=True, return_indices=True)
    common_first = np.argsort([-len(a.rows[i]) * len(b.rows[j]) for i, j in zip(left, right)], kind="stable")
    pairs = list(zip(left[common_first], right[common_first]))
    x, y = (np.zeros((t.size, min(first_words, len(pairs)))) for t in (a, b))
    for at, (i, j) in enumerate(pairs[:first_words]):
        x[a.rows[i], at] = a.weights[i]
        y[b.rows[j], at] = b.weights[j]
    cosines = x @ y.T
    for i, j in pairs[first_words:]:
        cosines[a.rows[i][:, None], b.rows[j]] += a.weights[i][:, None] * b.weights[j]
    return cosines


def _keep_closest(best: np.ndarray, tile: _Tile, others: _Tile, millionths: np.ndarray) -> None:
    """Update ``best``: for each document its largest similarities, each in one number with the other's place, earlier ones larger."""
    found = np.where(millionths > 0, (millionths << 32) - (others.start + np.arange(others.size)), 0)
    rows, k = slice(tile.start, tile.start + tile.size), best.shape[1]
    best[rows] = np.partition(np.hstack([best[rows], found]), -k, axis=1)[:, -k:]


def _closest_between(a: pa.Table, b: pa.Table | None, k: int, tile: int, first_words: int) -> pa.Table:
    """``doc, other, similarity``: the ``k`` closest of the other block for each document, or of its own one without ``b``."""
    left = _tiles(a, tile)
    right = left if b is None else _tiles(b, tile)
    best_left = np.zeros((a.num_rows, k), np.int64)
    best_right = best_left if b is None else np.zeros((b.num_rows, k), np.int64)
    for x in left:
        for y in right:
            if b is None and y.start < x.start:
                continue
            cosines = _cosines(x, y, first_words)
            if x is y:
                np.fill_diagonal(cosines, 0)
            millionths = np.floor(cosines * 1e6 + 0.5).astype(np.int64)
            _keep_closest(best_left, x, y, millionths)
            if x is not y:
                _keep_closest(best_right, y, x, millionths.T)
    found = []
    for best, docs, others in ((best_left, a, b or a), *([(best_right, b, a)] if b is not None else [])):
        rows, places = np.nonzero(best)
        keys = best[rows, places]
        millionths = -(-keys >> 32)
        found.append(pa.table({"doc": docs["doc"].take(pa.array(rows)), "other": others["doc"].take(pa.array((millionths << 32) - keys)),
                               "similarity": millionths / 1e6}))
    return pa.concat_tables(found)


def _closest_pairs(vectors: DataFrame, k: int) -> DataFrame:
    """``doc, other, similarity``: the ``k`` closest others of each document in every block, from ``doc, norm, words, weights``."""
    held = vectors.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(min(-(-held // SMALL_BLOCK), SPREAD), -(-held // LARGE_BLOCK), 1)
    tile, first_words = TILE, FIRST_WORDS

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        a, b = (side.as_py() for side in key)
        table = table.sort_by("doc")  # in code point order, by which equal similarities go
        block = table["block"].to_numpy()
        sides = table.filter(pa.array(block == a)), None if a == b else table.filter(pa.array(block == b))
        return _closest_between(*sides, k, tile, first_words)

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (vectors.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int")).withColumn("with", other)
            .withColumns({"a": F.least("block", "with"), "b": F.greatest("block", "with")}).drop("with")
            .groupBy("a", "b").applyInArrow(compare, "doc string, other string, similarity double"))


def closest_documents(counts: DataFrame, k: int = 5) -> DataFrame:
    """``source_file, rank, related_file, similarity``: for each document the ``k`` others closest by TF-IDF cosine.

    ``counts`` holds ``source_file, word, count``, one row for each word of a document. Ties go by ``related_file``.
    Documents that use the same words equally often are compared once, however many there are.
    """
    root = new_work_dir(counts.sparkSession, "related-documents")
    counts = _stored(counts.select("source_file", "word", "count"), f"{root}/counts")
    files = _stored(_equal_documents(counts), f"{root}/files")
    n = files.count()
    marked = counts.join(files, "source_file")
    first = F.col("source_file") == F.col("doc")
    # ``held`` counts documents, ``shared`` those left to compare.
    words = _stored(marked.groupBy("word").agg(F.count(F.lit(1)).alias("held"), F.count_if(first).alias("shared")).where(F.col("held") < n)
                    .withColumn("id", F.monotonically_increasing_id()), f"{root}/words")
    weight = F.col("count") * F.ln(F.lit(n) / F.col("held"))
    vectors = _stored(marked.where(first).join(words, "word").withColumn("weight", weight).groupBy("doc")
                      .agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.collect_list(F.when(F.col("shared") > 1, F.struct("id", "weight"))).alias("held"))
                      .select("doc", "norm", F.col("held.id").alias("words"), F.col("held.weight").alias("weights")), f"{root}/vectors")
    nearest = Window.partitionBy("doc").orderBy(F.desc("similarity"), "other")
    links = _closest_pairs(vectors, k).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).drop("place")

    # Of equal documents the first k + 1 are enough to fill any list, also that of one of them.
    in_order = Window.partitionBy("doc").orderBy("source_file")
    members = (files.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= k + 1)
               .select(F.col("doc").alias("other"), F.col("source_file").alias("related_file")))
    own = vectors.select("doc", F.col("doc").alias("other"), F.lit(1.0).alias("similarity"))
    entry = F.struct((-F.col("similarity")).alias("distance"), "related_file")
    lists = links.unionByName(own).join(members, "other").groupBy("doc").agg(F.sort_array(F.collect_list(entry)).alias("near"))
    others = F.slice(F.filter("near", lambda e: e["related_file"] != F.col("source_file")), 1, k)
    return (files.join(lists, "doc").select("source_file", F.posexplode(others).alias("place", "e"))
            .select("source_file", (F.col("place") + 1).alias("rank"), "e.related_file", (-F.col("e.distance")).alias("similarity")))
