"""Rule statistics of documents and an isolation forest that finds the odd ones.

Each document is described by a few counts: words, symbols, repeated lines, repeated word
runs, echoed words, capitals. Trees split random ratios of them at random values; a document that
few splits separate from good ones is anomalous. Labelled documents set where anomalous begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import hashed_sample

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_capitals")

#: At most this many labelled documents fit the forest, and this many make one tree.
FIT_ROWS, TREE_ROWS, TREES = 20_000, 256, 100
#: Scores are compared at this resolution when the threshold is set.
SCORE_STEPS = 1000
#: Added to every ratio before its logarithm is taken, so that a single hit in a short text weighs little.
EASE = 0.05
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` (a power of two) words found twice or more."""
    if len(hashes) <= window:
        return 0
    run, step = hashes, 1
    for factor in _ODD:
        run = run[:-step] * factor + run[step:]
        step *= 2
    order = np.argsort(run)
    same = run[order[1:]] == run[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(hashes) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(starts, twice, 1)
    np.add.at(starts, twice + window, -1)
    return int((np.cumsum(starts[:-1]) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` for one text; null and empty texts count nothing."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0, 0, len(data) - len(data.translate(None, SYMBOLS)), 0, 0, 0, 0)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    letters = data.translate(None, WHITE_SPACE)
    return (len(words), len(text) - (len(data) - len(letters)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes), int((hashes[1:] == hashes[:-1]).sum()),
            len(data) - len(data.translate(None, CAPITALS)))


def rule_statistics(df: DataFrame, identity: str, text: str = "text") -> DataFrame:
    """``identity`` and the rule statistics (longs) of every row's whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(x.as_py()) for x in batch.column(1)]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [identity, *STATISTICS])

    kind = df.schema[identity].dataType.simpleString()
    return df.select(identity, text).mapInArrow(
        count, ", ".join([f"`{identity}` {kind}", *(f"{s} LONG" for s in STATISTICS)]))


def features(stats: pd.DataFrame) -> np.ndarray:
    """Logarithms of characters, symbols, repeated lines, repeated words and echoes by word, and of capitals by character."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1.0)
    chars = np.maximum(stats["word_chars"].to_numpy(float), 1.0)
    by_word = [stats[name].to_numpy(float) / words for name in STATISTICS[1:6]]
    return np.log(EASE + np.stack([*by_word, stats["n_capitals"].to_numpy(float) / chars], axis=1))


def usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random binary tree of ``n`` points isolates one."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees as flat arrays: the children of node i are 2i+1 and 2i+2.

    Cuts fall up to ``margin`` (one number for each feature) outside the points of a node, so that
    what lies beyond all of them is isolated early, also along features in which they are equal.
    """

    def __init__(self, points: np.ndarray, margin: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.margin = margin
        rows = min(tree_rows, len(points))
        self.levels = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        nodes = 2 ** (self.levels + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.value = np.full((trees, nodes), np.inf)
        self.depth = np.zeros((trees, nodes))
        self.scale = float(usual_depth(np.array(rows))) or 1.0
        for tree in range(trees):
            self._grow(tree, 0, 0, points[rng.choice(len(points), rows, replace=False)], rng)

    def _grow(self, tree: int, node: int, level: int, points: np.ndarray, rng: np.random.Generator) -> None:
        self.depth[tree, node] = level + usual_depth(np.array(len(points)))
        if level == self.levels or len(points) < 2:
            # Everything below a leaf goes left and keeps its depth.
            while 2 * node + 1 < self.depth.shape[1]:
                self.depth[tree, 2 * node + 1] = self.depth[tree, node]
                node = 2 * node + 1
            return
        f = rng.integers(points.shape[1])
        cut = rng.uniform(points[:, f].min() - self.margin[f], points[:, f].max() + self.margin[f])
        self.feature[tree, node], self.value[tree, node] = f, cut
        left = points[:, f] <= cut
        self._grow(tree, 2 * node + 1, level + 1, points[left], rng)
        self._grow(tree, 2 * node + 2, level + 1, points[~left], rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly of each point between 0 and 1; the sooner it is isolated, the higher."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (points[rows, feature[node]] > value[node])
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def calibrated(scored: DataFrame, most_good_lost: float = 0.01) -> float:
    """The score from which documents are rejected, set on all labelled rows (``score``, ``good``).

    Of the thresholds that lose at most ``most_good_lost`` of the good documents, the one with the
    largest gap between bad and good documents rejected, set halfway to the next lower score; above
    every score if none rejects more bad documents.
    Only one count per score step reaches the driver.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step"))
             .agg(F.sum(F.when(F.col("good"), 1).otherwise(0)).alias("good"),
                  F.sum(F.when(F.col("good"), 0).otherwise(1)).alias("bad")).toPandas().sort_values("step"))
    lost, caught = steps["good"][::-1].cumsum()[::-1], steps["bad"][::-1].cumsum()[::-1]
    gap = caught / max(1, steps["bad"].sum()) - lost / max(1, steps["good"].sum())
    gap = gap.where(lost <= most_good_lost * steps["good"].sum(), -1.0)
    if not len(gap) or gap.max() <= 0:
        return 2.0
    at = steps["step"][gap.idxmax()]
    below = steps["step"][steps["step"] < at]
    return float((at + (below.max() if len(below) else at)) / 2) / SCORE_STEPS


def judge_quality(stats: DataFrame, labels: DataFrame, identity: str, min_words: int = 20,
                  repeat_share: int = 30) -> DataFrame:
    """Add ``base_failed``, ``score`` (double) and ``kept`` to a stored table of rule statistics.

    ``labels`` holds ``identity`` and a boolean ``good``. Documents of under ``min_words`` words or
    with over ``repeat_share`` percent repeated words fail the base rules; of the others, the
    isolation forest keeps those below its calibrated score. The forest is fitted on the good ones
    of the ``FIT_ROWS`` labelled documents with the lowest hash of their identity. Null labels are left
    out; without any usable label, only the base rules decide.
    """
    stats = stats.withColumn("base_failed", (F.col("n_words") < min_words)
                             | (100 * F.col("n_repeat_words") > repeat_share * F.col("n_words")))
    labelled = (stats.filter(~F.col("base_failed")).join(labels.select(identity, "good").dropna(), identity))
    sample = hashed_sample(labelled, identity, FIT_ROWS).select("good", *STATISTICS).toPandas()
    if not len(sample):
        return stats.withColumns({"score": F.lit(0.0), "kept": ~F.col("base_failed")})
    points, good = features(sample), sample["good"].to_numpy(bool)
    # Cuts reach as far out as labelled documents differ, and at least a factor of e where they are alike.
    forest = IsolationForest(points[good] if good.any() else points, np.maximum(np.ptp(points, axis=0), 1.0))

    @F.pandas_udf("double")
    def anomaly(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features(counts)))

    score = anomaly(F.struct(*STATISTICS))
    threshold = calibrated(labelled.select("good", score.alias("score")))
    return stats.withColumn("score", score).withColumn(
        "kept", ~F.col("base_failed") & (F.floor(F.col("score") * SCORE_STEPS) < F.lit(threshold * SCORE_STEPS)))
