"""Mixing the sources of a corpus to target weights along a training curriculum.

Each source has a weight schedule over training progress 0 .. 1. Its integral is the source's
target number of words, capped at a multiple of what the source holds. The documents of a
source queue up in a shuffled order, once per repeat; the word at which a document starts in
that queue is looked up in the inverse of the source's cumulative demand, which gives the
document's position in training. Sorting by position yields the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import unused

#: Parts into which every source is split, so that a source with most rows is no single task.
SOURCE_PARTS = 1024

#: Shapes of a schedule: weight at the start, middle and end of training, relative to its mean.
STEADY, RISING, FALLING = (1.0, 1.0, 1.0), (0.5, 1.0, 1.5), (1.5, 1.0, 0.5)


def demand_inverse(share: Column, shape: tuple[float, float, float]) -> Column:
    """Training progress at which a source has been asked for ``share`` (0 .. 1) of its words.

    The schedule is linear between its three knots, so the integral is quadratic on each half
    and is inverted in closed form.
    """
    first, middle, last = shape
    area = (first + 2 * middle + last) / 4
    first, middle, last = first / area, middle / area, last / area
    at_half = (first + middle) / 4

    def within(rest: Column, start: float, end: float) -> Column:
        slope = 2 * (end - start)
        root = F.sqrt(F.greatest(F.lit(start * start) + 2 * slope * rest, F.lit(0.0)))
        return F.when(rest <= 0, 0.0).otherwise(2 * rest / (F.lit(start) + root))

    half = F.when(share < at_half, within(share, first, middle))
    return F.least(half.otherwise(0.5 + within(share - at_half, middle, last)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: list[float], epochs: float, most: float) -> DataFrame:
    """Target words per source from one row (``source``, ``source_size``) per source.

    ``weights`` repeat over the sources in code-point order, null last. The targets add up to
    ``epochs`` times all words; none exceeds ``most`` times its source, and what a capped source
    leaves goes to the others by weight. Sorting sources by cap over weight, the capped ones come
    first: a source is capped if raising every weight to its own ratio asks for no more than the total.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("_turn", turn.cast("int"))
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") + 1))
              .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(epochs))))
    asked = F.sum("_cap").over(before) + F.col("_ratio") * (
        F.sum("_weight").over(everything) - F.sum("_weight").over(before))
    capped = ranked.withColumn("_asked", asked).withColumn("_capped", F.col("_asked") <= F.col("_total"))
    rest = F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("_weight"))).over(everything)
    return (capped.withColumns({"_rest": rest, "_free": free})
            .select("source", "source_size", "_turn",
                    F.when(F.col("_capped"), F.col("_cap"))
                    .otherwise(F.least("_cap", F.col("_rest") * F.col("_weight") / F.col("_free"))).alias("target")))


def plan_mix(df: DataFrame, identity: str, weights: list[float], epochs: float = 1.5, most: float = 2.0,
             shapes: list[tuple[float, float, float]] | None = None, seed: int = 0) -> DataFrame:
    """Training positions of every document of ``df``, a table of ``identity``, ``source``, ``size``.

    Returns those columns with ``source_size``, ``target`` (see ``source_targets``), and ``takes``:
    an array with one (``position``, ``words``) per time the mix takes the document, empty if it
    never does. Only the last document of a source's demand is taken in part, so the words taken
    of a source equal its target to within one. Sizes are whole numbers; a document of null source
    belongs to the null source and one of size 0 is never taken. ``df`` is read more than once:
    pass a stored table. The order depends on ``identity`` and ``seed`` alone.
    """
    shapes = shapes or [STEADY]
    part = F.pmod(F.xxhash64(F.col(identity), F.lit(seed)), F.lit(SOURCE_PARTS)).cast("int")
    sized = df.select(identity, "source", "size").withColumn("_part", part)
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, epochs, most)
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    starts = (starts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source").withColumnsRenamed({"source": "_source", "_part": "_in"}))
    queue = (Window.partitionBy("source", "_part").orderBy(F.xxhash64(F.lit(seed), F.col(identity)), identity)
             .rowsBetween(Window.unboundedPreceding, -1))
    queued = (sized.withColumn("_before", F.coalesce(F.sum("size").over(queue), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_in")))
              .withColumn("_at", F.col("_start") + F.col("_before")))

    def take(lap: Column) -> Column:
        begins = F.col("_at") + lap * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begins))
        share = begins / F.greatest("target", F.lit(1.0))  # a target below one takes no more than one word
        position = F.lit(None).cast("double")
        for i, _ in enumerate(weights):
            position = F.when(F.col("_turn") == i, demand_inverse(share, shapes[i % len(shapes)])).otherwise(position)
        return F.struct(position.alias("position"), words.cast("long").alias("words"))

    laps = F.array(*[take(F.lit(lap)) for lap in range(-int(-most // 1))])
    return queued.select(identity, "source", "size", "source_size", "target",
                         F.filter(laps, lambda t: t["words"] > 0).alias("takes"))


def in_training_order(df: DataFrame, mix: DataFrame, identity: str) -> DataFrame:
    """The rows of ``df`` as often as ``mix`` takes them, sorted by training position.

    A document that the mix takes in part appears whole.
    """
    key, position = unused(df, "_taken"), unused(df, "_position")
    taken = mix.select(F.col(identity).alias(key), F.explode("takes.position").alias(position))
    return (df.join(taken, df[identity].eqNullSafe(taken[key])).orderBy(position, key)
            .select(*[df[c] for c in df.columns]))
