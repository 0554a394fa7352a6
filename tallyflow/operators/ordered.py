"""Running maximum over a global order, without sorting all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Successive blocks whose maxima one task runs over.
CHUNK_BLOCKS = 3600


def exclusive_running_max(df: DataFrame, order: Sequence[str], value: str, block: Column,
                          out: str = "prev_max") -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (unique per row); the first row gets null. ``block`` is an
    integer that never falls along that order, such as the second of a time. Rows are sorted inside
    their block only. What came before it follows from one maximum per block, run over chunk by
    chunk, and one per chunk of ``CHUNK_BLOCKS`` blocks.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_block", block)
    blocks = (rows.groupBy("_block").agg(F.max(value).alias("_max"))
              .withColumn("_chunk", F.floor(F.col("_block") / CHUNK_BLOCKS)))
    chunks = blocks.groupBy("_chunk").agg(F.max("_max").alias("_max")).select(
        "_chunk", F.max("_max").over(Window.orderBy("_chunk").rowsBetween(*earlier)).alias("_chunks_before"))
    in_chunk = Window.partitionBy("_chunk").orderBy("_block").rowsBetween(*earlier)
    before = (blocks.withColumn("_blocks_before", F.max("_max").over(in_chunk)).join(chunks, "_chunk")
              .select("_block", F.greatest("_blocks_before", "_chunks_before").alias("_before")))
    in_block = Window.partitionBy("_block").orderBy(*order).rowsBetween(*earlier)
    return (rows.withColumn("_inside", F.max(value).over(in_block)).join(before, "_block")
            .withColumn(out, F.greatest("_inside", "_before")).drop("_block", "_inside", "_before"))
