"""Removing passages of whole lines that repeat earlier ones.

A passage is a run of lines with at least a given number of words. Its windows are the shortest
such runs from each line on and up to each line; together the windows inside a passage cover all
of it, so matching windows grow into maximal equal runs. The lowest line hash of a window is a
fingerprint that equal windows share. Positions are joined on fingerprints, the windows around
matching positions are compared, and of every repeated run all but the first are deleted.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import staged, unused

#: Rows of one output batch, at least.
BATCH_WINDOWS = 1 << 16
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def line_windows(text: str | None, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first line, last line, fingerprint, line of the fingerprint, content hash) of every window."""
    lines = [line.strip() for line in (text or "").encode().split(b"\n")]
    words = [len(line.split()) for line in lines]
    if sum(words) < min_words:
        return
    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    # Polynomial hashes of the first lines give that of any window in one step, however long it is.
    sums, powers = [0], [1]
    for own in hashes:
        sums.append((sums[-1] * _FACTOR + own) & _MASK)
        powers.append(powers[-1] * _FACTOR & _MASK)
    lowest: deque[int] = deque()  # lines with no lower hash between them and the last line
    first = new = held = 0
    for last, more in enumerate(words):
        while lowest and hashes[lowest[-1]] > hashes[last]:
            lowest.pop()
        lowest.append(last)
        held += more
        if held < min_words:
            continue
        while held - words[first] >= min_words:
            held -= words[first]
            first += 1
        # The shortest run up to this line, and those from earlier lines on that end here.
        for start in range(min(new, first), first + 1):
            while lowest[0] < start:
                lowest.popleft()
            content = (sums[last + 1] - sums[start] * powers[last + 1 - start]) & _MASK
            yield start, last, hashes[lowest[0]] - (1 << 63), lowest[0], content - (1 << 63)
        new = first + 1


def _windows(df: DataFrame, identity: str, text: str, min_words: int) -> DataFrame:
    names = ["first", "last", "fingerprint", "at", "content"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1)):
                for window in line_windows(value.as_py(), min_words):
                    rows.append(row)
                    found.append(window)
                if found and (len(found) >= BATCH_WINDOWS or row == batch.num_rows - 1):
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["id", *names])
                    rows, found = [], []
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["id", *names])

    kind = df.schema[identity].dataType.simpleString()
    return df.select(identity, text).mapInArrow(
        fingerprinted, f"id {kind}, first INT, last INT, fingerprint LONG, at INT, content LONG")


def repeated_runs(df: DataFrame, identity: str, text: str = "text", min_words: int = 50) -> DataFrame:
    """(``id``, ``runs``): per document its maximal repeated runs as sorted (``first``, ``last``) line numbers from 0.

    A line is in a run if any passage that covers it also starts earlier: in a document of smaller
    identity, or further up in the same one. Lines are compared without surrounding white space.
    """
    windows = staged(_windows(df, identity, text, min_words), "windows")
    place = F.struct("id", "at")
    shared = (windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
              .filter("low != high").select("fingerprint"))
    matched = windows.join(shared, "fingerprint", "left_semi")
    origin = matched.groupBy("content").agg(F.min(F.struct("id", "first")).alias("origin"), F.count(F.lit(1)).alias("n"))
    later = matched.join(origin.filter("n > 1"), "content").filter(F.struct("id", "first") != F.col("origin"))
    above = Window.partitionBy("id").orderBy("first", "last")
    reach = F.max("last").over(above.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select("id", "first", "last").withColumn("reach", reach)
            .withColumn("run", F.sum(F.when(F.col("first") <= F.col("reach") + 1, 0).otherwise(1)).over(above))
            .groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def drop_repeated_lines(df: DataFrame, identity: str, text: str = "text", min_words: int = 50) -> DataFrame:
    """``df`` without later copies of repeated passages, with ``n_lines`` and ``n_removed`` added.

    All rows stay; a document of which nothing is left has an empty text. Null texts stay null with
    no lines. Texts under ``min_words`` words are never touched. Rows that share an identity are
    versions of one document: a run is removed from all of them if it is repeated in any. Columns
    of ``df`` named ``n_lines`` or ``n_removed`` are replaced.
    """
    df = df.drop("n_lines", "n_removed")
    key, found, split, left = (unused(df, c) for c in ("_id", "_runs", "_lines", "_kept"))
    runs = repeated_runs(df, identity, text, min_words).withColumnsRenamed({"id": key, "runs": found})
    lines, n = F.split(text, "\n", -1), F.size(found)

    def gap(k):
        start = F.when(k == 0, 0).otherwise(F.get(f"{found}.last", k - 1) + 1)
        end = F.when(k == n, F.size(split)).otherwise(F.get(f"{found}.first", k))
        return F.slice(split, start + 1, F.greatest(end - start, F.lit(0)))

    kept = F.flatten(F.transform(F.sequence(F.lit(0), n), gap))
    return (df.join(runs, df[identity].eqNullSafe(runs[key]), "left").withColumn(split, lines)
            .withColumn(left, F.when(F.col(found).isNotNull(), kept))
            .select(*[F.coalesce(F.array_join(left, "\n"), F.col(text)).alias(text) if c == text else F.col(c)
                      for c in df.columns],
                    F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                    F.when(F.col(left).isNull(), 0).otherwise(F.size(split) - F.size(left)).alias("n_removed")))
