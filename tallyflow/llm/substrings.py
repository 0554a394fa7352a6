"""Removing every byte of a corpus that lies in a long string seen before.

Strings of ``length`` bytes are told apart by bucket identifiers, refined as in suffix sorting:
the identifier of a string follows from those of its first half and of the half at a later
offset, and every length reuses the identifiers of the one below. Only the lowest identifier of
a short gram in each string names its bucket, so neighbouring strings form one cell and a
cell, not a string, is a row. Cells equal to an earlier one are repeated as a whole. Where different
cells share a bucket, their single strings are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import staged

#: Bytes of the grams that name buckets, and odd multipliers of the identifiers, one per doubling.
GRAM = 32
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_BYTE = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)
#: Rows whose strings are compared at a time.
COMPARE_ROWS = 20_000


def refined(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of all strings of each of the rising ``lengths`` in ``data`` (bytes), by start."""
    current, size, level, out = _BYTE[data], 1, 0, []
    for length in lengths:
        while 2 * size <= length:
            current = current[:-size] * _ODD[level] + current[size:]
            size, level = 2 * size, level + 1
        rest = length - size  # the last string of ``size`` bytes overlaps the first one
        found = current[:len(current) - rest] * _ODD[-1] + current[rest:]
        out.append((found ^ (found >> np.uint64(31))) * _ODD[-2])
    return out


def over_windows(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` successive values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def cells(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Bucket, content identifier, first start, number of strings and whether it may repeat itself, per cell."""
    grams, strings = refined(np.frombuffer(data, np.uint8), GRAM, length)
    width = length - GRAM + 1
    lowest = over_windows(np.minimum, grams, width)
    start = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    count = np.diff(np.append(start, len(lowest)))
    bucket = lowest[start]
    content = (np.add.reduceat(strings * _ODD[0], start) ^ strings[start]) * _ODD[1] + count.astype(np.uint64)
    # Equal strings in one cell need the bucket's gram twice in it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = grams[over_windows(np.maximum, np.concatenate([edge, lowest, edge]), width) == grams]
    twice = np.isin(bucket, chosen[1:][chosen[1:] == chosen[:-1]])
    return bucket, content, start, count, twice


def _cell_rows(df: DataFrame, length: int) -> DataFrame:
    names = ["bucket", "content", "id", "start", "count", "twice", "known"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids = [], []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                if len(data) >= length:
                    parts.append(cells(data, length))
                    ids.append(np.full(len(parts[-1][0]), number, np.int64))
            if not parts:
                continue
            bucket, content, start, count, twice = (np.concatenate(c) for c in zip(*parts))
            ids = np.concatenate(ids)
            # Of equal cells in a batch only the first goes to its bucket: a text copied a million times
            # does not fill one. The others are known to be repeated and are dealt out evenly.
            order = np.lexsort((start, ids, content, bucket))
            same = (bucket[order[1:]] == bucket[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            known = np.zeros(len(order), bool)
            known[order[1:][same]] = True
            bucket[known] = (ids[known].view(np.uint64) * _ODD[2] + start[known].astype(np.uint64)) * _ODD[3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(twice), pa.array(known)], names)

    return df.mapInArrow(found, "bucket LONG, content LONG, id LONG, start INT, count INT, twice BOOLEAN, known BOOLEAN")


def _repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """Runs (``id``, ``start``, ``count``) of strings in ``rows`` (``bucket``, ``id``, ``start``, ``bytes``) that an earlier row of the bucket holds."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, seen = None, np.array([], np.uint64)
        for batch in (b.slice(i, COMPARE_ROWS) for b in batches for i in range(0, b.num_rows, COMPARE_ROWS)):
            data = [x.as_py() for x in batch.column("bytes")]
            sizes = np.array([len(x) for x in data])
            strings = refined(np.frombuffer(b"".join(data), np.uint8), length)[0]
            counts = sizes - length + 1
            row = np.repeat(np.arange(len(data)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            bucket = batch.column("bucket").to_numpy().view(np.uint64)
            key = strings[np.repeat(np.cumsum(sizes) - sizes, counts) + offset] * _ODD[4] ^ bucket[row] * _ODD[5]
            unique, first = np.unique(key, return_index=True)
            repeated = np.ones(len(key), bool)
            repeated[first] = False
            if open_bucket == bucket[0]:  # the bucket goes on from the rows before
                repeated |= np.isin(key, seen)
            last = unique[bucket[row[first]] == bucket[-1]]
            seen = np.union1d(seen, last) if open_bucket == bucket[-1] else last
            open_bucket = bucket[-1]
            hit = np.flatnonzero(repeated)
            if len(hit):
                begins = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])])
                at = hit[begins]
                run = np.diff(np.append(np.flatnonzero(begins), len(hit)))
                start = batch.column("start").to_numpy()[row[at]] + offset[at]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[at])), pa.array(start.astype(np.int32)),
                                                  pa.array(run.astype(np.int32))], ["id", "start", "count"])

    return (rows.repartition("bucket").sortWithinPartitions("bucket", "id", "start")
            .mapInArrow(compare, "id LONG, start INT, count INT"))


def remove_repeated_strings(df: DataFrame, identity: str, text: str = "text", length: int = 100) -> DataFrame:
    """(``identity``, ``kept``, ``n_bytes``, ``n_removed``, ``n_spans``) of every row of ``df``.

    ``kept`` is the UTF-8 text (binary: a cut may split a character) without each byte covered by a
    string of ``length`` bytes that also starts earlier, in a document of smaller identity (a long) or
    further up in the same one. ``n_spans`` counts maximal removed runs. Null texts are empty, and
    texts under ``length`` bytes stay whole. Rows that share an identity are cut alike.
    """
    docs = df.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    in_bucket = Window.partitionBy("bucket")
    ordered = in_bucket.orderBy("content", "id", "start")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (_cell_rows(docs, length)
              .withColumn("repeated", F.col("known") | F.coalesce(F.lag("content").over(ordered) == F.col("content"), F.lit(False)))
              .withColumn("mixed", F.first("content").over(whole) != F.last("content").over(whole)))
    found = staged(marked.filter("repeated or mixed or twice").select("bucket", "id", "start", "count", "repeated"), "cells")

    unsure = (found.filter("not repeated").groupBy("id")
              .agg(F.collect_list(F.struct("bucket", "start", "count")).alias("cells")).withColumnRenamed("id", "cell_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, value, places in zip(*(batch.column(c) for c in ("id", "text", "cells"))):
                if places.is_valid:
                    data, number = value.as_py().encode(), number.as_py()
                    rows += [(p["bucket"], number, p["start"], data[p["start"]:p["start"] + p["count"] + length - 1])
                             for p in places.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["bucket", "id", "start", "bytes"])

    # Both joins read the texts by the same key and columns, so that they are shuffled once.
    strings = _repeated_strings(
        docs.join(unsure, docs["id"] == unsure["cell_id"], "left").select("id", "text", "cells")
        .mapInArrow(cut, "bucket LONG, id LONG, start INT, bytes BINARY"), length)
    spans = (found.filter("repeated").select("id", "start", "count").unionByName(strings).groupBy("id")
             .agg(F.collect_list(F.struct("start", "count")).alias("spans")).withColumnRenamed("id", "span_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, places in zip(batch.column("text"), batch.column("spans")):
                data = (value.as_py() or "").encode()
                size, runs = len(data), 0
                if places.is_valid:
                    start, count = (places.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                    edges = np.zeros(size + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count + length - 1, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                kept.append(data)
                counts.append((size, size - len(data), runs))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *(
                pa.array(c, pa.int64()) for c in zip(*counts))], [identity, "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(spans, docs["id"] == spans["span_id"], "left").select("id", "text", "spans")
            .mapInArrow(remove, f"`{identity}` LONG, kept BINARY, n_bytes LONG, n_removed LONG, n_spans LONG"))
