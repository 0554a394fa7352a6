"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most r bits agree up to one bit in at least one of
``ceil((r + 1) / 2)`` segments. Each segment has a table; fingerprints look up their own segment
value and those one bit away, and complete distances decide.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import staged
from tallyflow.llm.components import connected_components


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash (as a signed long) of the word shingles of a text, repeats counted.

    Words are separated by ASCII white space and compared with A-Z in lower case. A shorter text
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
    digest, n = xxhash.xxh64_digest, max(1, len(words) - shingle + 1)
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[min(shingle, len(words)) - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > n).view(">i8")[0])


def fingerprints(df: DataFrame, identity: str, shingle: int, text: str = "text") -> DataFrame:
    """``identity`` and ``fingerprint`` (long) of every row's whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(x.as_py(), shingle) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [identity, "fingerprint"])

    kind = df.schema[identity].dataType.simpleString()
    return df.select(identity, text).mapInArrow(hashed, f"`{identity}` {kind}, fingerprint LONG")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fingerprint segments, as few as balls of one bit allow."""
    n = (max_bits + 2) // 2
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _part(fingerprint: Column, at: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1))


def _merged(grouped: DataFrame, edges: DataFrame) -> DataFrame:
    """``grouped`` (``fingerprint``, ``root``) after joining the groups whose roots ``edges`` (``a``, ``b``) link."""
    roots = connected_components(edges).withColumnRenamed("root", "joined")
    return staged(grouped.join(roots, grouped["root"] == roots["node"], "left")
                  .select("fingerprint", F.coalesce("joined", "root").alias("root")), "grouped")


def _stars(grouped: DataFrame, parts: list[tuple[int, int]], max_bits: int, turn: int) -> DataFrame:
    """Links between groups that show when each table entry is compared with one of its members, another each ``turn``."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _part(F.col("fingerprint"), *s).alias("key"))
                               for i, s in enumerate(parts)]))
    table = grouped.select("fingerprint", "root", keys.alias("k")).select("fingerprint", "root", "k.*")
    order = F.xxhash64("fingerprint", F.lit(turn)) if turn else F.col("fingerprint")
    pivots = (table.groupBy("part", "key").agg(F.min(F.struct(order.alias("order"), F.col("fingerprint").alias("pivot"), F.col("root").alias("to"))).alias("p"),
                                               F.min("root").alias("low"), F.max("root").alias("high"))
              .filter("low != high").select("part", "key", "p.pivot", "p.to"))
    return (table.join(pivots, ["part", "key"])
            .filter((F.col("root") != F.col("to")) & (_distance(F.col("fingerprint"), F.col("pivot")) <= max_bits))
            .select(F.col("root").alias("a"), F.col("to").alias("b")).distinct().checkpoint())


def _remaining(grouped: DataFrame, parts: list[tuple[int, int]], max_bits: int) -> DataFrame:
    """All links between groups, found by looking up the ball of one bit around every segment.

    Of two groups the smaller one looks up the larger one. A fingerprint skips entries without a group
    larger than its own, so the members of a large group are not compared with each other.
    """
    sizes = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumnRenamed("root", "of")
    ranked = grouped.join(sizes, grouped["root"] == sizes["of"], "left").select(
        "fingerprint", F.struct(F.coalesce("n", F.lit(1)).alias("n"), "root").alias("group"))

    def ball(i: int, at: int, width: int) -> Column:
        value = _part(F.col("fingerprint"), at, width)
        flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(width)])
        return F.transform(flips, lambda flip: F.struct(F.lit(i).alias("part"), value.bitwiseXOR(flip).alias("key")))

    asked = (ranked.select(F.col("fingerprint").alias("asks"), F.col("group").alias("own"),
                           F.explode(F.flatten(F.array(*[ball(i, *s) for i, s in enumerate(parts)]))).alias("k"))
             .select("asks", "own", "k.*"))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _part(F.col("fingerprint"), *s).alias("key")) for i, s in enumerate(parts)]))
    held = ranked.select("fingerprint", "group", keys.alias("k")).select("fingerprint", "group", "k.*")
    largest = held.groupBy("part", "key").agg(F.max("group").alias("largest"))
    return (asked.join(largest, ["part", "key"]).filter("own < largest").join(held, ["part", "key"])
            .filter((F.col("own") < F.col("group")) & (_distance(F.col("asks"), F.col("fingerprint")) <= max_bits))
            .select(F.col("own.root").alias("a"), F.col("group.root").alias("b")).distinct())


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(``fingerprint``, ``root``) of every fingerprint of ``distinct``: the lowest one reachable over links within ``max_bits``.

    First each table entry is compared with one of its members, as long as that joins many groups. The
    full search then only looks for links between groups that are still apart. What leaves a step
    are pairs of groups, so a group of n near copies never emits n squared pairs.
    """
    parts = segments(max_bits)
    grouped = staged(distinct.select("fingerprint", F.col("fingerprint").alias("root")), "grouped")
    n = grouped.count()
    for turn in itertools.count():
        stars = _stars(grouped, parts, max_bits, turn)
        joined = stars.count()
        if joined:
            grouped = _merged(grouped, stars)
        if joined * 50 <= n:
            return _merged(grouped, _remaining(grouped, parts, max_bits))


def simhash_groups(df: DataFrame, identity: str, shingle: int = 4, max_bits: int = 4, text: str = "text") -> DataFrame:
    """(``identity``, ``fingerprint``, ``component``) of every row of ``df``.

    ``component`` is the smallest ``identity`` reachable over links of at most ``max_bits`` differing
    bits. Equal fingerprints, so also texts without words, are one group; they are searched for once.
    Rows that share an identity count as one document with several texts; a null identity is
    linked like any other but never names a component, unless it has no other member.
    """
    marked = staged(fingerprints(df, identity, shingle, text), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(identity).alias("first"))
    rooted = distinct.join(linked_fingerprints(distinct, max_bits), "fingerprint")
    names = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component"), "fingerprint").select(
        identity, "fingerprint", "component")
