"""Token-id files that can be searched without being unpacked: one wavelet matrix per shard.

A wavelet matrix holds the bits of all ids of a shard, highest bit first, one plane for each bit;
after every plane, ids with a 0 there come before those with a 1. With the number of ones before
each block of a plane, any token, the number of times a token occurs and the places where it
occurs are found by following one path through the planes.

A shard is a Parquet file of one row. Shards follow each other in ascending order of the documents
and never cut one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.tokens import byte_pair_encoder
from tallyflow.sources.tables import new_work_dir

#: A shard is closed by the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 23
#: Bits of a plane for which the ones before them are stored, and tokens of one output batch.
BLOCK_BITS, BATCH_TOKENS = 4096, 1 << 21

SHARD = ("part INT, place INT, n_tokens LONG, lengths ARRAY<LONG>, zeros ARRAY<LONG>, "
         "planes ARRAY<BINARY>, ones ARRAY<BINARY>")


class WaveletMatrix:
    """The bit planes of a sequence of unsigned ids, with access, rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<i8") for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The planes of ``ids``; there are as many as the largest id has bits, at least one."""
        zeros, planes, ones = [], [], []
        ids = ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
        for bit in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            up = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.packbits(up)
            blocks = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK_BITS // 8)))).reshape(-1, BLOCK_BITS // 8).sum(1, dtype=np.int64)
            ids = np.concatenate([ids.take(np.flatnonzero(~up)), ids.take(np.flatnonzero(up))])
            zeros.append(len(ids) - int(blocks.sum()))
            planes.append(plane.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<i8").tobytes())
        return cls(len(ids), zeros, planes, ones)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        levels = len(self.planes)
        kind = np.uint16 if levels <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for level in range(levels - 1, -1, -1):
            up = np.unpackbits(self.planes[level], count=self.n).view(bool)
            before = np.empty(self.n, kind)
            before[np.flatnonzero(~up)] = ids[:self.zeros[level]]
            before[np.flatnonzero(up)] = ids[self.zeros[level]:] | kind(1 << (levels - 1 - level))
            ids = before
        return ids

    def _ones_before(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block = at // BLOCK_BITS
        rest = self.planes[level][block * BLOCK_BITS // 8:(at + 7) // 8]
        return int(self.ones[level][block]) + int(np.unpackbits(rest, count=at - block * BLOCK_BITS).sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones_before(level, at)
            found, at = 2 * found + bit, zeros + ones if bit else at - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among the first ``end`` ids stand after the last plane."""
        low, levels = 0, len(self.zeros)
        if token < 0 or token >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, low), self._ones_before(level, end)
            low, end = (zeros + a, zeros + b) if token >> (levels - 1 - level) & 1 else (low - a, end - b)
        return low, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs among the first ``end`` ids (default: all)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int) -> np.ndarray:
        """All places of ``token``, rising: its range after the last plane is led back up."""
        at = np.arange(*self._range(token, self.n))
        for level in range(len(self.zeros) - 1, -1, -1):
            if not len(at):
                break
            up = token >> (len(self.zeros) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            at = np.flatnonzero(bits if up else ~bits)[at - (self.zeros[level] if up else 0)]
        return at


def write_token_files(df: DataFrame, identity: str, path: str | None = None, tokenizer_dir: str | None = None,
                      text: str = "text", end_id: int = 2, shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode every whole text, close it with ``end_id``, and write all ids in ascending order of ``identity``.

    Returns the new folder, ``path`` or one on shared storage; an existing folder is an error. Null
    and empty texts are the closing id alone. A null identity comes first; rows that share an
    identity follow each other in a fixed order. A task holds the ids of one shard.
    Other columns of ``df`` are not stored.
    """
    path = path or new_work_dir(df.sparkSession, "token-files")
    kind = df.schema[identity].dataType

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir, specials=True)
        names, held, place, size = [], [], 0, 0

        def shard():
            lengths = list(map(len, held))
            matrix = WaveletMatrix.of(np.concatenate(held))
            held.clear()
            values = [names, TaskContext.get().partitionId(), place, matrix.n, lengths, matrix.zeros,
                      [p.tobytes() for p in matrix.planes], [o.tobytes() for o in matrix.ones]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              ["documents", *(f.split()[0] for f in SHARD.split(", "))])

        for batch in batches:
            types = [pa.list_(batch.schema.field(0).type), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                held.append(np.array([*encode(value.as_py() or ""), end_id], np.uint32))
                size += len(held[-1])
                if size >= shard_tokens:
                    yield shard()
                    names, place, size = [], place + 1, 0
        if held:
            yield shard()

    order = [F.col(identity), F.xxhash64(text)]
    (df.select(identity, text).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(build, f"documents ARRAY<{kind.simpleString()}>, {SHARD}")
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))
    return path


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored shards with ``first``, the number of tokens in all shards before them."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, then a short run of shards inside each.
    parts = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (shards.select("part", "place", "n_tokens").join(parts, "part")
              .select("part", "place", (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("first")))
    return shards.join(firsts, ["part", "place"])


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones"])


def read_token_files(spark: SparkSession, path: str, identity: str = "doc_id") -> DataFrame:
    """(``identity``, ``start``, ``n_tokens``, ``tokens``) of every document of a folder of token files.

    ``start`` counts the ids of all documents before it, ``tokens`` holds its ids as little-endian
    unsigned 32-bit integers, the closing one included.
    """
    shards = _shards(spark, path)
    kind = shards.schema["documents"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _matrix(row.select(["n_tokens", "zeros", "planes", "ones"]).to_pylist()[0]).ids().astype("<u4")
                names, lengths = row.column("documents").flatten(), row.column("lengths").flatten().to_numpy()
                ends, at = np.cumsum(lengths), 0
                while at < len(ends):  # documents of about BATCH_TOKENS tokens at a time
                    begin = ends[at] - lengths[at]
                    to = max(at + 1, int(np.searchsorted(ends, begin + BATCH_TOKENS)))
                    edges = np.concatenate([[begin], ends[at:to]])
                    tokens = pa.BinaryArray.from_buffers(pa.binary(), to - at, [
                        None, pa.py_buffer((4 * (edges - begin)).astype(np.int32)), pa.py_buffer(ids[begin:edges[-1]])])
                    yield pa.RecordBatch.from_arrays([names[at:to], pa.array(row.column("first")[0].as_py() + edges[:-1]),
                                                      pa.array(lengths[at:to]), tokens], [identity, "start", "n_tokens", "tokens"])
                    at = to

    return shards.select("documents", "lengths", "n_tokens", "zeros", "planes", "ones", "first").mapInArrow(
        unpack, f"`{identity}` {kind}, start LONG, n_tokens LONG, tokens BINARY")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs in a folder of token files; two bits of each plane are looked up per shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(r).rank(token) for r in batch.to_pylist()], pa.int64())], ["n"])

    shards = spark.read.parquet(path).select("n_tokens", "zeros", "planes", "ones")
    return shards.mapInArrow(count, "n LONG").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, path: str, token: int, identity: str = "doc_id") -> DataFrame:
    """(``identity``, ``offset``) of every occurrence of ``token``; ``offset`` counts ids from the document's first."""
    shards = spark.read.parquet(path)
    kind = shards.schema["documents"].dataType.elementType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                at = _matrix(row.select(["n_tokens", "zeros", "planes", "ones"]).to_pylist()[0]).select(token)
                ends = np.cumsum(row.column("lengths").flatten().to_numpy())
                document = np.searchsorted(ends, at, "right")
                starts = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([row.column("documents").flatten().take(pa.array(document)),
                                                  pa.array(at - starts[document], pa.int64())], [identity, "offset"])

    return shards.select("documents", "lengths", "n_tokens", "zeros", "planes", "ones").mapInArrow(
        find, f"`{identity}` {kind}, offset LONG")
