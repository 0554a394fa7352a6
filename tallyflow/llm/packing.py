"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as fit and, for the rest, one piece
per binary digit of its length. Every piece is a sequence of its own, so no sequence crosses
documents and none is padded; pieces of one length form a bucket from which batches of equal
shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tokens import byte_pair_encoder

#: Rows of one output batch hold about this many tokens.
BATCH_TOKENS = 1 << 21

PIECES = "start LONG, length LONG, doc_tokens LONG, tokens BINARY"


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: full ones, then falling powers of two."""
    pieces = [(at, longest) for at in range(0, n - longest + 1, longest)]
    at = len(pieces) * longest
    while at < n:
        length = 1 << ((n - at).bit_length() - 1)
        pieces.append((at, length))
        at += length
    return pieces


def pack_documents(df: DataFrame, tokenizer_dir: str | None = None, text: str = "text",
                   longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Token sequences of every document, one row per sequence.

    All columns of ``df`` but ``text`` are kept and followed by ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens`` (with the closing ``end_id``), ``tokens`` (ids as
    little-endian unsigned 32-bit integers), ``bucket`` (binary logarithm of the length) and
    ``sequence_id``. Columns of ``df`` with these names are replaced. A null or empty text is the
    closing id alone; repeated rows are packed once each. ``longest`` must be a power of two.
    ``tokenizer_dir`` holds the vocabulary on every executor (default: ``$TOKENIZER_DIR``).
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    made = ("start", "length", "doc_tokens", "tokens", "bucket", "sequence_id")
    kept = [c for c in df.columns if c != text and c not in made]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir, specials=True)

        def flush(batch, rows, parts):
            start, length, total, tokens = zip(*parts)
            out = [*batch.select(kept).take(pa.array(rows, pa.int64())).columns, pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(out, [*kept, "start", "length", "doc_tokens", "tokens"])

        for batch in batches:
            rows, parts, held = [], [], 0
            for row, value in enumerate(batch.column(text)):
                ids = encode(value.as_py() or "")
                ids.append(end_id)
                data = np.array(ids, dtype="<u4").tobytes()
                for start, length in binary_pieces(len(ids), longest):
                    rows.append(row)
                    parts.append((start, length, len(ids), data[4 * start:4 * (start + length)]))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield flush(batch, rows, parts)
                    rows, parts, held = [], [], 0
            if rows:
                yield flush(batch, rows, parts)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema]
    return (df.select(*kept, text).mapInArrow(pack, ", ".join([*fields, PIECES]))
            .withColumns({"bucket": F.log2("length").cast("int"),
                          "sequence_id": F.monotonically_increasing_id()}))
