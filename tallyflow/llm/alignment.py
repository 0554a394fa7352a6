"""Aligning the tokens of two tokenizers over the same text, by interval coalescing.

Both tokenizers cut the same bytes. All tokens of both sides are sorted by start; where a start
reaches the furthest end so far, both sides have a boundary and a new group begins. Inside a group
every token overlaps the latest one of the other side, which lists all overlaps in one pass.
Overlapping tokens that also end together are linked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tokens import byte_pair_encoder, vocabulary_path

#: Characters of text aligned at a time; a longer text is aligned alone.
BATCH_CHARS = 1 << 20
ALIGNED = "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups STRING, links ARRAY<STRUCT<a: INT, b: INT, n: INT>>"


def byte_level_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for: bytes without a visible character are shifted by 256."""
    return bytes(map(_byte_of().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a word-piece vocabulary's entry: U+2581 is a space, ``<0xHH>`` a single byte."""
    single = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(single[1], 16)]) if single else piece.replace("▁", " ").encode()


@lru_cache(maxsize=2)
def tokenizer_pair(folder: str | None):
    """Encoders of both sides and the bytes of their ids, kept for the life of a Python worker."""
    import sentencepiece
    from tokenizers import Tokenizer

    names = Tokenizer.from_file(vocabulary_path(folder, "byte_bpe_50k.json")).get_vocab()
    a_bytes = [b""] * (max(names.values()) + 1)
    for token, i in names.items():
        a_bytes[i] = byte_level_bytes(token)
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(folder, "piece_bpe_32k.model"))
    b_bytes = [piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
    return byte_pair_encoder(folder, specials=False), pieces, a_bytes, b_bytes


@lru_cache(maxsize=1)
def _written_ids(size: int) -> list[str]:
    """Every id followed by a comma, then every id followed by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def coalesced(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group of every A and of every B token, and all overlapping pairs, as A and as B positions.

    The arguments are the byte lengths of the tokens of both sides, which cover the same bytes.
    """
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    start = end - np.concatenate([a_size, b_size])
    is_b = np.arange(len(end)) >= len(a_size)
    order = np.lexsort((is_b, start))
    reach = np.maximum.accumulate(end[order])
    begins = np.ones(len(order), bool)
    begins[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    # A group begins with a token of each side at the same byte; each later start overlaps what is open on the other side.
    from_b = is_b[order]
    a = np.maximum.accumulate(np.where(from_b, -1, order))[~begins]
    b = np.maximum.accumulate(np.where(from_b, order, -1))[~begins]
    return group[:len(a_size)], group[len(a_size):], a, b - len(a_size)


def align_ids(a: list[list[int]], b: list[list[int]], a_size: np.ndarray, b_size: np.ndarray) -> list[tuple]:
    """(groups, number of groups, linked A ids, linked B ids, occurrences) of every document.

    ``a`` and ``b`` hold the ids of each document, ``a_size`` and ``b_size`` the bytes of each id.
    Groups are written as ``a1,a2|b1;a3|b2,b3``.
    """
    a_ids, b_ids = (np.fromiter((i for ids in side for i in ids), np.int64, sum(map(len, side))) for side in (a, b))
    a_doc, b_doc = (np.cumsum([0, *map(len, side)]) for side in (a, b))
    a_len, b_len = a_size[a_ids], b_size[b_ids]
    a_group, b_group, left, right = coalesced(a_len, b_len)
    together = np.cumsum(a_len)[left] == np.cumsum(b_len)[right]
    left, right = left[together], right[together]

    # Each group is written as its A ids, then its B ids.
    n_groups = int(a_group[-1]) + 1 if len(a_group) else 0
    in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    size = max(len(a_size), len(b_size))
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + (np.cumsum(in_b) - in_b)[a_group]] = a_ids + size * np.append(a_group[1:] != a_group[:-1], True)
    codes[np.arange(len(b_ids)) + np.cumsum(in_a)[b_group]] = b_ids + 2 * size * np.append(b_group[1:] != b_group[:-1], True)
    written = _written_ids(size)

    # Linked ids with their number of occurrences in each document.
    link_doc = np.searchsorted(a_doc, left, "right") - 1
    keys, counts = np.unique((link_doc * size + b_ids[right]) * size + a_ids[left], return_counts=True)
    edges = np.searchsorted(keys, np.arange(len(a) + 1) * size * size)
    linked_a, linked_b = keys % size, keys // size % size
    first_group = np.append(a_group, n_groups)[a_doc]
    out = []
    for d in range(len(a)):
        text = "".join(map(written.__getitem__, codes[a_doc[d] + b_doc[d]:a_doc[d + 1] + b_doc[d + 1]].tolist()))
        own = slice(edges[d], edges[d + 1])
        out.append((text[:-1], int(first_group[d + 1] - first_group[d]), linked_a[own], linked_b[own], counts[own]))
    return out


def align_tokens(df: DataFrame, tokenizer_dir: str | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``text`` replaced by the alignment of its tokens under both vocabularies.

    Added are the numbers of tokens ``n_a`` and ``n_b``, of groups and of links, the groups written as
    ``a1,a2|b1;a3|b2,b3``, and ``links``: each linked pair of ids with its number of occurrences.
    Columns of ``df`` with these names are replaced. A space is put before every text on both sides.
    Null and empty texts, and texts that a vocabulary does not give back byte for byte, have no
    tokens: zeros, an empty string and an empty array. Repeated rows are aligned once each.
    """
    made = ("n_a", "n_b", "n_groups", "n_links", "groups", "links")
    kept = [c for c in df.columns if c != text and c not in made]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, a_bytes, b_bytes = tokenizer_pair(tokenizer_dir)
        a_size, b_size = (np.array(list(map(len, side)), np.int64) for side in (a_bytes, b_bytes))

        def tokens(value: str) -> tuple[list[int], list[int]]:
            if not value:
                return [], []
            a, b, data = encode(" " + value), pieces.encode(value), (" " + value).encode()
            same = (b"".join(map(side.__getitem__, ids)) == data for side, ids in ((a_bytes, a), (b_bytes, b)))
            return (a, b) if all(same) else ([], [])

        for batch in batches:
            column = batch.column(text)
            first = held = 0
            for row in range(batch.num_rows):
                held += len(column[row].as_py() or "")
                if held < BATCH_CHARS and row < batch.num_rows - 1:
                    continue
                a, b = zip(*(tokens(value.as_py()) for value in column[first:row + 1]))
                groups, n_groups, linked_a, linked_b, n = zip(*align_ids(a, b, a_size, b_size))
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(x), pa.int32()) for x in (linked_a, linked_b, n)], ["a", "b", "n"])
                links = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, n)]), pa.int32()), pairs)
                counts = [list(map(len, a)), list(map(len, b)), n_groups, [int(x.sum()) for x in n]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(kept).slice(first, row + 1 - first).columns, *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(groups, pa.string()), links], [*kept, *made])
                first, held = row + 1, 0

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema]
    return df.select(*kept, text).mapInArrow(align, ", ".join([*fields, ALIGNED]))


def score_links(aligned: DataFrame, identity: str) -> DataFrame:
    """(``identity``, ``n_best``, ``count_sum``) of every row of ``aligned`` (``identity``, ``links``) that has links.

    A pair's count is its number of links in the whole table. ``count_sum`` adds it over the links of
    the row; ``n_best`` counts links whose pair is the most frequent one of its B id, ties included.
    ``identity`` must tell rows apart.
    """
    links = aligned.select(identity, F.explode("links").alias("link")).select(identity, "link.*")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    judged = counts.select("a", "b", "count", (F.col("count") == most).alias("best"))
    # Tokens that end together are suffixes of each other, so there are fewer pairs than bytes in both
    # vocabularies (about a million), however large the corpus is: they are safe to broadcast.
    return (links.join(F.broadcast(judged), ["a", "b"]).groupBy(identity)
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("count")).alias("count_sum")))
