"""Repairing the structure of damaged conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Rows are kept, given another role, deleted or joined by new empty turns. What is repaired so far and
an edit of the next row deduce a longer repaired conversation; its value is the sum of their costs
and the edits in a row. An agenda pops the lightest item first. Costs never fall and edits only grow,
so what is popped is final.

Long conversations are cut into pieces. For every state that a piece may begin in, the lightest
repairs to all states it may end in are found where the piece lies; only these are then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema, to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyflow.llm.common import staged

#: A piece ends at so many rows or characters.
PIECE_ROWS, PIECE_CHARS = 1000, 1 << 20

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or changed turn can have in each state.
WANTED = ("user", "user", "assistant", "user")
LEGAL_PAIRS = ("su", "ua", "au")
CHANGE_ROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Faults of a row, the first that applies; rows with one of the first two must go.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

COUNTS = ("blank", "duplicate", "truncated", "illegal")
_TEXT, _LONG, _INT = pa.string(), pa.int64(), pa.int32()
#: A piece as it is stored: its counts and, if it is a whole conversation, its repair; else its rows and all repairs.
PIECE = pa.schema({
    "part": _INT, "place": _INT, "whole": pa.bool_(), "first": _TEXT, "last": _TEXT, "low": _LONG, "high": _LONG, "turns": _LONG,
    "blank": _LONG, "duplicate": _LONG, "truncated": _LONG, "illegal": _LONG, "cost": _LONG, "edits": _TEXT, "repaired": _TEXT,
    "rows": pa.list_(pa.struct({"role": _TEXT, "text": _TEXT})),
    "repairs": pa.list_(pa.struct({"begin": _INT, "end": _INT, "cost": _LONG, "edits": _TEXT}))})
#: The repair chosen for a piece of a long conversation.
CHOSEN = pa.schema({"part": _INT, "place": _INT, "piece": _INT, "pieces": _INT, "gaps": _LONG, "illegal": _LONG, "begin": _INT,
                    "cost": _LONG, "edits": _TEXT})


def edits_of(initial: str, fault: str, state: int) -> list[tuple[int, int, str]]:
    """(state after, cost, edit) of everything that can be done with a row in ``state``."""
    found = [(state, DELETE, "D")]
    if fault not in (BLANK, DUPLICATE):
        short = CUT_SHORT if fault == TRUNCATED else 0
        found.append((AFTER[state, WANTED[state][0]], CHANGE_ROLE + short, "R"))
        if (state, initial) in AFTER:
            found.append((AFTER[state, initial], short, "K"))
    return found


@lru_cache(maxsize=4096)
def lightest_repairs(rows: str, begin: int) -> dict[int, tuple[int, str]]:
    """The lightest (cost, edits) to each state after ``rows``, two characters each: role initial and fault.

    Of equal costs the edits that come first in ASCII order win. Within an item no such edits are a
    beginning of others, since further insertions cost more; so a better item stays better however it goes on.
    """
    n, final = len(rows) // 2, {}
    agenda = [(0, "", 0, begin)]
    while agenda:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, edits
        heappush(agenda, (cost + INSERT, edits + "I", at, AFTER[state, WANTED[state][0]]))
        if at < n:
            for to, more, edit in edits_of(rows[2 * at], rows[2 * at + 1], state):
                heappush(agenda, (cost + more, edits + edit, at + 1, to))
    return {state: found for (at, state), found in final.items() if at == n}


def repaired_text(rows: list[tuple[str, str]], edits: str, state: int = START) -> str | None:
    """The lines ``role:text`` that ``edits`` make of (role, text) rows; none if no row is left."""
    lines, left = [], iter(rows)
    for edit in edits:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        role = role if edit == "K" else WANTED[state]
        lines.append(f"{role}:{text}")
        state = AFTER[state, role[0]]
    return "\n".join(lines) if lines else None


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple[bool, list[tuple]]]:
    """Rows of one conversation at a time, and whether they are surely all that it has.

    The first and the last conversation of a task may go on in another one.
    """
    waiting, first = None, True
    for _, own in groupby(rows, itemgetter(0)):
        piece, chars, single = [], 0, not first
        if waiting:
            yield waiting
            waiting = None
        for row in own:
            if len(piece) >= PIECE_ROWS or chars >= PIECE_CHARS:
                yield False, piece
                piece, chars, single = [], 0, False
            piece.append(row)
            chars += len(row[3])
        waiting, first = (single, piece), False
    if waiting:
        yield False, waiting[1]


def _described(rows: list[tuple], whole: bool) -> list:
    """The values of ``PIECE`` from ``whole`` on for (conversation, turn, role, text, fault) rows."""
    initials = [row[2][:1] or " " for row in rows]
    faults = [row[4] for row in rows]
    turns = [row[1] for row in rows if row[1] is not None]
    code = "".join(a + b for a, b in zip(initials, faults))
    out = [whole, initials[0], initials[-1], min(turns, default=None), max(turns, default=None), len(set(turns)),
           *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
           sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))]
    own = [row[2:4] for row in rows]
    if whole:
        ends = lightest_repairs(code, START)
        cost, edits = min(ends[state] for state in SOUND_ENDS)
        return [*out, cost, edits, repaired_text(own, edits), None, None]
    repairs = [{"begin": begin, "end": end, "cost": cost, "edits": edits}
               for begin in range(4) for end, (cost, edits) in lightest_repairs(code, begin).items()]
    return [*out, None, None, None, [{"role": role, "text": text} for role, text in own], repairs]


def _joined(pieces: list[dict]) -> Iterator[dict]:
    """The successive pieces of one conversation with the repairs chosen for them and their share of the counts."""
    best, origins = {START: (0, "")}, []
    for piece in pieces:
        reached: dict[int, tuple] = {}
        for r in piece["repairs"]:
            if r["begin"] in best:
                cost, edits = best[r["begin"]]
                value = (cost + r["cost"], edits + r["edits"], r)
                if r["end"] not in reached or value[:2] < reached[r["end"]][:2]:
                    reached[r["end"]] = value
        best = {state: value[:2] for state, value in reached.items()}
        origins.append({state: value[2] for state, value in reached.items()})
    state = min((s for s in SOUND_ENDS if s in best), key=best.get)
    chosen = []
    for origin in reversed(origins):
        chosen.append(origin[state])
        state = origin[state]["begin"]
    held = [p for p in pieces if p["turns"]]
    distinct = sum(p["turns"] for p in held) - sum(a["high"] == b["low"] for a, b in zip(held, held[1:]))
    gaps = held[-1]["high"] - held[0]["low"] + 1 - distinct if held else 0
    before = None
    for number, (piece, repair) in enumerate(zip(pieces, reversed(chosen))):
        broken = before is not None and before + piece["first"] not in LEGAL_PAIRS
        yield {"part": piece["part"], "place": piece["place"], "piece": number, "pieces": len(pieces),
               "gaps": 0 if number else gaps, "illegal": piece["illegal"] + broken, "begin": repair["begin"],
               "cost": repair["cost"], "edits": repair["edits"]}
        before = piece["last"]


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every conversation of ``df`` in its cheapest sound form, in one row or, if it is long, in several.

    Rows are taken by ``turn`` (nulls first), then role and text. The first fault of a row counts: blank
    (no character but ASCII white space), duplicate (role and text seen earlier in the conversation) or
    truncated (the last such character is not ``.``, ``!`` or ``?``). Edits are K (keep, free), R (change
    the role, 3), D (delete, 4; a must for the first two faults) and I (insert an empty turn, 3); keeping a
    truncated text costs 3 more. Equal costs are settled by the ASCII order of the edits.

    Columns: ``conversation``, ``piece`` of ``pieces``; ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles cannot follow each other) and ``cost``, which add
    up over the pieces; ``edits``, and the ``repaired`` lines ``role:text``, null if none is left. Null roles
    and texts are empty ones; repeated rows are duplicates of the first. An empty table gives no rows.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    by = F.coalesce(F.col(role), F.lit(""))
    last = F.right(F.rtrim(said, F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = staged(df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), by.alias("role"),
                            said.alias("text"), last.alias("end"), F.md5(F.concat_ws("\0", by, said)).alias("said"),
                            F.monotonically_increasing_id().alias("row")), "turns")
    # Only what is said more than once is joined; a frequent line of one conversation is split like any skewed join.
    place = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "row")
    again = (rows.groupBy("conversation", "said").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1").select(F.col("conversation").alias("c"), F.col("said").alias("s"), F.col("first.row").alias("first")))
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("first") != F.col("row"), DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    marked = (rows.join(again, rows["conversation"].eqNullSafe(again["c"]) & (rows["said"] == again["s"]), "left")
              .select("conversation", "turn", "role", "text", fault.alias("fault"), "row"))
    order = ["conversation", "turn", "role", "text", "row"]
    key = rows.schema["conversation"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(5)))

        schema = PIECE.insert(0, pa.field("conversation", to_arrow_type(key.dataType)))
        part, held, chars = TaskContext.get().partitionId(), [], 0
        for place, (whole, piece) in enumerate(_pieces(values())):
            held.append([piece[0][0], part, place, *_described(piece, whole)])
            chars += sum(len(row[3]) for row in piece)
            if chars >= PIECE_CHARS or len(held) >= PIECE_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    pieces = staged(marked.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(cut, StructType([key, *from_arrow_schema(PIECE)])), "pieces")
    counts = ["blank", "duplicate", "truncated"]
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    whole = pieces.filter("whole").select("conversation", F.lit(0).alias("piece"), F.lit(1).alias("pieces"), gaps, *counts,
                                          "illegal", "cost", "edits", "repaired")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in groupby(rows, itemgetter("conversation")):
            yield pa.RecordBatch.from_pylist(list(_joined(list(own))), CHOSEN)

    # Repairs of pieces without their texts: a thousandth of a long conversation's rows.
    cuts = pieces.filter("not whole")
    chosen = (cuts.select("conversation", "part", "place", "first", "last", "low", "high", "turns", "illegal", "repairs")
              .repartition("conversation").sortWithinPartitions("conversation", "part", "place")
              .mapInArrow(join, from_arrow_schema(CHOSEN)))

    @F.udf("string")
    def write(rows, edits, begin):
        return repaired_text(rows, edits, begin)

    several = cuts.select("conversation", "part", "place", *counts, "rows").join(chosen, ["part", "place"]).select(
        "conversation", "piece", "pieces", "gaps", *counts, "illegal", "cost", "edits",
        write("rows", "edits", "begin").alias("repaired"))
    return whole.unionByName(several)


def summarised(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its counts, all ``edits``, and ``sha256`` of its whole repaired text.

    Conversations in one piece need no shuffle. The pieces of the others are hashed one after the
    other, so no text is ever put together.
    """
    counts = ["gaps", *COUNTS, "cost"]
    single = repaired.filter("pieces = 1").select(
        "conversation", *counts, "edits", F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("sha256"))
    key = repaired.schema["conversation"]
    schema = StructType([key, *(StructField(c, LongType()) for c in counts), StructField("edits", StringType()), StructField("sha256", StringType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conversation, own in groupby(rows, itemgetter("conversation")):
            digest, total, edits, begun = hashlib.sha256(), dict.fromkeys(counts, 0), [], False
            for row in own:
                if row["repaired"] is not None:
                    digest.update((b"\n" if begun else b"") + row["repaired"].encode())
                    begun = True
                total = {c: total[c] + row[c] for c in counts}
                edits.append(row["edits"])
            yield pa.RecordBatch.from_pylist([{"conversation": conversation, **total, "edits": "".join(edits), "sha256": digest.hexdigest()}],
                                             to_arrow_schema(schema))

    several = (repaired.filter("pieces > 1").repartition("conversation").sortWithinPartitions("conversation", "piece")
               .mapInArrow(add_up, schema))
    return single.unionByName(several)
