"""Parsing of game score log lines ``user,team,score,timestamp_ms[,ignored...]``.

Rules:

* split on every comma; quotes are ordinary characters;
* trailing empty pieces are dropped (so ``a,b,4,`` has three pieces);
* each piece is trimmed of U+0000..U+0020;
* the score (piece 3) must be ASCII ``[+-]?[0-9]+`` within INT, the time (piece 4) the same
  within BIGINT; a leading ``+`` and leading zeros are accepted;
* user and team are pieces 1 and 2 as they are, possibly empty; pieces after 4 are ignored.

A rejected line gets the first failing check, left to right: ``missing_field`` when a needed
piece is absent, ``bad_score`` or ``bad_timestamp`` when a number does not qualify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import trim_controls

# An optionally signed run of ASCII digits, anchored at both ends of the value.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

MISSING_FIELD = "missing_field"
BAD_SCORE = "bad_score"
BAD_TIMESTAMP = "bad_timestamp"


def pieces(line: Column) -> Column:
    """The comma-separated pieces of a line with trailing empty pieces removed."""
    return F.split(F.rtrim(line, F.lit(",")), ",")


def integer_or_null(text: Column, sql_type: str) -> Column:
    """``text`` as ``sql_type`` when it is a plain ASCII integer in range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def parsed_columns(parts: Column) -> dict[str, Column]:
    """Typed fields and rejection reason computed from a pieces array.

    Returns columns ``user, team, score, ts_ms, reason``; ``reason`` is null for a valid line.
    """
    n = F.size(parts)
    score_text = trim_controls(F.get(parts, 2))
    ts_text = trim_controls(F.get(parts, 3))
    score = integer_or_null(score_text, "int")
    ts_ms = integer_or_null(ts_text, "bigint")
    reason = (
        F.when(n < 3, F.lit(MISSING_FIELD))
        .when(score.isNull(), F.lit(BAD_SCORE))
        .when(n < 4, F.lit(MISSING_FIELD))
        .when(ts_ms.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return {
        "user": trim_controls(F.get(parts, 0)),
        "team": trim_controls(F.get(parts, 1)),
        "score": score,
        "ts_ms": ts_ms,
        "reason": reason,
    }
