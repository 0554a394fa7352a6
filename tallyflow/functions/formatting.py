"""Rendering rows as text lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_line(word: Column | str, count: Column | str) -> Column:
    """``word:count`` with no spaces."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(w, F.lit(":"), c.cast("string"))


def labelled_line(fields: Mapping[str, Column] | Sequence[tuple[str, Column]]) -> Column:
    """``name: value`` pairs joined by ``", "``, in the given order.

    A null value prints as ``null`` and its field is kept.
    """
    items = list(fields.items()) if isinstance(fields, Mapping) else list(fields)
    if not items:
        raise ValueError("at least one field is needed")
    parts = [
        F.concat(F.lit(name + ": "), F.coalesce(value.cast("string"), F.lit("null")))
        for name, value in items
    ]
    return F.concat_ws(", ", *parts)
