"""Expressions over text lines: words, blank-line test and line length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": U+0000 through U+0020 (controls, tab, CR, LF and space).
# U+00A0 and U+3000 are deliberately not in this set.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A word is a maximal run of Unicode letters (general categories Lu, Ll, Lt, Lm, Lo).
WORD_PATTERN = r"\p{L}+"


def trim_controls(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends of a string."""
    return F.btrim(_col(col), F.lit(TRIM_CHARS))


def words(line: Column | str) -> Column:
    """Array of the words of a line, in order; empty for lines with no letters."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def is_blank(line: Column | str) -> Column:
    """True when nothing is left of the line after stripping U+0000..U+0020."""
    return trim_controls(line) == F.lit("")


def utf16_length(line: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.floor(F.octet_length(F.encode(_col(line), "UTF-16BE")) / 2).cast("bigint")


def matches_whole(col: Column | str, pattern: str) -> Column:
    """True when the regular expression matches the entire value, first to last character."""
    return _col(col).rlike(r"\A(?:" + pattern + r")\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
