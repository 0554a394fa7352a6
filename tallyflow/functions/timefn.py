"""Time helpers: parameter parsing, event time, reproducible spreading and formatting."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the time-range parameters of the score jobs, e.g. 2026-03-01-13-00.
MINUTE_PARAM_FORMAT = "%Y-%m-%d-%H-%M"
# Label pattern for window bounds: minutes (mm), not month (MM), after the hour.
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"

# Default time range of the score jobs: the starts of 1970 and 2100, both exclusive.
DEFAULT_START = "1970-01-01-00-00"
DEFAULT_STOP = "2100-01-01-00-00"
DEFAULT_START_MS = 0
DEFAULT_STOP_MS = 4102444800000

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def minute_param_to_millis(text: str, tz: str = "UTC") -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd-HH-mm`` parameter read in zone ``tz``.

    Raises ValueError for a value that does not parse.
    """
    try:
        local = _dt.datetime.strptime(text, MINUTE_PARAM_FORMAT)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"time bound {text!r} is not in yyyy-MM-dd-HH-mm form") from exc
    return int(local.replace(tzinfo=ZoneInfo(tz)).timestamp() * 1000)


def to_millis(value: str | int | _dt.datetime) -> int:
    """Epoch milliseconds of an int, an aware/naive-UTC datetime or an ISO-8601 string."""
    if isinstance(value, bool):
        raise TypeError("a time must be an int, a datetime or an ISO string")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp() * 1000)
    raise TypeError(f"cannot read {value!r} as a time")


def event_time(ts_ms: Column | str) -> Column:
    """The instant ``ts_ms`` milliseconds after the epoch, at millisecond precision."""
    return F.timestamp_millis(F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms)


def key_hash(*parts: Column | str) -> Column:
    """Unsigned value of the first 15 hex digits of MD5(parts joined by ':').

    Depends only on the row key, so retries and re-partitioning give the same value.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def spread_millis(h: Column, min_ms: int, max_ms: int) -> Column:
    """``min + (h mod (max - min))`` milliseconds; requires min < max."""
    if not min_ms < max_ms:
        raise ValueError(f"time range is empty: min {min_ms} is not before max {max_ms}")
    return F.lit(min_ms) + F.pmod(h, F.lit(max_ms - min_ms))


def window_start_millis(ts_ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(width_ms))


def format_instant(ts: Column, pattern: str = LABEL_PATTERN, tz: str = "UTC",
                   session_tz: str = "UTC") -> Column:
    """Render an instant as text in zone ``tz``, whatever the session time zone is.

    The default pattern is built from a timestamp without zone, so hours that the session zone
    skips or repeats keep their own labels. ``date_format`` renders other patterns in the session
    zone; outside a UTC session they are refused.
    """
    if pattern != LABEL_PATTERN:
        if session_tz != "UTC":
            raise ValueError("patterns other than the default need a session in UTC")
        return F.date_format(ts if tz == "UTC" else F.from_utc_timestamp(ts, tz), pattern)
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    zero = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc).cast("string")
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(F.substring_index(local, ".", 1), F.lit("."), millis)
