"""Running totals per key kept in streaming state, emitted as revisions.

Native streaming aggregation emits updated totals only to sinks that accept updates; a
file sink or table accepts appends. ``running_totals`` therefore keeps the totals in
``applyInPandasWithState`` and appends one revision row per changed key and micro-batch,
tagged with the batch id and a per-key revision number. Readers take the latest revision
per key and never sum revisions.

Before the state shuffle every Arrow batch combines its rows per key with vectorised pandas,
so a key holding a large share of the rows sends one row per batch, not all of its rows, to
the task that owns its state. There the keys are dealt into buckets that share one state row
each, because a call of the state function costs far more than adding up a few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Part of the state's layout: a checkpoint can only go on with the number that it began with.
STATE_BUCKETS = 256


def precombine(df: DataFrame, keys: Sequence[str], sums: Sequence[str], count_as: str,
               latest: str | None = None) -> DataFrame:
    """Per Arrow batch: sum of each ``sums`` column and row count per key (stateless), so that
    memory does not grow with the keys of a partition.

    With ``latest``, also the largest value of that timestamp column per key, so a
    watermark can be declared after the combine with the same value as on the raw rows.
    """
    keys, sums = list(keys), list(sums)
    fields = [df.schema[k] for k in keys] + [T.StructField(s, T.LongType()) for s in sums] \
        + [T.StructField(count_as, T.LongType())]
    if latest:
        fields.append(T.StructField(latest, T.TimestampType()))
    schema = T.StructType(fields)
    rules = {**{c: "sum" for c in sums + [count_as]}, **({latest: "max"} if latest else {})}

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                grouped = pdf.assign(**{count_as: 1}).groupby(keys, dropna=False, sort=False)
                yield grouped.agg(rules).reset_index()

    cols = [*keys, *sums] + ([latest] if latest else [])
    return df.select(*cols).mapInPandas(combine, schema)


def running_totals(df: DataFrame, keys: Sequence[str], sums: Sequence[str], count_as: str = "events",
                   window_start_ms: str | None = None, window_ms: int | None = None,
                   lateness: str | None = None, event_time: str = "event_time") -> DataFrame:
    """Append-mode stream of revisions ``*keys, *sums, count_as, revision, batch_id``.

    With ``lateness`` (a delay such as ``"120 minutes"``; needs the ``event_time`` column
    and a window key given by ``window_start_ms`` / ``window_ms``) the watermark is the
    largest event time seen minus the delay; rows of a window whose end is at or before
    the current watermark are dropped. State holds the totals of the windows still open: an
    event-time timeout removes the others. Without ``lateness`` every key stays.
    """
    keys, sums = list(keys), list(sums)
    drop_closed_windows = lateness is not None
    if drop_closed_windows and (window_start_ms is None or window_ms is None):
        raise ValueError("dropping closed windows needs window_start_ms and window_ms")
    combined = precombine(df, keys, sums, count_as, event_time if drop_closed_windows else None)
    if drop_closed_windows:
        combined = combined.withWatermark(event_time, lateness)
    totals = [*sums, count_as, "revision"]
    key_fields = [combined.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField(c, T.LongType()) for c in [*totals, "batch_id"]])
    state_schema = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in key_fields]
                                + [T.StructField(c, T.ArrayType(T.LongType())) for c in totals])

    def update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        if state.hasTimedOut:
            state.remove()
            return
        if drop_closed_windows:
            end = int(key[1]) + int(window_ms)
            if end <= state.getCurrentWatermarkMs():
                if state.exists:
                    state.remove()
                return
        # A key's revision is the number of batches that changed it, so it adds up like the totals.
        added = pd.concat([pdf[[*keys, *sums, count_as]] for pdf in pdfs]) \
            .groupby(keys, dropna=False, sort=False).sum().reset_index().assign(revision=1, _changed=1)
        if state.exists:
            known = pd.DataFrame(dict(zip([*keys, *totals], state.get))).assign(_changed=0)
            added = pd.concat([known, added]).groupby(keys, dropna=False, sort=False).sum().reset_index()
        nullable = added[keys].astype(object).where(added[keys].notna(), None)
        state.update(tuple([nullable[k].tolist() for k in keys] + [added[c].tolist() for c in totals]))
        if drop_closed_windows:
            state.setTimeoutTimestamp(end)
        prop = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        yield added.loc[added["_changed"] > 0, [*keys, *totals]].assign(batch_id=int(prop) if prop is not None else None)

    timeout = GroupStateTimeout.EventTimeTimeout if drop_closed_windows else GroupStateTimeout.NoTimeout
    bucketed = combined.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(STATE_BUCKETS)))
    return bucketed.groupBy("_bucket", *([window_start_ms] if drop_closed_windows else [])) \
        .applyInPandasWithState(update, out_schema, state_schema, "append", timeout)
