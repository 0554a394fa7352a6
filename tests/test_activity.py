"""Active users of the days and weeks that end with each day."""

import os
import random
from datetime import date, timedelta

import pytest

from tallyflow.sources import versions
from tallyflow.sources.tables import new_work_dir
from tallyflow.streaming import activity, sinks
from tallyflow.streaming.logfiles import start_log_intake


def test_users_count_once_in_every_span_they_play_in(spark):
    rng = random.Random(4)
    first = date(2026, 1, 1)
    # Made-up users: some play often, some come back just within a span or just after it.
    seen = {(d, f"u{u}") for u in range(30) for d in rng.sample(range(90), rng.randint(1, 12))}
    seen |= {(d, f"gap{g}") for g in (1, 6, 7, 8, 27, 28, 29) for d in (5, 5 + g)}
    rows = spark.createDataFrame([(first + timedelta(d), u) for d, u in seen], "day date, user string")
    got = {tuple(r) for r in activity._active_users(rows).collect()}
    assert got == {(first + timedelta(day), *[len({u for d, u in seen if day - span < d <= day}) for span in activity.SPANS])
                   for day in {d for d, _ in seen}}


@pytest.fixture()
def arrive(spark):
    """Writes a made-up log file of (user, day) events and brings the report up to date."""
    root = new_work_dir(spark, "t-activity")
    local = "/" + root.removeprefix("file:").lstrip("/")
    os.makedirs(local + "/in")

    def run(name, *events, more=""):
        with open(f"{local}/in/{name}.csv", "w") as f:
            f.write("".join(f"{user},red,1,{day * 86_400_000 + 5}\n" for user, day in events) + more)
        sinks.run_to_end(start_log_intake(spark, root + "/in", root + "/lines", root + "/state"))
        report = activity.update_active_users(spark, root + "/lines", root + "/tables")
        return sorted(((r["day"] - date(1970, 1, 1)).days, *r[1:]) for r in report.collect())
    run.tables = local + "/tables"
    return run


def test_an_update_reads_only_newly_loaded_events(arrive):
    assert arrive("a", ("ann", 10), ("bo", 40)) == [(10, 1, 1, 1), (40, 1, 1, 1)]
    for folder, _, names in os.walk(arrive.tables + "/log/events"):  # what was counted can no longer be read
        for name in names:
            with open(os.path.join(folder, name), "w") as f:
                f.write("spoilt")
    # A late event corrects the days after it, up to the 28th; a known user and an empty name come again.
    expected = [(10, 1, 1, 1), (13, 2, 3, 3), (40, 1, 1, 3)]
    assert arrive("b", ("cy", 13), ("", 13), ("", 13), ("bo", 40)) == expected
    assert arrive("c", more="bad\n\n") == expected


def test_loads_that_a_stopped_update_left_out_are_counted(arrive, monkeypatch):
    arrive("a", ("ann", 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "merge_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            arrive("b", ("bo", 1))
    assert arrive("c", ("cy", 2)) == [(1, 2, 2, 2), (2, 1, 3, 3)]
