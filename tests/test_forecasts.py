"""The return forecast: outcomes by SQL, quality against a constant, and no look past the cut-off."""

import os

import pytest

from tallyflow.plans import forecasts
from tallyflow.plans.scores import PARSED_LOG_SQL
from tallyflow.sources.tables import new_work_dir

from .conftest import duck

CUT_MS, DAY_MS = 1773187200000, 86_400_000
RETURNED_SQL = PARSED_LOG_SQL + f"""
SELECT "user", bool_or(ts_ms >= {CUT_MS} AND ts_ms < {CUT_MS + 3 * DAY_MS}) AS returned FROM timed
GROUP BY "user" HAVING min(ts_ms) < {CUT_MS}"""


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_outcomes_and_quality(spark, request, tables):
    folder, out = request.getfixturevalue(tables), new_work_dir(spark, "t-forecast")
    got = forecasts.return_forecast_job(spark, folder, output=out).collect()
    want = duck(RETURNED_SQL, folder)
    assert {(r["user"], r["returned"]) for r in got} == set(want.itertuples(index=False, name=None)) and len(got) == len(want)
    assert all(0 <= r["return_probability"] <= 1 for r in got)
    quality = spark.read.parquet(f"{out}/quality").first()
    error = sum((r["return_probability"] - r["returned"]) ** 2 for r in got) / len(got)
    share = sum(r["returned"] for r in got) / len(got)
    assert quality["users"] == len(got)
    assert quality["mean_squared_error"] == pytest.approx(error) and quality["best_constant_error"] == pytest.approx(share * (1 - share))
    if len(got) >= 1000:
        assert error < share * (1 - share)


def log_table(spark, events):
    root = new_work_dir(spark, "t-forecast-log")
    spark.createDataFrame([("f", i, f"{user},red,1,{ts}") for i, (user, ts) in enumerate(events)],
                          "source_file string, line_no long, line string").write.parquet(os.path.join(root, "score_log_lines.parquet"))
    return root


def test_later_events_change_outcomes_only(spark):
    # Made-up users: even ones play every day, odd ones every fifth.
    before = [(f"u{i}", CUT_MS - 1 - d * DAY_MS) for i in range(40) for d in range(9) if i % 2 == 0 or (d + i) % 5 == 0]
    after = [(f"u{i}", CUT_MS + d * DAY_MS) for i in range(1, 20) for d in range(4)]
    quiet, busy = ({r["user"]: r for r in forecasts.return_forecast_job(spark, log_table(spark, rows)).collect()} for rows in (before, before + after))
    assert {u: r["return_probability"] for u, r in quiet.items()} == pytest.approx({u: r["return_probability"] for u, r in busy.items()})
    assert not any(r["returned"] for r in quiet.values()) and sum(r["returned"] for r in busy.values()) == 19
    assert quiet["u2"]["return_probability"] > quiet["u3"]["return_probability"]


def test_bounds_and_nothing_to_learn_from(spark):
    events = [("edge", CUT_MS - 1), ("edge", CUT_MS), ("late", CUT_MS - 2), ("late", CUT_MS + 3 * DAY_MS), ("new", CUT_MS)]
    got = {tuple(r) for r in forecasts.return_forecast_job(spark, log_table(spark, events)).collect()}
    assert got == {("edge", 0.5, True), ("late", 0.5, False)}
    assert forecasts.return_forecast_job(spark, log_table(spark, events[-1:])).count() == 0
