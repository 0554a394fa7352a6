"""Reports equal their SQL statements, and a small case worked by hand."""

import os

import pytest

from tallyflow.plans import reports as R
from tallyflow.sources.tables import new_work_dir

from .conftest import assert_same_rows, duck

REPORTS = [(R.team_standings_by_day, R.STANDINGS_SQL), (R.daily_user_retention, R.RETENTION_SQL),
           (R.feed_gap_report, R.FEED_GAPS_SQL), (R.word_pair_association, R.WORD_PAIRS_SQL),
           (R.keyword_index_job, R.KEYWORDS_SQL), (R.autocomplete_job, R.COMPLETIONS_SQL)]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_report_equals_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), duck(sql, folder))


def test_reports_by_hand(spark):
    # Made-up log: ann plays on days 0 and 2, bo on day 1; the teams tie after day 1.
    hour, day = 3_600_000, 86_400_000
    events = [("ann", "red", 5, hour), ("bo", "blue", 5, day), ("ann", "red", -1, 2 * day)]
    root = new_work_dir(spark, "t-reports")
    spark.createDataFrame([("f", i, ",".join(map(str, e))) for i, e in enumerate(events)],
                          "source_file string, line_no long, line string").write.parquet(os.path.join(root, "score_log_lines.parquet"))
    standings = [(r["day"].day, r["team"], r["total_score"], r["rank"], r["previous_rank"])
                 for r in R.team_standings_by_day(spark, root).orderBy("day", "team").collect()]
    assert standings == [(1, "red", 5, 1, None), (2, "blue", 5, 1, None), (2, "red", 5, 1, 1), (3, "blue", 5, 1, 1), (3, "red", 4, 2, 1)]
    retention = {(r["first_day"].day, r["days_later"], r["users"], r["cohort_users"]) for r in R.daily_user_retention(spark, root).collect()}
    assert retention == {(1, 0, 1, 1), (1, 2, 1, 1), (2, 0, 1, 1)}
    assert [(r["team"], r["hours"]) for r in R.feed_gap_report(spark, root).collect()] == [("red", 46)]
