"""Physical plans: built-in expressions only, one exchange per aggregate, pruned scans."""

import pytest

from tallyflow.plans import corpus as C, messages as M, scores as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    S.parse_score_log, S.sum_scores_by_user, S.team_window_totals, S.hourly_active_users,
    S.user_leaderboard_top_k, S.team_rank_per_window, C.count_words, C.top_words,
    C.windowed_word_counts, C.line_length_stats, M.arrival_delay_by_hour, M.latest_team_revisions,
    M.late_message_report,
], ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query,exchanges", [
    (S.sum_scores_by_user, 1), (S.team_window_totals, 1), (C.count_words, 1),
    (C.word_counts_per_source, 1), (M.latest_team_revisions, 2), (C.line_length_stats, 1),
], ids=lambda v: getattr(v, "__name__", str(v)))
def test_one_exchange_per_aggregate(spark, small_dir, query, exchanges):
    plan = _plan(query(spark, small_dir))
    assert plan.count("Exchange ") == exchanges, plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(S.team_window_totals(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan, plan
    plan = _plan(M.arrival_delay_by_hour(spark, small_dir))
    assert "attributes" not in plan.split("ReadSchema:")[1].split("\n")[0]
