"""Each query equals its plain SQL statement, run by DuckDB over the same tables."""

import pytest

from tallyflow.plans import corpus as C, games as G, messages as M, outputs as O, scores as S, streams as St

from .conftest import assert_same_rows, duck

BATCH = [
    (S.parse_score_log, S.PARSED_EVENTS_SQL), (S.parse_error_report, S.REJECTED_LINES_SQL),
    (S.parse_error_summary, S.REJECTIONS_PER_REASON_SQL),
    (S.parse_error_rate_by_file, S.PARSE_COUNTS_PER_FILE_SQL),
    (S.parse_errors_by_file_and_reason, S.REJECTIONS_PER_FILE_AND_REASON_SQL),
    (S.key_score_by_field, S.TEAM_KEYED_SCORES_SQL), (S.sum_scores_by_user, S.USER_TOTALS_SQL),
    (S.sum_scores_by_team, S.TEAM_TOTALS_SQL), (S.count_events_per_team, S.TEAM_EVENTS_AND_USERS_SQL),
    (S.filter_event_time_range, S.EVENTS_IN_DEFAULT_RANGE_SQL), (S.assign_event_time, S.EVENT_TIMES_SQL),
    (S.team_window_totals, S.HOURLY_TEAM_TOTALS_SQL), (S.user_window_totals, S.HOURLY_USER_TOTALS_SQL),
    (S.window_labels, S.HOURLY_TEAM_LABELS_SQL), (S.build_typed_rows, S.HOURLY_TEAM_TYPED_ROWS_SQL),
    (S.user_leaderboard_top_k, S.TOP_USERS_SQL), (S.team_rank_per_window, S.TEAM_RANKS_PER_HOUR_SQL),
    (S.hourly_active_users, S.HOURLY_ACTIVE_USERS_SQL), (S.team_switch_report, S.TEAM_SWITCHERS_SQL),
    (C.extract_words, C.WORD_POSITIONS_SQL), (C.count_words, C.WORD_COUNTS_SQL),
    (C.count_per_line_value, C.LINE_VALUE_COUNTS_SQL),
    (C.filter_words_by_pattern, C.DEFAULT_PATTERN_COUNTS_SQL),
    (C.pattern_match_counts, C.DEFAULT_PATTERN_MATCHES_SQL), (C.format_word_counts, C.COUNT_LINES_SQL),
    (C.empty_line_count, C.EMPTY_LINES_SQL), (C.line_length_stats, C.LINE_LENGTHS_SQL),
    (C.multiset_difference, C.DEFAULT_CHECK_DIFFERENCES_SQL),
    (C.word_counts_per_source, C.WORD_COUNTS_PER_SOURCE_SQL), (C.top_words, C.TOP_100_WORDS_SQL),
    (C.spread_line_times, C.SPREAD_TIMES_SQL), (C.windowed_word_counts, C.TEN_MINUTE_WORD_COUNTS_SQL),
    (M.duplicate_message_report, M.DUPLICATE_DELIVERIES_SQL), (M.format_labelled_rows, M.LABELLED_MESSAGES_SQL),
    (M.latest_team_revisions, M.LATEST_REVISIONS_SQL), (M.arrival_delay_by_hour, M.DELAY_BY_PUBLISH_HOUR_SQL),
    (M.late_message_report, M.LATE_MESSAGES_SQL), (M.team_totals_upsert, M.MERGED_TEAM_TOTALS_SQL),
    (O.word_count_job, O.WORD_COUNT_LINES_SQL), (O.minimal_word_count_job, O.WORD_COUNT_LINES_SQL),
    (O.filtered_word_count_job, C.DEFAULT_PATTERN_COUNTS_SQL),
    (O.windowed_word_count_job, C.TEN_MINUTE_WORD_COUNTS_SQL),
    (O.user_score_job, O.USER_TOTAL_LINES_SQL), (O.hourly_team_score_job, O.HOURLY_TEAM_LINES_SQL),
    (O.team_score_table_job, O.HOURLY_TEAM_TABLE_TWICE_SQL), (O.append_to_table, O.EVENTS_TWICE_SQL),
    (O.write_text_shards, C.COUNT_LINES_SQL), (O.write_window_folders, O.WINDOW_FOLDER_LINES_SQL),
    (G.fair_team_score_job, G.FAIR_TEAM_SCORES_SQL), (G.user_session_job, G.USER_SESSIONS_SQL),
    (G.score_reconciliation_job, G.DISAGREEING_TEAM_HOURS_SQL),
]

STREAMS = [
    (St.read_score_stream, St.STREAMED_EVENTS_SQL), (St.stream_message_dedup, St.DISTINCT_MESSAGES_SQL),
    (St.stream_team_window_totals, St.STREAMED_TEAM_WINDOW_TOTALS_SQL),
    (St.stream_user_running_totals, St.STREAMED_USER_TOTALS_SQL),
    (St.stream_totals_to_table, St.STREAMED_TEAM_TABLE_SQL),
    (St.stream_parse_quarantine, St.QUARANTINED_MESSAGES_SQL),
    (St.stream_windowed_word_count, C.TEN_MINUTE_WORD_COUNTS_SQL),
    (St.leaderboard_team_job, St.CLOSED_TEAM_WINDOWS_SQL),
    (St.leaderboard_user_job, St.LEADERBOARD_USER_TOTALS_SQL),
    (St.tournament_leaderboard_job, St.TOURNAMENT_STANDINGS_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__module__.rsplit(".", 1)[-1] + "." + q.__name__ for q, _ in BATCH])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_batch_query_equals_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), duck(sql, folder))


@pytest.mark.parametrize("query,sql", STREAMS, ids=[q.__name__ for q, _ in STREAMS])
def test_stream_query_equals_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(sql, odd_dir))
