"""Every job with a SQL statement of its result, against DuckDB running that
SQL over the same tables: the regular tables and the small odd copy with
NULLs, repeated rows and repeated keys."""

import os

import pytest

from cairn.plans import actors, games, matches, streams, visits, web
from tests.oracle import assert_same, duck

BATCH = [
    (actors, "actor_year_quality", "ACTOR_YEAR_QUALITY_SQL"),
    (actors, "actor_year_films", "ACTOR_YEAR_FILMS_SQL"),
    (actors, "actors_backfill", "ACTORS_BACKFILL_SQL"),
    (actors, "actor_quality_streaks", "ACTOR_QUALITY_STREAKS_SQL"),
    (actors, "actors_history_scd_backfill", "ACTORS_HISTORY_AS_OF_2020_SQL"),
    (actors, "actors_history_scd_increment", "ACTORS_HISTORY_AS_OF_2021_SQL"),
    (actors, "actors_history_scd_increment_as_written", "ACTORS_HISTORY_INCREMENT_AS_WRITTEN_SQL"),
    (actors, "actor_class_as_of", "ACTOR_CLASS_AS_OF_2000_SQL"),
    (actors, "actor_class_transitions", "ACTOR_CLASS_TRANSITIONS_SQL"),
    (actors, "actor_films_repeated_credits", "ACTOR_FILMS_REPEATED_CREDITS_SQL"),
    (actors, "actor_career_summary", "ACTOR_CAREER_SUMMARY_SQL"),
    (actors, "actor_idle_spells", "ACTOR_IDLE_SPELLS_SQL"),
    (actors, "film_ratings_by_prior_class", "FILM_RATINGS_BY_PRIOR_CLASS_SQL"),
    (games, "game_player_pairs", "GAME_PLAYER_PAIRS_SQL"),
    (games, "game_details_key_conflicts", "GAME_DETAILS_KEY_CONFLICTS_SQL"),
    (games, "game_player_points", "GAME_PLAYER_POINTS_SQL"),
    (games, "game_team_scores", "GAME_TEAM_SCORES_SQL"),
    (web, "user_device_daily_activity", "USER_DEVICE_DAILY_ACTIVITY_SQL"),
    (web, "hosts_cumulated_backfill", "HOSTS_CUMULATED_SQL"),
    (web, "host_datelist_int", "HOST_DATELIST_INT_SQL"),
    (web, "host_first_last_seen", "HOST_FIRST_LAST_SEEN_SQL"),
    (web, "host_daily_metrics", "HOST_DAILY_METRICS_SQL"),
    (web, "host_activity_reduced_backfill", "HOST_ACTIVITY_REDUCED_FEBRUARY_SQL"),
    (web, "host_activity_reduced_as_written", "HOST_ACTIVITY_REDUCED_AS_WRITTEN_SQL"),
    (web, "host_monthly_totals", "HOST_MONTHLY_TOTALS_SQL"),
    (web, "top_hosts_by_day", "TOP_HOSTS_BY_DAY_SQL"),
    (web, "user_devices_cumulated_backfill", "USER_DEVICES_CUMULATED_SQL"),
    (web, "user_devices_key_violations", "USER_DEVICES_KEY_VIOLATIONS_SQL"),
    (web, "devices_conflicting_browsers", "DEVICES_CONFLICTING_BROWSERS_SQL"),
    (web, "user_device_activity_calendar", "USER_DEVICE_ACTIVITY_CALENDAR_SQL"),
    (web, "user_devices_datelist_int", "USER_DEVICES_DATELIST_INT_SQL"),
    (web, "user_devices_datelist_int_as_written", "USER_DEVICES_DATELIST_INT_AS_WRITTEN_SQL"),
    (web, "user_device_active_counts", "USER_DEVICE_ACTIVE_COUNTS_SQL"),
    (web, "daily_active_users", "DAILY_ACTIVE_USERS_SQL"),
    (web, "user_growth_accounting", "USER_GROWTH_ACCOUNTING_SQL"),
    (web, "user_retention_cohorts", "USER_RETENTION_COHORTS_SQL"),
    (web, "host_visitor_retention", "HOST_VISITOR_RETENTION_SQL"),
    (visits, "web_sessions", "WEB_SESSIONS_SQL"),
    (visits, "host_checkout_funnel", "HOST_CHECKOUT_FUNNEL_SQL"),
    (visits, "host_traffic_anomalies", "HOST_TRAFFIC_ANOMALIES_SQL"),
    (visits, "campaign_attribution", "CAMPAIGN_ATTRIBUTION_SQL"),
    (visits, "anonymous_hit_users", "ANONYMOUS_HIT_USERS_SQL"),
    (visits, "user_device_monthly_activity", "USER_DEVICE_MONTHLY_ACTIVITY_SQL"),
    (matches, "match_files_ingest", "MATCH_FILES_INGEST_SQL"),
    (matches, "match_star_join", "MATCH_STAR_JOIN_SQL"),
    (matches, "match_star_join_bucketed", "MATCH_STAR_JOIN_SQL"),
    (matches, "top_player_avg_kills", "TOP_PLAYER_AVG_KILLS_SQL"),
    (matches, "top_player_avg_kills_as_written", "TOP_PLAYER_AVG_KILLS_AS_WRITTEN_SQL"),
    (matches, "top_playlist", "TOP_PLAYLIST_SQL"),
    (matches, "top_playlist_as_written", "TOP_PLAYLIST_AS_WRITTEN_SQL"),
    (matches, "top_map", "TOP_MAP_SQL"),
    (matches, "top_map_as_written", "TOP_MAP_AS_WRITTEN_SQL"),
    (matches, "top_map_for_medal", "TOP_MAP_FOR_MEDAL_SQL"),
    (matches, "top_map_for_medal_as_written", "TOP_MAP_FOR_MEDAL_AS_WRITTEN_SQL"),
    (matches, "match_column_cardinality", "MATCH_COLUMN_CARDINALITY_SQL"),
    (matches, "match_referential_check", "MATCH_REFERENTIAL_CHECK_SQL"),
    (matches, "player_match_stats", "PLAYER_MATCH_STATS_SQL"),
    (matches, "player_kd_leaderboard", "PLAYER_KD_LEADERBOARD_SQL"),
    (matches, "player_win_rate", "PLAYER_WIN_RATE_SQL"),
    (matches, "map_playlist_match_counts", "MAP_PLAYLIST_MATCH_COUNTS_SQL"),
    (matches, "medal_counts_by_map", "MEDAL_COUNTS_BY_MAP_SQL"),
    (streams, "stream_web_events_ingest", "WEB_EVENTS_INGEST_SQL"),
    (streams, "stream_host_daily_hits", "HOST_DAILY_HITS_SQL"),
    (streams, "stream_host_daily_hits_by_arrival", "HOST_DAILY_HITS_BY_ARRIVAL_SQL"),
    (streams, "stream_host_hourly_traffic", "HOST_HOURLY_TRAFFIC_SQL"),
    (streams, "stream_user_device_activity", "USER_DEVICE_ACTIVITY_SQL"),
]

# Period-by-period loads run one job per day or year; the smallest tables and
# the odd copy keep them quick while still crossing month ends, idle years,
# NULL keys and repeated rows.
LOADS = [
    (actors, "actors_yearly_load", "ACTORS_2021_SNAPSHOT_SQL"),
    (actors, "actors_history_scd_rolling", "ACTORS_HISTORY_AS_OF_2021_SQL"),
    (actors, "actors_history_scd_rolling_partial", "ACTORS_HISTORY_EVERY_YEAR_SQL"),
    (web, "hosts_cumulated_load", "HOSTS_CUMULATED_SQL"),
    (web, "host_activity_reduced_load", "HOST_ACTIVITY_REDUCED_FEBRUARY_SQL"),
    (web, "user_devices_cumulated_load", "USER_DEVICES_CUMULATED_SQL"),
]

_duck = {}


def _con(root):
    if root not in _duck:
        _duck[root] = duck(root)
    return _duck[root]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", BATCH, ids=[b[1] for b in BATCH])
def test_job_matches_sql(spark, data_dir, folder, module, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(module, job)(spark, root), _con(root), getattr(module, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", LOADS, ids=[b[1] for b in LOADS])
def test_load_matches_sql(spark, data_dir, folder, module, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(module, job)(spark, root), _con(root), getattr(module, sql))
