"""Quality, standings and player-figure reports against SQL stating their results."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.sqlcheck import assert_same
from touchline import jobs
from touchline.plans import player_stats, quality, standings

CASES = {
    "dedupe_match_sides": (jobs.dedupe_match_sides, quality.DEDUPE_MATCH_SIDES_SQL),
    "dedupe_appearances": (jobs.dedupe_appearances, quality.DEDUPE_APPEARANCES_SQL),
    "latest_appearances": (jobs.latest_appearances, quality.LATEST_APPEARANCES_SQL),
    "ambiguous_match_keys": (jobs.ambiguous_match_keys, quality.AMBIGUOUS_MATCH_KEYS_SQL),
    "match_side_conflicts": (jobs.match_side_conflicts, quality.MATCH_SIDE_CONFLICTS_SQL),
    "unpaired_match_sides": (jobs.unpaired_match_sides, quality.UNPAIRED_MATCH_SIDES_SQL),
    "orphan_appearances": (jobs.orphan_appearances, quality.ORPHAN_APPEARANCES_SQL),
    "player_name_variants": (jobs.player_name_variants, quality.PLAYER_NAME_VARIANTS_SQL),
    "team_name_variants": (jobs.team_name_variants, quality.TEAM_NAME_VARIANTS_SQL),
    "card_reconciliation": (jobs.card_reconciliation, quality.CARD_RECONCILIATION_SQL),
    "goal_reconciliation": (jobs.goal_reconciliation, quality.GOAL_RECONCILIATION_SQL),
    "arrival_lateness": (jobs.arrival_lateness, quality.ARRIVAL_LATENESS_SQL),
    "duplicate_uploads": (jobs.duplicate_uploads, quality.DUPLICATE_UPLOADS_SQL),
    "league_table": (jobs.league_table, standings.LEAGUE_TABLE_SQL),
    "home_away_split": (jobs.home_away_split, standings.HOME_AWAY_SPLIT_SQL),
    "xg_performance": (jobs.xg_performance, standings.XG_PERFORMANCE_SQL),
    "head_to_head": (jobs.head_to_head, standings.HEAD_TO_HEAD_SQL),
    "clean_sheets": (jobs.clean_sheets, standings.CLEAN_SHEETS_SQL),
    "team_form_last5": (jobs.team_form_last5, standings.TEAM_FORM_LAST5_SQL),
    "player_season_totals": (jobs.player_season_totals, player_stats.PLAYER_SEASON_TOTALS_SQL),
    "goals_per_90": (jobs.goals_per_90, player_stats.GOALS_PER_90_SQL),
    "scoring_streaks": (jobs.scoring_streaks, player_stats.SCORING_STREAKS_SQL),
    "cumulative_goals": (jobs.cumulative_goals, player_stats.CUMULATIVE_GOALS_SQL),
    "top_creators_per_team": (jobs.top_creators_per_team, player_stats.TOP_CREATORS_PER_TEAM_SQL),
    "player_team_moves": (jobs.player_team_moves, player_stats.PLAYER_TEAM_MOVES_SQL),
    "season_goal_rollup": (jobs.season_goal_rollup, player_stats.SEASON_GOAL_ROLLUP_SQL),
    "discipline_by_opponent": (jobs.discipline_by_opponent, player_stats.DISCIPLINE_BY_OPPONENT_SQL),
    "minutes_share": (jobs.minutes_share, player_stats.MINUTES_SHARE_SQL),
    "player_availability": (jobs.player_availability, player_stats.PLAYER_AVAILABILITY_SQL),
    "player_discipline_streaks": (jobs.player_discipline_streaks, player_stats.PLAYER_DISCIPLINE_STREAKS_SQL),
    "home_advantage_by_competition": (
        jobs.home_advantage_by_competition,
        standings.HOME_ADVANTAGE_BY_COMPETITION_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql)
