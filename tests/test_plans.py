"""Physical plans keep the properties the reports are designed for."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from touchline import jobs

SQL_REPORTS = [
    "pair_matches", "team_fouls", "shot_accuracy", "player_cards_against", "player_cards", "team_squad",
    "team_fixtures", "away_below_xg", "scorer_form", "top_home_red_referees", "referee_cards",
    "referee_workload", "player_cards_against_all", "team_squads_all", "team_fixtures_all",
    "away_below_xg_all", "player_home_matches_all", "league_table", "head_to_head", "card_reconciliation",
    "latest_appearances", "top_creators_per_team", "scoring_streaks", "season_goal_rollup",
    "expected_points_table", "duplicate_uploads", "match_side_conflicts",
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_no_python_or_cartesian_product(spark, name):
    if name == "latest_appearances":
        from touchline.plans import quality
        from touchline.tables import APPEARANCES, read_table

        df = quality.latest_appearances(read_table(spark, data_dir("sf0.01"), APPEARANCES))
    else:
        df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["shot_accuracy", "referee_workload", "team_fouls", "referee_cards"])
def test_one_scan_per_report(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert _optimized(df).count("Relation ") == 1


def test_top_creators_prune_columns_and_limit_before_the_shuffle(spark):
    df = jobs.top_creators_per_team(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("player:" not in s and "goals:" not in s for s in schemas)


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.player_home_matches(spark, data_dir("sf0.01")))
    assert "GreaterThan(minutes,0)" in plan and "EqualTo(player," in plan
    plan = _plan(jobs.away_below_xg(spark, data_dir("sf0.01")))
    assert "EqualTo(team,Harbour Athletic)" in plan
