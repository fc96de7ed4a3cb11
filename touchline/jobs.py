"""One entry point per report, reading the stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns the report as a lazy DataFrame (jobs whose purpose is to write also
write, then return what they stored).  Parameters default to the club that
fields a side in every competition, ``FEATURED_TEAM``, and to gameweeks 1 to
17, the first half of an 18-round season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import exact_distinct
from touchline.operators.dedupe import APPEARANCE_COPY_KEY, MATCH_COPY_KEY
from touchline.plans import (
    approx,
    batch,
    charts,
    current,
    impact,
    matches,
    models,
    player_stats,
    players,
    publishing,
    quality,
    referees,
    restatements,
    standings,
    suspensions,
    teams,
    title_odds,
)
from touchline.sources import uploads
from touchline.tables import (
    APPEARANCE_UPDATES,
    APPEARANCES,
    MATCH_SIDES,
    MATCH_UPLOADS,
    PLAYER_UPLOADS,
    SUSPENSION_RULES,
    read_table,
)
from touchline.workspace import fresh_folder

# The club with a side in every competition: the default subject of the
# single-team reports.
FEATURED_TEAM = "Harbour Athletic"
# Gameweek range of the scoring-form reports.
FIRST_GAMEWEEK = 1
LAST_GAMEWEEK = 17


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATCH_SIDES)


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APPEARANCES)


def featured_player(spark: SparkSession, tables_dir: str, team: str = FEATURED_TEAM) -> str:
    """The name that played most often for ``team``: the default player subject."""
    row = players.regular_player(_players(spark, tables_dir), team).first()
    return row["player"] if row else ""


def pair_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every home row beside the team of each away row with equal kickoff and referee."""
    return matches.pair_matches_report(_matches(spark, tables_dir))


def team_fouls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the sums of ``home_fouls`` and ``away_fouls`` over all its rows."""
    return teams.team_fouls(_matches(spark, tables_dir))


def shot_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, home-side shots and shots on target in its home and away matches."""
    return teams.shot_accuracy(_matches(spark, tables_dir))


def player_cards_against(spark: SparkSession, tables_dir: str, opponent: str = FEATURED_TEAM) -> DataFrame:
    """Per (player_id, player), yellows and reds received against ``opponent``."""
    return players.player_cards_against(_players(spark, tables_dir), opponent)


def player_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (player_id, player), yellows, reds and total cards over booked matches."""
    return players.player_cards(_players(spark, tables_dir))


def team_squad(spark: SparkSession, tables_dir: str, team: str = FEATURED_TEAM) -> DataFrame:
    """Goals and assists of every player name that played for ``team``."""
    return teams.team_squad(_matches(spark, tables_dir), _players(spark, tables_dir), team)


def team_fixtures(spark: SparkSession, tables_dir: str, team: str = FEATURED_TEAM) -> DataFrame:
    """One team's home and away matches with the score from the home row."""
    return matches.team_fixtures(_matches(spark, tables_dir), team)


def away_below_xg(spark: SparkSession, tables_dir: str, team: str = FEATURED_TEAM) -> DataFrame:
    """Matches where ``team``, playing away, scored fewer goals than its xG."""
    return matches.away_below_xg(_matches(spark, tables_dir), team)


def scorer_form(
    spark: SparkSession, tables_dir: str, first: int = FIRST_GAMEWEEK, last: int = LAST_GAMEWEEK
) -> DataFrame:
    """Goals and mean creativity of scorers between gameweeks ``first`` and ``last``."""
    return players.scorer_form(_players(spark, tables_dir), first, last)


def player_home_matches(
    spark: SparkSession, tables_dir: str, team: str = FEATURED_TEAM, player: str | None = None
) -> DataFrame:
    """Match figures beside one player's own, for that player's home matches with ``team``."""
    name = player if player is not None else featured_player(spark, tables_dir, team)
    return players.player_home_matches(_matches(spark, tables_dir), _players(spark, tables_dir), team, name)


def top_home_red_referees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referees who showed the most red cards to home sides, ties kept."""
    return referees.top_home_red_referees(_matches(spark, tables_dir))


def referee_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee (null is a group), the sum of every row's cards."""
    return referees.referee_cards(_matches(spark, tables_dir))


def referee_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named referee, the number of team-match rows and the sum of row cards."""
    return referees.referee_workload(_matches(spark, tables_dir))


def top_scorers_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals and mean creativity of scorers between gameweeks ``first`` and ``last``."""
    form = players.scorer_form(_players(spark, tables_dir), FIRST_GAMEWEEK, LAST_GAMEWEEK)
    return charts.top_scorers_chart(form)


def top_shot_accuracy_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team and both on-target ratios of the first twenty teams by home ratio."""
    return charts.top_shot_accuracy_chart(teams.shot_accuracy(_matches(spark, tables_dir)))


def referee_card_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every referee's card total relabelled for plotting; nothing is cut."""
    return charts.referee_card_series(referees.referee_cards(_matches(spark, tables_dir)))


def player_cards_against_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`player_cards_against` for every opponent at once."""
    return players.player_cards_against_all(_players(spark, tables_dir))


def team_squads_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`team_squad` for every team that occurs in the match table."""
    return teams.team_squads_all(_matches(spark, tables_dir), _players(spark, tables_dir))


def team_fixtures_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`team_fixtures` for every team, tagged with the team listed."""
    return matches.team_fixtures_all(_matches(spark, tables_dir))


def away_below_xg_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`away_below_xg` for every away team at once."""
    return matches.away_below_xg_all(_matches(spark, tables_dir))


def player_home_matches_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`player_home_matches` for every team and player at once, with the id."""
    return players.player_home_matches_all(_matches(spark, tables_dir), _players(spark, tables_dir))


def scorer_form_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`scorer_form` computed separately for each season, keeping the id."""
    return players.scorer_form_by_season(_players(spark, tables_dir), FIRST_GAMEWEEK, LAST_GAMEWEEK)


def top_home_red_referees_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`top_home_red_referees` within each competition and season."""
    return referees.top_home_red_referees_by_season(_matches(spark, tables_dir))


def referee_workload_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`referee_workload` per competition and season."""
    return referees.referee_workload_by_season(_matches(spark, tables_dir))


def referee_home_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee, yellow cards per match shown to home and to away sides."""
    return referees.referee_home_bias(_matches(spark, tables_dir))


def referee_cards_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee, cards counted once per match, and cards per carded match."""
    return referees.referee_cards_per_match(_matches(spark, tables_dir))


def match_report_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match with both teams and every match figure."""
    return matches.match_report_wide(_matches(spark, tables_dir))


# ---------------------------------------------------------------- uploads and batches


def _store_uploads(spark: SparkSession, tables_dir: str, kind: str) -> tuple[str, str]:
    layout = uploads.MATCH_LAYOUT if kind == "match" else uploads.PLAYER_LAYOUT
    source = MATCH_UPLOADS if kind == "match" else PLAYER_UPLOADS
    root = fresh_folder(spark, f"{kind}-csv")
    rows_path, rejects_path = f"{root}/rows", f"{root}/quarantine"
    uploads.store_uploads(read_table(spark, tables_dir, source), layout, rows_path, rejects_path)
    return rows_path, rejects_path


def read_match_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the match uploads, store typed rows and quarantine, return the typed rows."""
    rows_path, _ = _store_uploads(spark, tables_dir, "match")
    return spark.read.parquet(rows_path)


def match_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the match uploads and return the stored quarantine."""
    _, rejects_path = _store_uploads(spark, tables_dir, "match")
    return spark.read.parquet(rejects_path)


def read_player_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the player uploads, store typed rows and quarantine, return the typed rows."""
    rows_path, _ = _store_uploads(spark, tables_dir, "player")
    return spark.read.parquet(rows_path)


def player_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the player uploads and return the stored quarantine."""
    _, rejects_path = _store_uploads(spark, tables_dir, "player")
    return spark.read.parquet(rejects_path)


def batch_parameters(team: str, opponent: str | None, player: str | None, first: int, last: int) -> batch.BatchParameters:
    """Arguments of the parameterised reports; ``opponent`` defaults to ``team``."""
    return batch.BatchParameters(
        team=team, opponent=team if opponent is None else opponent, player=player,
        first_gameweek=first, last_gameweek=last,
    )


def report_batch(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, team: str = FEATURED_TEAM,
    opponent: str | None = None, player: str | None = None, first: int = FIRST_GAMEWEEK, last: int = LAST_GAMEWEEK,
) -> DataFrame:
    """Run and save all twelve reports into a new folder; one row per report with its row count."""
    out = out_dir or fresh_folder(spark, "report-batch")
    params = batch_parameters(team, opponent, player, first, last)
    return batch.run_report_batch(spark, _matches(spark, tables_dir), _players(spark, tables_dir), out, params)


def resume_report_batch(
    spark: SparkSession, tables_dir: str, out_dir: str, team: str = FEATURED_TEAM,
    opponent: str | None = None, player: str | None = None, first: int = FIRST_GAMEWEEK, last: int = LAST_GAMEWEEK,
) -> DataFrame:
    """Complete a report batch in ``out_dir`` that an earlier run with the same arguments left unfinished."""
    params = batch_parameters(team, opponent, player, first, last)
    return batch.run_report_batch(spark, _matches(spark, tables_dir), _players(spark, tables_dir), out_dir, params, resume=True)


def export_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the three charted reports as CSV folders; one row per folder with its row count."""
    out = out_dir or fresh_folder(spark, "charted-reports")
    return batch.export_charted_reports(
        spark, _matches(spark, tables_dir), _players(spark, tables_dir), out, FIRST_GAMEWEEK, LAST_GAMEWEEK
    )


def uploads_to_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, team: str | None = None,
    opponent: str | None = None, player: str | None = None, first: int = FIRST_GAMEWEEK, last: int = LAST_GAMEWEEK,
) -> DataFrame:
    """The whole job from raw uploads to saved reports.

    Both upload tables are parsed and stored with their quarantines; the
    stored typed rows (re-sent files counted each time) then feed the report
    batch.  Without ``team``, it is ``FEATURED_TEAM`` when that occurs in the
    uploads, else the team with the most rows.
    """
    out = (out_dir or fresh_folder(spark, "uploads-to-reports")).rstrip("/")
    uploads.store_uploads(
        read_table(spark, tables_dir, MATCH_UPLOADS), uploads.MATCH_LAYOUT,
        f"{out}/tables/matches", f"{out}/quarantine/matches",
    )
    uploads.store_uploads(
        read_table(spark, tables_dir, PLAYER_UPLOADS), uploads.PLAYER_LAYOUT,
        f"{out}/tables/players", f"{out}/quarantine/players",
    )
    matches_df = spark.read.parquet(f"{out}/tables/matches").drop("file", "line_no")
    players_df = spark.read.parquet(f"{out}/tables/players").drop("file", "line_no")
    if team is None:
        chosen = batch.choose_team(matches_df, FEATURED_TEAM).first()
        team = chosen["team"] if chosen else FEATURED_TEAM
    params = batch_parameters(team, opponent, player, first, last)
    return batch.run_report_batch(spark, matches_df, players_df, f"{out}/reports", params)


# ---------------------------------------------------------------- stored tables


def _written(spark: SparkSession, df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    path = fresh_folder(spark, label)
    current.write_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def dedupe_match_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write match_sides without exact copies and return the stored table."""
    return _written(spark, exact_distinct(_matches(spark, tables_dir), MATCH_COPY_KEY), "match-sides-distinct")


def dedupe_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write appearances without exact copies and return the stored table."""
    return _written(spark, exact_distinct(_players(spark, tables_dir), APPEARANCE_COPY_KEY), "appearances-distinct")


def latest_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest version of every appearance and return the stored table."""
    return _written(spark, quality.latest_appearances(_players(spark, tables_dir)), "appearances-latest")


def merge_appearance_updates(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the correction feed into a stored latest-state appearance table.

    Without ``table_path`` a new table is started from the latest
    appearances; the feed is then merged into it in place.
    """
    path = table_path or fresh_folder(spark, "appearances-current")
    if table_path is None:
        current.write_table(quality.latest_appearances(_players(spark, tables_dir)), path, "season")
    current.merge_updates(spark, path, read_table(spark, tables_dir, APPEARANCE_UPDATES))
    return current.read_appearance_table(spark, path)


def append_new_appearances(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, mark_path: str | None = None
) -> DataFrame:
    """Append the appearances that arrived since the last run to a stored table and return it."""
    root = fresh_folder(spark, "appearances-appended")
    table = table_path or f"{root}/table"
    mark = mark_path or f"{root}/high_water_mark"
    current.append_new_rows(spark, _players(spark, tables_dir), table, mark)
    return current.read_appearance_table(spark, table)


# ---------------------------------------------------------------- quality checks


def ambiguous_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kickoff and referee combinations with several home or several away rows."""
    return quality.ambiguous_match_keys(_matches(spark, tables_dir))


def match_side_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match and shared figure on which its two rows disagree."""
    return quality.match_side_conflicts(_matches(spark, tables_dir))


def unpaired_match_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct team-match rows with no row of the other side for the same match."""
    return quality.unpaired_match_sides(_matches(spark, tables_dir))


def orphan_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player rows that match no team-match row by competition, team and kickoff."""
    return quality.orphan_appearances(_players(spark, tables_dir), _matches(spark, tables_dir))


def player_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids delivered under more than one spelling, with each spelling's row count."""
    return quality.player_name_variants(_players(spark, tables_dir))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names written in several ways that differ only in case or surrounding space."""
    return quality.team_name_variants(_players(spark, tables_dir), _matches(spark, tables_dir))


def card_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows whose yellow cards differ from the sum over their players' latest rows."""
    return quality.card_reconciliation(_matches(spark, tables_dir), _players(spark, tables_dir))


def goal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows without player rows, or whose players are credited with more goals than the team scored."""
    return quality.goal_reconciliation(_matches(spark, tables_dir), _players(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition and season: rows, rows that arrived over 3 days late, and the longest delay in
    hours."""
    return quality.arrival_lateness(_matches(spark, tables_dir))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload files that are exact copies of an earlier one, per upload table."""
    return quality.duplicate_uploads(
        read_table(spark, tables_dir, MATCH_UPLOADS), read_table(spark, tables_dir, PLAYER_UPLOADS)
    )


# ---------------------------------------------------------------- standings and player figures


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings per competition and season from the distinct team-match rows with a score."""
    return standings.league_table(_matches(spark, tables_dir))


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, season and side: matches, goals and expected goals."""
    return standings.home_away_split(_matches(spark, tables_dir))


def xg_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a team's goals over a season lie above or below its expected goals, for and against."""
    return standings.xg_performance(_matches(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record between every two teams that met, over all competitions and seasons."""
    return standings.head_to_head(_matches(spark, tables_dir))


def clean_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: matches, matches without conceding, and those at home."""
    return standings.clean_sheets(_matches(spark, tables_dir))


def team_form_last5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team-match result beside the team's form over its last five matches in the competition."""
    return standings.team_form_last5(_matches(spark, tables_dir))


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and player: the season's latest name, appearances, minutes, goals, assists and cards."""
    return player_stats.player_season_totals(_players(spark, tables_dir))


def goals_per_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per ninety minutes of every player with at least 900 minutes."""
    return player_stats.goals_per_90(_players(spark, tables_dir))


def scoring_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's longest run of consecutive played matches with a goal."""
    return player_stats.scoring_streaks(_players(spark, tables_dir))


def cumulative_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running goal totals per player through each season, gameweek by gameweek."""
    return player_stats.cumulative_goals(_players(spark, tables_dir))


def top_creators_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most creative players of each team in each season."""
    return player_stats.top_creators_per_team(_players(spark, tables_dir))


def player_team_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of a player between teams from one match to the next within a competition-season."""
    return player_stats.player_team_moves(_players(spark, tables_dir))


def season_goal_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals and rows rolled up from team to competition-season, competition and grand total."""
    return player_stats.season_goal_rollup(_players(spark, tables_dir))


def discipline_by_opponent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards each team's players received, split by opponent."""
    return player_stats.discipline_by_opponent(_players(spark, tables_dir))


def minutes_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's share of the team's minutes in a competition-season."""
    return player_stats.minutes_share(_players(spark, tables_dir))


# ---------------------------------------------------------------- approximations and models


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition and season: the exact row count and an estimate of distinct players."""
    return approx.approx_distinct_players(_players(spark, tables_dir))


def approx_creativity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: rows, and approximate median and 90th percentile of per-match creativity."""
    return approx.approx_creativity_quantiles(_players(spark, tables_dir))


def approx_top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred players with the most goals, with exact totals."""
    return approx.approx_top_scorers(_players(spark, tables_dir))


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team per competition after its last match there."""
    return models.elo_ratings(_matches(spark, tables_dir))


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares ratings from goal differences per competition-season, zero-sum per connected group."""
    return models.team_strength_ratings(_matches(spark, tables_dir))


def outcome_from_xg_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of a home win on both sides' expected goals, by maximum likelihood."""
    return models.outcome_from_xg_model(_matches(spark, tables_dir))


def goals_from_xg_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson model of goals with log mean ``intercept + slope * ln(xG)``, and its deviance."""
    return models.goals_from_xg_calibration(_matches(spark, tables_dir))


def player_role_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing roles: k-means over standardised per-ninety goals, assists, creativity and cards."""
    return models.player_role_clusters(_players(spark, tables_dir))


def red_card_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's modelled chance of a red card in the next match."""
    return models.red_card_risk(_players(spark, tables_dir), _matches(spark, tables_dir))


# ---------------------------------------------------------------- further team and referee reports


def expected_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: points won beside the points its chances were worth."""
    return standings.expected_points_table(_matches(spark, tables_dir))


def referee_strictness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee and season: matches, cards per match, and the change since the referee's previous
    season."""
    return referees.referee_strictness_trend(_matches(spark, tables_dir))


def player_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each player was listed, played and started for a team, against the team's matches."""
    return player_stats.player_availability(_players(spark, tables_dir), _matches(spark, tables_dir))


def home_advantage_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition and season: how often the home side won, drew or lost, and goals at each end."""
    return standings.home_advantage_by_competition(_matches(spark, tables_dir))


def referee_team_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee, season and team: matches refereed and cards shown to that team."""
    return referees.referee_team_exposure(_matches(spark, tables_dir))


def player_discipline_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's runs of consecutive played matches with a card, and matches since the last card."""
    return player_stats.player_discipline_streaks(_players(spark, tables_dir))


def player_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's effect on goal difference per ninety minutes, apart from team-mates and opponents."""
    return impact.player_impact(_matches(spark, tables_dir), _players(spark, tables_dir))


def season_title_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each team was to win its competition-season, judged by the chances of every match."""
    return title_odds.season_title_odds(_matches(spark, tables_dir))


def suspension_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose yellow cards reach a suspension threshold, and the match at which they did."""
    return suspensions.suspension_watch(_players(spark, tables_dir), read_table(spark, tables_dir, SUSPENSION_RULES))


def appearance_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each appearance with its period of validity, added to a stored history."""
    path = table_path or fresh_folder(spark, "appearance-history")
    updates = read_table(spark, tables_dir, APPEARANCE_UPDATES)
    restatements.record_versions(spark, path, _players(spark, tables_dir), updates)
    return restatements.read_history(spark, path)


def season_restatements(spark: SparkSession, tables_dir: str, totals_path: str | None = None) -> DataFrame:
    """Published season totals that the correction feed changes; the stored totals are brought up to date.

    Without ``totals_path`` totals of the latest appearances are stored first.
    """
    latest = quality.latest_appearances(_players(spark, tables_dir))
    path = totals_path or fresh_folder(spark, "season-totals")
    if totals_path is None:
        restatements.write_totals(restatements.season_totals(latest), path)
    corrected = current.merged_rows(latest, read_table(spark, tables_dir, APPEARANCE_UPDATES))
    return restatements.restate_totals(spark, path, corrected)


def match_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One complete record per match, stored beside the team rows whose opponent is unknown."""
    out = out_dir or fresh_folder(spark, "match-master")
    rows = publishing.team_rows_with_opponents(_matches(spark, tables_dir), _players(spark, tables_dir))
    placed = publishing.has_place(rows)
    current.write_table(rows.where(~placed).drop("opponent"), f"{out}/quarantine")
    current.write_table(publishing.match_master(rows.where(placed)), f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")


def publish_match_uploads(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The delivered match rows together with those of uploaded files, stored without repeats."""
    path = table_path or fresh_folder(spark, "published-matches")
    rows, rejects = publishing.uploaded_match_rows(read_table(spark, tables_dir, MATCH_UPLOADS))
    publishing.publish_match_uploads(spark, path, _matches(spark, tables_dir), rows)
    rejects.write.mode("overwrite").parquet(quarantine_path or fresh_folder(spark, "published-rejects"))
    return spark.read.parquet(path)


def club_report_packs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every club's fixtures, squad, matches below expected goals and cards against it, each saved as CSV."""
    out = out_dir or fresh_folder(spark, "club-reports")
    return publishing.write_club_packs(_matches(spark, tables_dir), _players(spark, tables_dir), out)
