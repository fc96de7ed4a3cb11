"""The report batch: run every report over one match table and one player table and save each.

Each report is written as CSV with a header to its own sub-folder, named
after the report.  The columns the reports read are persisted for the run
(memory, spilling to disk), so the source tables are read once rather than
once per report; a lost executor's blocks are recomputed from the source.  A resumed run keeps every
folder Spark committed (it holds ``_SUCCESS``) and rewrites partial or
missing ones, so after any number of stops the folder holds what one
uninterrupted run writes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import charts, matches as match_reports, players as player_reports, referees, teams
from touchline.sources.reports import read_report, report_complete, report_started, saved_row_count, write_report

# The twelve reports of a batch, in the order they are written.
REPORTS = (
    "team_fouls",
    "shot_accuracy",
    "player_cards_against",
    "player_cards",
    "team_squad",
    "team_fixtures",
    "away_below_xg",
    "scorer_form",
    "player_home_matches",
    "top_home_red_referees",
    "referee_cards",
    "referee_workload",
)

# Columns the twelve reports read; only these are persisted for a run.
BATCH_MATCH_COLUMNS = [
    "team", "side", "kickoff", "referee", "goals_for", "goals_against", "xg_against", "home_shots",
    "home_shots_on_target", "home_fouls", "away_fouls", "home_corners", "home_yellows", "away_yellows",
    "home_reds", "away_reds",
]
BATCH_PLAYER_COLUMNS = [
    "player_id", "player", "team", "opponent", "gameweek", "kickoff", "minutes", "goals", "assists",
    "creativity", "yellows", "reds",
]

# Report jobs submitted at once; each is small next to the inputs, so several
# share the cluster better than one after another.
CONCURRENT_REPORTS = 4

# Folder names of the three charted reports.
RATIO_TABLE = "ratio_table"
PERFORMANCE_TABLE = "performance_table"
REFEREE_TABLE = "referee_table"

# Column names and types of the saved charted reports.
SHOT_ACCURACY_SCHEMA = [
    ("team", "string"), ("shots_home", "bigint"), ("on_target_home", "bigint"), ("ratio_home", "double"),
    ("ratio_away", "double"), ("shots_away", "bigint"), ("on_target_away", "bigint"),
]
SCORER_FORM_SCHEMA = [("player", "string"), ("goals", "bigint"), ("creativity", "double")]
REFEREE_CARDS_SCHEMA = [("referee", "string"), ("cards", "bigint")]


@dataclass(frozen=True)
class BatchParameters:
    """Arguments of the parameterised reports; without ``player``, the team's most regular one is taken."""

    team: str
    opponent: str
    player: str | None = None
    first_gameweek: int = 1
    last_gameweek: int = 17


def batch_reports(matches: DataFrame, players: DataFrame, params: BatchParameters) -> dict[str, DataFrame]:
    """The twelve reports as lazy DataFrames, keyed by report name."""
    return {
        "team_fouls": teams.team_fouls(matches),
        "shot_accuracy": teams.shot_accuracy(matches),
        "player_cards_against": player_reports.player_cards_against(players, params.opponent),
        "player_cards": player_reports.player_cards(players),
        "team_squad": teams.team_squad(matches, players, params.team),
        "team_fixtures": match_reports.team_fixtures(matches, params.team),
        "away_below_xg": match_reports.away_below_xg(matches, params.team),
        "scorer_form": player_reports.scorer_form(players, params.first_gameweek, params.last_gameweek),
        "player_home_matches": player_reports.player_home_matches(matches, players, params.team, params.player),
        "top_home_red_referees": referees.top_home_red_referees(matches),
        "referee_cards": referees.referee_cards(matches),
        "referee_workload": referees.referee_workload(matches),
    }


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_report_batch(
    spark: SparkSession,
    matches: DataFrame,
    players: DataFrame,
    out_dir: str,
    params: BatchParameters,
    resume: bool = False,
) -> DataFrame:
    """Write every report to ``out_dir/<report>`` and return each report's row count.

    Without ``resume`` an existing report folder is an error, raised before
    anything is written.  With ``resume`` committed folders are kept and
    counted, and partial or missing ones are (re)written; the inputs are only
    read if there are any.  Reports are written by up to ``CONCURRENT_REPORTS``
    Spark jobs at a time.
    """
    targets = {name: f"{out_dir.rstrip('/')}/{name}" for name in REPORTS}
    if not resume:
        existing = [name for name, path in targets.items() if report_started(spark, path)]
        if existing:
            raise FileExistsError(f"report folders already exist: {', '.join(existing)}")
    pending = [name for name, path in targets.items() if not (resume and report_complete(spark, path))]
    if not pending:
        return _counts(spark, [(name, saved_row_count(spark, path)) for name, path in targets.items()])
    matches = matches.select(*BATCH_MATCH_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    players = players.select(*BATCH_PLAYER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Materialise both inputs once, so concurrent report jobs share the cache.
        matches.count()
        players.count()
        if params.player is None:
            regular = player_reports.regular_player(players, params.team).first()
            params = replace(params, player=regular["player"] if regular else "")
        reports = batch_reports(matches, players, params)

        def save(name: str) -> int:
            path = targets[name]
            if name in pending:
                partial = resume and report_started(spark, path)
                write_report(reports[name], path, mode="overwrite" if partial else "errorifexists")
            return saved_row_count(spark, path)

        with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
            counts = list(zip(REPORTS, pool.map(save, REPORTS)))
    finally:
        matches.unpersist()
        players.unpersist()
    return _counts(spark, counts)


def export_charted_reports(
    spark: SparkSession, matches: DataFrame, players: DataFrame, out_dir: str, first: int = 1, last: int = 17
) -> DataFrame:
    """Save shot_accuracy, scorer_form and referee_cards as the three chart source folders.

    Folders are ``ratio_table``, ``performance_table`` and ``referee_table``;
    an existing folder is an error.  Returns each folder's row count.
    """
    saved = {
        RATIO_TABLE: teams.shot_accuracy(matches),
        PERFORMANCE_TABLE: player_reports.scorer_form(players, first, last),
        REFEREE_TABLE: referees.referee_cards(matches),
    }
    root = out_dir.rstrip("/")
    existing = [name for name in saved if report_started(spark, f"{root}/{name}")]
    if existing:
        raise FileExistsError(f"report folders already exist: {', '.join(existing)}")
    counts = []
    for name, df in saved.items():
        write_report(df, f"{root}/{name}")
        counts.append((name, saved_row_count(spark, f"{root}/{name}")))
    return _counts(spark, counts)


def load_referee_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved referee_cards report, from every part file."""
    return read_report(spark, f"{out_dir.rstrip('/')}/{REFEREE_TABLE}", REFEREE_CARDS_SCHEMA)


def charts_from_saved(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three chart tables built from the saved report folders.

    Each folder is read whole and re-sorted before any cut, so the result
    does not depend on how many part files a folder has.
    """
    root = out_dir.rstrip("/")
    form = read_report(spark, f"{root}/{PERFORMANCE_TABLE}", SCORER_FORM_SCHEMA)
    accuracy = read_report(spark, f"{root}/{RATIO_TABLE}", SHOT_ACCURACY_SCHEMA)
    cards = read_report(spark, f"{root}/{REFEREE_TABLE}", REFEREE_CARDS_SCHEMA)
    return charts.chart_series(
        charts.top_scorers_chart(form),
        charts.top_shot_accuracy_chart(accuracy),
        charts.referee_card_series(cards),
    )


def choose_team(matches: DataFrame, preferred: str) -> DataFrame:
    """``preferred`` if it occurs in ``matches``, else the team with the most rows; one row."""
    return (
        matches.where(F.col("team").isNotNull())
        .groupBy("team")
        .count()
        .orderBy((F.col("team") == preferred).desc(), F.desc("count"), F.asc("team"))
        .limit(1)
        .select("team")
    )
