"""Player figures over seasons and careers, on the latest delivered appearances.

Every report here starts from :func:`~touchline.plans.quality.latest_appearances`:
per player and kickoff the row delivered last, so re-sent corrections
replace what they correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import top_n_per_group
from touchline.operators.runs import numbered_runs, runs
from touchline.plans.quality import latest_appearances

# Latest rows as SQL: the delivered row with the greatest loaded_at per
# (player_id, kickoff), copies counted once.
LATEST_SQL = """
l AS (SELECT DISTINCT * FROM appearances
      QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY player_id, kickoff))
"""


def player_season_totals(players: DataFrame) -> DataFrame:
    """Per season and player: the season's latest name, appearances, minutes, goals, assists and cards.

    The name is the one on the player's last delivered row of the season,
    ties broken by the smallest name, chosen by ``min_by`` over
    (newest first, name) inside the same aggregate.
    """
    latest = latest_appearances(players)
    newest_name = F.min_by("player", F.struct(-F.unix_micros("loaded_at"), F.col("player")))
    return latest.groupBy("season", "player_id").agg(
        newest_name.alias("player"),
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("minutes") > 0).alias("played"),
        F.sum("minutes").cast("long").alias("minutes"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("yellows").cast("long").alias("yellows"),
        F.sum("reds").cast("long").alias("reds"),
    ).select("season", "player_id", "player", "listed", "played", "minutes", "goals", "assists", "yellows", "reds")


PLAYER_SEASON_TOTALS_SQL = "WITH " + LATEST_SQL + """
SELECT season, player_id, arg_min(player, struct_pack(a := -epoch_us(loaded_at), b := player)) AS player,
       count(*) AS listed, count(*) FILTER (WHERE minutes > 0) AS played,
       CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(yellows) AS BIGINT) AS yellows,
       CAST(sum(reds) AS BIGINT) AS reds
FROM l GROUP BY season, player_id
"""


def goals_per_90(players: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Goals per ninety minutes of every player with at least ``min_minutes`` minutes."""
    totals = latest_appearances(players).groupBy("player_id").agg(
        F.sum("minutes").cast("long").alias("minutes"), F.sum("goals").cast("long").alias("goals")
    )
    return totals.where(F.col("minutes") >= min_minutes).withColumn(
        "goals_per_90", F.col("goals") * 90.0 / F.col("minutes")
    )


GOALS_PER_90_SQL = "WITH " + LATEST_SQL + """
SELECT player_id, minutes, goals, goals * 90.0 / minutes AS goals_per_90 FROM (
  SELECT player_id, CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals
  FROM l GROUP BY player_id)
WHERE minutes >= 900
"""


def scoring_streaks(players: DataFrame) -> DataFrame:
    """Each player's longest run of consecutive played matches with a goal.

    Gaps and islands: among a player's played matches ordered by kickoff, a
    scoring match's position minus its position among scoring matches is
    constant along a run.  Runs are then summarised per player; the earliest
    of several longest runs is reported.
    """
    played = latest_appearances(players).where(F.col("minutes") > 0)
    numbered = numbered_runs(played, ["player_id"], "kickoff", F.col("goals") > 0)
    best = runs(numbered, ["player_id"], "kickoff").groupBy("player_id").agg(
        F.max("length").alias("longest"),
        F.min_by(F.struct("start", "end"), F.struct(-F.col("length"), F.col("start"))).alias("_best"),
    )
    counts = played.groupBy("player_id").agg(F.count(F.lit(1)).alias("played"))
    return counts.join(best, "player_id", "left").select(
        "player_id",
        "played",
        F.coalesce(F.col("longest"), F.lit(0)).cast("long").alias("longest"),
        F.col("_best.start").alias("streak_start"),
        F.col("_best.end").alias("streak_end"),
    )


SCORING_STREAKS_SQL = "WITH " + LATEST_SQL + """,
p AS (SELECT player_id, kickoff, coalesce(goals > 0, false) AS s FROM l WHERE minutes > 0),
n AS (SELECT player_id, kickoff, s,
             row_number() OVER (PARTITION BY player_id ORDER BY kickoff)
             - row_number() OVER (PARTITION BY player_id, s ORDER BY kickoff) AS run FROM p),
r AS (SELECT player_id, run, count(*) AS len, min(kickoff) AS st, max(kickoff) AS en FROM n WHERE s
      GROUP BY player_id, run),
b AS (SELECT player_id, len, st, en FROM r
      QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY len DESC, st ASC) = 1),
c AS (SELECT player_id, count(*) AS played FROM p GROUP BY player_id)
SELECT c.player_id, c.played, coalesce(b.len, 0) AS longest, b.st AS streak_start, b.en AS streak_end
FROM c LEFT JOIN b ON c.player_id = b.player_id
"""


def cumulative_goals(players: DataFrame) -> DataFrame:
    """Running goal totals per player through each season, gameweek by gameweek.

    Goals are summed per gameweek before the running sum, so the window sees
    at most one row per gameweek of a player's season.
    """
    per_week = (
        latest_appearances(players)
        .where(F.col("gameweek").isNotNull())
        .groupBy("season", "player_id", "gameweek")
        .agg(F.sum(F.coalesce(F.col("goals"), F.lit(0))).cast("long").alias("goals"))
    )
    running = Window.partitionBy("season", "player_id").orderBy("gameweek").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_week.withColumn("cumulative_goals", F.sum("goals").over(running))


CUMULATIVE_GOALS_SQL = "WITH " + LATEST_SQL + """,
w AS (SELECT season, player_id, gameweek, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals
      FROM l WHERE gameweek IS NOT NULL GROUP BY season, player_id, gameweek)
SELECT season, player_id, gameweek, goals,
       CAST(sum(goals) OVER (PARTITION BY season, player_id ORDER BY gameweek) AS BIGINT) AS cumulative_goals
FROM w
"""


def top_creators_per_team(players: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most creative players of each team in each season.

    Creativity is summed per player first, as a decimal so that equal totals
    stay equal whatever order the values are added in; the ``row_number() <= n`` filter
    lets Spark keep only the first ``n`` per team in each task before the
    shuffle, so a team present in every competition does not gather all its
    players in one place.
    """
    totals = (
        latest_appearances(players)
        .groupBy("season", "team", "player_id")
        .agg(F.coalesce(F.sum(F.col("creativity").cast("decimal(38,10)")).cast("double"), F.lit(0.0)).alias("total"))
    )
    top = top_n_per_group(totals, ["season", "team"], [F.desc("total"), F.asc("player_id")], n)
    return top.select("season", "team", F.col("rank").cast("int").alias("rank"), "player_id", "total")


TOP_CREATORS_PER_TEAM_SQL = "WITH " + LATEST_SQL + """,
t AS (SELECT season, team, player_id,
             coalesce(CAST(sum(CAST(creativity AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS total FROM l
      GROUP BY season, team, player_id)
SELECT season, team, rank, player_id, total FROM (
  SELECT season, team, player_id, total,
         CAST(row_number() OVER (PARTITION BY season, team ORDER BY total DESC, player_id ASC) AS INTEGER) AS rank
  FROM t)
WHERE rank <= 3
"""


def player_team_moves(players: DataFrame) -> DataFrame:
    """Moves of a player between teams from one match to the next within a competition-season."""
    ordered = Window.partitionBy("competition", "season", "player_id").orderBy("kickoff")
    rows = latest_appearances(players).select(
        "competition", "season", "player_id", "kickoff", "team", F.lag("team").over(ordered).alias("from_team")
    )
    return rows.where(F.col("from_team").isNotNull() & ~F.col("from_team").eqNullSafe(F.col("team"))).select(
        "competition", "season", "player_id", F.col("kickoff").alias("first_kickoff"), "from_team",
        F.col("team").alias("to_team"),
    )


PLAYER_TEAM_MOVES_SQL = "WITH " + LATEST_SQL + """
SELECT competition, season, player_id, first_kickoff, from_team, to_team FROM (
  SELECT competition, season, player_id, kickoff AS first_kickoff, team AS to_team,
         lag(team) OVER (PARTITION BY competition, season, player_id ORDER BY kickoff) AS from_team
  FROM l)
WHERE from_team IS NOT NULL AND from_team IS DISTINCT FROM to_team
"""


def season_goal_rollup(players: DataFrame) -> DataFrame:
    """Goals and rows rolled up from team to competition-season, competition and grand total.

    ``level`` is 3 for a team row down to 0 for the grand total; columns not
    grouped at a level are null.  One ``rollup`` computes every level from a
    single partial aggregate.
    """
    level = 3 - (F.grouping("competition") + F.grouping("season") + F.grouping("team"))
    return (
        latest_appearances(players)
        .rollup("competition", "season", "team")
        .agg(F.sum("goals").cast("long").alias("goals"), F.count(F.lit(1)).alias("rows"), level.alias("level"))
        .select(F.col("level").cast("int").alias("level"), "competition", "season", "team", "goals", "rows")
    )


SEASON_GOAL_ROLLUP_SQL = "WITH " + LATEST_SQL + """
SELECT CAST(3 - (grouping(competition) + grouping(season) + grouping(team)) AS INTEGER) AS level,
       competition, season, team, CAST(sum(goals) AS BIGINT) AS goals, count(*) AS rows
FROM l GROUP BY ROLLUP (competition, season, team)
"""


def discipline_by_opponent(players: DataFrame) -> DataFrame:
    """Cards each team's players received, split by opponent."""
    return (
        latest_appearances(players)
        .groupBy("team", "opponent")
        .agg(
            F.count_distinct("kickoff").alias("matches"),
            F.sum("yellows").cast("long").alias("yellows"),
            F.sum("reds").cast("long").alias("reds"),
            F.count_distinct(F.when(F.col("yellows") > 0, F.col("player_id"))).alias("players_booked"),
        )
    )


DISCIPLINE_BY_OPPONENT_SQL = "WITH " + LATEST_SQL + """
SELECT team, opponent, count(DISTINCT kickoff) AS matches, CAST(sum(yellows) AS BIGINT) AS yellows,
       CAST(sum(reds) AS BIGINT) AS reds, count(DISTINCT CASE WHEN yellows > 0 THEN player_id END) AS players_booked
FROM l GROUP BY team, opponent
"""


def minutes_share(players: DataFrame) -> DataFrame:
    """Each player's share of the team's minutes in a competition-season."""
    per_player = (
        latest_appearances(players)
        .groupBy("competition", "season", "team", "player_id")
        .agg(F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"))
    )
    team_minutes = F.sum("minutes").over(Window.partitionBy("competition", "season", "team"))
    return per_player.withColumn("share", F.try_divide(F.col("minutes").cast("double"), team_minutes))


MINUTES_SHARE_SQL = "WITH " + LATEST_SQL + """,
p AS (SELECT competition, season, team, player_id, CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes
      FROM l GROUP BY competition, season, team, player_id)
SELECT competition, season, team, player_id, minutes,
       minutes / nullif(sum(minutes) OVER (PARTITION BY competition, season, team), 0) AS share
FROM p
"""


def player_availability(players: DataFrame, matches: DataFrame, start_minutes: int = 60) -> DataFrame:
    """How often each player was listed, played and started for a team, against the team's matches.

    Per (competition, season, team as written, player_id) over the latest
    appearances: ``listed`` rows, ``played`` (minutes > 0) and ``started``
    (minutes >= ``start_minutes``).  ``team_matches`` counts the team's
    distinct kickoffs in ``match_sides`` for that competition-season; the
    shares divide by it and are null when the team has no match rows there
    (a misspelled team name, for instance).  Both sides are aggregated
    before the join, so the join sees one row per player and one per team.
    """
    per_player = (
        latest_appearances(players)
        .groupBy("competition", "season", "team", "player_id")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(F.col("minutes") > 0).alias("played"),
            F.count_if(F.col("minutes") >= start_minutes).alias("started"),
        )
    )
    per_team = matches.groupBy("competition", "season", "team").agg(
        F.count_distinct("kickoff").alias("team_matches")
    )
    joined = per_player.join(per_team, ["competition", "season", "team"], "left")
    return joined.select(
        "competition", "season", "team", "player_id", "team_matches", "listed", "played", "started",
        _share("listed").alias("listed_share"), _share("started").alias("started_share"),
    )


def _share(count: str) -> F.Column:
    return F.try_divide(F.col(count).cast("double"), F.col("team_matches"))


PLAYER_AVAILABILITY_SQL = "WITH " + LATEST_SQL + """,
p AS (SELECT competition, season, team, player_id, count(*) AS listed,
             count(*) FILTER (WHERE minutes > 0) AS played, count(*) FILTER (WHERE minutes >= 60) AS started
      FROM l GROUP BY competition, season, team, player_id),
t AS (SELECT competition, season, team, count(DISTINCT kickoff) AS team_matches
      FROM match_sides GROUP BY competition, season, team)
SELECT p.competition, p.season, p.team, p.player_id, t.team_matches, p.listed, p.played, p.started,
       p.listed / t.team_matches AS listed_share, p.started / t.team_matches AS started_share
FROM p LEFT JOIN t ON p.competition = t.competition AND p.season = t.season AND p.team = t.team
"""


def player_discipline_streaks(players: DataFrame) -> DataFrame:
    """Each player's runs of consecutive played matches with a card, and matches since the last card.

    On the latest appearances with minutes played, ordered by kickoff, a
    match is carded when yellows + reds > 0 (a null count makes it not
    carded).  Per player: ``played``, ``carded`` matches, ``longest_run`` of
    consecutive carded matches, ``current_run`` (the run ending at the
    player's last match, 0 if it had no card), ``matches_since_card``
    (played matches after the last carded one; null if never carded) and
    ``last_card`` (its kickoff).  Runs use the same gaps-and-islands
    numbering as :func:`scoring_streaks`, partitioned by player only.
    """
    played = latest_appearances(players).where(F.col("minutes") > 0)
    numbered = numbered_runs(played, ["player_id"], "kickoff", (F.col("yellows") + F.col("reds")) > 0)
    carded_runs = runs(numbered, ["player_id"], "kickoff")
    per_player = numbered.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if("_flag").alias("carded"),
        F.max("_n").alias("_last_n"),
    )
    per_run = carded_runs.groupBy("player_id").agg(
        F.max("length").alias("longest_run"),
        F.max_by(F.struct("length", "last_n", "end"), F.col("last_n")).alias("_latest"),
    )
    joined = per_player.join(per_run, "player_id", "left")
    latest_run_is_current = F.col("_latest.last_n") == F.col("_last_n")
    return joined.select(
        "player_id",
        "played",
        "carded",
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"),
        F.when(latest_run_is_current, F.col("_latest.length")).otherwise(F.lit(0)).cast("long").alias("current_run"),
        (F.col("_last_n") - F.col("_latest.last_n")).cast("long").alias("matches_since_card"),
        F.col("_latest.end").alias("last_card"),
    )


PLAYER_DISCIPLINE_STREAKS_SQL = "WITH " + LATEST_SQL + """,
p AS (SELECT player_id, kickoff, coalesce(yellows + reds > 0, false) AS c FROM l WHERE minutes > 0),
n AS (SELECT player_id, kickoff, c, row_number() OVER (PARTITION BY player_id ORDER BY kickoff) AS k,
             row_number() OVER (PARTITION BY player_id ORDER BY kickoff)
             - row_number() OVER (PARTITION BY player_id, c ORDER BY kickoff) AS run FROM p),
r AS (SELECT player_id, run, count(*) AS len, max(k) AS last_k, max(kickoff) AS en FROM n WHERE c
      GROUP BY player_id, run),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY last_k DESC) = 1),
best AS (SELECT player_id, max(len) AS longest FROM r GROUP BY player_id),
t AS (SELECT player_id, count(*) AS played, count(*) FILTER (WHERE c) AS carded, max(k) AS last_k
      FROM n GROUP BY player_id)
SELECT t.player_id, t.played, t.carded, coalesce(best.longest, 0) AS longest_run,
       CASE WHEN latest.last_k = t.last_k THEN latest.len ELSE 0 END AS current_run,
       t.last_k - latest.last_k AS matches_since_card, latest.en AS last_card
FROM t LEFT JOIN best ON t.player_id = best.player_id LEFT JOIN latest ON t.player_id = latest.player_id
"""
