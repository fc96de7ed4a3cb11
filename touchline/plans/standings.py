"""Team standings and team-season figures.

All of these remove exact repeats first, because the delivered tables hold
some rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import distinct_match_pairs, drop_match_copies


def standings(results: DataFrame) -> DataFrame:
    """Won/drawn/lost, goals and points per (competition, season, team), with position.

    ``results`` holds one team-match row per result with non-null goals.
    Position orders the teams of a competition-season by points, goal
    difference and goals for (all descending), then name, so positions run
    1..n without ties.  The window only sees the aggregated rows, about ten
    per competition-season.
    """
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    table = results.groupBy("competition", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(~won & ~drawn).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    ).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    order = Window.partitionBy("competition", "season").orderBy(
        F.desc("points"),
        F.desc(F.col("goals_for") - F.col("goals_against")),
        F.desc("goals_for"),
        F.asc("team"),
    )
    return table.withColumn("position", F.row_number().over(order)).select(
        "competition", "season", "team", "position", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "points",
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Standings per competition and season from the distinct team-match rows with a score."""
    rows = drop_match_copies(matches).where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    return standings(rows)


LEAGUE_TABLE_SQL = """
WITH t AS (
  SELECT competition, season, team, count(*) AS played,
         count(*) FILTER (WHERE goals_for > goals_against) AS won,
         count(*) FILTER (WHERE goals_for = goals_against) AS drawn,
         count(*) FILTER (WHERE goals_for < goals_against) AS lost,
         CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM (SELECT DISTINCT * FROM match_sides)
  WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
  GROUP BY competition, season, team)
SELECT competition, season, team,
       CAST(row_number() OVER (PARTITION BY competition, season
            ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team ASC) AS INTEGER)
         AS position,
       played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM t
"""


def home_away_split(matches: DataFrame) -> DataFrame:
    """Per team, season and side: matches, goals and expected goals."""
    return drop_match_copies(matches).groupBy("competition", "season", "team", "side").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("xg_for").alias("xg_for"),
        F.sum("xg_against").alias("xg_against"),
    )


HOME_AWAY_SPLIT_SQL = """
SELECT competition, season, team, side, count(*) AS matches, CAST(sum(goals_for) AS BIGINT) AS goals_for,
       CAST(sum(goals_against) AS BIGINT) AS goals_against, sum(xg_for) AS xg_for, sum(xg_against) AS xg_against
FROM (SELECT DISTINCT * FROM match_sides) GROUP BY competition, season, team, side
"""


def xg_performance(matches: DataFrame) -> DataFrame:
    """How far a team's goals over a season lie above or below its expected goals, for and against."""
    complete = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    complete = complete & F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()
    sums = drop_match_copies(matches).where(complete).groupBy("competition", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("xg_for").alias("xg_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("xg_against").alias("xg_against"),
    )
    return sums.withColumn("attack_delta", F.col("goals_for") - F.col("xg_for")).withColumn(
        "defence_delta", F.col("xg_against") - F.col("goals_against")
    )


XG_PERFORMANCE_SQL = """
SELECT competition, season, team, count(*) AS matches, CAST(sum(goals_for) AS BIGINT) AS goals_for,
       sum(xg_for) AS xg_for, CAST(sum(goals_against) AS BIGINT) AS goals_against, sum(xg_against) AS xg_against,
       sum(goals_for) - sum(xg_for) AS attack_delta, sum(xg_against) - sum(goals_against) AS defence_delta
FROM (SELECT DISTINCT * FROM match_sides)
WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL AND xg_for IS NOT NULL AND xg_against IS NOT NULL
GROUP BY competition, season, team
"""


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record between every two teams that met, over all competitions and seasons.

    Goals are each row's own ``goals_for``; ``team_a`` is the smaller name.
    """
    pairs = distinct_match_pairs(matches).where(
        F.col("h_goals_for").isNotNull() & F.col("a_goals_for").isNotNull()
    )
    home_first = F.col("h_team") <= F.col("a_team")
    oriented = pairs.select(
        F.when(home_first, F.col("h_team")).otherwise(F.col("a_team")).alias("team_a"),
        F.when(home_first, F.col("a_team")).otherwise(F.col("h_team")).alias("team_b"),
        F.when(home_first, F.col("h_goals_for")).otherwise(F.col("a_goals_for")).alias("ga"),
        F.when(home_first, F.col("a_goals_for")).otherwise(F.col("h_goals_for")).alias("gb"),
    )
    return oriented.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("ga") < F.col("gb")).alias("wins_b"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("long").alias("goals_a"),
        F.sum("gb").cast("long").alias("goals_b"),
    )


HEAD_TO_HEAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_sides),
p AS (
  SELECT h.team AS home_team, a.team AS away_team, h.goals_for AS hg, a.goals_for AS ag
  FROM d h JOIN d a ON h.competition = a.competition AND h.kickoff = a.kickoff AND h.referee = a.referee
  WHERE h.side = 'h' AND a.side = 'a' AND h.goals_for IS NOT NULL AND a.goals_for IS NOT NULL),
o AS (
  SELECT CASE WHEN home_team <= away_team THEN home_team ELSE away_team END AS team_a, CASE WHEN home_team <= away_team THEN away_team ELSE home_team END AS team_b,
         CASE WHEN home_team <= away_team THEN hg ELSE ag END AS ga, CASE WHEN home_team <= away_team THEN ag ELSE hg END AS gb
  FROM p)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS wins_a,
       count(*) FILTER (WHERE ga < gb) AS wins_b, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM o GROUP BY team_a, team_b
"""


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Per team and season: matches, matches without conceding, and those at home."""
    clean = F.col("goals_against") == 0
    return (
        drop_match_copies(matches)
        .where(F.col("goals_against").isNotNull())
        .groupBy("competition", "season", "team")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(clean).alias("clean_sheets"),
            F.count_if(clean & (F.col("side") == "h")).alias("home_clean_sheets"),
        )
    )


CLEAN_SHEETS_SQL = """
SELECT competition, season, team, count(*) AS matches, count(*) FILTER (WHERE goals_against = 0) AS clean_sheets,
       count(*) FILTER (WHERE goals_against = 0 AND side = 'h') AS home_clean_sheets
FROM (SELECT DISTINCT * FROM match_sides) WHERE goals_against IS NOT NULL
GROUP BY competition, season, team
"""


def team_form_last5(matches: DataFrame) -> DataFrame:
    """Each team-match result beside the team's form over its last five matches in the competition.

    The frame is five rows wide, so each window row touches a bounded slice
    of its partition.
    """
    rows = drop_match_copies(matches).where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    result = (
        F.when(F.col("goals_for") > F.col("goals_against"), "W")
        .when(F.col("goals_for") == F.col("goals_against"), "D")
        .otherwise("L")
    )
    points = F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)
    last5 = (
        Window.partitionBy("competition", "team").orderBy("kickoff", "loaded_at").rowsBetween(-4, Window.currentRow)
    )
    return (
        rows.select("competition", "season", "team", "kickoff", "loaded_at", result.alias("result"))
        .withColumn("form", F.array_join(F.collect_list("result").over(last5), ""))
        .withColumn("points_last5", F.sum(points).over(last5).cast("int"))
    )


TEAM_FORM_LAST5_SQL = """
WITH r AS (
  SELECT competition, season, team, kickoff, loaded_at,
         CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result
  FROM (SELECT DISTINCT * FROM match_sides) WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL)
SELECT competition, season, team, kickoff, loaded_at, result,
       string_agg(result, '') OVER w AS form,
       CAST(sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS points_last5
FROM r
WINDOW w AS (PARTITION BY competition, team ORDER BY kickoff, loaded_at ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def _outcome_probabilities(home: F.Column, away: F.Column) -> F.Column:
    """P(home win), P(away win) and P(draw) for independent Poisson goals with means ``home`` and ``away``.

    One pass over goal counts: each side's running CDF multiplies the other
    side's probability of scoring exactly that many.  The counts run ten
    standard deviations and thirty goals past the larger mean, which leaves out
    less than 1e-15 whatever the means.  A mean that is not positive gives no goals.
    """
    zero = F.lit(0.0)
    home, away = F.greatest(home, zero), F.greatest(away, zero)
    larger = F.greatest(home, away)
    last = F.ceil(larger + 10 * F.sqrt(larger) + 30)
    never = F.lit(float("-inf"))
    log_home, log_away = F.coalesce(F.ln(home), never), F.coalesce(F.ln(away), never)
    start = F.struct(
        (-home).alias("log_h"), (-away).alias("log_a"), zero.alias("cdf_h"), zero.alias("cdf_a"),
        zero.alias("home"), zero.alias("away"), zero.alias("draw"),
    )

    def step(acc: F.Column, goals: F.Column) -> F.Column:
        h, a, log_next = F.exp(acc["log_h"]), F.exp(acc["log_a"]), F.ln(goals + 1.0)
        return F.struct(
            (acc["log_h"] + log_home - log_next).alias("log_h"),
            (acc["log_a"] + log_away - log_next).alias("log_a"),
            (acc["cdf_h"] + h).alias("cdf_h"),
            (acc["cdf_a"] + a).alias("cdf_a"),
            (acc["home"] + h * acc["cdf_a"]).alias("home"),
            (acc["away"] + a * acc["cdf_h"]).alias("away"),
            (acc["draw"] + h * a).alias("draw"),
        )

    return F.aggregate(F.sequence(F.lit(0).cast("long"), last), start, step)


def expected_points_table(matches: DataFrame) -> DataFrame:
    """Per team and season: points won beside the points its chances were worth.

    Matches are distinct home and away rows of equal competition, kickoff
    and non-null referee with both scores and both xG values.  Each side's
    goals are taken as independent Poisson counts with mean its own xG, so
    a match is worth 3 P(win) + P(draw) in expected points.  The sums over
    goal counts are array expressions evaluated per match in one pass, so
    no row is multiplied.
    """
    pairs = distinct_match_pairs(matches).where(
        F.col("h_goals_for").isNotNull() & F.col("a_goals_for").isNotNull()
        & F.col("h_xg_for").isNotNull() & F.col("a_xg_for").isNotNull()
    )
    probs = pairs.select(
        "competition", F.col("h_season").alias("season"),
        F.col("h_team").alias("home_team"), F.col("a_team").alias("away_team"),
        F.col("h_goals_for").alias("hg"), F.col("a_goals_for").alias("ag"),
        _outcome_probabilities(F.col("h_xg_for").cast("double"), F.col("a_xg_for").cast("double")).alias("o"),
    ).select(
        "competition", "season", "home_team", "away_team", "hg", "ag",
        F.col("o.home").alias("p_home"), F.col("o.away").alias("p_away"), F.col("o.draw").alias("p_draw"),
    )

    def points(goals: F.Column, conceded: F.Column) -> F.Column:
        return F.when(goals > conceded, 3).when(goals == conceded, 1).otherwise(0)

    sides = probs.select(
        "competition", "season",
        F.explode(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    points(F.col("hg"), F.col("ag")).alias("points"),
                    (3 * F.col("p_home") + F.col("p_draw")).alias("expected_points"),
                ),
                F.struct(
                    F.col("away_team").alias("team"),
                    points(F.col("ag"), F.col("hg")).alias("points"),
                    (3 * F.col("p_away") + F.col("p_draw")).alias("expected_points"),
                ),
            )
        ).alias("s"),
    )
    return (
        sides.groupBy("competition", "season", "s.team")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("s.points").cast("long").alias("points"),
            F.sum("s.expected_points").alias("expected_points"),
        )
        .withColumn("points_above_expected", F.col("points") - F.col("expected_points"))
    )


def home_advantage_by_competition(matches: DataFrame) -> DataFrame:
    """Per competition and season: how often the home side won, drew or lost, and goals at each end.

    Matches are distinct home and away rows of equal competition, kickoff
    and non-null referee with both scores; goals are each row's own
    ``goals_for``.  Rates are shares of those matches.
    """
    games = distinct_match_pairs(matches).where(
        F.col("h_goals_for").isNotNull() & F.col("a_goals_for").isNotNull()
    )
    home, away = F.col("h_goals_for"), F.col("a_goals_for")
    totals = games.groupBy("competition", F.col("h_season").alias("season")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(home > away).alias("home_wins"),
        F.count_if(home == away).alias("draws"),
        F.count_if(home < away).alias("away_wins"),
        F.sum(home).cast("long").alias("home_goals"),
        F.sum(away).cast("long").alias("away_goals"),
    )
    n = F.col("matches").cast("double")
    return totals.select(
        "competition", "season", "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / n).alias("home_win_rate"),
        (F.col("draws") / n).alias("draw_rate"),
        (F.col("away_wins") / n).alias("away_win_rate"),
        (F.col("home_goals") / n).alias("home_goals_per_match"),
        (F.col("away_goals") / n).alias("away_goals_per_match"),
    )


HOME_ADVANTAGE_BY_COMPETITION_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_sides),
g AS (
  SELECT h.competition, h.season, h.goals_for AS hg, a.goals_for AS ag
  FROM d h JOIN d a ON h.competition = a.competition AND h.kickoff = a.kickoff AND h.referee = a.referee
  WHERE h.side = 'h' AND a.side = 'a' AND h.goals_for IS NOT NULL AND a.goals_for IS NOT NULL),
t AS (
  SELECT competition, season, count(*) AS matches, count(*) FILTER (WHERE hg > ag) AS home_wins,
         count(*) FILTER (WHERE hg = ag) AS draws, count(*) FILTER (WHERE hg < ag) AS away_wins,
         CAST(sum(hg) AS BIGINT) AS home_goals, CAST(sum(ag) AS BIGINT) AS away_goals
  FROM g GROUP BY competition, season)
SELECT competition, season, matches, home_wins, draws, away_wins,
       home_wins / matches AS home_win_rate, draws / matches AS draw_rate, away_wins / matches AS away_win_rate,
       home_goals / matches AS home_goals_per_match, away_goals / matches AS away_goals_per_match
FROM t
"""
