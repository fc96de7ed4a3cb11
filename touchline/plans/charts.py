"""Chart-ready tables shaped from reports.

The charts themselves are drawn elsewhere; these functions only cut and
relabel report rows.  Each sorts under a total order before limiting, so the
rows kept do not depend on how the report was partitioned or saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_scorers_chart(scorer_form: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a scorer_form report, values rounded half to even.

    Rows are ordered by goals (most first), then name by code point, then
    creativity (nulls last), limited, and only then rounded, so creativity is
    rounded twice.  ``orderBy().limit()`` plans as a distributed top-k.
    """
    top = scorer_form.orderBy(F.desc_nulls_last("goals"), F.asc("player"), F.asc_nulls_last("creativity")).limit(n)
    return top.select(
        "player",
        F.bround("goals", 0).cast("long").alias("goals"),
        F.bround("creativity", 0).cast("long").alias("creativity"),
    )


TOP_SCORERS_CHART_SQL = """
WITH f AS (
  SELECT player, CAST(sum(goals) AS BIGINT) AS goals,
         CAST(round(CAST(avg(creativity) AS DECIMAL(38,12)), 2) AS DOUBLE) AS creativity
  FROM appearances WHERE gameweek BETWEEN 1 AND 17 AND goals > 0
  GROUP BY player_id, player),
t AS (SELECT * FROM f ORDER BY goals DESC NULLS LAST, player ASC, creativity ASC NULLS LAST LIMIT 20)
SELECT player, CAST(round_even(goals, 0) AS BIGINT) AS goals,
       CAST(round_even(creativity, 0) AS BIGINT) AS creativity
FROM t
"""


def top_shot_accuracy_chart(shot_accuracy: DataFrame, n: int = 20) -> DataFrame:
    """Team and both on-target ratios of the first ``n`` teams by home ratio."""
    return (
        shot_accuracy.orderBy(F.desc_nulls_last("ratio_home"), F.asc("team"))
        .limit(n)
        .select("team", "ratio_home", "ratio_away")
    )


TOP_SHOT_ACCURACY_CHART_SQL = """
WITH h AS (
  SELECT team, sum(home_shots) AS s, sum(home_shots_on_target) AS t
  FROM match_sides WHERE side = 'h' AND team IS NOT NULL GROUP BY team),
a AS (
  SELECT team, sum(home_shots) AS s, sum(home_shots_on_target) AS t
  FROM match_sides WHERE side = 'a' AND team IS NOT NULL GROUP BY team),
r AS (
  SELECT h.team,
    CAST(round(CAST(h.t / nullif(h.s, 0) AS DECIMAL(38,12)), 3) AS DOUBLE) AS ratio_home,
    CAST(round(CAST(a.t / nullif(a.s, 0) AS DECIMAL(38,12)), 3) AS DOUBLE) AS ratio_away
  FROM h JOIN a ON h.team = a.team)
SELECT team, ratio_home, ratio_away FROM r ORDER BY ratio_home DESC NULLS LAST, team ASC LIMIT 20
"""


def referee_card_series(referee_cards: DataFrame) -> DataFrame:
    """Every referee's card total relabelled for plotting; nothing is cut."""
    return referee_cards.select(F.col("referee").alias("label"), "cards")


REFEREE_CARD_SERIES_SQL = """
SELECT referee AS label,
       CAST(sum(CAST(home_reds AS BIGINT) + home_yellows + away_yellows + away_reds) AS BIGINT) AS cards
FROM match_sides GROUP BY referee
"""


def chart_series(top_scorers: DataFrame, top_shots: DataFrame, referee_series: DataFrame) -> DataFrame:
    """The three chart tables in one long table: chart, label, first, second."""
    return (
        top_scorers.select(
            F.lit("top_scorers").alias("chart"),
            F.col("player").alias("label"),
            F.col("goals").cast("double").alias("first"),
            F.col("creativity").cast("double").alias("second"),
        )
        .unionByName(
            top_shots.select(
                F.lit("shot_accuracy").alias("chart"),
                F.col("team").alias("label"),
                F.col("ratio_home").cast("double").alias("first"),
                F.col("ratio_away").cast("double").alias("second"),
            )
        )
        .unionByName(
            referee_series.select(
                F.lit("referee_cards").alias("chart"),
                "label",
                F.col("cards").cast("double").alias("first"),
                F.lit(None).cast("double").alias("second"),
            )
        )
    )
