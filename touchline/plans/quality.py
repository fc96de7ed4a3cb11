"""Data-quality checks on delivered tables.

Matches have no id, appearances can arrive twice or be re-sent, names can be
misspelled and uploads can be sent again.  These reports find each kind of
problem so it can be fixed at the source or handled downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import distinct_match_pairs, drop_appearance_copies, drop_match_copies, latest_per_key
from touchline.plans.matches import VENUE_COLUMNS


def latest_appearances(players: DataFrame) -> DataFrame:
    """Per (player_id, kickoff), the delivered row with the greatest ``loaded_at``."""
    return latest_per_key(players, ["player_id", "kickoff"], "loaded_at")


LATEST_APPEARANCES_SQL = """
SELECT DISTINCT * FROM appearances
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY player_id, kickoff)
"""

DEDUPE_MATCH_SIDES_SQL = "SELECT DISTINCT * FROM match_sides"
DEDUPE_APPEARANCES_SQL = "SELECT DISTINCT * FROM appearances"


def ambiguous_match_keys(matches: DataFrame) -> DataFrame:
    """Kickoff and referee combinations with several home or several away rows.

    Pairing by kickoff and referee multiplies such rows; ``pairs`` is how many
    pairs the combination yields.
    """
    keyed = matches.where(F.col("kickoff").isNotNull() & F.col("referee").isNotNull())
    counts = keyed.groupBy("kickoff", "referee").agg(
        F.count_if(F.col("side") == "h").alias("home_rows"),
        F.count_if(F.col("side") == "a").alias("away_rows"),
    )
    return counts.where((F.col("home_rows") > 1) | (F.col("away_rows") > 1)).withColumn(
        "pairs", F.col("home_rows") * F.col("away_rows")
    )


AMBIGUOUS_MATCH_KEYS_SQL = """
SELECT kickoff, referee, home_rows, away_rows, home_rows * away_rows AS pairs FROM (
  SELECT kickoff, referee, count(*) FILTER (WHERE side = 'h') AS home_rows,
         count(*) FILTER (WHERE side = 'a') AS away_rows
  FROM match_sides WHERE kickoff IS NOT NULL AND referee IS NOT NULL GROUP BY kickoff, referee)
WHERE home_rows > 1 OR away_rows > 1
"""

# Home-row column compared with the away-row column that should hold the same figure.
CONFLICT_FIELDS = [(c, c) for c in VENUE_COLUMNS] + [
    ("goals_for", "goals_against"),
    ("goals_against", "goals_for"),
    ("xg_for", "xg_against"),
    ("xg_against", "xg_for"),
]


def match_side_conflicts(matches: DataFrame) -> DataFrame:
    """One row per match and shared figure on which its two rows disagree.

    Venue columns are compared with the same column, goals and xG crosswise.
    Null agrees with null and disagrees with a value.
    """
    pairs = distinct_match_pairs(matches)
    checks = F.array(
        *[
            F.struct(
                F.lit(home).alias("field"),
                F.col("h_" + home).cast("double").alias("home_value"),
                F.col("a_" + away).cast("double").alias("away_value"),
            )
            for home, away in CONFLICT_FIELDS
        ]
    )
    exploded = pairs.select(
        "competition", "kickoff", "referee",
        F.col("h_team").alias("home_team"), F.col("a_team").alias("away_team"),
        F.explode(checks).alias("c"),
    )
    return exploded.where(~F.col("c.home_value").eqNullSafe(F.col("c.away_value"))).select(
        "competition", "kickoff", "referee", "home_team", "away_team", "c.field", "c.home_value", "c.away_value"
    )


MATCH_SIDE_CONFLICTS_SQL = "WITH d AS (SELECT DISTINCT * FROM match_sides), p AS (\n" + """
  SELECT h.competition, h.kickoff, h.referee, h.team AS home_team, a.team AS away_team,
""" + ",\n".join(
    f"    CAST(h.{home} AS DOUBLE) AS h_{home}, CAST(a.{away} AS DOUBLE) AS a_{home}"
    for home, away in CONFLICT_FIELDS
) + """
  FROM d h JOIN d a ON h.competition = a.competition AND h.kickoff = a.kickoff AND h.referee = a.referee
  WHERE h.side = 'h' AND a.side = 'a')
""" + "\nUNION ALL\n".join(
    f"SELECT competition, kickoff, referee, home_team, away_team, '{home}' AS field, "
    f"h_{home} AS home_value, a_{home} AS away_value FROM p WHERE h_{home} IS DISTINCT FROM a_{home}"
    for home, _ in CONFLICT_FIELDS
)

UNPAIRED_COLUMNS = ["competition", "season", "team", "side", "kickoff", "referee", "loaded_at"]


def unpaired_match_sides(matches: DataFrame) -> DataFrame:
    """Distinct team-match rows with no row of the other side for the same match.

    The other side must have equal competition, kickoff and referee; a row
    with a null referee is always unpaired.  Written as an anti join against
    the distinct keys of each side.
    """
    distinct = drop_match_copies(matches)
    keys = distinct.where(F.col("side").isin("h", "a")).select(
        "competition", "kickoff", "referee",
        F.when(F.col("side") == "h", "a").otherwise("h").alias("side"),
    ).distinct()
    return distinct.join(keys, ["competition", "kickoff", "referee", "side"], "left_anti").select(*UNPAIRED_COLUMNS)


UNPAIRED_MATCH_SIDES_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_sides)
SELECT competition, season, team, side, kickoff, referee, loaded_at FROM d x
WHERE NOT EXISTS (
  SELECT 1 FROM d y WHERE y.competition = x.competition AND y.kickoff = x.kickoff AND y.referee = x.referee
    AND ((x.side = 'h' AND y.side = 'a') OR (x.side = 'a' AND y.side = 'h')))
"""


def orphan_appearances(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct player rows that match no team-match row by competition, team and kickoff."""
    keys = matches.select("competition", "team", "kickoff").distinct()
    orphans = players.join(keys, ["competition", "team", "kickoff"], "left_anti")
    # Copies share their match, so only the few orphans need comparing.
    return drop_appearance_copies(orphans).select("player_id", "kickoff", "loaded_at", "team", "opponent", "competition")


ORPHAN_APPEARANCES_SQL = """
SELECT player_id, kickoff, loaded_at, team, opponent, competition FROM (SELECT DISTINCT * FROM appearances) p
WHERE NOT EXISTS (SELECT 1 FROM match_sides m
                  WHERE m.competition = p.competition AND m.team = p.team AND m.kickoff = p.kickoff)
"""


def player_name_variants(players: DataFrame) -> DataFrame:
    """Player ids delivered under more than one spelling, with each spelling's row count."""
    spellings = players.groupBy("player_id", "player").agg(F.count(F.lit(1)).alias("rows"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    return spellings.withColumn("_n", variants).where(F.col("_n") >= 2).drop("_n")


PLAYER_NAME_VARIANTS_SQL = """
SELECT player_id, player, count(*) AS rows FROM appearances
WHERE player_id IN (SELECT player_id FROM appearances GROUP BY player_id HAVING count(DISTINCT player) >= 2)
GROUP BY player_id, player
"""


def canonical_name(name: F.Column) -> F.Column:
    """A name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def team_name_variants(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Team names written in several ways that differ only in case or surrounding space.

    Spellings are counted per column first, so only one row per spelling
    and column reaches the union.
    """
    counted = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
        for df, c in ((players, "team"), (players, "opponent"), (matches, "team"))
    ]
    union = counted[0].unionByName(counted[1]).unionByName(counted[2])
    spellings = union.groupBy("spelling").agg(F.sum("rows").alias("rows")).withColumn(
        "canonical", canonical_name(F.col("spelling"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return spellings.withColumn("_n", variants).where(F.col("_n") >= 2).select("canonical", "spelling", "rows")


def _players_per_row(players: DataFrame) -> DataFrame:
    latest = latest_appearances(players)
    return latest.groupBy("competition", "team", "kickoff").agg(
        F.sum("yellows").cast("long").alias("player_yellows"),
        F.sum("goals").cast("long").alias("player_goals"),
        F.count(F.lit(1)).alias("listed"),
    )


def card_reconciliation(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Team rows whose yellow cards differ from the sum over their players' latest rows.

    Null and a value differ; null and null agree.
    """
    rows = drop_match_copies(matches)
    joined = rows.join(_players_per_row(players), ["competition", "team", "kickoff"], "left")
    team_yellows = (
        F.when(F.col("side") == "h", F.col("home_yellows")).when(F.col("side") == "a", F.col("away_yellows"))
    )
    return (
        joined.select("competition", "team", "side", "kickoff", team_yellows.alias("team_yellows"), "player_yellows")
        .where(~F.col("team_yellows").cast("long").eqNullSafe(F.col("player_yellows")))
    )


_LATEST_SQL = """
l AS (SELECT DISTINCT * FROM appearances
      QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY player_id, kickoff)),
agg AS (SELECT competition, team, kickoff, CAST(sum(yellows) AS BIGINT) AS player_yellows,
               CAST(sum(goals) AS BIGINT) AS player_goals, count(*) AS listed
        FROM l GROUP BY competition, team, kickoff),
d AS (SELECT DISTINCT * FROM match_sides)
"""

CARD_RECONCILIATION_SQL = "WITH " + _LATEST_SQL + """
SELECT * FROM (
  SELECT d.competition, d.team, d.side, d.kickoff,
         CASE WHEN d.side = 'h' THEN d.home_yellows WHEN d.side = 'a' THEN d.away_yellows END AS team_yellows,
         agg.player_yellows
  FROM d LEFT JOIN agg ON d.competition = agg.competition AND d.team = agg.team AND d.kickoff = agg.kickoff)
WHERE team_yellows IS DISTINCT FROM player_yellows
"""


def goal_reconciliation(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Team rows without player rows, or whose players are credited with more goals than the team scored."""
    rows = drop_match_copies(matches)
    joined = rows.join(_players_per_row(players), ["competition", "team", "kickoff"], "left")
    flagged = F.col("player_goals").isNull() | (
        F.col("goals_for").isNotNull() & (F.col("goals_for") < F.col("player_goals"))
    )
    return joined.where(flagged).select(
        "competition", "team", "kickoff", "goals_for", "player_goals",
        F.coalesce(F.col("listed"), F.lit(0)).alias("listed"),
    )


GOAL_RECONCILIATION_SQL = "WITH " + _LATEST_SQL + """
SELECT d.competition, d.team, d.kickoff, d.goals_for, agg.player_goals, coalesce(agg.listed, 0) AS listed
FROM d LEFT JOIN agg ON d.competition = agg.competition AND d.team = agg.team AND d.kickoff = agg.kickoff
WHERE agg.player_goals IS NULL OR (d.goals_for IS NOT NULL AND d.goals_for < agg.player_goals)
"""


def arrival_lateness(matches: DataFrame) -> DataFrame:
    """Per competition and season: rows, rows that arrived over 3 days late, and the longest delay in hours."""
    rows = drop_match_copies(matches)
    delay = F.unix_micros("loaded_at") - F.unix_micros("kickoff")
    return rows.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 3 * 86_400_000_000).alias("late_rows"),
        (F.max(delay) / 3_600_000_000.0).alias("max_delay_hours"),
    )


ARRIVAL_LATENESS_SQL = """
SELECT competition, season, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(kickoff) > 3 * 86400000000) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(kickoff)) / 3600000000.0 AS max_delay_hours
FROM (SELECT DISTINCT * FROM match_sides) GROUP BY competition, season
"""


def _file_digests(uploads: DataFrame) -> DataFrame:
    """Per file: line count, two order-aware content digests and arrival time.

    Digests are sums of per-line hashes of (line number, text), computed as
    a partial aggregate, so no file's lines are ever gathered in one place.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    return uploads.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("d1"),
        F.sum(h2).alias("d2"),
        F.min("received_at").alias("received_at"),
    )


def duplicate_files(uploads: DataFrame, source: str) -> DataFrame:
    """Files whose lines equal, line for line, those of a file sent earlier.

    Candidates share line count and both digests; each candidate is then
    checked line by line against the group's original (earliest received,
    ties by smallest name), so the result is exact.
    """
    digests = _file_digests(uploads)
    group = Window.partitionBy("lines", "d1", "d2").orderBy(F.asc("received_at"), F.asc("file"))
    ranked = digests.withColumn("_rank", F.row_number().over(group)).withColumn(
        "copy_of", F.first("file").over(group)
    )
    candidates = ranked.where(F.col("_rank") > 1).select("file", "copy_of", "lines")
    copy_lines = uploads.select("file", "line_no", "line").join(candidates.select("file", "copy_of"), "file")
    original_lines = uploads.select(
        F.col("file").alias("copy_of"), "line_no", F.col("line").alias("original_line")
    )
    matched = (
        copy_lines.join(original_lines, ["copy_of", "line_no"], "inner")
        .where(F.col("line") == F.col("original_line"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    verified = candidates.join(matched, "file").where(F.col("_matched") == F.col("lines"))
    return verified.select(F.lit(source).alias("source"), "file", "copy_of", "lines")


def duplicate_uploads(match_uploads: DataFrame, player_uploads: DataFrame) -> DataFrame:
    """Upload files that are exact copies of an earlier one, per upload table."""
    return duplicate_files(match_uploads, "match").unionByName(duplicate_files(player_uploads, "player"))


_DUPLICATE_FILES_SQL = """
SELECT '{source}' AS source, file, copy_of, lines FROM (
  SELECT file, lines, first_value(file) OVER w AS copy_of, row_number() OVER w AS rk FROM (
    SELECT file, count(*) AS lines, min(received_at) AS received_at,
           string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM {table} GROUP BY file)
  WINDOW w AS (PARTITION BY content ORDER BY received_at, file))
WHERE rk > 1
"""

DUPLICATE_UPLOADS_SQL = (
    _DUPLICATE_FILES_SQL.format(source="match", table="match_uploads")
    + " UNION ALL "
    + _DUPLICATE_FILES_SQL.format(source="player", table="player_uploads")
)

TEAM_NAME_VARIANTS_SQL = r"""
WITH s AS (
  SELECT spelling, CAST(sum(n) AS BIGINT) AS rows FROM (
    SELECT team AS spelling, count(*) AS n FROM appearances GROUP BY team
    UNION ALL SELECT opponent, count(*) FROM appearances GROUP BY opponent
    UNION ALL SELECT team, count(*) FROM match_sides GROUP BY team)
  WHERE spelling IS NOT NULL GROUP BY spelling),
c AS (SELECT lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS canonical, spelling, rows FROM s)
SELECT canonical, spelling, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""
