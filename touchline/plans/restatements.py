"""Carrying corrections into what was already stored or published.

* :func:`record_versions` keeps every version of an appearance with the time
  in which it was valid;
* :func:`restate_totals` brings stored season totals up to date and lists what
  changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.current import APPEARANCE_COLUMNS, APPEARANCE_SCHEMA, KEY, MERGE_APPEARANCE_UPDATES_SQL
from touchline.plans.quality import LATEST_APPEARANCES_SQL
from touchline.workspace import ensure_checkpoint_dir, fresh_folder, path_exists

_VALUES = [c for c in APPEARANCE_COLUMNS if c not in KEY and c != "loaded_at"]
HISTORY_COLUMNS = [*KEY, "valid_from", "valid_to", *_VALUES]
_HISTORY = f"{APPEARANCE_SCHEMA}, valid_from timestamp, valid_to timestamp, removed boolean, corrected boolean"
FIGURES = ["listed", "played", "minutes", "goals", "assists", "yellows", "reds"]
_TOTALS = "player_id bigint, " + ", ".join(f"{f} bigint" for f in FIGURES) + ", season string"


def versions(appearances: DataFrame, updates: DataFrame) -> DataFrame:
    """What each delivered row and each correction says, from when; deletions are marked ``removed``, copies stay."""
    no, removed = F.lit(False), F.col("change") == "delete"
    delivered = appearances.withColumns({"valid_from": F.col("loaded_at"), "removed": no, "corrected": no})
    corrected = updates.withColumns({"valid_from": F.col("changed_at"), "removed": removed, "corrected": F.lit(True)})
    columns = [*KEY, "valid_from", *_VALUES, "removed", "corrected"]
    return delivered.select(*columns).union(corrected.select(*columns))


def _in_time(rows: DataFrame) -> DataFrame:
    """One row per appearance and instant, valid until the next; a delivered row wins over a correction.

    All versions of an appearance are brought together once, for both steps.
    """
    instant = Window.partitionBy(*KEY, "valid_from").orderBy("corrected")
    following = Window.partitionBy(*KEY).orderBy("valid_from")
    first = rows.repartition(*KEY).withColumn("place", F.row_number().over(instant)).where("place = 1").drop("place")
    return first.withColumn("valid_to", F.lead("valid_from").over(following))


def record_versions(spark: SparkSession, path: str, appearances: DataFrame, updates: DataFrame) -> None:
    """Add versions to the history table at ``path``, wherever in time they belong.

    The table is partitioned by the month of kickoff, so all versions of an
    appearance lie together.  Only months with a version that is not stored yet
    are rewritten, with the periods of its neighbours corrected.  Arrivals in any
    order give the same table, and a rerun rewrites nothing.
    """
    ensure_checkpoint_dir(spark)
    month = F.date_format("kickoff", "yyyy-MM")
    new = versions(appearances, updates).withColumn("month", month)
    if path_exists(spark, path):
        stored = spark.read.schema(_HISTORY).parquet(path).drop("loaded_at").withColumn("month", month)
        instant = [*KEY, "valid_from", "corrected"]
        # A correction that lost its instant to a delivered row stays out, and a delivered row replaces one.
        known = stored.select(*instant).union(stored.where(~F.col("corrected")).select(*KEY, "valid_from", F.lit(True)))
        months = new.join(known, instant, "left_anti").select("month").distinct().checkpoint()
        if months.isEmpty():
            return
        # The months are read from the files that they replace, so they are written elsewhere first.
        staging = fresh_folder(spark, "history-staging")
        _in_time(new.unionByName(stored.drop("valid_to")).join(months, "month", "left_semi")).write.parquet(staging)
        rows = spark.read.parquet(staging)
    else:
        rows = _in_time(new)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version in the history table with its period; deletions only end the version before them."""
    return spark.read.schema(_HISTORY).parquet(path).where(~F.col("removed")).select(*HISTORY_COLUMNS)


def season_totals(rows: DataFrame) -> DataFrame:
    """Per season and player: matches listed and played, and sums of minutes, goals, assists and cards."""
    counts = [F.count("*").alias("listed"), F.count_if(F.col("minutes") > 0).alias("played")]
    return rows.groupBy("season", "player_id").agg(*counts, *(F.sum(f).cast("long").alias(f) for f in FIGURES[2:]))


def total_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``season, player_id, figure, before, after`` for every total that differs, null being a value of its own."""
    keys = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in ("season", "player_id")]
    old, new = (totals.withColumn("there", F.lit(True)).alias(name) for totals, name in ((old, "o"), (new, "n")))
    joined = old.join(new, keys[0] & keys[1], "full_outer")

    def figure(name: str) -> F.Column:
        return F.struct(F.lit(name).alias("figure"), F.col(f"o.{name}").alias("before"), F.col(f"n.{name}").alias("after"))

    figures = F.array(*map(figure, FIGURES))
    owner = (F.when(F.col("o.there"), F.col(f"o.{k}")).otherwise(F.col(f"n.{k}")).alias(k) for k in ("season", "player_id"))
    return joined.select(*owner, F.inline(figures)).where(~F.col("before").eqNullSafe(F.col("after")))


def write_totals(totals: DataFrame, path: str) -> None:
    """Store season totals, replacing only the seasons that ``totals`` has."""
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stored season totals."""
    return spark.read.schema(_TOTALS).parquet(path).where("player_id is not null").select("season", "player_id", *FIGURES)


def restate_totals(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Bring the totals at ``path`` in line with ``rows`` and return what changed.

    Only seasons with a change are rewritten.  Each gets a row without a player,
    which readers skip, so that a season whose last player went is replaced too.
    A second run with the same rows changes nothing and returns no row.
    """
    ensure_checkpoint_dir(spark)
    totals = season_totals(rows).where("player_id is not null").checkpoint()
    changes = total_changes(read_totals(spark, path), totals).checkpoint()
    seasons = changes.select("season").distinct()
    if not seasons.isEmpty():
        due = F.col("season").eqNullSafe(F.col("due"))
        changed = totals.join(seasons.withColumnRenamed("season", "due"), due, "left_semi")
        write_totals(changed.unionByName(seasons, allowMissingColumns=True), path)
    return changes


_VALUE_LIST = ", ".join(_VALUES)
APPEARANCE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT player_id, kickoff, loaded_at AS valid_from, {_VALUE_LIST}, 'upsert' AS change FROM appearances
  UNION ALL
  SELECT DISTINCT player_id, kickoff, changed_at, {_VALUE_LIST}, change FROM appearance_updates u
  WHERE NOT EXISTS (SELECT 1 FROM appearances a WHERE a.player_id = u.player_id AND a.kickoff = u.kickoff AND a.loaded_at = u.changed_at)),
t AS (SELECT *, lead(valid_from) OVER (PARTITION BY player_id, kickoff ORDER BY valid_from) AS valid_to FROM v)
SELECT player_id, kickoff, valid_from, valid_to, {_VALUE_LIST} FROM t WHERE change <> 'delete'
"""

_TOTALS_SQL = """
SELECT season, player_id, u.figure, u.total FROM (
  SELECT season, player_id, unnest([
    struct_pack(figure := 'listed', total := count(*)),
    struct_pack(figure := 'played', total := count(*) FILTER (WHERE minutes > 0)),
    struct_pack(figure := 'minutes', total := CAST(sum(minutes) AS BIGINT)),
    struct_pack(figure := 'goals', total := CAST(sum(goals) AS BIGINT)),
    struct_pack(figure := 'assists', total := CAST(sum(assists) AS BIGINT)),
    struct_pack(figure := 'yellows', total := CAST(sum(yellows) AS BIGINT)),
    struct_pack(figure := 'reds', total := CAST(sum(reds) AS BIGINT))]) AS u
  FROM ({rows}) GROUP BY season, player_id)
"""
SEASON_RESTATEMENTS_SQL = f"""
WITH o AS ({_TOTALS_SQL.format(rows=LATEST_APPEARANCES_SQL)}), n AS ({_TOTALS_SQL.format(rows=MERGE_APPEARANCE_UPDATES_SQL)})
SELECT coalesce(o.season, n.season) AS season, coalesce(o.player_id, n.player_id) AS player_id,
       coalesce(o.figure, n.figure) AS figure, o.total AS before, n.total AS after
FROM o FULL OUTER JOIN n ON o.season = n.season AND o.player_id = n.player_id AND o.figure = n.figure
WHERE o.total IS DISTINCT FROM n.total
"""
