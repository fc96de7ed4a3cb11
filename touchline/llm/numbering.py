"""Telling rows apart: their positions within groups, and the ids that several rows share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def numbered(rows: DataFrame, group: str, order: list[str | Column], label: str) -> DataFrame:
    """``rows`` with ``position`` (from 0 within ``group``, along ``order``) and ``total`` (rows of the group).

    The whole table is sorted by range, so a group that holds most rows is
    spread over many tasks.  A row's position is its place in its part of the
    sorted table plus the rows of its group in earlier parts, of which only
    the counts are brought together.  ``group`` has no nulls.  Rows that are
    equal in ``order`` need another column there to break the tie.
    """
    keys = [F.col(group), *(F.col(o) if isinstance(o, str) else o for o in order)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("row", 33)), label)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = counts.select(
        group,
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("total"),
    )
    return (
        placed.join(starts, [group, "part"])
        .withColumn("position", F.col("row") + F.col("shift"))
        .select(*rows.columns, "position", "total")
    )


def repeated_ids(docs: DataFrame, id_col: str) -> DataFrame:
    """The ids that more than one row carries, as one stored column ``repeated``.

    Few ids repeat as a rule.  Spark knows the size of the stored table and only
    broadcasts it if it is small.
    """
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("repeated")).count()
    return stored(ids.where("count > 1").select("repeated"), "repeated-ids")
