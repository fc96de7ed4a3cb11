"""Runs of consecutive rows that meet a condition (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_runs(df: DataFrame, partition: Sequence[str], order: str, flag: Column) -> DataFrame:
    """``df`` with ``_n`` (position in the partition, from 1), ``_flag`` and ``_run``.

    Within a partition ordered by ``order``, the rows of one maximal run of
    ``flag`` rows share ``_run``: a row's position minus its position among
    rows with the same flag is constant along such a run.  A null flag
    counts as false.  Two windows over the same partitioning, so one shuffle.
    """
    by_position = Window.partitionBy(*partition).orderBy(order)
    by_flag = Window.partitionBy(*partition, "_flag").orderBy(order)
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    return flagged.withColumn("_n", F.row_number().over(by_position)).withColumn(
        "_run", F.col("_n") - F.row_number().over(by_flag)
    )


def runs(numbered: DataFrame, partition: Sequence[str], order: str) -> DataFrame:
    """One row per run of flagged rows: length, first and last ``order`` value, last position."""
    return (
        numbered.where("_flag")
        .groupBy(*partition, "_run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min(order).alias("start"),
            F.max(order).alias("end"),
            F.max("_n").alias("last_n"),
        )
    )
