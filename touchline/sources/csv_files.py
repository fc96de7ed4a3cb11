"""Reading match and player CSV files from storage.

Two ways, for two kinds of input:

* :func:`csv_file_lines` reads every file whole and splits it into lines,
  giving the same (file, line_no, line, received_at) rows as an upload
  table, so files whose columns come in different orders, or with extra
  columns, parse by their own header through :mod:`touchline.sources.uploads`.
  Each file is one task, which suits many files of a gameweek each.
* :func:`read_uniform_csv` is for large files that all share one layout: it
  uses Spark's splittable CSV reader (every column read as text, no
  inference) and then types the columns by header name, so one big file is
  read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import uploads


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: file, line_no (from 1), line, received_at.

    ``received_at`` is the file's modification time.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    )
    return files.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "received_at")


def read_match_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed team-match rows and quarantined lines of the match CSV files under ``path``."""
    return uploads.parse_match_uploads(csv_file_lines(spark, path))


def read_player_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed player-match rows and quarantined lines of the player CSV files under ``path``."""
    return uploads.parse_player_uploads(csv_file_lines(spark, path))


def read_uniform_csv(spark: SparkSession, path: str, layout: uploads.UploadLayout) -> DataFrame:
    """Typed rows of CSV files that all share one header, read in parallel splits.

    Columns are selected by header name, so the shared header may order them
    in any way; values are typed with the same rules as uploads.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(path)
    )
    return raw.select(
        *[
            uploads.typed_value(F.col(f"`{source}`"), kind).alias(name)
            for source, name, kind in layout.columns
        ]
    )
