"""Reading the stored tables the reports run on.

Tables are Parquet, one folder or file per table under a tables directory,
named ``match_sides``, ``appearances``, ``appearance_updates``,
``match_uploads``, ``player_uploads`` and ``suspension_rules``.  Reading is lazy: Spark prunes
columns and pushes filters into the Parquet scan of whatever report uses
the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_SIDES = "match_sides"
APPEARANCES = "appearances"
APPEARANCE_UPDATES = "appearance_updates"
MATCH_UPLOADS = "match_uploads"
PLAYER_UPLOADS = "player_uploads"
SUSPENSION_RULES = "suspension_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
