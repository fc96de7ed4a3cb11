"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.workspace import fresh_folder

#: Makes Spark delete a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint directory and read back.

    Later steps then start from files every executor can read: a lost executor
    costs only its running tasks, and expensive steps are not repeated.  The
    shuffle files behind the table are freed once it is committed, since nothing
    reads them again.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(folder)
    table.stored_folder = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned, once nothing will read it again."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
