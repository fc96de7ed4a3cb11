"""Documents are picked where they are read."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import token_groups
from touchline.llm.selection import chosen, marked


def test_wanted_rows_are_found_without_moving_any(spark):
    rows = spark.range(-5_000, 5_000).select(F.when(F.col("id") != 7, F.col("id")).alias("key"), F.lit("text").alias("text"))
    wanted = rows.where("key % 10 = 0").select("key")
    found = chosen(rows, "key", wanted)
    assert found.columns == ["key", "text"]
    assert wanted.exceptAll(found.select("key")).isEmpty() and found.count() < 1_010
    assert marked(rows, "key", wanted).count() == 10_000
    assert chosen(rows, "key", wanted.limit(0)).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(key" not in plan and "SortMergeJoin" not in plan


def test_tokens_that_only_copies_share_are_their_sets_own(spark):
    tokens = spark.createDataFrame([(1, 10), (1, 11), (1, 10), (1, 11), (2, 11), (2, 12)], "key long, token long")
    assert sorted(map(tuple, token_groups._alone(tokens).collect())) == [(1, 1), (2, 1)]


def test_only_possible_copies_are_looked_up_among_near_duplicates(spark):
    rows = [(k, f"made up text number {k % 3}", "en", "a", 0) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left._jdf.queryExecution().executedPlan().toString().count("LeftAnti") == 1
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2]
