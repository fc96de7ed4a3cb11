"""Kickoff and number parsing over generated spellings."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import decimal_number, kickoff_from_text, whole_number

MOMENTS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)).map(
    lambda d: d.replace(second=0, microsecond=0)
)
SPELLINGS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(moments=st.lists(MOMENTS, min_size=1, max_size=8), junk=st.lists(st.text(max_size=10), max_size=4))
def test_every_spelling_reads_as_the_same_utc_instant(spark, moments, junk):
    def micros(m: dt.datetime) -> int:
        return int(m.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000

    texts = [(m.strftime(f), micros(m)) for m in moments for f in SPELLINGS]
    texts += [(t, None) for t in junk if not any(c.isdigit() for c in t)]
    df = spark.createDataFrame(texts, "t string, want bigint")
    for row in df.select(F.unix_micros(kickoff_from_text(F.col("t"))).alias("got"), "want").collect():
        assert row["got"] == row["want"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=8))
def test_whole_numbers_round_trip_with_and_without_point_zero(spark, values):
    texts = [(str(v), v) for v in values] + [(f"{v}.0", v) for v in values] + [(f"{v}.5", None) for v in values]
    df = spark.createDataFrame(texts, "t string, want int")
    for row in df.select(whole_number(F.col("t")).alias("got"), "want", decimal_number(F.col("t")).alias("d")).collect():
        assert row["got"] == row["want"]
        assert row["d"] is not None
