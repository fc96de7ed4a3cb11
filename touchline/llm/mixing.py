"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: the text it should supply over the
text it has.  A document is then written as often as a Poisson variable with
that mean says, found by inverting the distribution at a hash of the document.
The mix is reproducible, needs no counter across tasks, and its copies are
spread over the output by a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Exponent of a source's share of the text in its default weight; below 1 it favours small sources.
TEMPERING = 0.7


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``(source, steps)``: cumulative Poisson probabilities of 0, 1, 2 ... until nothing measurable is left.

    Terms are kept as logarithms, so large rates do not underflow.  Sources
    whose rate is missing or zero have no steps.
    """
    rate = F.col("rate")
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40)
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rates.where(rate > 0)
        .select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
        .withColumn("log_term", F.sum(F.when(F.col("k") == 0, -rate).otherwise(F.log(rate / F.col("k")))).over(so_far))
        .withColumn("total", F.sum(F.exp("log_term")).over(so_far))
        .groupBy("source")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "total"))), lambda s: s["total"]).alias("steps"))
    )


def _uniform(*columns: Column) -> Column:
    """A hash of the columns as a number from 0 up to, but not including, 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame, source_col: str, text_col: str, weights: Mapping[str, float] | None, epochs: float
) -> DataFrame:
    """``(source, rate)``: how often each source's documents should occur on average."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.char_length(text_col), F.lit(0)).cast("double") + 1).alias("size")
    )
    total = F.sum("size").alias("total")
    if weights is None:
        target = F.pow("size", F.lit(TEMPERING))
    else:
        given = sum(([F.lit(k), F.lit(float(v))] for k, v in weights.items()), [])
        target = F.coalesce(F.try_element_at(F.create_map(*given), F.col("source")), F.lit(0.0)) if given else F.lit(0.0)
    sizes = sizes.withColumn("target", target)
    sums = sizes.agg(total, F.sum("target").alias("targets"))
    return sizes.join(F.broadcast(sums)).select(
        "source", F.when(F.col("targets") > 0, F.lit(epochs) * F.col("total") * F.col("target") / F.col("targets") / F.col("size")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``docs`` repeated so that sources supply text in proportion to ``weights``, in shuffled order.

    ``epochs`` is the size of the mix in terms of the input.  Without weights,
    a source's weight is its share of the text to the power 0.7.  A source with
    no weight is left out; a null source is a source of its own, which only
    the default weights can include.

    Adds ``copy``, counted from 1 for each document; an input column of that
    name is replaced.  Null texts and ids are repeated like others.  Rows equal
    in id and text are repeated equally often.
    """
    columns = [c for c in docs.columns if c != "copy"]
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
        F.col(source_col).alias("row_source"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"),
    )
    steps = poisson_steps(repetition_rates(docs, source_col, text_col, weights, epochs))
    place = _uniform(F.col("key"), F.lit("times"))
    return (
        keyed.join(steps, F.col("row_source").eqNullSafe(F.col("source")))
        .withColumn("place", place)
        .withColumn("times", F.size(F.filter("steps", lambda s: s <= F.col("place"))))
        .where("times > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .orderBy(F.xxhash64("key", "copy"))
        .select("row.*", "copy")
    )
