"""Picking documents out of a large table without moving the rest of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of wanted keys: 8 MB, however many keys there are.
MAP_BITS = 1 << 26
#: Bits in one row of the map, the size that Spark's bitmap functions use.
ROW_BITS = 1 << 15


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MAP_BITS))


def marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``wanted``: false only where ``key`` is not among the keys in ``wanted``.

    The keys are hashed into a bit map of fixed size that goes to every task, so
    rows with other keys can be told apart where they are read.  A few of those
    are marked as well; a join by key after that has little left to move.
    """
    keys = wanted.select(_place(F.col(wanted.columns[0])).alias("place"))
    bits = keys.groupBy(F.floor(F.col("place") / ROW_BITS).alias("map_row")).agg(
        F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bits")
    )
    place = _place(F.col(key))
    byte = F.conv(F.hex(F.substring("bits", (place % ROW_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, (place % 8).cast("int")) == 1
    found = rows.join(F.broadcast(bits), F.floor(place / ROW_BITS) == F.col("map_row"), "left")
    return found.select(*rows.columns, F.coalesce(bit, F.lit(False)).alias("wanted"))


def chosen(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is among the keys in ``wanted``, and a few others (see :func:`marked`)."""
    return marked(rows, key, wanted).where("wanted").drop("wanted")
