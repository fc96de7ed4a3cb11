"""Column expressions used across reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits and an optional ".0": the spellings accepted as whole numbers.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.0)?$"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The three accepted kickoff spellings, all read as UTC.
KICKOFF_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
KICKOFF_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
KICKOFF_MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def row_cards() -> Column:
    """Cards shown in one team-match row: both sides' yellows and reds.

    A null in any of the four columns makes the row's total null, so the row
    adds nothing to a later sum (``sum(a + b)`` is not ``sum(a) + sum(b)``).
    """
    return (
        F.col("home_reds").cast("long")
        + F.col("home_yellows").cast("long")
        + F.col("away_yellows").cast("long")
        + F.col("away_reds").cast("long")
    )


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up; null on a null or a zero divisor."""
    return half_up(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def half_up(value: Column, places: int) -> Column:
    """Round a double half up to ``places`` decimals.

    The value first becomes a decimal with 12 places, so a binary value just
    below a half (a mean of 17.925 computed as 17.92499999...) rounds as the
    decimal it stands for.
    """
    return F.round(value.try_cast("decimal(38,12)"), places).cast("double")


def whole_number(text: Column, type_name: str = "int") -> Column:
    """Parse a whole number (``-3``, ``12``, ``4.0``); anything else gives null."""
    digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast(type_name))


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal number (``1.25``, ``-2``, ``.5``); anything else gives null."""
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def kickoff_from_text(text: Column) -> Column:
    """Parse a kickoff written in one of the three accepted spellings, as UTC.

    ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SSZ`` and ``YYYY-MM-DD HH:MM``
    are accepted.  Impossible dates and any other text give null.  The text is
    given an explicit zero offset, so the result does not depend on the
    session time zone.
    """
    normalised = (
        F.when(text.rlike(KICKOFF_SECONDS_PATTERN), text)
        .when(text.rlike(KICKOFF_ISO_PATTERN), F.regexp_replace(F.regexp_replace(text, "T", " "), "Z", ""))
        .when(text.rlike(KICKOFF_MINUTES_PATTERN), F.concat(text, F.lit(":00")))
    )
    return F.try_to_timestamp(F.concat(normalised, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
