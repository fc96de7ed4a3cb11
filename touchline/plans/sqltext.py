"""Helpers for the SQL statements that state what a report returns."""

from __future__ import annotations


def quote(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("'", "''") + "'"


# Half-up rounding of a double to n places, done on a decimal so that the
# binary value of e.g. 1.005 does not round down.
def round_half_up_sql(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {places}) AS DOUBLE)"
