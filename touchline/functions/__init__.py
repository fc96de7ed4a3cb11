"""Column expressions shared by the reports."""

from touchline.functions.columns import (
    decimal_number,
    half_up,
    kickoff_from_text,
    ratio,
    row_cards,
    whole_number,
)

__all__ = [
    "decimal_number",
    "half_up",
    "kickoff_from_text",
    "ratio",
    "row_cards",
    "whole_number",
]
