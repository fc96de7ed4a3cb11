"""Reusable relational building blocks for the reports."""

from touchline.operators.dedupe import (
    drop_appearance_copies,
    drop_copies,
    drop_match_copies,
    exact_distinct,
    latest_per_key,
)
from touchline.operators.pairing import MATCH_COLUMNS, distinct_match_pairs, pair_matches
from touchline.operators.ranking import keep_group_maximum, keep_maximum, top_n_per_group
from touchline.operators.runs import numbered_runs, runs

__all__ = [
    "MATCH_COLUMNS",
    "distinct_match_pairs",
    "drop_appearance_copies",
    "drop_copies",
    "drop_match_copies",
    "exact_distinct",
    "keep_group_maximum",
    "keep_maximum",
    "latest_per_key",
    "numbered_runs",
    "pair_matches",
    "runs",
    "top_n_per_group",
]
