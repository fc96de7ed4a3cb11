"""Player figures on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

from touchline.plans import player_stats

SCHEMA = (
    "player_id bigint, player string, team string, opponent string, gameweek int, kickoff timestamp, "
    "minutes int, goals int, assists int, creativity double, yellows int, reds int, season string, "
    "competition string, loaded_at timestamp"
)


def _rows(pid, pattern):
    # Made-up appearances: one per character, 'C' carded, '-' played without a card,
    # '0' listed without playing, 'n' with a null yellow count.
    out = []
    for i, mark in enumerate(pattern):
        kickoff = dt.datetime(2024, 8, 1) + dt.timedelta(days=7 * i)
        yellows = None if mark == "n" else (1 if mark == "C" else 0)
        minutes = 0 if mark == "0" else 90
        out.append((pid, "P", "T", "U", i + 1, kickoff, minutes, 0, 0, 1.0, yellows, 0, "2024/25", "C", kickoff))
    return out


def test_card_runs_and_matches_since_the_last_card(spark):
    rows = _rows(1, "CC-C--") + _rows(2, "-C0C") + _rows(3, "--n") + _rows(4, "C")
    got = {
        r["player_id"]: r
        for r in player_stats.player_discipline_streaks(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert (got[1]["played"], got[1]["carded"], got[1]["longest_run"], got[1]["current_run"]) == (6, 3, 2, 0)
    assert got[1]["matches_since_card"] == 2 and got[1]["last_card"] == dt.datetime(2024, 8, 22)
    # The unplayed match does not break player 2's run.
    assert (got[2]["played"], got[2]["longest_run"], got[2]["current_run"], got[2]["matches_since_card"]) == (3, 2, 2, 0)
    assert (got[3]["carded"], got[3]["longest_run"], got[3]["current_run"]) == (0, 0, 0)
    assert got[3]["matches_since_card"] is None and got[3]["last_card"] is None
    assert (got[4]["longest_run"], got[4]["current_run"], got[4]["matches_since_card"]) == (1, 1, 0)
