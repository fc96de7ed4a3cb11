"""What lets jobs run on tables far larger than memory: rows are dealt out once, and compared after that."""

from __future__ import annotations

import numpy as np
import pytest
from touchline.plans import quality, title_odds


def steps(df) -> str:
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mean", [0.0, 0.4, 2.7, 29.0, 300.0])
def test_goals_follow_their_distribution(mean):
    bounds = title_odds.goal_bounds(np.array([mean]))[0]
    goals = title_odds.poisson_draws(np.random.default_rng(1), mean, bounds, 400_000)
    margin = 5 * (mean / len(goals)) ** 0.5
    assert abs(goals.mean() - mean) <= margin and abs((goals == 0).mean() - np.exp(-mean)) < 0.005
    assert abs(goals.var() - mean) <= 0.02 * mean
