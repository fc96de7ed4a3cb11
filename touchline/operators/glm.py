"""Fitting logistic and Poisson regressions by Newton's method on Spark aggregates.

Each Newton step is one aggregation over the training rows: the gradient
and the Hessian are sums of per-row terms, computed as built-in expressions
with the current coefficients as literals and combined map-side.  Only the
k-by-k system (k = number of features, here at most five) reaches the
driver, where it is solved.  The training rows are checkpointed to the
session's checkpoint directory first, so every step reads the same rows and
a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.workspace import ensure_checkpoint_dir


@dataclass(frozen=True)
class Fit:
    """Fitted coefficients (intercept first; None without rows), row count and mean loss."""

    coefficients: list[float | None]
    rows: int
    mean_loss: float | None
    deviance: float | None
    iterations: int


def _linear(features: Sequence[Column], beta: np.ndarray) -> Column:
    eta = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], features):
        eta = eta + F.lit(float(b)) * x
    return eta


def fit_glm(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    max_iter: int = 50,
    tol: float = 1e-12,
) -> Fit:
    """Maximum-likelihood fit of a logistic (``family="logistic"``) or Poisson log-link model.

    ``rows`` holds numeric ``features`` and ``label`` columns without nulls.
    Iterates Newton steps until the largest coefficient change falls below
    ``tol`` (relative to the coefficient size), and raises ``ArithmeticError``
    when ``max_iter`` steps do not get there.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in (*features, label)]).checkpoint()
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    y = F.col(label)
    k = len(xs)
    rows_seen = data.count()
    if rows_seen == 0:
        return Fit([None] * k, 0, None, None, 0)
    beta = np.zeros(k)
    if family == "poisson":
        mean = data.agg(F.avg(label)).first()[0] or 1.0
        beta[0] = np.log(max(mean, 1e-12))
    iterations = 0
    for iterations in range(1, max_iter + 1):
        eta = _linear(xs[1:], beta)
        if family == "logistic":
            mu = 1.0 / (1.0 + F.exp(-eta))
            weight = mu * (1.0 - mu)
        else:
            mu = F.exp(eta)
            weight = mu
        sums = [F.sum((y - mu) * xs[i]).alias(f"g{i}") for i in range(k)]
        sums += [F.sum(weight * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
        out = data.agg(*sums).first()
        grad = np.array([out[f"g{i}"] for i in range(k)])
        hess = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                hess[i, j] = hess[j, i] = out[f"h{i}_{j}"]
        # Least squares rather than a plain solve, so a singular Hessian
        # (a feature without variation) still gives a step.
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step) / np.maximum(1.0, np.abs(beta))) < tol:
            break
    else:
        raise ArithmeticError(f"the {family} fit of {label} did not converge in {max_iter} steps")
    eta = _linear(xs[1:], beta)
    if family == "logistic":
        # -log-likelihood per row: log(1 + e^eta) - y * eta, written stably.
        nll = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - y * eta
        final = data.agg(F.count(F.lit(1)).alias("n"), F.sum(nll).alias("nll")).first()
        n, total = int(final["n"]), float(final["nll"])
        return Fit([float(b) for b in beta], n, total / n, 2.0 * total, iterations)
    mu = F.exp(eta)
    # Unit deviance, with y * ln(y / mu) taken as 0 when y is 0; the loss
    # is the negative log-likelihood without its constant ln(y!) term.
    unit = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu)
    final = data.agg(
        F.count(F.lit(1)).alias("n"), F.sum(unit).alias("dev"), F.sum(mu - y * eta).alias("nll")
    ).first()
    n = int(final["n"])
    return Fit([float(b) for b in beta], n, float(final["nll"]) / n, 2.0 * float(final["dev"]), iterations)
