"""Ordinary least squares in one pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlake.functions.sql import Value, literal
from marketlake.operators.frames import aggregate, project

# Features count as linearly dependent if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A linear model with per-group intercepts (`levels`) and shared slopes.

    If `unique` is false, the system is rank-deficient and this is one of many equally good solutions.
    """

    slopes: Mapping[str, float]
    levels: Mapping[Value, float]
    group_rows: Mapping[Value, int]
    residual_squares: float
    total_squares: float
    unique: bool

    @property
    def rows(self) -> int:
        return sum(self.group_rows.values())

    @property
    def r_squared(self) -> float | None:
        """The fraction of within-group variance explained by the slopes."""
        return (
            1 - self.residual_squares / self.total_squares
            if self.unique and self.total_squares
            else None
        )

    def prediction(self, group: str, prior_rows: int = 0) -> str:
        """Return the fitted value as a SQL expression over the feature columns.

        Each intercept is shrunk towards the global intercept with a pseudo-count of `prior_rows`. Unseen groups use
        the global intercept.
        """
        global_intercept = sum(
            self.group_rows[key] * intercept for key, intercept in self.levels.items()
        ) / max(self.rows, 1)
        cases = [
            f"WHEN {group} <=> {literal(key)} THEN "
            + literal(
                (row_count * self.levels[key] + prior_rows * global_intercept)
                / (row_count + prior_rows)
            )
            for key, row_count in self.group_rows.items()
        ]
        intercept = (
            f"CASE {' '.join(cases)} ELSE {literal(global_intercept)} END"
            if cases
            else literal(global_intercept)
        )
        return " + ".join(
            [
                intercept,
                *(
                    f"{literal(slope)} * double({name})"
                    for name, slope in self.slopes.items()
                ),
            ]
        )


def fit_linear(
    df: DataFrame, target: str, features: Sequence[str], group: str = "NULL"
) -> LinearFit:
    """Regress `target` on non-null features, with one intercept per value of `group`, which must be low-cardinality.

    Spark aggregates means and covariances per group. Centred moments avoid the catastrophic cancellation of raw
    sums of squares, and only the small system of normal equations is solved on the driver.
    """
    columns = {f"_{i}": f"double({name})" for i, name in enumerate([*features, target])}
    moments = aggregate(
        project(df, key=group, **columns),
        ["key"],
        rows="count(*)",
        means=f"array({', '.join(f'avg({name})' for name in columns)})",
        varies=f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
        covariances=f"array({', '.join(f'covar_pop({min(a, b)}, {max(a, b)})' for a in columns for b in columns)})",
    ).collect()

    scatter = np.zeros((len(columns), len(columns)))
    for stats in moments:
        scatter += (
            stats.rows
            * np.reshape(stats.covariances, scatter.shape)
            * np.outer(stats.varies, stats.varies)
        )
    scale = np.sqrt(np.diag(scatter)[:-1])
    scale[scale == 0] = 1
    correlations = scatter[:-1, :-1] / np.outer(scale, scale)
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlations, scatter[:-1, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
    )
    slopes = scaled_slopes / scale
    return LinearFit(
        slopes=dict(zip(features, slopes.tolist())),
        levels={
            stats.key: float(stats.means[-1] - slopes @ stats.means[:-1])
            for stats in moments
        },
        group_rows={stats.key: stats.rows for stats in moments},
        residual_squares=max(float(scatter[-1, -1] - slopes @ scatter[:-1, -1]), 0.0),
        total_squares=float(scatter[-1, -1]),
        unique=bool(rank == len(features)),
    )
