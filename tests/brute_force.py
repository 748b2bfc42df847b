"""Reference statistics in NumPy, sharing no code or algorithms with the library under test."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table, replacing infinite values with NaN."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def is_train(keys: pd.Series, seed: int = 42) -> pd.Series:
    hashes = keys.map(lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest())
    return hashes.rank() <= 7 * len(keys) // 10


def f_survival_function(f: float, df1: int, df2: int) -> float:
    """Return the F distribution's upper-tail probability by integrating its density over an angle."""
    edges = np.linspace(math.atan(math.sqrt(f * df1 / df2)), math.pi / 2, 2001)
    width = edges[1] - edges[0]
    angle = edges[:-1, None] + width * (_NODES + 1) / 2
    log_norm = (
        math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    )
    log_density = (
        (df1 - 1) * np.log(np.sin(angle)) + (df2 - 1) * np.log(np.cos(angle)) + log_norm
    )
    p_value = float((np.exp(log_density) @ _WEIGHTS).sum() * width)
    return p_value if p_value >= 1e-16 else 0.0


@cache
def t_critical(df: int, level: float = 0.95) -> float:
    low, high = 0.0, 1e4
    for _ in range(55):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if f_survival_function(mid**2, 1, df) > 1 - level
            else (low, mid)
        )
    return low


@dataclass
class Fit:
    """Ordinary least squares fit on an explicit design matrix."""

    design: pd.DataFrame
    target: pd.Series

    def __post_init__(self) -> None:
        x = self.design.to_numpy(float)
        y = self.target.to_numpy()
        self.n, self.df = len(y), len(y) - int(np.linalg.matrix_rank(x))
        pseudoinverse = np.linalg.pinv(x, rcond=1e-12)
        self.estimates = pseudoinverse @ y
        self.residuals = y - x @ self.estimates
        self.sse = float(self.residuals @ self.residuals)
        self.sst = float(((y - y.mean()) ** 2).sum())
        self.sigma = math.sqrt(self.sse / self.df)
        self.covariance = self.sigma**2 * pseudoinverse @ pseudoinverse.T

    def statistics(self) -> tuple:
        df_model = self.n - 1 - self.df
        ssr = self.sst - self.sse
        r2_scores = (ssr / self.sst, 1 - self.sse / self.sst * (self.n - 1) / self.df)
        f = ssr / df_model / self.sigma**2
        f_test = (f, f_survival_function(f, df_model, self.df))
        return (
            self.n,
            df_model,
            self.df,
            ssr,
            self.sse,
            self.sst,
            self.sigma,
            *r2_scores,
            *f_test,
        )

    def terms(self, limits: bool = False) -> list[tuple]:
        rows = []
        std_errors = np.sqrt(np.diag(self.covariance))
        for name, estimate, std_error in zip(
            self.design, self.estimates, std_errors, strict=True
        ):
            t = estimate / std_error
            margin = t_critical(self.df) * std_error
            bounds = (estimate - margin, estimate + margin) if limits else ()
            rows.append(
                (
                    name,
                    estimate,
                    std_error,
                    t,
                    f_survival_function(t * t, 1, self.df),
                    *bounds,
                    self.n,
                )
            )
        return rows


def fit_regression(
    table: pd.DataFrame,
    target: str,
    predictors: Sequence[str],
    factor: str | None = None,
) -> Fit:
    rows = table.dropna(subset=[target, *predictors, *([factor] if factor else [])])
    columns = {
        "intercept": np.ones(len(rows)),
        **{name: rows[name] for name in predictors},
    }
    if factor:
        levels = sorted(set(rows[factor]))[1:]
        columns |= {f"{factor}_{level}": rows[factor] == level for level in levels}
    return Fit(pd.DataFrame(columns), rows[target])
