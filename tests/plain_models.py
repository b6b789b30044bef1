"""A plain numpy fit of the outcome models, to compare the distributed ones with."""

from __future__ import annotations

import numpy as np
import pandas as pd


def plain_fit(train: pd.DataFrame, features: list[str]):
    """Penalised logistic fit of ``win`` on standardised features; returns the probability of new rows."""
    raw = train[features].astype(float)
    fill = raw.median()
    x = raw.fillna(fill)
    mean, scale = x.mean(), x.std(ddof=0)
    scale[scale < 1e-12] = 1.0
    design = lambda rows: np.column_stack([np.ones(len(rows)), ((rows[features].astype(float).fillna(fill) - mean) / scale).to_numpy()])
    z, y, w = design(train), train.win.to_numpy(float), np.zeros(len(features) + 1)
    ridge = np.diag([0.0, *[1.0] * len(features)])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w = w - np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge + 1e-12 * np.eye(len(w)), z.T @ (p - y) + ridge @ w)
    return lambda rows: 1 / (1 + np.exp(-design(rows) @ w))
