"""Local outlier factors against all pairs of points."""

import numpy as np
import pytest
from cardlens.plans import models as M


def all_pairs(rows, k):
    """The factor of each row by the full distance matrix of the distinct points."""
    spread = rows.std(axis=0, ddof=1)
    scaled = (rows - rows.mean(axis=0)) / np.where(spread > 0, spread, 1)
    points, of = np.unique(scaled.round(9), axis=0, return_inverse=True)
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    kdist = np.sort(apart, axis=1)[:, k - 1]
    near = apart <= kdist[:, None] * (1 + 1e-7)
    dense = np.array([1 / np.maximum(kdist[n], apart[i, n]).mean() for i, n in enumerate(near)])
    return np.array([dense[n].mean() / dense[i] for i, n in enumerate(near)])[of.ravel()]


def test_every_usable_transaction_gets_a_factor(spark, sf001):
    found = M.local_density_outliers(spark, sf001)
    assert found.count() == M.isolation_forest_scores(spark, sf001).count()
    assert found.where("lof is null or lof <= 0").count() == 0
