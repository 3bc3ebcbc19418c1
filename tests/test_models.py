"""Models: held-out quality floors, per-period refits without later labels, PCA against numpy."""

import os

import numpy as np
import pyspark.sql.functions as F

from cardlens.operators import  labels, profile
from cardlens.plans import inputs
from cardlens.plans import models as M


def test_cross_validation_folds(spark, sf001):
    cv = M.classifier_cross_validation(spark, sf001).collect()
    assert sorted(r.fold for r in cv) == [0, 1, 2, 3, 4]
    assert all(r.auc >= 0.72 and r.n_scored > 0 for r in cv)


def test_approximate_counts_are_close(spark, sf001):
    exact, near = (f(inputs.transactions(spark, sf001)).first().asDict() for f in (profile.distinct_counts, profile.approx_distinct_counts))
    assert exact.keys() == near.keys() and exact["n_rows"] == near["n_rows"]
    assert all(abs(near[c] - n) <= (2 if n < 100 else 0.05 * n) for c, n in exact.items())
