"""Cox fit against hand-computed values and a direct row-level likelihood."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest


def efron_loglik(x, t, e, beta, penalty=0.0):
    """Row-level Efron partial log-likelihood, written directly from its definition."""
    eta = x @ beta
    w = np.exp(eta)
    ll = 0.0
    for u in np.unique(t[e == 1]):
        dead = (t == u) & (e == 1)
        risk = t >= u
        d = dead.sum()
        ll += eta[dead].sum()
        for l_ in range(d):
            ll -= math.log(w[risk].sum() - l_ / d * w[dead].sum())
    return ll - 0.5 * penalty * float(beta @ beta)


def test_vectors_are_summed_over_several_levels(spark):
    from farebox.models.reduction import sum_vectors

    parts = spark.range(40).repartition(9).selectExpr("array(double(id), 1d) as v")
    assert sum_vectors(parts, 9, fan_in=2).tolist() == [780.0, 40.0]
