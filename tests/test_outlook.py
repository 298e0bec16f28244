"""Concordance, backtest, route forecast and the nightly run against plain recomputation on made-up purchases."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from farebox.plans import nightly
from tests.plain_models import purchases


def test_nightly_run_goes_on_where_it_stopped(spark, sf_small, monkeypatch):
    folder = os.path.join(tempfile.mkdtemp(prefix="farebox-night-"), "run")
    whole = nightly.customer_repurchase_scores

    def stop(*args, **options):
        raise KeyboardInterrupt

    monkeypatch.setattr(nightly, "customer_repurchase_scores", stop)
    with pytest.raises(KeyboardInterrupt):
        nightly.run_nightly_scores(spark, sf_small, folder)
    monkeypatch.setattr(nightly, "customer_repurchase_scores", whole)
    monkeypatch.setattr(nightly, "refresh_tiers", stop)  # written before the stop, so not run again
    got = {r.email: r.prob_30d for r in nightly.run_nightly_scores(spark, sf_small, folder).collect()}
    assert len(got) > 100 and all(0 <= p <= 1 for p in got.values())
    monkeypatch.undo()
    again = {r.email: r.prob_30d for r in nightly.nightly_customer_scores(spark, sf_small).collect()}
    assert again == pytest.approx(got, rel=1e-6)
