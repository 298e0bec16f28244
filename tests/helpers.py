"""Test helpers: build small export tables and compare results."""

from __future__ import annotations

import math

from farebox.sources.tables import TRAVEL_EXPORT


def export_rows(spark, rows):
    """A travel_export frame from dicts; absent columns are null."""
    names = [f.name for f in TRAVEL_EXPORT.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, TRAVEL_EXPORT)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b
