"""Ordered purchase sequences per customer, split so that no customer needs one task.

Sequence features (previous and next purchase time, position, running sums of
earlier amounts) are window functions over a customer's ordered rows. A plain
``Window.partitionBy(customer)`` puts every row of a customer into one task,
and one agency account can hold a large share of all rows. So a sequence is
cut into segments if its customer has more than ``segment_rows`` rows: first by
customer and any leading order columns, then into equal slices of its time
span, one per ``segment_rows`` rows. Windows run per segment; a small
per-segment summary (count, sums, first and last time) is ordered per customer
to carry values across segment borders, and is joined back by segment. All
other customers, in most tables all of them, take one window and one shuffle.

``segment_rows=None`` runs one window per customer instead; it gives the
same values and serves as the reference in tests.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.scalars import elapsed_days
from farebox.operators.joins import checked_broadcast
from farebox.session import checkpoint_root

CENSORED_DURATION = 9999
# Rows that one task sorts and scans without strain.
SEGMENT_ROWS = 500_000


def cut_segments(df: DataFrame, run: list[str], ts: str, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``__slice``: the part of its run's time span that each row lies in.

    Runs (rows with equal ``run`` columns, which must be non-null) of up to
    ``segment_rows`` rows have the one slice 0. The longer ones are few, at
    most one per ``segment_rows`` rows of the table; they are found by one
    aggregate and written once, so that every later pass cuts alike.
    """
    checkpoint_root(df.sparkSession)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    long_runs = (
        df.groupBy(*[F.col(c).alias(f"{c}_of_run") for c in run])
        .agg(F.count(F.lit(1)).alias("__rows"), F.min(ts).alias("__start"), F.max(ts).alias("__end"))
        .where(F.col("__rows") > segment_rows)
        .withColumn("__span", F.timestamp_diff("SECOND", F.col("__start"), F.col("__end")) + 1)
        .withColumn("__width", F.ceil(F.col("__span") / F.ceil(F.col("__rows") / segment_rows)))
        .select(*[f"{c}_of_run" for c in run], F.timestamp_diff("SECOND", epoch, F.col("__start")).alias("__start"), "__width")
        .checkpoint()
    )
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{c}_of_run") for c in run])
    place = F.floor((F.timestamp_diff("SECOND", epoch, F.col(ts)) - F.col("__start")) / F.col("__width"))
    return (
        df.join(checked_broadcast(long_runs), same, "left")
        .withColumn("__slice", F.coalesce(place, F.lit(0)))
        .drop("__start", "__width", *[f"{c}_of_run" for c in run])
    )


def _sum_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def sequence_features(
    df: DataFrame,
    keys: list[str],
    ts: str,
    row_id: str,
    lead_order: list[str] = (),
    amount: str | None = None,
    segment_rows: int | None = SEGMENT_ROWS,
    prefix: str = "seq_",
) -> DataFrame:
    """Add previous/next time, position and earlier-amount sums in sequence order.

    Rows of each ``keys`` group are ordered by ``lead_order`` (ascending, nulls
    last), then ``ts``, then ``row_id``. ``keys``, ``ts`` and ``row_id`` must
    be non-null. Adds ``<prefix>prev_ts``, ``next_ts``, ``position``
    (zero-based), ``next_same_lead`` (whether the next row has the same
    ``lead_order`` values), and with ``amount`` also ``prior_sum`` (sum of earlier
    non-null amounts, null when none), ``prior_count`` (earlier non-null
    amounts) and ``prev_amount_null`` (whether the previous row's amount is
    null; null on the first row).
    """
    features = partial(_features, keys=keys, ts=ts, row_id=row_id, lead_order=list(lead_order), amount=amount, prefix=prefix)
    if segment_rows is None:
        return features(df, segment_rows=None)
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > segment_rows).select(*keys)
    if large.isEmpty():
        return features(df, segment_rows=None)
    checkpoint_root(df.sparkSession)
    large = checked_broadcast(large.checkpoint())
    others = features(df.join(large, on=keys, how="left_anti"), segment_rows=None)
    return others.unionByName(features(df.join(large, on=keys, how="left_semi"), segment_rows=segment_rows))


def _features(df: DataFrame, keys, ts, row_id, lead_order, amount, prefix, segment_rows: int | None) -> DataFrame:
    """The columns of :func:`sequence_features`, by one window per ``keys`` group or, with ``segment_rows``, by segments."""
    enc = {}
    seg_order = []
    for c in lead_order:
        enc[f"__{c}_n"] = F.col(c).isNull()
        enc[f"__{c}_v"] = F.coalesce(F.col(c), F.lit(""))
        seg_order += [f"__{c}_n", f"__{c}_v"]
    tie = [F.col(ts), F.col(row_id)]
    amt = F.col(amount) if amount else F.lit(None).cast("double")

    if segment_rows is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in seg_order], *tie)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        out = df.withColumns(enc).withColumns(
            {
                f"{prefix}prev_ts": F.lag(ts).over(w),
                f"{prefix}next_ts": F.lead(ts).over(w),
                f"{prefix}position": (F.row_number().over(w) - 1).cast("int"),
                f"{prefix}prior_sum": F.sum(amt).over(before),
                f"{prefix}prior_count": F.coalesce(F.count(amt).over(before), F.lit(0)),
                f"{prefix}prev_amount_null": F.when(F.row_number().over(w) > 1, F.lag(amt).over(w).isNull()),
                f"{prefix}next_same_lead": _all_equal([(F.lead(c).over(w), F.col(c)) for c in seg_order]),
            }
        )
        return _finish(out, list(enc), amount, prefix)

    seg = keys + seg_order + ["__slice"]
    rows = cut_segments(df.withColumns(enc), keys + seg_order, ts, segment_rows)

    ws = Window.partitionBy(*seg).orderBy(*tie)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {
            "__rn": F.row_number().over(ws),
            "__lag_ts": F.lag(ts).over(ws),
            "__lead_ts": F.lead(ts).over(ws),
            "__last": F.lead(F.lit(1)).over(ws).isNull(),
            "__in_sum": F.sum(amt).over(before),
            "__in_cnt": F.coalesce(F.count(amt).over(before), F.lit(0)),
            "__lag_null": F.lag(amt).over(ws).isNull(),
        }
    )

    summary = rows.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(amt).alias("__s"),
        F.count(amt).alias("__nn"),
        F.min(ts).alias("__first_ts"),
        F.max(ts).alias("__last_ts"),
        F.max_by(amt.isNull(), F.struct(*tie)).alias("__last_null"),
    )
    wk = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in seg_order], F.col("__slice"))
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *seg,
        F.lag("__last_ts").over(wk).alias("__prev_last_ts"),
        F.lead("__first_ts").over(wk).alias("__next_first_ts"),
        F.coalesce(F.sum("__n").over(wk_before), F.lit(0)).alias("__n_before"),
        F.sum("__s").over(wk_before).alias("__s_before"),
        F.coalesce(F.sum("__nn").over(wk_before), F.lit(0)).alias("__nn_before"),
        F.lag("__last_null").over(wk).alias("__prev_last_null"),
        _all_equal([(F.lead(c).over(wk), F.col(c)) for c in seg_order]).alias("__next_same_seg"),
    )
    out = rows.join(summary, on=seg, how="inner")
    first = F.col("__rn") == 1
    out = out.withColumns(
        {
            f"{prefix}prev_ts": F.when(first, F.col("__prev_last_ts")).otherwise(F.col("__lag_ts")),
            f"{prefix}next_ts": F.when(F.col("__last"), F.col("__next_first_ts")).otherwise(F.col("__lead_ts")),
            f"{prefix}position": (F.col("__n_before") + F.col("__rn") - 1).cast("int"),
            f"{prefix}prior_sum": _sum_nullable(F.col("__s_before"), F.col("__in_sum")),
            f"{prefix}prior_count": F.col("__nn_before") + F.col("__in_cnt"),
            f"{prefix}prev_amount_null": F.when(first, F.col("__prev_last_null")).otherwise(F.col("__lag_null")),
            f"{prefix}next_same_lead": F.when(F.col("__last"), F.col("__next_same_seg")).otherwise(F.lit(True)),
        }
    )
    helper = [c for c in out.columns if c.startswith("__") and c not in df.columns and not c.startswith(prefix)]
    return _finish(out, helper, amount, prefix)


def _all_equal(pairs) -> Column:
    """True when every pair is equal; false when a left value is missing (no next row)."""
    ok = F.lit(True)
    for a, b in pairs:
        ok = ok & F.coalesce(a == b, F.lit(False))
    return ok


def _finish(out: DataFrame, helper: list[str], amount, prefix: str) -> DataFrame:
    out = out.drop(*helper)
    if not amount:
        out = out.drop(f"{prefix}prior_sum", f"{prefix}prior_count", f"{prefix}prev_amount_null")
    return out


def spells(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    row_id: str = "purchase_id",
    censor: int = CENSORED_DURATION,
    segment_rows: int | None = SEGMENT_ROWS,
) -> DataFrame:
    """Days to the next row of the same ``keys`` group, with ``observed`` 1.

    The last row of a group gets ``censor`` days and ``observed`` 0. Rows
    with a null key are never followed and are censored too.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    marked = df.withColumn("__complete", complete)
    with_keys = sequence_features(marked.where("__complete"), keys, ts, row_id, segment_rows=segment_rows, prefix="__sp_")
    without = marked.where(~F.col("__complete")).withColumn("__sp_next_ts", F.lit(None).cast("timestamp_ntz"))
    both = with_keys.drop("__sp_prev_ts", "__sp_position", "__sp_next_same_lead").unionByName(without)
    nxt = F.col("__sp_next_ts")
    return both.withColumns(
        {
            "duration": F.when(nxt.isNull(), F.lit(censor).cast("bigint")).otherwise(elapsed_days(ts, nxt)),
            "observed": nxt.isNotNull().cast("int"),
        }
    ).drop("__sp_next_ts", "__complete")
