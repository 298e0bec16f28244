"""The denormalised purchase export read by the scoring jobs, and the event calendar.

The export arrives as text. Parsing is lenient: a bad amount, count, date or
time becomes null and the row stays. The event calendar is parsed strictly:
one bad date stops the job and names the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.scalars import parse_day_first_strict, purchase_timestamp, to_date_lenient, to_number
from farebox.sources.tables import TRAVEL_EXPORT

STATE_COLUMNS = ("out_origin_state", "out_dest_state", "ret_origin_state", "ret_dest_state")
# An empty value of these is a level or an id like any other.
AS_STORED = ("customer_id", "gender", "tier_name", "out_origin_region", "out_dest_region")


def parse_travel(export: DataFrame) -> DataFrame:
    """Typed view of the export: empty text is null but in ``AS_STORED``, numbers and times parsed.

    Adds ``purchase_day`` (date), ``signup_day`` (date), ``purchase_ts``
    (null when the time is missing) and ``purchase_ts_midnight`` (a missing
    time counts as midnight); ``amount`` and ``tickets`` become doubles.
    """
    text = [f.name for f in TRAVEL_EXPORT.fields if f.name in export.columns and f.name not in AS_STORED]
    df = export.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    return df.withColumns(
        {
            "amount": to_number("amount"),
            "tickets": to_number("tickets"),
            "purchase_day": to_date_lenient("purchase_date"),
            "signup_day": to_date_lenient("signup_date"),
            "purchase_ts": purchase_timestamp("purchase_date", "purchase_time", "null"),
            "purchase_ts_midnight": purchase_timestamp("purchase_date", "purchase_time", "midnight"),
        }
    )


def read_travel_view(export: DataFrame) -> DataFrame:
    """The typed export in its published column layout."""
    p = parse_travel(export)
    return p.select(
        "purchase_id",
        "email",
        "amount",
        "tickets",
        F.col("purchase_day").alias("purchase_date"),
        F.col("signup_day").alias("signup_date"),
        "purchase_ts",
        "purchase_ts_midnight",
        "gender",
        "tier_name",
    )


def sequence_rows(export: DataFrame, missing_time: str = "null") -> DataFrame:
    """Rows the sequence jobs use: a non-empty e-mail and a valid purchase timestamp.

    ``missing_time='midnight'`` is the route model's reading of a missing time.
    The chosen timestamp is in ``ts``.
    """
    p = parse_travel(export)
    ts = "purchase_ts" if missing_time == "null" else "purchase_ts_midnight"
    return p.withColumn("ts", F.col(ts)).where(F.col("email").isNotNull() & F.col("ts").isNotNull())


def parse_calendar(events: DataFrame) -> DataFrame:
    """Calendar rows with ``event_date`` read day first; a bad date fails the job."""
    return events.select(
        "event_name",
        parse_day_first_strict("event_date", "event date").alias("event_date"),
        "event_city",
        "event_state",
    )
