"""Column expressions shared by the jobs; all run inside the JVM."""

from farebox.functions.scalars import (
    NULL_TOKENS,
    REGION_STATES,
    calendar_features,
    cents,
    elapsed_days,
    email_from_name,
    keyed_draw,
    null_token,
    parse_day_first_strict,
    purchase_timestamp,
    region_of_state,
    safe_ratio,
    to_date_lenient,
    to_number,
)

__all__ = [
    "NULL_TOKENS",
    "REGION_STATES",
    "calendar_features",
    "cents",
    "elapsed_days",
    "email_from_name",
    "keyed_draw",
    "null_token",
    "parse_day_first_strict",
    "purchase_timestamp",
    "region_of_state",
    "safe_ratio",
    "to_date_lenient",
    "to_number",
]
