"""Raw booking records: the null-token rule, the quarantine rules and the kept records.

The warehouse load keeps every raw record (repeats included) unless it breaks
a column limit of the fact table: an amount that does not fit
``decimal(10,2)`` after rounding to cents, an id longer than 64 characters, or
a purchase time longer than 20 characters. Those records are quarantined with
the rule they break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.scalars import cents, null_token, to_date_lenient

ID_COLUMNS = (
    "customer_id",
    "out_origin_id",
    "out_dest_id",
    "ret_origin_id",
    "ret_dest_id",
    "out_carrier_id",
    "ret_carrier_id",
)
PLACE_COLUMNS = ("out_origin_id", "out_dest_id", "ret_origin_id", "ret_dest_id")
CARRIER_COLUMNS = ("out_carrier_id", "ret_carrier_id")
TEXT_COLUMNS = ("customer_id", "purchase_date", "purchase_time") + ID_COLUMNS[1:]

ID_LIMIT = 64
TIME_LIMIT = 20
AMOUNT_LIMIT = 100_000_000  # decimal(10,2) holds values below this


def amount_out_of_range(amount="amount") -> Column:
    a = cents(amount)
    return a.isNotNull() & (F.abs(a) >= F.lit(AMOUNT_LIMIT))


def id_too_long(columns=ID_COLUMNS) -> Column:
    return reduce(lambda x, y: x | y, [F.coalesce(F.length(c) > ID_LIMIT, F.lit(False)) for c in columns])


def time_too_long(col="purchase_time") -> Column:
    return F.coalesce(F.length(col) > TIME_LIMIT, F.lit(False))


def quarantine_rules() -> dict[str, Column]:
    """Rule name -> predicate over the stored raw columns."""
    return {
        "amount_range": amount_out_of_range(),
        "id_length": id_too_long(),
        "time_length": time_too_long(),
    }


def is_kept() -> Column:
    rules = list(quarantine_rules().values())
    return ~reduce(lambda x, y: x | y, rules)


def apply_null_tokens(raw: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Replace missing-value tokens by null in the text id and time columns."""
    return raw.withColumns({c: null_token(c) for c in columns})


def kept_records(raw: DataFrame) -> DataFrame:
    """Records the load keeps, with the null rule applied and parsed helpers.

    Adds ``amount_cents`` (decimal(10,2), NaN as null) and ``purchase_day``
    (the date, null when ``purchase_date`` is not a valid ``YYYY-MM-DD``).
    """
    kept = raw.where(is_kept())
    kept = apply_null_tokens(kept)
    return kept.withColumns(
        {
            "amount": F.nanvl(F.col("amount"), F.lit(None).cast("double")),
            "amount_cents": cents("amount").cast("decimal(10,2)"),
            "purchase_day": to_date_lenient("purchase_date"),
        }
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """One row per raw record and broken rule: order_id, loaded_at, rule."""
    rules = quarantine_rules()
    flagged = raw.select(
        "order_id",
        "loaded_at",
        F.filter(
            F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]),
            lambda r: r.isNotNull(),
        ).alias("rules"),
    )
    return flagged.select("order_id", "loaded_at", F.explode("rules").alias("rule"))
