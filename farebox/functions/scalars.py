"""Scalar column functions.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation; none of them needs a Python UDF.
Spark 4 runs with ANSI mode on, so lenient conversions use the ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the booking export, compared after trimming spaces.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN", "None")

# Brazilian macro-regions and their state codes.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Desconhecida"

# A plain or exponent-notation decimal number, '.' as separator, spaces around allowed.
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c, tokens=NULL_TOKENS) -> Column:
    """The value itself, or null when its trimmed text is a missing-value token."""
    c = _col(c)
    return F.when(F.trim(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def to_number(c) -> Column:
    """Text as a double; anything but a plain or exponent number (NaN included) is null."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))


def to_date_lenient(c) -> Column:
    """``YYYY-MM-DD`` text as a date; impossible or malformed dates give null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))


def parse_day_first_strict(c, what: str = "date") -> Column:
    """Day-first ``d/m/yyyy`` text as a date; a bad value stops the job with its text."""
    c = _col(c)
    parsed = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "d/M/yyyy"))
    message = F.concat(F.lit(f"unparseable {what}: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))
    return F.when(parsed.isNull(), F.raise_error(message).cast("date")).otherwise(parsed)


def _time_seconds(t: Column) -> Column:
    """Seconds after midnight of ``HH:MM[:SS]`` text, null when not a valid clock time."""
    h, m, s = (F.substring(t, at, 2).try_cast("int") for at in (1, 4, 7))
    s = F.coalesce(s, F.lit(0))  # the pattern allows a time without seconds
    ok = t.rlike(_TIME_PATTERN) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def purchase_timestamp(date_text, time_text, missing_time: str = "null") -> Column:
    """Zone-less timestamp of a ``YYYY-MM-DD`` date and a trimmed ``HH:MM[:SS]`` time.

    ``missing_time='null'`` gives null when the time is null or empty;
    ``'midnight'`` uses the start of the day instead. An invalid date or a
    present but invalid time always gives null.
    """
    day = to_date_lenient(_col(date_text))
    t = F.trim(_col(time_text))
    secs = _time_seconds(t)
    if missing_time == "midnight":
        secs = F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(secs)
    elif missing_time != "null":
        raise ValueError("missing_time must be 'null' or 'midnight'")
    return F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))


def elapsed_days(start, end) -> Column:
    """Floor of the elapsed time in days, negative when ``end`` is earlier."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint")


def calendar_features(ts) -> dict[str, Column]:
    """Year, month, day, Monday-based weekday, weekend flag and ISO week of a timestamp."""
    ts = _col(ts)
    wd = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": wd,
        "weekend": (wd >= 5).cast("int"),
        "iso_week": F.weekofyear(ts),
    }


def cents(c) -> Column:
    """A money amount rounded half-up to cents (NaN as null)."""
    c = _col(c)
    return F.round(F.nanvl(c, F.lit(None).cast("double")), 2)


def region_of_state(code, default: str = UNKNOWN_REGION) -> Column:
    """Macro-region of a two-letter state code; any other value gives ``default``."""
    pairs = []
    for region, states in REGION_STATES.items():
        for s in states:
            pairs += [F.lit(s), F.lit(region)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(code)), F.lit(default))


def safe_ratio(a, b) -> Column:
    """Division that gives null for a zero denominator."""
    return F.try_divide(_col(a), _col(b))


def keyed_draw(key, field: str, n: int, seed) -> Column:
    """Uniform integer in ``[0, n)`` that depends only on (seed, field, key).

    Takes 60 bits of the SHA-256 of the three values, so draws are
    independent across fields and reproducible on any partitioning.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(field), _col(key)), 256)
    bits = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.pmod(bits, F.lit(int(n))).cast("int")


def email_from_name(name, number, domain) -> Column:
    """Lower-cased name with everything outside a-z removed, then a number, '@' and a domain."""
    part = F.regexp_replace(F.lower(_col(name)), "[^a-z]", "")
    return F.concat(part, _col(number).cast("string"), F.lit("@"), _col(domain))
