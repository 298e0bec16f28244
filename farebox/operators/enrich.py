"""Reproducible stand-in attributes for anonymous dimension keys.

Every attribute is a pure function of (seed, key): a SHA-256 draw per field
picks a word, a number or a date offset. Reruns and any partitioning give
the same rows, and each draw is uniform over its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.scalars import email_from_name, keyed_draw, region_of_state
from farebox.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast

# Given names and family names used for stand-in customers.
FIRST_NAMES = (
    "Ana", "Bruno", "Carla", "Diego", "Elisa", "Fábio", "Gabriela", "Heitor", "Isabela", "João",
    "Karina", "Lucas", "Mariana", "Nuno", "Olívia", "Paulo", "Quitéria", "Rafael", "Sílvia", "Tiago",
    "Úrsula", "Vítor", "Wanda", "Xavier", "Yara", "Zeca",
)
LAST_NAMES = (
    "Almeida", "Barros", "Cardoso", "Dias", "Esteves", "Ferreira", "Gonçalves", "Holanda", "Ibiapina",
    "Junqueira", "Lacerda", "Macedo", "Nogueira", "Oliveira", "Peixoto", "Queiroz", "Rezende", "Siqueira",
    "Tavares", "Uchoa", "Vasconcelos", "Xavier",
)
# Mail domains of stand-in e-mail addresses.
EMAIL_DOMAINS = ("correio.example", "carta.example", "recado.example", "caixa.example", "posta.example")
GENDERS = ("M", "F", "Outro")
# The two word lists that make up stand-in bus-company names.
CARRIER_FIRST_WORDS = (
    "Caravana", "Estrada", "Jornada", "Roteiro", "Bússola", "Falcão", "Ponteio", "Carruagem", "Bagagem", "Passagem",
)
CARRIER_SECOND_WORDS = (
    "Serrana", "Litorânea", "Campestre", "Ribeirinha", "Praiana", "Sertaneja", "Nortista", "Sulina", "Planaltina", "Central",
)
# Street-name parts for stand-in terminal names.
STREET_KINDS = ("Rua", "Avenida", "Travessa", "Alameda", "Praça", "Rodovia")
STREET_NAMES = (
    "das Flores", "do Comércio", "Sete de Setembro", "XV de Novembro", "dos Andradas", "da Liberdade",
    "Santos Dumont", "Tiradentes", "da Estação", "Getúlio Vargas", "do Porto", "São João",
)

MIN_AGE, MAX_AGE, SIGNUP_YEARS = 18, 80, 12


def pick(words, key: str, field: str, seed) -> Column:
    idx = keyed_draw(key, field, len(words), seed)
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx + 1)


def _date_between(lo: Column, hi: Column, key: str, field: str, seed) -> Column:
    """Uniform date in [lo, hi] from a 60-bit keyed draw."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col(key)), 256)
    bits = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    span = F.datediff(hi, lo) + 1
    return F.date_add(lo, F.pmod(bits, span.cast("bigint")).cast("int"))


def customer_attributes(keys: DataFrame, as_of: str, seed, key: str = "customer_id") -> DataFrame:
    """Name, e-mail, birth and sign-up dates, gender and a provisional tier for each key."""
    day = F.to_date(F.lit(as_of))
    name = F.concat_ws(" ", pick(FIRST_NAMES, key, "first_name", seed), pick(LAST_NAMES, key, "last_name", seed))
    number = keyed_draw(key, "email_number", 99, seed) + 1
    domain = pick(EMAIL_DOMAINS, key, "email_domain", seed)
    oldest = F.date_add(F.add_months(day, -12 * (MAX_AGE + 1)), 1)
    youngest = F.add_months(day, -12 * MIN_AGE)
    signup_lo = F.add_months(day, -12 * SIGNUP_YEARS)
    return keys.select(
        F.col(key).alias("customer_id"),
        name.alias("name"),
        email_from_name(name, number, domain).alias("email"),
        _date_between(signup_lo, day, key, "signup_date", seed).alias("signup_date"),
        _date_between(oldest, youngest, key, "birth_date", seed).alias("birth_date"),
        pick(GENDERS, key, "gender", seed).alias("gender"),
        F.lit(None).cast("string").alias("phone"),
        (keyed_draw(key, "tier", 3, seed) + 1).alias("tier_id"),
    )


def carrier_attributes(keys: DataFrame, seed, key: str = "carrier_id") -> DataFrame:
    """A two-word company name per key; names need not be unique."""
    name = F.concat_ws(
        " ", pick(CARRIER_FIRST_WORDS, key, "carrier_first", seed), pick(CARRIER_SECOND_WORDS, key, "carrier_second", seed)
    )
    return keys.select(F.col(key).alias("carrier_id"), name.alias("name"))


def numbered_municipalities(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Municipality rows numbered 0..M-1 (repeats numbered separately) with their state code.

    The lookup is a fixed national list of a few thousand rows, so it is
    numbered in one ordered pass and shipped to every task.
    """
    w = Window.orderBy("city", "state_id")
    numbered = municipalities.select("city", "state_id").withColumn("__idx", F.row_number().over(w) - 1)
    return numbered.join(checked_broadcast(states.select("state_id", "state")), on="state_id", how="left")


def place_attributes(keys: DataFrame, municipalities: DataFrame, states: DataFrame, seed, key: str = "place_id") -> DataFrame:
    """A municipality drawn uniformly per key, its state and region, and a terminal name."""
    lookup = numbered_municipalities(municipalities, states)
    m = lookup.count()
    if m == 0:
        raise ValueError("the municipality lookup is empty")
    street = F.concat_ws(" ", pick(STREET_KINDS, key, "street_kind", seed), pick(STREET_NAMES, key, "street_name", seed))
    drawn = keys.select(
        F.col(key).alias("place_id"),
        keyed_draw(key, "municipality", m, seed).alias("__idx"),
        street.alias("name"),
    )
    joined = drawn.join(F.broadcast(lookup) if m <= BROADCAST_ROW_LIMIT else lookup, on="__idx", how="left")
    return joined.select(
        "place_id",
        "name",
        "city",
        "state",
        F.when(F.col("state").isNull(), F.lit("Desconhecida")).otherwise(region_of_state("state")).alias("region"),
    )


def update_by_key(target: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows whose key has a change row; never insert.

    A changed value may itself be null, so matching is tested on the key,
    not by coalescing values.
    """
    ch = changes.select(F.col(key), F.lit(True).alias("__hit"), *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = target.join(ch, on=key, how="left")
    out = joined.withColumns({c: F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in columns})
    return out.select(*target.columns)
