"""I-Match fingerprints: texts are alike if they share the telling words of the corpus.

Words that are in a certain share of all texts make up the lexicon; rarer ones are noise, more common ones tell
nothing. The lexicon is dealt at random into many small parts. For each part, a text's distinct words in it are
sorted and hashed. An edit changes the hashes of a few parts only, so the share of equal hashes says how alike two
texts are. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_root

#: Least and greatest share of all texts that hold a word of the lexicon. A text has n distinct words on average, so
#: at most n / LEAST_SHARE words reach the least share, however many texts there are.
LEAST_SHARE, GREATEST_SHARE = 0.005, 0.2
#: The lexicon is dealt into 32 parts. For long texts, whose words fill all of these, 32 of 512 smaller parts count too.
PARTS, SMALL_PARTS = 32, 512
_EMPTY = "-"


def distinct_words(text: Column) -> Column:
    """Sorted 64-bit hashes of the distinct words of a text."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def build_lexicon(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row with ``lexicon``: hashes of the words whose share of all rows lies in the band, written once."""
    checkpoint_root(documents.sparkSession)
    words = documents.select(F.explode(distinct_words(F.col(text))).alias("word"))
    n = documents.select(F.count("*").cast("double")).scalar()
    counts = words.groupBy("word").count()
    return counts.where((F.col("count") >= LEAST_SHARE * n) & (F.col("count") <= GREATEST_SHARE * n)).agg(F.collect_list("word").alias("lexicon")).checkpoint()


def add_fingerprints(rows: DataFrame, lexicon: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint column for each text column, as ``texts`` maps them.

    A text without a word of the lexicon is fingerprinted by all its words; a null or empty one has empty parts.
    """
    for number, text in enumerate(texts):
        words, known = f"words_of_text_{number}", f"known_words_of_text_{number}"
        rows = rows.withColumn(words, distinct_words(F.col(text))).withColumn(known, F.array_intersect(words, lexicon.scalar()))
        rows = rows.withColumn(known, F.when(F.size(known) > 0, F.col(known)).otherwise(F.col(words))).drop(words)
    for number, fingerprint in enumerate(texts.values()):
        rows = _hash_parts(rows, f"known_words_of_text_{number}", fingerprint)
    return rows.drop(*(f"known_words_of_text_{number}" for number in range(len(texts))))


def _hash_parts(rows: DataFrame, words: str, fingerprint: str) -> DataFrame:
    """Hash each part's words. They are dealt in two steps, so that a part's filter sees a few words, not all."""
    part = lambda column, of, number: F.filter(column, lambda w: F.pmod(w, F.lit(of)) == number)
    small = f"{words}_small"
    quarters = [f"{words}_{number}_of_4" for number in range(4)]
    rows = rows.withColumns({small: F.filter(words, lambda w: F.pmod(w, F.lit(SMALL_PARTS)) < PARTS), **{q: part(words, 4, n) for n, q in enumerate(quarters)}})
    hashes = [F.xxhash64(part(quarters[n % 4], PARTS, n)) for n in range(PARTS)] + [F.xxhash64(part(small, SMALL_PARTS, n)) for n in range(PARTS)]
    nothing = F.xxhash64(F.array().cast("array<bigint>"))
    shown = F.transform(F.array(*hashes), lambda h: F.when(h == nothing, _EMPTY).otherwise(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))))))
    return rows.withColumn(fingerprint, F.array_join(shown, " ")).drop(small, *quarters)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the parts that are not empty in both fingerprints; 1 for equal fingerprints."""
    pairs = F.filter(F.arrays_zip(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")), lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).otherwise(equal / F.size(pairs))
