"""Document fingerprints by consistent weighted sampling.

A document is a bag of weighted terms. Each slot of its fingerprint draws one
term and one level of its weight, from gamma and uniform variates that depend
on the slot and the term alone. Two documents draw the same in a slot with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger. All of it is built-in column
functions and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of a fingerprint. The standard error of a likeness is at most 0.5 / sqrt(SLOTS).
SLOTS = 32
#: Draws are compared in steps of 2**-24.
_STEPS = 1 << 24


def weighted_words(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """The distinct lower-cased words of each text, as (keys, term, weight).

    term is a hash; the weight is 1 + ln(times the word occurs). Words end at
    white space. A text without words has one term for emptiness."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"\s+")
    terms = docs.select(*keys, F.explode(words).alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("times")).select(*keys, "term", (1 + F.ln("times")).alias("weight"))


def _uniform(bits: Column, shift: int) -> Column:
    """A number strictly between 0 and 1 from 21 of the bits."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << 21))


def _draw(slot: int) -> Column:
    """What a term offers in a slot: its waiting time in the upper 32 bits, a
    hash of the term and the drawn level in the lower. The least one wins."""
    first, second = F.xxhash64("term", F.lit(2 * slot)), F.xxhash64("term", F.lit(2 * slot + 1))
    rate = -F.ln(_uniform(first, 0) * _uniform(first, 21))  # gamma(2, 1)
    wait = -F.ln(_uniform(second, 0) * _uniform(second, 21))  # gamma(2, 1)
    offset = _uniform(second, 42)
    level = F.floor(F.col("log_weight") / rate + offset)
    when = F.ln(wait) - rate * (level - offset + 1)
    return F.shiftleft((when * _STEPS).cast("long"), 32).bitwiseOR(F.hash("term", level).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprints(terms: DataFrame, keys: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """One fingerprint for each combination of `keys`, from (keys, term,
    weight > 0), as (keys, fingerprint): 8 hexadecimal digits for each slot."""
    logged = terms.select(*keys, "term", F.ln("weight").alias("log_weight"))
    least = logged.groupBy(*keys).agg(*[F.min(_draw(slot)).alias(f"s{slot}") for slot in range(slots)])
    digits = [F.lpad(F.hex(F.col(f"s{slot}").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0") for slot in range(slots)]
    return least.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(one: Column, other: Column, slots: int = SLOTS) -> Column:
    """The share of slots in which two fingerprints agree (0 to 1): an estimate
    of the generalised Jaccard similarity."""
    same = [(F.substring(one, 8 * slot + 1, 8) == F.substring(other, 8 * slot + 1, 8)).cast("int") for slot in range(slots)]
    total = same[0]
    for part in same[1:]:
        total = total + part
    return total / F.lit(float(slots))
