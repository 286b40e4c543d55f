"""Language of whole texts by error-correcting output codes.

Each language gets a codeword. For each bit of the codewords one binary
classifier over hashed byte trigrams predicts the bit, and the language whose
codeword has the least loss under all predictions wins. A wrong bit is
outvoted by the others. The loss margin to the runner-up flags ambiguous texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrostar.llm.words import LOWER, blocks, sum_by_text, text_bytes

#: Hash buckets for trigrams, as a power of two.
GRAM_BITS = 12
#: The classifiers are fitted on at most so many texts of each language.
TEXTS_PER_LANGUAGE = 400
#: A text is ambiguous if the winner's share of the decoded weight is lower.
CLEAR_SHARE = 0.6
UNDETERMINED = "und"

_BYTES = np.arange(256)
#: Letters, and all characters beyond ASCII; any other byte reads as a space.
_LETTER = np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), _BYTES, 32).astype(np.uint32)


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams that begin in each text, with a space
    before and after it, and where each text's begin. Runs of spaces,
    digits and marks make no trigram of their own."""
    raw, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    spaced = np.full(len(raw) + 2 * len(texts), 32, np.uint32)
    spaced[np.arange(len(raw)) + np.repeat(2 * np.arange(len(texts)) + 1, sizes)] = _LETTER[LOWER[raw]]
    a, b, c = spaced[:-2], spaced[1:-1], spaced[2:]
    # The middle byte is a letter in every trigram kept, so none crosses into the next text.
    at = np.flatnonzero(b != 32)
    grams = ((a[at] << np.uint32(16)) | (b[at] << np.uint32(8)) | c[at]) * np.uint32(0x9E3779B1)
    first = np.searchsorted(at, bounds + 2 * np.arange(len(texts) + 1))
    return (grams >> np.uint32(32 - GRAM_BITS)).astype(np.int64), first


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class. Up to 5 classes: every split of the
    classes into two sides once. More: the random code, of 8 bits and 4 for
    each doubling, whose closest rows differ most."""
    if classes <= 5:
        splits = np.arange(1, 2 ** max(classes - 1, 1))
        return np.array([np.ones(len(splits)), *(np.where(splits >> k & 1, -1, 1) for k in range(classes - 1))], float)[:classes]
    draw, best, gap = np.random.default_rng(11), None, -1
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (classes, 8 + 4 * int(np.ceil(np.log2(classes)))))
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(classes) * code.shape[1]
        if apart.min() > gap and (abs(code.sum(axis=0)) < classes).all():
            best, gap = code, apart.min()
    return best


@dataclass
class LanguageCodes:
    """`weights`: a row for each trigram bucket, a column for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language, and its share of the decoded
        weight among all languages (0 to 1)."""
        winners, shares = [], []
        for block in blocks(texts):
            grams, first = trigram_buckets(block)
            bits = sum_by_text(self.weights[grams], first) / np.maximum(np.diff(first), 1)[:, None] + self.bias
            loss = np.log1p(np.exp(-np.clip(bits[:, None, :] * self.code[None], -30, 30))).sum(axis=2)
            weight = np.exp(loss.min(axis=1, keepdims=True) - loss)
            winners.append(loss.argmin(axis=1))
            shares.append(1 / weight.sum(axis=1))
        return (np.concatenate(winners), np.concatenate(shares)) if winners else (np.zeros(0, int), np.zeros(0))

    def udf(self):
        """A column function from text to (language, share, ambiguous)."""
        kind = pa.struct([("language", pa.string()), ("share", pa.float64()), ("ambiguous", pa.bool_())])

        @F.arrow_udf("language string, share double, ambiguous boolean")
        def language_of(texts: pa.Array) -> pa.Array:
            winner, share = self.decode(texts)
            names = pa.array(self.languages, pa.string()).take(pa.array(winner, pa.int64()))
            return pa.StructArray.from_arrays([names, pa.array(share), pa.array(share < CLEAR_SHARE)], fields=list(kind))

        return language_of


def fit_codes(counts: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 150, rate: float = 20.0) -> LanguageCodes:
    """Fit one logistic classifier for each bit. `counts`: trigram shares, a
    row for each text; `language`: the index of its language."""
    code = codewords(len(languages))
    target = code[language]
    balance = (1 / np.bincount(language, minlength=len(languages)))[language][:, None] / len(languages)
    scale = 1 / np.sqrt(counts.mean(axis=0) + 1e-5)
    scaled = (counts * scale).astype(np.float32)
    weights, bias = np.zeros((counts.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1])
    speed, drift = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        error = -target * balance / (1 + np.exp(np.clip(target * (scaled @ weights + bias), -30, 30)))
        speed = 0.9 * speed - rate * (scaled.T @ error.astype(np.float32) + 1e-5 * weights)
        drift = 0.9 * drift - error.sum(axis=0)
        weights, bias = weights + speed, bias + drift
    return LanguageCodes(languages, code, (weights * scale[:, None]).astype(np.float32), bias)


def learn_languages(docs: DataFrame, usable: Column | None = None) -> LanguageCodes | None:
    """Learn from `docs` (doc_id, text, lang), leaving out null or letterless
    texts and null languages. `usable` is a condition on the rows to learn from.
    The fit takes the TEXTS_PER_LANGUAGE texts of each language that come first
    by a hash of their id. Returns None if there is no such text."""
    has_letter = F.col("text").rlike(r"\p{L}")
    known = docs.where(has_letter & F.col("lang").isNotNull() & (F.lit(True) if usable is None else usable))
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if not languages:
        return None

    @F.arrow_udf("array<int>")
    def grams_of(texts: pa.Array) -> pa.Array:
        rows = []
        for block in blocks(texts):
            grams, first = trigram_buckets(block)
            rows += [np.bincount(grams[a:b], minlength=1 << GRAM_BITS).astype(np.int32) for a, b in zip(first, first[1:])]
        ends = np.arange(len(rows) + 1, dtype=np.int32) << GRAM_BITS
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))

    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.xxhash64("text")]
    draws = [known.where(F.col("lang") == name).select("lang", "doc_id", "text").orderBy(*order).limit(TEXTS_PER_LANGUAGE) for name in languages]
    counts, found = [], []
    for index, draw in enumerate(draws):
        column = draw.select(grams_of("text").alias("grams")).toArrow()["grams"]
        part = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(-1, 1 << GRAM_BITS)
        counts.append(part / np.maximum(part.sum(axis=1, keepdims=True), 1))
        found += [index] * len(part)
    return fit_codes(np.concatenate(counts).astype(np.float32), np.array(found), languages)


def identify_language(docs: DataFrame, codes: LanguageCodes | None) -> DataFrame:
    """`docs` with columns lang_pred, score (0 to 1) and ambiguous, which
    replace any of those names. A null or letterless text is `und` with score
    0, as is every text if nothing was learned."""
    missing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("share"), F.lit(True).alias("ambiguous"))
    guess = missing if codes is None else codes.udf()(F.col("text"))
    whole = docs.withColumn("_guess", guess)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    pick = lambda field, other: F.when(known, F.col("_guess")[field]).otherwise(F.lit(other))
    return whole.withColumns(
        {"lang_pred": pick("language", UNDETERMINED), "score": pick("share", 0.0), "ambiguous": pick("ambiguous", True)}
    ).drop("_guess")
