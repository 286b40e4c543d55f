"""Toxicity scores of whole texts by a factorization machine.

A text's terms are its distinct lower-cased words and their first four bytes
(so that inflected forms share a term), hashed into buckets. The machine adds
a weight for each term and, for each pair of terms, the product of their
factor vectors, averaged over the text's terms. So it also learns pairs that
are toxic only together, such as an insult near the name of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrostar.llm.words import ALPHANUMERIC, blocks, find_words, mix, sum_by_text

#: Hash buckets for terms, as a power of two.
TERM_BITS = 20
STEM_BYTES = 4
#: The machine is fitted on at most so many labelled texts of each label.
TEXTS_PER_LABEL = 4000
#: Terms are learned whose share among toxic texts is so many standard
#: deviations away from what chance gives, in either direction.
LEAST_DEVIATION = 3.0


def hashed_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, and where each text's begin.
    `known`: marks the buckets to keep."""
    words = find_words(texts, ALPHANUMERIC)
    shift = np.uint64(64 - TERM_BITS)
    whole = words.hashes() >> shift
    stems = mix(words.hashes(STEM_BYTES) + np.uint64(1)) >> shift
    terms, owner = np.concatenate((whole, stems)).astype(np.int64), np.tile(words.owner(), 2)
    if known is not None:
        kept = known[terms]
        terms, owner = terms[kept], owner[kept]
    pairs = np.unique((owner << TERM_BITS) | terms)
    first = np.searchsorted(pairs, np.arange(len(texts) + 1) << TERM_BITS)
    return pairs & ((1 << TERM_BITS) - 1), first


@dataclass
class FactorizationMachine:
    """`slot` gives each term bucket its row in `linear` and `factors`; row 0
    is for terms that were not learned."""

    bias: float
    slot: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic. A null, empty or wordless text
        gets the probability of a text without learned terms."""
        parts = []
        for block in blocks(texts):
            terms, first = hashed_terms(block, self.slot > 0)
            parts.append(_probability(_margin(self.bias, self.linear, self.factors, self.slot[terms], first)[0]))
        return np.concatenate(parts) if parts else np.zeros(0)

    def udf(self):
        """A column function from text to probability."""

        @F.arrow_udf("double")
        def toxic_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts), pa.float64())

        return toxic_probability


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _margin(bias, linear, factors, rows, first):
    vectors = factors[rows]
    sums = sum_by_text(vectors, first)
    pairs = (sums**2 - sum_by_text(vectors**2, first)).sum(axis=1) / 2
    return bias + sum_by_text(linear[rows], first) + pairs / np.maximum(np.diff(first), 1), sums


def _telling_terms(terms: np.ndarray, in_toxic: np.ndarray, share: float, texts: int) -> np.ndarray:
    held = np.bincount(terms, minlength=1 << TERM_BITS)
    toxic = np.bincount(terms, in_toxic, 1 << TERM_BITS)
    spread = np.sqrt(held * share * (1 - share) * (1 - held / (texts + 1)))
    return np.flatnonzero(np.abs(toxic - held * share) > LEAST_DEVIATION * np.maximum(spread, 1e-9))


def fit_machine(
    terms: np.ndarray, first: np.ndarray, toxic: np.ndarray, toxic_share: float, factors: int = 4, steps: int = 80, rate: float = 0.05
) -> FactorizationMachine:
    """Fit on texts given as term buckets. `toxic_share` is the share of toxic
    texts among all labelled ones; it sets the machine's bias when the fitted
    texts are balanced otherwise."""
    slot = np.zeros(1 << TERM_BITS, np.int32)
    owner = np.repeat(np.arange(len(toxic)), np.diff(first))
    learned = _telling_terms(terms, toxic[owner], toxic.mean(), len(toxic))
    slot[learned] = np.arange(1, len(learned) + 1)
    kept = slot[terms] > 0
    rows, owner = slot[terms[kept]], owner[kept]
    first = np.searchsorted(owner, np.arange(len(toxic) + 1))
    size, span = len(learned) + 1, np.maximum(np.diff(first), 1)

    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    weights = [np.array([np.log(share / (1 - share))]), np.zeros(size), np.random.default_rng(7).normal(0, 0.02, (size, factors))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        bias, linear, vectors = weights
        margin, sums = _margin(bias[0], linear, vectors, rows, first)
        error = (_probability(margin) - toxic) / len(toxic)
        paired = error / span
        by_term = np.stack([np.bincount(rows, (paired * sums[:, f])[owner], size) for f in range(factors)], axis=1)
        slopes = [
            np.array([error.sum()]),
            np.bincount(rows, error[owner], size) + 1e-5 * linear,
            by_term - vectors * np.bincount(rows, paired[owner], size)[:, None] + 1e-5 * vectors,
        ]
        for w, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    bias, linear, vectors = weights
    linear[0], vectors[0] = 0, 0
    shift = np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return FactorizationMachine(float(bias[0] + shift), slot, linear.astype(np.float32), vectors.astype(np.float32))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> FactorizationMachine | None:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    Labels with a null id or value are left out; a document labelled both ways
    counts as toxic. `usable` is a condition on doc_id for labels to learn from.
    The fit takes the TEXTS_PER_LABEL texts of each label that come first by a
    hash of their id. Returns None if either label is missing."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & (F.lit(True) if usable is None else usable))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_LABEL) for label in (0, 1)]

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        parts = [hashed_terms(block) for block in blocks(texts)]
        ends = np.concatenate(([0], np.cumsum([n for _, first in parts for n in np.diff(first)]))).astype(np.int32)
        values = np.concatenate([terms for terms, _ in parts]) if parts else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id")
    sample = texts.select("toxic", terms_of("text").alias("terms")).toArrow()
    toxic = sample["toxic"].to_numpy().astype(float)
    if len(np.unique(toxic)) < 2:
        return None
    terms = sample["terms"].combine_chunks()
    terms = terms if isinstance(terms, pa.ListArray) else pa.concat_arrays(terms.chunks)
    first = np.concatenate(([0], np.cumsum(np.diff(terms.offsets.to_numpy()))))
    return fit_machine(terms.flatten().to_numpy(), first, toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine | None, name: str = "score") -> DataFrame:
    """`docs` with the toxicity (0 to 1) of column text in column `name`, which
    replaces one of that name. Without a machine every score is 0."""
    return docs.withColumn(name, F.lit(0.0) if machine is None else machine.udf()(F.col("text")))
