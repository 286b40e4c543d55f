"""How the sources of a language differ in the terms they use.

Every figure depends on a term's counts alone, so terms with equal counts form
one cell: each comparison is evaluated once for a cell, cells are ranked by how
many terms they hold, and only the cells that reach a report are opened again.
All shares are whole numbers (billionths), so results don't depend on the order
in which rows are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrostar.llm.tables import stored
from metrostar.llm.words import blocks, find_words

#: Bytes of a-z and of every character beyond ASCII.
LETTERS = (np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
#: Bytes of text whose terms are counted together before they are sent on.
COUNTED_BYTES = 1 << 21

_GROUP = ["lang", "source"]


def _terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For every word the index of its term, the distinct terms, and the index of its text."""
    words = find_words(texts, LETTERS)
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.subtract.at(inside, words.ends, 1)
    kept = words.data[np.cumsum(inside[:-1]).astype(bool)] if len(words.starts) else words.data[:0]
    ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    column = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(kept)))
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, words.owner()


def _count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    at = 0
    for texts in blocks(batch.column("text"), COUNTED_BYTES):
        names = [pc.dictionary_encode(batch.column(c).slice(at, len(texts))) for c in _GROUP]
        at += len(texts)
        lang, source = (n.indices.to_numpy().astype(np.int64) for n in names)
        group, sources = lang * len(names[1].dictionary) + source, len(names[1].dictionary)
        term, terms, owner = _terms_of(texts)
        size = max(len(terms), 1)
        in_text, times = np.unique(owner * size + term, return_counts=True)
        cells, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
        group = cells // size
        yield pa.RecordBatch.from_arrays(
            [
                names[0].dictionary.take(pa.array(group // sources)),
                names[1].dictionary.take(pa.array(group % sources)),
                terms.take(pa.array(cells % size)).cast(pa.string()),
                pa.array(np.bincount(place, times, len(cells)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(cells)).astype(np.int64)),
            ],
            [*_GROUP, "term", "n", "texts"],
        )


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, texts): how often each term occurs in the texts of
    each group, and in how many of them. Terms are runs of letters and characters
    beyond ASCII, with A-Z lowered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(batch)

    counted = docs.select(*_GROUP, "text").mapInArrow(count, "lang string, source string, term string, n long, texts long")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: Column, words: Column, terms: Column) -> Column:
    """Billionths of a group's words that a term with `n` of them takes, with one
    occurrence added to every term."""
    return F.call_function("div", (n + 1).cast("decimal(28,0)") * 1_000_000_000, (words + terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _by_value(*more: str):
    return Window.partitionBy(*_GROUP).orderBy(F.desc("value"), *more)


def audit_sources(docs: DataFrame, least_texts: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source with the others of its language and with the language.

    `docs` has lang, source and text; a null counts as ''. A language keeps the
    terms that occur in at least `least_texts` of its texts. Returns (lang, source,
    part, item, value, rank), ranked from 1 in each group and part by falling value,
    then by item in UTF-8 order:

    * part 'pair': each other source of the language, with the sum of
      (p - q)^2 / q over all kept terms, where p and q are the term's shares in the
      source and in the other one. A source without terms takes part with equal
      shares; a language that keeps no term gives 0.
    * part 'term': the source's own terms that it uses more than the language does,
      with the same figure against the language's share; ranks up to `top_terms`.

    A source without texts does not occur. Repeated rows count as often as they
    occur; other columns are ignored; an empty table gives an empty result."""
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    in_lang = Window.partitionBy("lang", "term")
    counted = count_terms(docs).withColumns({"lang_n": F.sum("n").over(in_lang), "lang_texts": F.sum("texts").over(in_lang)})
    counted = counted.withColumn("leads", F.row_number().over(in_lang.orderBy("source")) == 1)
    kept = stored(counted.where(F.col("lang_texts") >= least_texts).drop("texts", "lang_texts"), "source_terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_if("leads").alias("terms"))
    words = kept.groupBy(*_GROUP).agg(F.sum("n").alias("words"), F.count("*").alias("own_terms"))
    groups = docs.select(*_GROUP).distinct().join(words, _GROUP, "left").join(langs, "lang", "left").na.fill(0)
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("words"), F.col("terms"))).otherwise(1)
    groups = stored(groups.withColumn("absent", absent), "source_groups")

    cells = kept.groupBy(*_GROUP, "n", "lang_n").agg(F.count("*").alias("held")).join(groups, _GROUP)
    cells = cells.withColumn("p", _share(F.col("n"), F.col("words"), F.col("terms")))
    return _compare_pairs(kept, cells, groups).unionByName(_telling_terms(kept, cells, top_terms))


def _compare_pairs(kept: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum over all terms is first taken as if no two sources shared a term,
    which needs only the cells; each shared term then adds what it changes."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    elsewhere = F.col("source") != F.col("item")
    neither = _distance(F.col("absent"), F.col("other_absent"))
    unshared = groups.join(other, "lang").where(elsewhere).select(*_GROUP, "item", (F.col("terms") * neither).alias("value"))

    by_share = cells.groupBy(*_GROUP, "p", "absent").agg(F.sum("held").alias("held")).join(other, "lang").where(elsewhere)
    mine = F.col("held") * (_distance(F.col("p"), F.col("other_absent")) - neither)
    theirs = F.col("held") * (_distance(F.col("other_absent"), F.col("p")) - _distance(F.col("other_absent"), F.col("absent")))
    sides = [(F.col("source"), F.col("item"), mine), (F.col("item"), F.col("source"), theirs)]
    sides = [F.struct(a.alias("source"), b.alias("item"), value.alias("value")) for a, b, value in sides]
    alone = by_share.select("lang", F.inline(F.array(*sides)))

    used = kept.join(groups, _GROUP).select(*_GROUP, "term", _share(F.col("n"), F.col("words"), F.col("terms")).alias("p"), "absent")
    others = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other_absent"))
    change = _distance(F.col("p"), F.col("q")) - _distance(F.col("p"), F.col("other_absent")) - _distance(F.col("absent"), F.col("q")) + neither
    shared = used.join(others, ["lang", "term"]).where(elsewhere).select(*_GROUP, "item", change.alias("value"))

    sums = unshared.unionByName(alone).unionByName(shared).groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    return sums.select(*_GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(_by_value("item")).alias("rank"))


def _telling_terms(kept: DataFrame, cells: DataFrame, top_terms: int) -> DataFrame:
    """The first `top_terms` values surely hold the first `top_terms` terms. Terms
    of equal value are put in order only where they reach the report."""
    q = _share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    cells = cells.withColumn("q", q).where("p > q").withColumn("value", _distance(F.col("p"), F.col("q")))
    values = cells.groupBy(*_GROUP, "value").agg(F.sum("held").alias("held"))
    values = values.withColumn("_at", F.row_number().over(_by_value())).where(F.col("_at") <= top_terms)
    earlier = F.coalesce(F.sum("held").over(_by_value().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("_before", earlier).where(F.col("_before") < top_terms)
    open_cells = cells.join(values.select(*_GROUP, "value", "_before"), [*_GROUP, "value"])
    terms = kept.join(open_cells.select(*_GROUP, "n", "lang_n", "value", "_before"), [*_GROUP, "n", "lang_n"])
    within = Window.partitionBy(*_GROUP, "_before").orderBy("term")
    terms = terms.withColumn("_at", F.row_number().over(within)).where(F.col("_at") <= top_terms)
    rank = (F.col("_before") + F.col("_at")).cast("int")
    return terms.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).where(rank <= top_terms)
