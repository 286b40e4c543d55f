"""A distributed positional index of a corpus, and phrase search in it.

The corpus is cut into segments of a few megabytes of whole documents. Each
segment stores, for every word in it, the places where the word stands. A
phrase is found by taking the places of its rarest word, moving them back by
the word's offset in the phrase, and keeping those that the moved places of the
next rarer words confirm. With slack, a word may stand a few words off its
place. Segments are searched on their own, so no word's list is ever gathered
in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrostar.llm.tables import stored
from metrostar.llm.words import ALPHANUMERIC, blocks, find_words, text_bytes

#: Bytes of text in a segment (one longer document is a segment of its own).
SEGMENT_BYTES = 8 << 20
#: Phrases are searched for in sets of about this many bytes.
PHRASE_BYTES = 1 << 20
#: Places that are compared at once.
CANDIDATES = 1 << 21


def _segment_rows(number: int, ids: list[pa.Array], hashes: list[np.ndarray], counts: list[np.ndarray], schema: pa.Schema):
    """The rows of one segment: its documents, then its words with places."""
    ids, hashes, counts = pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(counts)
    begins = np.concatenate(([0], np.cumsum(counts + 1)[:-1]))  # a free place follows each document
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(ids), number)),
            pa.nulls(len(ids), pa.int64()),
            ids,
            pa.array(begins.astype(np.int32)),
            pa.array(counts.astype(np.int32)),
            pa.nulls(len(ids), schema.field("places").type),
        ],
        schema=schema,
    )
    order = np.argsort(hashes, kind="stable")
    terms, places = hashes[order], (np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts))[order]
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(terms) else np.zeros(0, np.int64)
    steps = np.diff(places, prepend=0)
    steps[first] = places[first]
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(terms)).astype(np.int32)), pa.array(steps.astype(np.int32)))
    for at in range(0, len(first), 20_000):
        part = lists.slice(at, 20_000)
        empty = [pa.nulls(len(part), schema.field(name).type) for name in ("id", "begin", "words")]
        keys = pa.array(terms[first[at : at + 20_000]].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number)), keys, *empty, part.cast(schema.field("places").type)], schema=schema)


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index every word (a-z, 0-9 and all beyond ASCII, A-Z lower-cased) of
    every text, as a stored table with two kinds of rows:

    documents: segment, id, begin (the place of the first word) and words
    (their number; 0 for a null text); `term` is null.
    words: segment, term (the word's hash) and places (the first place, then
    the steps from each to the next)."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    layout = f"segment long, term long, id {kind}, begin int, words int, places array<int>"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, ([], [], []), 0
        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [("segment", pa.int64()), ("term", pa.int64()), ("id", batch.schema.field("id").type), ("begin", pa.int32()), ("words", pa.int32()), ("places", pa.list_(pa.int32()))]
            )
            at = 0
            for block in blocks(batch.column("text")):
                more = int(text_bytes(block)[1][-1])
                if size and size + more > SEGMENT_BYTES:
                    yield from _segment_rows(number, *held, schema)
                    number, held, size = number + 1, ([], [], []), 0
                words = find_words(block, ALPHANUMERIC)
                for column, values in zip(held, (batch.column("id").slice(at, len(block)), words.hashes(), words.counts), strict=True):
                    column.append(values)
                at, size = at + len(block), size + more + len(block)
        if held[0]:
            yield from _segment_rows(number, *held, schema)

    return stored(source.mapInArrow(index, layout), "phrase_index")


@dataclass
class Phrases:
    """Phrases as rows of indexes into `terms`, the sorted hashes of their
    words; -1 fills up short ones. `items`: the index of each phrase's item."""

    terms: np.ndarray
    words: np.ndarray
    items: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return (self.words >= 0).sum(axis=1)


def phrases_of(texts: pa.Array, length: int) -> Phrases:
    """Every run of `length` words of each text; a shorter text is one phrase."""
    found = find_words(texts, ALPHANUMERIC)
    terms, words = np.unique(found.hashes().view(np.int64), return_inverse=True)
    made = np.where(found.counts >= length, found.counts - length + 1, np.minimum(found.counts, 1))
    items = np.repeat(np.arange(len(texts)), made)
    starts = np.arange(len(items)) - np.repeat(np.cumsum(made) - made, made) + found.first[items]
    at = starts[:, None] + np.arange(length)
    inside = at < found.first[items + 1][:, None]
    rows = np.where(inside, np.append(words, -1)[np.where(inside, at, len(words))], -1)
    kept = np.unique(np.column_stack((items, rows)), axis=0) if len(items) else np.zeros((0, length + 1), np.int64)
    return Phrases(terms, kept[:, 1:], kept[:, 0])


def search_places(phrases: Phrases, term: np.ndarray, place: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where phrases begin, as (phrase indexes, places). `term` and `place`
    list every known word's places: indexes into `phrases.terms`, and places."""
    keys = np.sort((term.astype(np.int64) << 32) | place)
    held = np.bincount(term, minlength=len(phrases.terms) + 1)
    held[-1] = np.iinfo(np.int64).max  # of the filler
    often = held[phrases.words]
    alive = np.flatnonzero((often > 0).all(axis=1)) if len(often) else np.zeros(0, np.int64)
    rarest = np.argsort(often[alive], axis=1, kind="stable")
    words = phrases.words[alive]
    lead = np.take_along_axis(words, rarest[:, :1], axis=1)[:, 0]
    ends = np.cumsum(held[lead])
    begin = 0
    while begin < len(alive):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + CANDIDATES, side="right")))
        rows = np.arange(begin, end)
        counts = held[lead[rows]]
        row = np.repeat(rows, counts)
        first = np.searchsorted(keys, lead[rows].astype(np.int64) << 32)
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(row))
        start = (keys[at] & 0xFFFFFFFF) - rarest[row, 0]
        for k in range(1, words.shape[1]):
            offset = rarest[row, k]
            word = words[row, offset]
            goal = np.maximum(start + offset - slack, 0)
            near = np.searchsorted(keys, (word << 32) | goal)
            found = keys[np.minimum(near, len(keys) - 1)]
            kept = (word < 0) | ((near < len(keys)) & (found <= ((word << 32) | (start + offset + slack)))) & (start + offset + slack >= 0)
            row, start = row[kept], start[kept]
        yield alive[row], start
        begin = end


def _joined_spans(document, item, begin, end):
    """Merge overlapping and touching spans of one document and item."""
    order = np.lexsort((begin, item, document))
    document, item, begin, end = document[order], item[order], begin[order], end[order]
    # Shift each group beyond the one before, so that one running maximum serves all.
    group = np.cumsum(np.concatenate(([0], (document[1:] != document[:-1]) | (item[1:] != item[:-1])))) << 33
    reach = np.maximum.accumulate(end + group)
    opens = np.concatenate(([True], begin[1:] + group[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(opens)[1:] - 1, len(order) - 1)
    return document[opens], item[opens], begin[opens], reach[last] - group[last]


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Where runs of `length` words of the items stand in the indexed corpus.

    One row for each stretch of a document that such runs of one item cover:
    segment, begin (these two name the document), id, item_id, first_word and
    end_word (from 0, the end excluded). slack 0 finds exact phrases; else each
    word may stand up to `slack` words off its place. An item of fewer words is
    one phrase; one without words is nowhere. Items are searched for in sets of
    about PHRASE_BYTES, so any number of them will do."""
    spark = index.sparkSession
    asked = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull()).distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = max(1, math.ceil(total / PHRASE_BYTES))
    kinds = index.schema["id"].dataType.simpleString(), asked.schema["item_id"].dataType.simpleString()
    layout = f"segment long, begin int, id {kinds[0]}, item_id {kinds[1]}, first_word int, end_word int"
    result = spark.createDataFrame([], layout)
    for number in range(sets):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == number).orderBy("item_id", "text").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        names = part["item_id"].combine_chunks()
        phrases = phrases_of(part["text"].combine_chunks(), length)
        terms = spark.createDataFrame(pa.table({"term": phrases.terms}))
        documents = index.where(F.col("term").isNull())
        places = index.where(F.col("term").isNotNull()).join(F.broadcast(terms), "term", "left_semi")
        result = result.unionByName(
            documents.unionByName(places).groupBy("segment").applyInArrow(_segment_search(phrases, names, slack), layout)
        )
    return result


def _segment_search(phrases: Phrases, names: pa.Array, slack: int):
    def search(rows: pa.Table) -> pa.Table:
        is_word = rows["term"].is_valid()
        documents = rows.filter(pc.invert(is_word)).sort_by("begin")
        words = rows.filter(is_word)
        begins, sizes = documents["begin"].to_numpy(), documents["words"].to_numpy()
        lists = words["places"].combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        steps = lists.flatten().to_numpy().astype(np.int64)
        sums, first = np.cumsum(steps), np.cumsum(counts) - counts
        place = sums - np.repeat(sums[first] - steps[first], counts) if len(steps) else steps
        term = np.repeat(np.searchsorted(phrases.terms, words["term"].to_numpy()), counts)
        found = []
        for phrase, start in search_places(phrases, term, place, slack) if len(place) else ():
            end = start + phrases.lengths[phrase]
            document = np.maximum(np.searchsorted(begins, np.maximum(start, 0), side="right") - 1, 0)
            whole = (start >= begins[document]) & (end <= begins[document] + sizes[document])
            found.append([x[whole] for x in (document, phrases.items[phrase], start, end)])
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        if len(columns[0]):
            columns = _joined_spans(*columns)
        document, item, start, end = columns
        return pa.table(
            {
                "segment": pa.array(np.full(len(document), rows["segment"][0].as_py())),
                "begin": pa.array(begins[document].astype(np.int32)),
                "id": documents["id"].take(pa.array(document)),
                "item_id": names.take(pa.array(item)),
                "first_word": pa.array((start - begins[document]).astype(np.int32)),
                "end_word": pa.array((end - begins[document]).astype(np.int32)),
            }
        )

    return search


def covered_words(index: DataFrame, matches: DataFrame) -> DataFrame:
    """One row for each indexed document: id, n_words, n_hit (words that any
    match covers) and items (the distinct item ids that match, as sorted strings)."""
    by_place = Window.partitionBy("segment", "begin").orderBy("first_word", "end_word")
    reached = F.coalesce(F.max("end_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", reached))
    hits = (
        matches.withColumn("fresh", fresh)
        .groupBy("segment", "begin")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    documents = index.where(F.col("term").isNull()).select("segment", "begin", "id", F.col("words").cast("long").alias("n_words"))
    return documents.join(hits, ["segment", "begin"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
