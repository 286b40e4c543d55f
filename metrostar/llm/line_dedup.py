"""Near-duplicate lines of a corpus, kept once.

Each distinct line gets a MinHash signature of its character shingles. Lines
that agree in a band of the signature are candidates, the exact Jaccard
similarity of their shingles decides, and connected lines form a component of
which the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.llm.components import connected_components
from metrostar.llm.shingle_join import TILE_ROWS, overlap_links, parity_sketches, possible_links, shared_keys, small_side
from metrostar.llm.tables import checkpointed
from metrostar.llm.words import LOWER, blocks, mix, text_bytes

#: Bytes in a shingle. A shorter line is one shingle.
SHINGLE_BYTES = 8
#: A pair at a similarity of 0.8 agrees in one of 20 bands of 5 with a probability of 0.9996.
BANDS, BAND_ROWS = 20, 5
#: Similarity of linked lines, as a fraction.
PART, WHOLE = 4, 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's byte shingles (A-Z lower-cased), and where each
    line's begin. An empty line has none."""
    raw, bounds = text_bytes(lines)
    data = np.append(LOWER[raw], np.zeros(SHINGLE_BYTES, np.uint8)).astype(np.uint64)
    size = np.diff(bounds)
    made = np.where(size >= SHINGLE_BYTES, size - SHINGLE_BYTES + 1, np.minimum(size, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    packed = np.zeros(len(raw), np.uint64)
    for k in range(SHINGLE_BYTES):
        packed |= data[k : k + len(raw)] << np.uint64(8 * k)
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], made)
    shingles = packed[at]
    short = np.flatnonzero((size > 0) & (size < SHINGLE_BYTES))
    shingles[first[short]] &= (np.uint64(1) << (np.uint64(8) * size[short].astype(np.uint64))) - np.uint64(1)
    return mix(shingles), first


def band_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of BANDS keys for each line that has shingles.

    One hash of each shingle serves all slots of the signature: it picks the
    slot and is the value there. An empty slot borrows from the next full one."""
    slots = BANDS * BAND_ROWS
    lines = len(first) - 1
    cell = np.repeat(np.arange(lines), np.diff(first)) * slots + (shingles % np.uint64(slots)).astype(np.int64)
    least = np.full(lines * slots, np.iinfo(np.uint64).max)
    np.minimum.at(least, cell, shingles)
    rows = least.reshape(lines, slots)[np.diff(first) > 0]
    twice = np.concatenate((rows, rows), axis=1)
    full = twice != np.iinfo(np.uint64).max
    source = np.where(full, np.arange(2 * slots), 4 * slots)
    source = np.minimum.accumulate(source[:, ::-1], axis=1)[:, ::-1][:, :slots]
    signature = np.take_along_axis(twice, source, axis=1) + (source - np.arange(slots)).astype(np.uint64) * _FACTOR
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for row in range(BAND_ROWS):
        keys = mix(keys * _FACTOR + signature[:, row::BAND_ROWS])
    return keys


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Names and texts of a task's lines, each distinct line once."""
    seen: set[int] = set()
    for batch in batches:
        names, at = np.unique(batch.column("name").to_numpy(), return_index=True)
        new = np.sort([i for name, i in zip(names.tolist(), at.tolist()) if name not in seen]).astype(np.int64)
        fresh = batch.take(pa.array(new))
        seen.update(fresh.column("name").to_pylist())
        begin = 0
        for block in blocks(fresh.column("line")):
            yield fresh.column("name").slice(begin, len(block)).to_numpy(), block
            begin += len(block)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, lines in _distinct_lines(batches):
        shingles, first = line_shingles(lines)
        keys = band_keys(shingles, first)
        owner = np.repeat(names[np.diff(first) > 0], BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(owner)], ["key", "name"])


def _line_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, and where each line's begin."""
    shingles, first = line_shingles(lines)
    sets = [np.unique(shingles[a:b]) for a, b in zip(first, first[1:])]
    return np.concatenate([shingles[:0], *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's number of shingles and their sketch."""
    for names, lines in _distinct_lines(batches):
        shingles, first = _line_sets(lines)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.diff(first)), parity_sketches(shingles, first)], ["name", "grams", "sketch"])


def _multiply(table: pa.Table) -> pa.Table:
    """Exact links among some lines."""
    table = table.sort_by("name")
    lines = table["line"].combine_chunks()
    lines = pa.concat_arrays(lines.chunks) if isinstance(lines, pa.ChunkedArray) else lines
    a, b = overlap_links(table["name"].to_numpy(), *_line_sets(lines), PART, WHOLE)
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def line_components(lines: DataFrame) -> DataFrame:
    """Components of near-duplicate lines, as (node, component), from (name,
    line). Lines without a near-duplicate are left out."""
    keys = lines.mapInArrow(_keyed, "key long, name long").repartition("key").sortWithinPartitions("key", "name")
    shared = checkpointed(keys.mapInArrow(shared_keys, "key long, name long").distinct())
    likely = lines.join(small_side(checkpointed(shared.select("name").distinct())), "name").dropDuplicates(["name"])
    sketches = likely.mapInArrow(_described, "name long, grams long, sketch binary")
    # Of lines with a common band, those go whose sketches prove too many differences.
    described = shared.join(sketches, "name").repartition("key").sortWithinPartitions("key", "name")
    families = connected_components(described.mapInArrow(possible_links(PART, WHOLE), "a long, b long"))
    families = checkpointed(families.join(families.groupBy("component").agg(F.count("*").alias("rows")), "component"))
    members = lines.join(small_side(families.withColumnRenamed("node", "name")), "name").dropDuplicates(["name"])
    groups = F.lit(max(1, families.count() // TILE_ROWS))
    tiles = F.ceil(F.col("rows") / TILE_ROWS)
    own = F.pmod(F.xxhash64("name"), tiles)
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(own, t).alias("low"), F.greatest(own, t).alias("high")))
    tiled = members.withColumn("tile", F.explode(pairs)).select(
        F.when(tiles > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), groups)).alias("group"), (tiles > 1).alias("large"), "tile", "name", "line"
    )
    return connected_components(tiled.groupBy("group", "large", "tile").applyInArrow(_multiply, "a long, b long"))


def mark_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line of every document (doc_id, text), as (doc_id, line_no, line,
    component, kept).

    component names the lines that are linked, directly or through others, at a
    similarity of PART / WHOLE; `kept` holds for one line of each, the first by
    doc_id and line_no (of rows that repeat both, all). Lines of white space
    have no component and are kept. A null text has no lines."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    full = F.col("line").rlike(r"\S")
    named = lines.withColumn("name", F.when(full, F.xxhash64(F.trim("line"))))
    components = line_components(named.where("name is not null").select("name", F.trim("line").alias("line")))
    joined = named.join(small_side(components), F.col("name") == F.col("node"), "left").withColumn("component", F.coalesce("component", "name"))
    place = F.struct("doc_id", "line_no")
    firsts = joined.where("component is not null").groupBy("component").agg(F.min(place).alias("place"))
    kept = F.col("component").isNull() | F.col("place").eqNullSafe(place)
    return joined.join(firsts, "component", "left").select("doc_id", "line_no", "line", "component", kept.alias("kept"))
