"""Exact n-gram Jaccard join of whole documents.

The overlap of all documents is the product of the sparse document by n-gram
matrix with its transpose. It is computed in blocks, and only where the counts
can reach the bound that the sizes set:

1. Documents with equal n-gram sets are one row of the matrix.
2. Rows without an equal column block (see `column_blocks`) can't be similar.
3. Of rows with one, those go whose sketches prove too many differences (see
   `parity_sketches`). What is still connected forms families.
4. Each family's rows are multiplied, in square tiles if there are many, and
   pairs whose overlap reaches the bound are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.llm.column_blocks import ColumnBlocks
from metrostar.llm.components import connected_components, merged_labels
from metrostar.llm.tables import checkpointed
from metrostar.llm.words import NON_SPACE, blocks, find_words, mix, shingle_hashes

#: Rows of the matrix that one tile multiplies with as many others.
TILE_ROWS = 1024
#: Pairs of rows, and 64-bit words of their sketches, that are compared at once.
PAIRS, SKETCH_WORDS = 1 << 18, 1 << 21
#: Tables up to this many rows of two numbers are broadcast.
BROADCAST_ROWS = 1_000_000


def parity_sketches(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each row, whether the number of its n-grams is odd in each of some
    column ranges, as bits. Two rows differ in at least as many n-grams as
    their sketches differ in bits.

    A row has as many ranges as n-grams, rounded up to 64 times a power of two,
    so the bound is as sharp for long rows as for short ones."""
    sizes = np.diff(first)
    ranges = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(ranges)))
    cells = np.repeat(begin[:-1], sizes) + (grams & np.repeat(ranges - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(cells, minlength=begin[-1]).astype(np.uint8) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(odd)])


class Sketches:
    """Parity sketches of some rows, to compare in pairs."""

    def __init__(self, sketches: list[bytes]):
        self.words = np.frombuffer(b"".join(sketches), np.uint64)
        self.widths = np.array([len(sketch) // 8 for sketch in sketches], np.int64)
        self.starts = np.cumsum(self.widths) - self.widths

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Sketches of the rows with only `width` words of ranges."""
        folded = np.zeros((len(rows), width), np.uint64)
        for skipped in range(0, int(self.widths[rows].max()), width):
            wide = self.widths[rows] > skipped
            folded[wide] ^= self.words[self.starts[rows[wide], None] + skipped + np.arange(width)]
        return folded

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of rows, a number of n-grams in which they differ at least."""
        least = np.zeros(len(a), np.int64)
        widths = np.minimum(self.widths[a], self.widths[b])
        for width in np.unique(widths).tolist():
            pairs = np.flatnonzero(widths == width)
            step = max(1, SKETCH_WORDS // width)
            for at in range(0, len(pairs), step):
                own = pairs[at : at + step]
                apart = self._folded(a[own], width) ^ self._folded(b[own], width)
                least[own] = np.bitwise_count(apart).sum(axis=1, dtype=np.int64)
        return least


class GramSets:
    """The distinct n-grams of some texts. `grams[first[i]:first[i + 1]]` are
    those of text i, in order; `names[i]` identifies the set (0: empty)."""

    def __init__(self, texts: pa.Array, size: int):
        hashes, first = shingle_hashes(find_words(texts, NON_SPACE), size)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.grams, self.owner = hashes[fresh], owner[fresh]
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        self.names = np.zeros(len(texts), np.uint64)
        full = np.flatnonzero(self.sizes)
        if len(full):
            self.names[full] = mix(np.add.reduceat(mix(self.grams), self.first[full]) + self.sizes[full].astype(np.uint64))


def _distinct_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[GramSets, np.ndarray]]:
    """Gram sets of a task's texts, and the indexes of those not seen before
    in the task. So copies of one text leave a task once."""
    seen: set[int] = set()
    for batch in batches:
        for block in blocks(batch.column(0)):
            sets = GramSets(block, size)
            names, at = np.unique(sets.names, return_index=True)
            new = [i for name, i in zip(names.tolist(), at.tolist()) if name and name not in seen]
            seen.update(sets.names[new].tolist())
            yield sets, np.array(sorted(new), np.int64)


def set_names(size: int):
    """A column function from text to (name, grams): the identity of its set
    of `size`-word shingles and their number, both 0 for a text without words."""

    @F.arrow_udf("name long, grams long")
    def describe(texts: pa.Array) -> pa.Array:
        parts = [GramSets(block, size) for block in blocks(texts)]
        names = np.concatenate([p.names for p in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([p.sizes for p in parts]) if parts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(names.view(np.int64)), pa.array(counts.astype(np.int64))], ["name", "grams"])

    return describe


def _block_keys(texts: DataFrame, size: int, columns: ColumnBlocks) -> DataFrame:
    def keys(batches):
        for sets, new in _distinct_sets(batches, size):
            found, owner = columns.keys(sets.grams, sets.first)
            kept = np.isin(owner, new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[kept].view(np.int64)), pa.array(sets.names[owner[kept]].view(np.int64))], ["key", "name"]
            )

    return texts.mapInArrow(keys, "key long, name long")


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    def sketches(batches):
        for sets, new in _distinct_sets(batches, size):
            rows = parity_sketches(sets.grams, sets.first).take(pa.array(new))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.names[new].view(np.int64)), pa.array(sets.sizes[new].astype(np.int64)), rows], ["name", "grams", "sketch"]
            )

    return texts.mapInArrow(sketches, "name long, grams long, sketch binary")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by column key, cut so that a key's rows stay together
    unless they are more than TILE_ROWS times 16, and which rows have a key
    that was cut."""
    rest = cut = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table["key"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if not last and len(keys) > 16 * TILE_ROWS:
            last = len(keys) - 1  # the row left over ties both parts together
            cut = keys[-1]
            yield table, np.ones(len(keys), bool)
        elif last:
            yield table.slice(0, last), np.isin(keys[:last], [] if cut is None else [cut])
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest, np.isin(rest["key"].to_numpy(), [] if cut is None else [cut])


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and name, each name once for keys of several names.

    A key is replaced by a hash of its names. So the many keys that the same
    rows share become equal, and all but one can be dropped."""
    for table, cut in _runs(batches):
        key, name = table["key"].to_numpy(), table["name"].to_numpy()
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
        key, name, cut = key[fresh], name[fresh], cut[fresh]
        opens = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        members = np.diff(np.append(opens, len(key)))
        together = mix(np.add.reduceat(mix(name.view(np.uint64)), opens)).view(np.int64)
        key = np.where(cut, key, np.repeat(together, members))
        shared = cut | np.repeat(members > 1, members)
        yield pa.RecordBatch.from_arrays([pa.array(key[shared]), pa.array(name[shared])], ["key", "name"])


def possible_links(part: int, whole: int):
    """For rows sorted by key: joins rows of one key that may be similar, as
    edges to the first row of those that are connected. All rows of a key
    with more than TILE_ROWS are taken for connected; their product decides."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cut in _runs(batches):
            key, name, grams = (table[c].to_numpy() for c in ("key", "name", "grams"))
            sketches = Sketches(table["sketch"].to_pylist())
            opens = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            members = np.diff(np.append(opens, len(key)))
            begin = np.repeat(opens, members)
            earlier = np.arange(len(key)) - begin
            large = cut | (np.repeat(members, members) > TILE_ROWS)
            left, right = [begin[large]], [np.flatnonzero(large)]
            rows = np.flatnonzero(~large & (earlier > 0))
            ends = np.cumsum(earlier[rows])
            at = 0
            while at < len(rows):
                done = ends[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
                own = rows[at:stop]
                b = np.repeat(own, earlier[own])
                a = np.arange(len(b)) - np.repeat(np.cumsum(earlier[own]) - earlier[own], earlier[own]) + begin[b]
                most = (whole - part) * (grams[a] + grams[b])
                near = np.abs(grams[a] - grams[b]) * (whole + part) <= most
                a, b, most = a[near], b[near], most[near]
                near = sketches.differences(a, b) * (whole + part) <= most
                left.append(a[near])
                right.append(b[near])
                at = stop
            label = merged_labels(len(key), np.concatenate(left), np.concatenate(right))
            joined = np.flatnonzero(label != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays([pa.array(name[joined]), pa.array(name[label[joined]])], ["a", "b"])

    return links


def overlap_links(names: np.ndarray, grams: np.ndarray, first: np.ndarray, part: int, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the rows with each other: for each row, accumulate its overlap
    with all earlier ones column by column and keep those that reach the bound.
    Returns edges that connect what is linked."""
    sizes = np.diff(first)
    _, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row_of = np.repeat(np.arange(len(names)), sizes)[order]
    heads = np.concatenate(([0], np.cumsum(np.bincount(column))))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    left, right = [], []
    for row in range(1, len(names)):
        own = slice(first[row], first[row + 1])
        head = heads[column[own]]
        counts = place[own] - head  # earlier rows with this column
        if not counts.any():
            continue
        at = np.arange(counts.sum()) + np.repeat(head - (np.cumsum(counts) - counts), counts)
        overlap = np.bincount(row_of[at], minlength=row)
        found = np.flatnonzero((overlap > 0) & (whole * overlap >= part * (sizes[:row] + sizes[row] - overlap)))
        left.append(found)
        right.append(np.full(len(found), row))
    if not left:
        return names[:0], names[:0]
    label = merged_labels(len(names), np.concatenate(left), np.concatenate(right))
    joined = np.flatnonzero(label != np.arange(len(names)))
    return names[joined], names[label[joined]]


def _family_rows(texts: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of all family members, once each, with their family."""

    def sets_of(batches):
        for batch in batches:
            yield from _set_rows(batch, size)

    named = texts.select("text", set_names(size)("text")["name"].alias("name"))
    members = named.join(families.withColumnRenamed("node", "name"), "name").select("text", "name", "component", "rows")
    # Copies go first; their shuffle also keeps both Python steps from holding memory at once.
    return members.dropDuplicates(["name"]).mapInArrow(sets_of, "name long, component long, rows long, grams array<long>")


def _set_rows(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    at = 0
    for block in blocks(batch.column("text")):
        sets = GramSets(block, size)
        names, index = np.unique(sets.names, return_index=True)
        index = np.sort(index)
        lists = pa.ListArray.from_arrays(pa.array(sets.first.astype(np.int32)), pa.array(sets.grams.view(np.int64)))
        own = pa.array(at + index)
        yield pa.RecordBatch.from_arrays(
            [batch.column("name").take(own), batch.column("component").take(own), batch.column("rows").take(own), lists.take(pa.array(index))],
            ["name", "component", "rows", "grams"],
        )
        at += len(block)


def small_side(numbers: DataFrame) -> DataFrame:
    """A computed table of a few numbers a row, to join with: broadcast if its
    rows are few enough, else left for Spark to shuffle."""
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers


def similar_sets(texts: DataFrame, size: int, part: int, whole: int) -> DataFrame:
    """Classes of linked n-gram sets of the texts (column text), as (node,
    component): names of sets. Two sets are linked if their Jaccard similarity
    is at least part / whole; sets without a link are left out."""
    texts = texts.select("text")
    keys = _block_keys(texts, size, ColumnBlocks(part, whole)).repartition("key").sortWithinPartitions("key", "name")
    shared = checkpointed(keys.mapInArrow(shared_keys, "key long, name long").distinct())
    described = shared.join(_sketches(texts, size).dropDuplicates(["name"]), "name").repartition("key").sortWithinPartitions("key", "name")
    families = connected_components(described.mapInArrow(possible_links(part, whole), "a long, b long"))

    families = checkpointed(families.join(families.groupBy("component").agg(F.count("*").alias("rows")), "component"))
    members = families.count()
    rows = _family_rows(texts, small_side(families), size)
    # A large family is cut into tiles; every pair of tiles meets in one group. Small families share groups.
    tiles = F.ceil(F.col("rows") / TILE_ROWS)
    own = F.pmod(F.xxhash64("name"), tiles)
    small = F.pmod(F.xxhash64("component"), F.lit(max(1, members // TILE_ROWS)))
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(own, t).alias("low"), F.greatest(own, t).alias("high")))
    tiled = rows.withColumn("tile", F.explode(pairs)).select(
        F.when(tiles > 1, F.col("component")).otherwise(small).alias("group"), (tiles > 1).alias("large"), "tile", "name", "grams"
    )

    def multiply(table: pa.Table) -> pa.Table:
        lists = table["grams"].combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
        a, b = overlap_links(table["name"].to_numpy(), lists.flatten().to_numpy(), first, part, whole)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return connected_components(tiled.groupBy("group", "large", "tile").applyInArrow(multiply, "a long, b long"))


def similarity_classes(docs: DataFrame, size: int = 5, part: int = 4, whole: int = 5) -> DataFrame:
    """`docs` with columns n_shingles and class_id, which replace those names.

    A document's set holds its distinct shingles of `size` words (split at
    ASCII white space, A-Z lower-cased); with fewer words the whole sequence is
    one. Documents are linked at a Jaccard similarity of part / whole or more.
    class_id names the set of documents reachable by links. It is null for a
    null text or one without words, which is linked with nothing."""
    classes = similar_sets(docs, size, part, whole)
    kept = [c for c in docs.columns if c.lower() not in ("n_shingles", "class_id")]
    named = docs.select(*kept, set_names(size)("text").alias("_set")).select(*kept, F.col("_set")["name"].alias("_name"), F.col("_set")["grams"].alias("n_shingles"))
    joined = named.join(small_side(classes), F.col("_name") == F.col("node"), "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "_name"))
    return joined.select(*kept, "n_shingles", own.alias("class_id"))
