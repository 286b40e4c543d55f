"""Mixing overlapping sources to target weights.

Documents are summed up by membership pattern, the set of sources they belong
to. A minimum-cost flow routes the words of each pattern to the quotas of its
sources; each further repetition of a document costs more than the one before,
so words repeat only where a quota needs it. Each pattern then takes its
share in whole documents, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrostar.llm.tables import checkpointed

#: No document is taken more often.
MOST_REPEATS = 3
#: Documents of at least this share of their pattern's words are selected one
#: by one (there are at most 1 / LARGE_SHARE), smaller ones by hash range.
LARGE_SHARE = 1 / 512
HASH_RANGES = 1024
#: More membership patterns than this are refused: the flow is solved on the driver.
MOST_PATTERNS = 1000


def source_targets(sizes: Mapping, weights: Mapping, total: float | None = None, most: float = MOST_REPEATS) -> dict:
    """Split `total` (by default all sizes) over the sources by weight. No
    target exceeds `most` times its source's size; the excess is shared out
    again by weight among the others until none is above."""
    left = float(sum(sizes.values()) if total is None else total)
    open_sources, targets = {s for s in sizes if sizes[s] > 0}, dict.fromkeys(sizes, 0.0)
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most * sizes[s]) if full else share * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(patterns: Sequence[tuple[tuple, int]], targets: Mapping, most: int = MOST_REPEATS) -> list[int]:
    """Words that each pattern (its sources, its words) gives to the mix.

    Minimum-cost flow from patterns to sources by successive cheapest paths.
    A pattern's k-th repetition costs k - 1 for each word; flow already routed
    may be moved to another source of its pattern to make room."""
    need = {s: round(t) for s, t in targets.items()}
    holders: dict = {s: [] for s in need}
    for index, (sources, _) in enumerate(patterns):
        for s in sources:
            holders[s].append(index)
    flow: dict[tuple[int, object], int] = {}
    taken = [0] * len(patterns)

    def cheapest_path(goal):
        """From a pattern with words left to `goal`, through moved flow."""
        came: dict = {goal: None}
        queue, best = [goal], None
        while queue:
            s = queue.pop()
            for index in holders[s]:
                size = patterns[index][1]
                if taken[index] < most * size:
                    cost = taken[index] // size
                    if best is None or (cost, index) < best[:2]:
                        best = (cost, index, s)
                for other in patterns[index][0]:
                    if other not in came and flow.get((index, other), 0) > 0:
                        came[other] = (s, index)
                        queue.append(other)
        return best, came

    for goal in need:
        while need[goal] > 0:
            best, came = cheapest_path(goal)
            if best is None:
                break
            cost, index, s = best
            amount = min(need[goal], patterns[index][1] * (cost + 1) - taken[index])
            # `index` serves s; what served s so far moves on, up to the goal.
            moves, at = [], s
            while came[at] is not None:
                following, mover = came[at]
                moves.append((mover, at, following))
                amount = min(amount, flow[mover, at])
                at = following
            flow[index, s] = flow.get((index, s), 0) + amount
            for mover, old, new in moves:
                flow[mover, old] -= amount
                flow[mover, new] = flow.get((mover, new), 0) + amount
            taken[index] += amount
            need[goal] -= amount
    return taken


def choose_large(documents: Sequence[tuple[int, int]], wanted: float, most: int) -> dict[int, int]:
    """How often to take each of `documents` (position in the seeded order,
    size), at most `most` times, so that the sizes sum to about `wanted`.

    The largest documents are decided first, at the even rate, and smaller ones
    make up for the difference. If all together are too small without a large
    one that would overshoot, they are taken once more."""
    chosen: dict[int, int] = {}
    classes: dict[int, list] = {}
    for position, size in sorted(documents):
        classes.setdefault(size.bit_length(), []).append((position, size))
    for _ in range(most):
        rest = sum(size for _, size in documents)
        for _, members in sorted(classes.items(), reverse=True):
            total, got = sum(size for _, size in members), 0
            goal = min(1, max(0, wanted) / rest) * total
            for position, size in members:
                if got + size / 2 <= goal:
                    chosen[position] = chosen.get(position, 0) + 1
                    got += size
            wanted -= got
            rest -= total
    return chosen


def mix_sources(
    docs: DataFrame, memberships: Column, size: Column, weights, seed: int = 0, identity: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """`docs` with columns size, repeats (times the mix takes the document, 0
    to MOST_REPEATS) and targets (each source of the document with its size and
    target), which replace any of those names.

    `memberships`: an array of the document's source names (null inside: a
    source of its own, last). `weights`: from the ordered source names to one
    weight each. Documents alike in the columns `identity` are one draw and
    share their repeats. Documents of no words are taken once. The result
    depends only on the rows and the seed."""
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), *identity)
    kept = [c for c in docs.columns if c.lower() not in ("size", "repeats", "targets")]
    names = F.transform(memberships, lambda s: F.when(s.isNull(), "n").otherwise(F.concat(F.lit("s"), s)))
    pattern = F.array_join(F.sort_array(F.array_distinct(F.transform(names, lambda s: F.hex(s)))), ",")
    whole = docs.select(F.struct(*kept).alias("_row"), size.cast("long").alias("size"), pattern.alias("_pattern"), draw.alias("_draw"))
    narrow = checkpointed(whole.select("size", "_pattern", "_draw"))

    sums = narrow.groupBy("_pattern").agg(F.sum("size").alias("words")).limit(MOST_PATTERNS + 1).collect()
    if len(sums) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")

    def sources_of(text: str) -> tuple:
        marked = [bytes.fromhex(part).decode() for part in text.split(",") if part]
        return tuple(None if mark == "n" else mark[1:] for mark in marked)

    patterns = sorted((row["_pattern"], int(row["words"] or 0)) for row in sums)
    members = [(sources_of(name), words) for name, words in patterns]
    every = sorted({s for sources, _ in members for s in sources}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for sources, words in members if s in sources) for s in every}
    targets = source_targets(sizes, dict(zip(every, weights(every), strict=True)), sum(words for _, words in members))
    taken = route_words([m for m in members if m[1]], targets)
    given = dict(zip((name for name, words in patterns if words), taken, strict=True))

    # Each pattern takes `full` whole passes and part of one more.
    plan = [(name, words, *(divmod(given[name], words) if words else (1, 0))) for name, words in patterns]
    shown = [[(s, sizes[s], targets[s]) for s in sources] for sources, _ in members]
    plans = spark.createDataFrame(
        [(*row, goals) for row, goals in zip(plan, shown, strict=True)],
        "_pattern string, _words long, _full long, _part long, targets array<struct<source: string, size: long, target: double>>",
    )
    ranged = F.pmod(F.col("_draw"), F.lit(HASH_RANGES)).cast("int")
    is_large = F.col("size") >= F.col("_words") * LARGE_SHARE
    joined = narrow.join(F.broadcast(plans), "_pattern").where((F.col("_part") > 0) & (F.col("size") > 0))
    small = joined.where(~is_large).groupBy("_pattern", ranged.alias("range")).agg(F.sum("size").alias("words"))
    small_sums: dict[str, dict[int, int]] = {}
    for row in small.collect():
        small_sums.setdefault(row["_pattern"], {})[row["range"]] = row["words"]
    large: dict[str, list] = {}
    # Alike documents are one draw, so there are at most 1 / LARGE_SHARE rows for each pattern.
    for row in joined.where(is_large).groupBy("_pattern", "_draw").agg(F.sum("size").alias("words")).collect():
        large.setdefault(row["_pattern"], []).append((row["_draw"], row["words"]))

    cuts, picks = [], []
    for name, words, full, part in plan:
        ranges, below, got = small_sums.get(name, {}), 0, 0
        goal = part * sum(ranges.values()) / words if words else 0
        for index in range(HASH_RANGES):
            if got + ranges.get(index, 0) / 2 > goal:
                break
            got, below = got + ranges.get(index, 0), index + 1
        cuts.append((name, below))
        picks += [(name, *pick) for pick in choose_large(large.get(name, []), part - got, MOST_REPEATS - full).items()]
    plans = plans.join(spark.createDataFrame(cuts, "_pattern string, _below int"), "_pattern")
    chosen = spark.createDataFrame(picks, "_pattern string, _draw long, _picked int")

    extra = F.when(is_large, F.coalesce("_picked", F.lit(0))).otherwise((ranged < F.col("_below")).cast("int"))
    repeats = F.when(F.col("size") == 0, 1).otherwise(F.col("_full") + F.when(F.col("_part") > 0, extra).otherwise(0))
    return (
        whole.join(F.broadcast(plans), "_pattern")
        .join(F.broadcast(chosen), ["_pattern", "_draw"], "left")
        .select("_row.*", "size", repeats.cast("int").alias("repeats"), "targets")
    )
