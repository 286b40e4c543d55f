"""Fact rows from a stream, completed in one keyed state.

A chain of stream-stream joins keeps the observations of a topic with nine
indicators in eight join states and shuffles them eight times. Here a few cities
share one state with their observations by year and indicator. A new observation is
combined with those already there, so every combination of one observation of
each indicator is emitted exactly once, in whatever order they arrive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metrostar.plans.facts import catalogued, digit_observations, fact_columns
from metrostar.plans.topics import Topic

_STATE = "cities ARRAY<INT>, years ARRAY<INT>, measures ARRAY<INT>, digits ARRAY<INT>"
#: Cities with neighbouring keys that share a state: most of the time for a state
#: goes into fetching and storing it, whatever it holds.
CITIES_PER_STATE = 64
#: Rows that are handed to Spark at once: repeated series can multiply.
ROWS_PER_BATCH = 10_000


def new_combinations(held: list[list], fresh: list[list]) -> Iterator[tuple]:
    """Every choice of one value from each list that uses at least one fresh
    value. The last list from which a choice takes a fresh value tells it from all
    others, so none occurs twice."""
    both = [old + new for old, new in zip(held, fresh, strict=True)]
    return chain.from_iterable(product(*both[:last], fresh[last], *held[last + 1 :]) for last in range(len(held)))


def _complete(topic: Topic):
    size, columns = len(topic.measures), ["index_city", "year", *topic.columns]

    def complete(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, fresh = (defaultdict(lambda: [[] for _ in range(size)]) for _ in range(2))
        stored = [list(column) for column in state.get] if state.exists else [[], [], [], []]
        for city, year, measure, value in zip(*stored, strict=True):
            held[city, year][measure].append(value)
        for batch in batches:
            known = batch["value"].notna().tolist()
            values = [int(value) if there else None for value, there in zip(batch["value"].tolist(), known, strict=True)]
            new = [*(batch[name].tolist() for name in ("index_city", "year", "measure")), values]
            for city, year, measure, value in zip(*new, strict=True):
                fresh[city, year][measure].append(value)
            for column, items in zip(stored, new, strict=True):
                column.extend(items)
        state.update(tuple(stored))
        rows = ((*place, *values) for place, new in fresh.items() for values in new_combinations(held[place], new))
        while part := list(islice(rows, ROWS_PER_BATCH)):
            yield pd.DataFrame(part, columns=columns, dtype="Int32")

    return complete


def completed_facts(matrix: DataFrame, dimension: DataFrame, indicators: DataFrame, topic: Topic) -> DataFrame:
    """Streaming fact rows of ``topic`` from a streaming matrix: over the whole
    stream the rows of :func:`~metrostar.plans.facts.build_facts`. The state keeps
    every observation, since a late series may complete any city-year."""
    number = F.coalesce(*[F.when(F.col("variable") == code, i) for i, code in enumerate(topic.measures)])
    cities = dimension.select("city_code", "index_city")
    seen = catalogued(digit_observations(matrix, topic), indicators, topic).join(cities, F.col("region") == F.col("city_code"))
    rows = seen.select("index_city", "year", number.alias("measure"), "value").withColumn("cities", F.floor(F.col("index_city") / CITIES_PER_STATE))
    schema = ", ".join(f"{c} INT" for c in ["index_city", "year", *topic.columns])
    completed = rows.groupBy("cities").applyInPandasWithState(_complete(topic), schema, _STATE, "append", GroupStateTimeout.NoTimeout)
    # One row of a small code list that doesn't change while the stream runs.
    anchor = indicators.filter(F.col("variable_code") == topic.anchor).select("index_variable").first()
    return completed.withColumn("index_variable", F.lit(anchor and anchor[0]).cast("int")).select(*fact_columns(topic))
