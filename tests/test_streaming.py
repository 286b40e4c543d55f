import itertools

from pyspark.sql import functions as F
from metrostar.streaming.completion import new_combinations
from .helpers import matrix


def land(matrix, folder, part, parts=3):
    bucket = F.abs(F.xxhash64(*matrix.columns)) % parts
    matrix.filter(bucket == part).write.parquet(f"{folder}/chunk={part}")


def test_each_combination_is_new_once():
    held, fresh = [[1, 2], [], [5]], [[3], [4], [5, 6]]
    both = [old + new for old, new in zip(held, fresh)]
    assert sorted(new_combinations(held, fresh)) == sorted(itertools.product(*both))
    assert sorted(new_combinations(both, [[9], [], []])) == sorted(itertools.product([9], *both[1:]))
    assert list(new_combinations([[1], []], [[2], []])) == []
