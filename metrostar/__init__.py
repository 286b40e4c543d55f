"""metrostar: a Spark-native warehouse and query layer for city statistics.

Wide, one-column-per-year statistical matrices (tourism and labour) are
cleaned and reshaped into a Parquet star schema: a city dimension and two
fact tables keyed by (city, year). Rankings, drill-downs, yearly trends,
dimension lookups and data-quality reports run over that star as lazy
DataFrame plans, so Catalyst and adaptive execution choose the physical
strategy.

Sub-packages:

* ``sources``   readers for the raw inputs and a versioned Parquet table store
* ``functions`` column expressions for keys, place codes and matrix cells
* ``operators`` reusable table operators (unpivot, complete pivot, dense keys,
  checked broadcasts, top-k, series folding)
* ``plans``     the warehouse build and every analytical query
* ``streaming`` incremental fact building and running counts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
