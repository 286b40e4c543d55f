"""Plan shape checks: one matrix scan per fact build, no Cartesian product,
no Python UDF, pruned columns and year partition filters."""

from metrostar import session
from metrostar.plans.analytics import trend_series
from metrostar.plans.quality import duplicate_matrix_keys
from metrostar.plans.topics import LABOUR, TOURISM
from metrostar.plans.warehouse import Warehouse
from metrostar.sources.raw import load_source_dir

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_plan(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    for topic in (TOURISM, LABOUR):
        plan = plan_of(wh.facts(topic))
        assert plan.count(f"{topic.matrix}.parquet") == 1, plan
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_facts_shuffle_whole_series_once(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    for topic in (TOURISM, LABOUR):
        for df in (wh.facts(topic), wh.facts(topic, exact=True)):
            dealt = [line for line in plan_of(df).splitlines() if "hashpartitioning(region" in line]
            assert len(dealt) == 1 and "year" not in dealt[0], dealt


def test_facts_have_no_filter_over_all_year_columns(spark):
    # Where the columns are computed ones, Spark would plan such a filter for minutes.
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    for topic in (TOURISM, LABOUR):
        plan = wh.facts(topic)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "y2017" in line and "y2018" in line]


def test_digits_are_taken_from_a_cell_once(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    for topic in (TOURISM, LABOUR):
        plan = wh.facts(topic)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace") == 1, plan


def test_shuffles_have_more_parts_for_larger_matrices(spark, monkeypatch):
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    try:
        raw = load_source_dir(spark, data_dir("sf0.001"))
        tourism, labour = raw.tourism_matrix.count(), raw.labour_matrix.count()
        assert int(spark.conf.get(parts)) == -(-(tourism + labour) // 5)
        for topic, rows in ((TOURISM, tourism), (LABOUR, labour)):
            assert f", {-(-rows // 5)}), REPARTITION_BY_NUM" in plan_of(Warehouse(raw).facts(topic))
    finally:
        spark.conf.unset(parts)


def test_repeated_keys_are_found_without_shuffling_cells(spark):
    raw = load_source_dir(spark, data_dir("sf0.001"))
    plan = plan_of(duplicate_matrix_keys(raw.tourism_matrix, raw.labour_matrix))
    assert "Join" not in plan and all("y2018" not in line for line in plan.splitlines() if "hashpartitioning" in line)


def test_year_range_prunes_matrix_columns(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    plan = plan_of(wh.facts(TOURISM, range(2010, 2014)))
    assert "y2013" in plan and "y2009" not in plan and "y2014" not in plan


def test_country_restriction_keeps_the_country_rows(spark):
    from metrostar.plans.analytics import of_country

    wh = Warehouse(load_source_dir(spark, data_dir("odd")))
    names = [r.English for r in wh.raw.country_list.select("English").distinct().limit(4).collect()]
    for name in names:
        restricted = of_country(wh.star(TOURISM, range(2010, 2019), name), name)
        full = of_country(wh.star(TOURISM, range(2010, 2019)), name)
        a = sorted((tuple(r) for r in restricted.collect()), key=repr)
        b = sorted((tuple(r) for r in full.collect()), key=repr)
        assert a == b and a, name


def test_series_are_not_sorted_before_they_are_folded(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    assert "rangepartitioning" not in plan_of(trend_series(wh.star(TOURISM), 2010, 2013, "beds"))


def test_fact_rows_are_counted_without_lists_of_values(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.001")))
    plan = plan_of(wh.fact_row_counts(LABOUR))
    assert "collect_list" not in plan and "Generate explode(sequence" not in plan
