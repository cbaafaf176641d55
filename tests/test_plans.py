"""Plan checks: the jobs stay on the JVM, push filters into the scans and never move
the panel into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from hearth import queries, session
from hearth.operators.asof import asof_nearest
from hearth.plans.valuation import impute_panel, percent_change

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["monthly_panel", "value_stock", "history_quality_report", "wealth_rollup",
                                  "top_zip_wealth", "aggregate_growth", "geography_dimension", "survey_table"])
def test_no_python_on_executors(spark, small_root, name):
    plan = _plan(getattr(queries, name)(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_history_filters_reach_the_scan(spark, small_root):
    plan = _plan(queries.monthly_panel(spark, small_root))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "In(indicator_id" in line]
    assert scan, "indicator filter not pushed to the value history scan"
    assert any("GreaterThanOrEqual(date" in line for line in scan)


def test_only_the_index_window_is_single_partition(spark, small_root):
    for name in ("monthly_panel", "impute_hierarchical", "history_quality_report", "wealth_rollup"):
        plan = _plan(getattr(queries, name)(spark, small_root))
        expected = 1 if name == "wealth_rollup" else 0
        # deflation sorts the price index (one row per month) in one partition to build
        # its intervals; nothing else may gather rows into a single partition
        assert plan.count("Arguments: SinglePartition") == expected, name


def test_exports_are_compared_in_one_shuffle(spark, small_root):
    assert _plan(queries.export_change_log(spark, small_root)).count("Arguments: hashpartitioning") == 1


def test_growth_is_dealt_over_all_partitions(spark):
    # Merged by their compressed size, wide rows would meet in a few tasks that each sort gigabytes.
    panel = spark.range(5).selectExpr("'r' region_id", "'i' indicator_id", "date'2020-01-31' date", "double(id) value", "'observed' imputed_from")
    assert "REPARTITION_BY_NUM" in _plan(percent_change(panel))


def test_larger_tables_are_dealt_over_more_tasks(spark):
    # With a fixed number of tasks, what each of them sorts would grow with the tables.
    panel = spark.range(5).selectExpr("'r' region_id", "'i' indicator_id", "date'2020-01-31' date", "double(id) value", "'observed' imputed_from")
    assert ", 50), REPARTITION_BY_NUM" in _plan(percent_change(panel, rows=5_000_000))


def test_a_larger_mart_is_sorted_by_more_tasks(spark, small_root, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    mart = queries.core_mart_legacy(spark, small_root)
    tasks = -(-mart.count() // 500)
    assert tasks > 8 and f"{tasks}), REPARTITION_BY_NUM" in _plan(mart)
    written = spark.read.parquet(*mart.inputFiles()).groupBy("_metadata.file_path").count()
    assert written.count() > 8


def test_cells_of_a_larger_grid_meet_their_means_in_more_tasks(spark, small_root):
    panel = queries.attach_units_nearest(spark, small_root)
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert ", 50), ENSURE_REQUIREMENTS" in _plan(impute_panel(panel, rows=5_000_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_other_regions_are_left_out_before_thinning(spark, small_root):
    plan = _plan(queries.monthly_panel(spark, small_root))
    assert "LeftSemi" in plan.split("REPARTITION_BY_NUM")[0] and plan.count("Arguments: hashpartitioning") == 1


def test_dates_are_matched_without_a_shuffle_of_the_rows(spark):
    left = spark.range(5).selectExpr("date_add(date'2020-01-31', int(id)) as date")
    right = left.selectExpr("date", "1.0 as index")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(asof_nearest(left, right, "date", ["index"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
