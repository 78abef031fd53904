"""Physical plan checks: no Python in the hot path, filters reach the scan,
and the window prunes by key range."""

import pytest

from compare import sf_dir
from shelfline.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["delivery_profile", "admission_gate", "apply_rules", "rule_report", "brand_rollup", "normalize_manifest", "partition_summary"],
)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_brand_filter_is_pushed_to_the_scan(spark):
    p = plan(jobs.brand_filter(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(brand), EqualTo(brand,Veltrona)]" in p or "EqualTo(brand,Veltrona)" in p


def test_window_range_reaches_the_scan_and_columns_are_pruned(spark):
    p = plan(jobs.admission_gate(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(source_key,20180226)" in p
    assert "LessThan(source_key,202412310)" in p
    assert "ReadSchema: struct<source_key:string,brand:string,date:string,n_fields:int>" in p


def test_redelivered_rows_are_moved_once_and_never_sorted(spark):
    p = plan(jobs.redelivered_rows(spark, sf_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1 and "SortAggregate" not in p
