"""Tests for named queries: reference SQL, empty inputs and physical plans."""

import re

import pytest

from atalaya.plans.catalogue import equivalent_sql, named_queries
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    get_sample_data_dir,
    get_selected_cases,
    settings,
    side_by_side,
)

QUERIES, SQL = named_queries(), equivalent_sql()


def parametrize_cases(query_names, *datasets):
    cases = [(name, dataset) for dataset in datasets for name in sorted(query_names)]
    return pytest.mark.parametrize("case", cases, ids="-".join)


@pytest.fixture(scope="module")
def query_results(request, spark, odd_folder, empty_folder):
    data_dirs = {
        "sample": get_sample_data_dir("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }

    def run_case(session, case):
        name, dataset = case
        with settings(session, LARGE_DATA_CONF if dataset == "odd" else {}):
            result = QUERIES[name](session, data_dirs[dataset])
            return data_dirs[dataset], result.toArrow(), get_physical_plan(result)

    with side_by_side(spark, run_case, get_selected_cases(request)) as futures:
        yield futures


@parametrize_cases(QUERIES.keys() - SQL.keys(), "empty")
def test_estimates_and_models_return_no_rows_for_empty_tables(query_results, case):
    _, table, _ = query_results[case].result()
    assert table.num_rows == 0


def test_top_departments_prunes_columns_pushes_down_filters_and_avoids_full_sort(spark):
    plan = get_physical_plan(
        QUERIES["top_departments"](spark, get_sample_data_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<departamento:string,municipio:string,genero:string>" in plan
    )
    assert "IsNotNull(genero)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["alerts_vs_thefts_daily", "theft_preceding_alert"])
def test_reading_date_range_is_pushed_down_to_report_scan(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES[name](spark, get_sample_data_dir("sf0.001")))
    assert "GreaterThanOrEqual(fecha_hecho,2024-11-1" in plan


@pytest.mark.parametrize(
    "name",
    [
        "share_by_weapon",
        "incident_victim_cube",
        "incident_department_profiles",
        "incident_rank_changes",
        "incident_top_municipalities_by_department",
        "sensor_lost_offsets",
        "sensor_risk_transitions",
    ],
)
def test_multi_branch_plan_scans_table_once(spark, name):
    result = QUERIES[name](spark, get_sample_data_dir("sf0.001"))
    result.collect()
    assert table_scans(result._jdf.queryExecution().executedPlan()) == 1


def table_scans(node) -> int:
    """Count the Parquet scans in an executed plan. Reused exchanges are leaves and add no scans."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return table_scans(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return table_scans(node.plan())
    child_seqs = node.children(), node.subqueries()
    children = (
        nodes.apply(index) for nodes in child_seqs for index in range(nodes.size())
    )
    return node.nodeName().startswith("Scan parquet") + sum(map(table_scans, children))


def test_all_reference_sql_has_a_query_and_all_queries_have_docstrings():
    assert set(SQL) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
