"""Tests that compare each query with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketry.plans.dashboards import REPORTS
from basketry.queries import all_queries, get_reference_sql
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

QUERIES = all_queries()
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]
EQUIVALENT_QUERIES = {"market_basket_incremental": "fact_market_basket"}

# Approximate queries and models have no exact result. Their accuracy is tested separately; these are smoke tests.
QUERIES_WITHOUT_SQL = {
    "approx_basket_quantiles",
    "approx_buyer_reach",
    "approx_heavy_pairs",
    "shelf_zones",
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run all selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL - {"dashboard_refresh"})
)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(request, outcomes, name, folder):
    result_df, rows = outcomes[name, folder].result()
    expected_dtypes, expected_rows = run_sql(
        request.getfixturevalue(folder),
        get_reference_sql(EQUIVALENT_QUERIES.get(name, name)),
    )

    assert result_df.dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    assert rows or folder == "empty_dir", "the tables do not exercise this query"
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]


@pytest.mark.parametrize("name", ["dashboard_refresh"])
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_control_totals_match_reference_sql_for_each_report(
    request, outcomes, name, folder
):
    expected = []
    for report in REPORTS:
        dtypes, rows = run_sql(
            request.getfixturevalue(folder), get_reference_sql(report)
        )
        for index, (column, dtype) in enumerate(dtypes):
            values = [
                len(row[index]) if dtype == "string" else row[index]
                for row in rows
                if row[index] is not None
            ]
            expected.append(
                (report, column, len(rows), len(values), float(sum(values)))
            )
    assert_same_rows(outcomes[name, folder].result()[1], expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_model_returns_no_rows_for_empty_input(outcomes, name, folder):
    _, rows = outcomes[name, folder].result()
    assert rows == []
