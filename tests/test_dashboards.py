"""Test that reports in one refresh share order-line aggregates and match their standalone results."""

import pytest
from pyspark.sql import DataFrameWriter

from basketry.dataset import open_dataset
from basketry.operators import sales
from basketry.plans import dashboards
from basketry.plans.gold import refresh_gold
from basketry.queries import get_reference_sql
from basketry.session import create_local_df
from basketry.sources.store import Store
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def gold(spark, awkward_dir, tmp_path_factory) -> Store:
    gold_store = Store(spark, str(tmp_path_factory.mktemp("gold")))
    refresh_gold(open_dataset(spark, awkward_dir), gold_store, with_pairs=True)
    return gold_store


def test_refresh_builds_all_reports_in_three_scans_per_fact_table_with_nulls_and_duplicates(
    gold, store, awkward_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    reads_lines = []
    reads_orders = []

    def spy_write(writer, *args, **kwargs):
        reads_lines.append(
            any("/fact_order_items/" in path for path in writer._df.inputFiles())
        )
        reads_orders.append(
            any("/fact_orders/" in path for path in writer._df.inputFiles())
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    dashboards.refresh_dashboards(gold, store)

    for name in dashboards.REPORTS:
        assert_matches_sql(store.read(name), awkward_dir, get_reference_sql(name))
    assert (sum(reads_lines), sum(reads_orders)) == (3, 3)


def test_buyer_totals_deduplicate_purchases_and_do_not_count_null_buyers(spark):
    lines = [
        (1, 7, 10, 1, 0),
        (1, 7, 10, 1, 0),
        (2, 7, 10, 4, 1),
        (2, 7, 20, None, None),
        (2, 7, None, 2, 1),
    ]
    lines += [
        (3, None, 10, 2, 1),
        (4, None, 10, None, 1),
        (4, None, 30, 1, 0),
        (5, 8, 10, 2, 0),
        (6, 9, None, 1, 0),
    ]
    schema = "order_id bigint, user_id bigint, product_id bigint, add_to_cart_order int, reordered tinyint"
    buyer_totals = sales.compute_buyer_totals(create_local_df(spark, lines, schema))

    assert_same_rows(buyer_totals.users.collect(), [(7, 2), (8, 1)])
    assert_same_rows(
        buyer_totals.products.collect(),
        [(10, 5, 2, 6, 3, 2.0), (20, 1, 1, 1, 0, None), (30, 1, 0, 1, 0, 1.0)],
    )


def test_shared_aggregate_failure_only_blocks_dependent_reports(
    gold, store, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("connection lost")

    monkeypatch.setattr(sales, "line_totals", raise_os_error)
    with pytest.raises(dashboards.ReportBuildError) as exc_info:
        dashboards.refresh_dashboards(gold, store)

    missing_reports = sorted(dashboards.REPORTS.keys() - store.tables())
    assert len(missing_reports) == 8 and str(exc_info.value) == "; ".join(
        f"{name}: connection lost" for name in missing_reports
    )
