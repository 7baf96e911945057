"""End-to-end tests of the daily pipeline on a small, hand-verifiable synthetic dataset that includes invalid rows."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketry import cli
from basketry.dataset import open_dataset
from basketry.operators import baskets
from basketry.operators.quality import KeyViolationError
from basketry.plans import daily, dashboards, gold, reconciliation
from basketry.queries import all_queries
from basketry.session import create_local_df
from basketry.sources.store import Store, cluster_by_key
from basketry.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, get_physical_plan

ORDER_COLUMNS = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
LINE_COLUMNS = "order_id,product_id,add_to_cart_order,reordered"
# Orders 100 to 108 have no header. Including them, products 1 and 2 co-occur in 11 baskets, and 1 and 3 in 10.
HEADERLESS_LINES = [
    f"{order_id},{product_id},{product_id},0"
    for order_id in range(100, 109)
    for product_id in (1, 2, 3)
]
FILES = {
    "aisles.csv": ["aisle_id,aisle", "1,fresh fruits", "2,yogurt"],
    "departments.csv": ["department_id,department", "1,produce", "2,dairy eggs"],
    "products.csv": [
        "product_id,product_name,aisle_id,department_id",
        *("1,Banana,1,1", "2,Greek Yogurt,2,2", '3,"12"" Pizza, Thin",99,99'),
        *("4,Lime,1,1", "5,LIME ,1,1", "4,Lemon,1,1"),
    ],
    "orders.csv": [
        ORDER_COLUMNS,
        *(
            "10,1,prior,1,0,06,",
            "11,1,prior,2,1,12,7.0",
            "12,1,train,3,6,22,14.0",
            "20,2,prior,1,3,23,nan",
        ),
        *(
            "21,2,test,2,3,05,30.0",
            "30,3,other,1,0,06,abc",
            "31,x,prior,1.0,0,0,",
            ",4,prior,1,0,0,",
        ),
    ],
    "order_products__prior.csv": [
        LINE_COLUMNS,
        *(
            "10,1,1,0",
            "10,2,2,0",
            "11,1,1,1",
            "11,2,2,1",
            "11,2,3,1",
            "20,3,1,0",
            "20,1,2,0",
            *HEADERLESS_LINES,
        ),
    ],
    "order_products__train.csv": [LINE_COLUMNS, "12,2,1,1", "12,3,2,0"],
}


def write_delivery(inbound_dir: Path, day: int, files: dict[str, list[str]]) -> str:
    delivery_dir = inbound_dir / f"2026010{day}_010000"
    delivery_dir.mkdir(parents=True)
    for name, lines in files.items():
        (delivery_dir / name).write_text("\n".join(lines))
    return str(inbound_dir)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("shop")
    daily.run_daily(
        spark,
        write_delivery(base_dir / "inbound", 1, FILES),
        str(base_dir / "warehouse"),
    )
    return str(base_dir / "warehouse")


@pytest.mark.parametrize(
    "table, expected",
    {
        "dim_products": [
            (1, "Banana", "produce", "fresh fruits"),
            (2, "Greek Yogurt", "dairy eggs", "yogurt"),
            (3, '12" Pizza, Thin', "Unknown", "Unknown"),
            (4, "Lime", "produce", "fresh fruits"),
            (5, "LIME ", "produce", "fresh fruits"),
        ],
        "dim_time_slot": [
            (6, 0, 6, "Weekend", "Morning"),
            (112, 1, 12, "Weekday", "Afternoon"),
            (305, 3, 5, "Weekday", "Night"),
            (323, 3, 23, "Weekday", "Night"),
            (622, 6, 22, "Weekend", "Evening"),
        ],
        "dim_users": [
            (1, 3, 3, 10.5, 7.0, 14.0, 2, "Low Frequency"),
            (2, 2, 2, 30.0, 30.0, 30.0, 1, "Low Frequency"),
            (3, 1, 1, None, None, None, 0, "Low Frequency"),
        ],
        "fact_orders": [
            (10, 1, 6, 1, 1, None),
            (11, 1, 112, 1, 2, 7.0),
            (12, 1, 622, 2, 3, 14.0),
            (20, 2, 323, 1, 1, None),
            (21, 2, 305, 3, 2, 30.0),
            (30, 3, 6, 0, 1, None),
        ],
        "fact_market_basket": [(1, 2, 11), (2, 1, 11)],
    }.items(),
)
def test_gold_table_has_expected_rows(spark, root, table, expected):
    assert_same_rows(Warehouse(spark, root).gold.read(table).collect(), expected)


def test_invalid_row_is_quarantined_with_source_file_and_reason(spark, root):
    (row,) = Warehouse(spark, root).silver.read("orders_quarantine").collect()
    assert (row.order_id, row["_source_file_name"]) == (
        "31",
        "orders_20260101_010000.csv",
    )
    assert row.reason == "invalid user_id, invalid order_number"


def test_queries_run_against_warehouse(spark, root):
    queries = all_queries()
    assert queries["executive_kpis"](spark, root).collect() == [
        (6, 3, 3, 9, 4 / 9, 9 / 4, 17.0)
    ]
    assert {
        row.raw_value for row in queries["cast_rejects"](spark, root).collect()
    } == {"x", "1.0"}


def test_failed_report_is_named_in_error_and_keeps_its_table_while_others_refresh(
    spark, root, store
):
    gold_store = Warehouse(spark, root).gold
    dashboards.refresh_dashboards(gold_store, store, "Banana")
    initial_folders = {name: store.folders(name) for name in dashboards.REPORTS}
    with pytest.raises(
        dashboards.ReportBuildError, match="^related_items: several products"
    ):
        dashboards.refresh_dashboards(gold_store, store, "Lime")

    assert [
        name for name in initial_folders if store.folders(name) == initial_folders[name]
    ] == ["related_items"]
    assert store.read("related_items").collect() == [(1, 2, "Greek Yogurt", 11)]
    with pytest.raises(LookupError, match="fact_market_basket"):
        dashboards.refresh_dashboards(store, store)


def test_layers_rebuild_independently_and_reconciliation_detects_stale_tables(
    spark, tmp_path
):
    inbound_dir = write_delivery(tmp_path / "inbound", 2, FILES)
    root = str(tmp_path / "warehouse")
    daily.run_daily(spark, inbound_dir, root)
    backdated_files = {
        "orders.csv": [ORDER_COLUMNS, "10,9,prior,1,0,6,", "100,9,prior,1,0,6,"]
    }
    write_delivery(
        tmp_path / "inbound",
        1,
        backdated_files | {"order_products__train.csv": [LINE_COLUMNS, '"', "1,1,1,1"]},
    )

    def rebuild(layer: str, *args: str) -> dict:
        return {
            row[:2]: row.row_count
            for row in daily.rebuild_layer(spark, root, layer, *args).collect()
        }

    def reconcile() -> tuple[list, list]:
        warehouse = Warehouse(spark, root)
        file_counts_df = reconciliation.reconcile_loads(warehouse).orderBy(
            "dropped_at", "file_name"
        )
        mismatches_df = warehouse.reports.read(reconciliation.TOTALS).filter(
            "difference != 0"
        )
        return [row[2:] for row in file_counts_df.collect()], mismatches_df.select(
            "table_name", "difference"
        ).collect()

    order_tables = [("bronze", "orders"), ("silver", "orders"), ("gold", "fact_orders")]
    assert list(map(rebuild("bronze", inbound_dir).get, order_tables)) == [10, 7, 6]
    assert list(map(rebuild("silver").get, order_tables)) == [10, 9, 6]
    assert reconcile()[1] == [("fact_orders", -1), ("fact_order_items", -3)]
    assert list(map(rebuild("gold").get, order_tables)) == [10, 9, 7]
    backdated_counts = [(2, 2, 0, 0, 0, 0), (2, 0, 0, 0, 1, 1)]
    assert reconcile() == (
        [
            *backdated_counts,
            (34, 0, 0, 24, 0, 10),
            (2, 0, 0, 0, 0, 2),
            (8, 0, 1, 1, 0, 6),
        ],
        [],
    )


def test_related_items_looks_up_product_by_name(spark, root):
    related_items = all_queries()["related_items"]
    assert related_items(spark, root, "BANANA ").collect() == [
        (1, 2, "Greek Yogurt", 11)
    ]
    assert related_items(spark, root, "Durian").collect() == []
    with pytest.raises(ValueError, match="several products"):
        related_items(spark, root, "lime")


def test_pair_table_lookup_uses_predicate_pushdown(spark, root):
    gold_store = Warehouse(spark, root).gold
    related_df = baskets.related_items(
        gold_store.read(gold.PAIR_TABLE), gold_store.read("dim_products"), 1
    )
    assert "EqualTo(product_id_a,1)" in get_physical_plan(related_df)


@pytest.mark.parametrize(
    "command, arguments, shown",
    [
        ("related", ["Banana"], "Greek Yogurt"),
        ("sql", ["SELECT count(*) * 111 FROM fact_order_items"], "999"),
        ("gold-v1", [], "dairy eggs"),
        ("rebuild", ["pairs"], "fact_market_basket"),
        ("reconcile", [], "order_products__train.csv"),
    ],
)
def test_cli_command_prints_expected_output(
    spark, root, monkeypatch, capsys, command, arguments, shown
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main([command, root, *arguments])
    assert shown in capsys.readouterr().out


def test_cli_query_persists_store_and_writes_output(spark, root, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    store_dir = str(tmp_path / "kept")
    output_dir = str(tmp_path / "output")
    cli.main(["query", "dim_users", root, "--store", store_dir, "--output", output_dir])

    assert (
        spark.read.parquet(output_dir).count()
        == Store(spark, store_dir).read("dim_users").count()
        == 3
    )


def test_daily_run_is_idempotent_and_failure_leaves_gold_unchanged(spark, tmp_path):
    inbound_dir = write_delivery(
        tmp_path / "inbound", 1, {"orders.csv": FILES["orders.csv"]}
    )
    root = str(tmp_path / "warehouse")
    first_summary = daily.run_daily(spark, inbound_dir, root).collect()
    assert {
        ("bronze", "orders", 8, 7),
        ("silver", "orders", 7, 6),
        ("silver", "products", 0, None),
    } <= set(first_summary)
    assert_same_rows(daily.run_daily(spark, inbound_dir, root).collect(), first_summary)

    # Force a key collision: hour 112 of day 0 gets the same time slot ID as hour 12 of day 1.
    write_delivery(
        tmp_path / "inbound", 2, {"orders.csv": [ORDER_COLUMNS, "40,4,prior,1,0,112,"]}
    )
    with pytest.raises(
        daily.LayerBuildError, match=r"gold.*dim_time_slot.*starting with \[40\]"
    ):
        daily.run_daily(spark, inbound_dir, root)
    assert Warehouse(spark, root).gold.read("fact_orders").count() == 6


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_table_with_duplicate_or_null_key_is_not_published(spark, store, ids):
    with pytest.raises(KeyViolationError):
        gold.publish_tables(
            {
                "dim_users": create_local_df(
                    spark, [[user_id] for user_id in ids], "user_id bigint"
                )
            },
            store,
        )
    assert store.tables() == []


def test_clustered_files_are_sorted_with_non_overlapping_key_ranges(
    spark, store, awkward_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = open_dataset(spark, awkward_dir).lines
    gold.publish_tables(
        {"lines": cluster_by_key(lines_df, "product_id", "order_id")}, store
    )

    rows_per_file = (
        pq.read_table(path).to_pylist()
        for path in Path(store.folders("lines")[0]).glob("*.parquet")
    )
    keys_per_file = sorted(
        [
            [(row[name] is not None, row[name]) for name in ("product_id", "order_id")]
            for row in rows
        ]
        for rows in rows_per_file
    )
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert_same_rows(store.read("lines").collect(), lines_df.collect())


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(all_queries()["product_reorder_rate"](spark, sample_dir))
    assert "ReadSchema: struct<order_id:bigint>" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,product_id:bigint,reordered:tinyint>"
        in plan
    )


@pytest.mark.parametrize(
    "name, line_scans", [("executive_kpis", 1), ("association_rules", 0)]
)
def test_reports_do_not_rescan_order_lines(spark, sample_dir, name, line_scans):
    """Association rules read basket members materialized by an earlier scan, so their plan has no order line scan."""
    assert (
        get_physical_plan(all_queries()[name](spark, sample_dir)).count(
            "order_products.parquet"
        )
        == line_scans
    )
