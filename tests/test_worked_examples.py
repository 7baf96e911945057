"""Tests of the analytics operators on synthetic data with hand-computed expected results."""

from datetime import datetime

from basketry import schemas
from basketry.operators import customers, products, quality, sales, versions
from basketry.session import create_local_df
from tests.comparison import assert_same_rows

ORDERS_SCHEMA = (
    "order_id bigint, user_id bigint, order_number int, days_since_prior_order double"
)
MILK, TEA, JAM = 1, 2, 3


def shop(spark, baskets_by_user: dict[int, list[list[int]]]) -> tuple:
    """Build the orders and order lines DataFrames from each customer's baskets, with orders one week apart."""
    numbered_baskets = [
        (user_id, n, basket)
        for user_id, baskets in baskets_by_user.items()
        for n, basket in enumerate(baskets, 1)
    ]
    orders = [
        (100 * user_id + n, user_id, n, None if n == 1 else 7.0)
        for user_id, n, _ in numbered_baskets
    ]
    lines = [
        (100 * user_id + n, product_id)
        for user_id, n, basket in numbered_baskets
        for product_id in basket
    ]
    return create_local_df(spark, orders, ORDERS_SCHEMA), create_local_df(
        spark, lines, "order_id bigint, product_id bigint"
    )


def january_date(day: int) -> datetime:
    return datetime(2026, 1, day)


def test_weekly_product_is_due_for_replenishment_after_two_weeks(spark):
    orders_df, lines_df = shop(
        spark, {1: [[MILK, TEA, JAM], [MILK, JAM], [MILK, TEA], [], [TEA]]}
    )
    assert customers.replenishment_due(orders_df, lines_df).collect() == [
        (1, MILK, 3, 7.0, 14.0)
    ]


def test_retention_rate_counts_only_returning_customers(spark):
    history_df = customers.user_product_history(
        *shop(spark, {1: [[MILK], [MILK, TEA]], 2: [[MILK], [JAM]], 3: [[MILK]]})
    )
    expected = [(MILK, 3, 2, 1, 0.5), (TEA, 1, 0, 0, None), (JAM, 1, 0, 0, None)]
    assert_same_rows(products.product_retention(history_df).collect(), expected)


def test_gateway_products_compare_first_baskets_with_all_customers(spark):
    orders_df, lines_df = shop(
        spark, {1: [[MILK, TEA]] + [[JAM]] * 9, 2: [[MILK]], 3: [[], [JAM]], 4: [[JAM]]}
    )
    products_df = create_local_df(
        spark, [(MILK, "milk")], "product_id bigint, product_name string"
    )
    gateways_df = products.gateway_products(
        orders_df, lines_df, products_df, min_customers=2
    )
    assert_same_rows(
        gateways_df.collect(), [(MILK, "milk", 2, 0.5, 2.0), (JAM, None, 2, 0.0, 0.0)]
    )


def test_reorders_by_cart_position(spark):
    rows = [(1, 1), (1, 1), (1, 0), (1, None), (2, 2), (0, 1), (None, 1)]
    items_df = create_local_df(spark, rows, "add_to_cart_order int, reordered tinyint")
    assert_same_rows(
        sales.cart_position_reorders(items_df).collect(),
        [(1, 4, 2, 0.5), (2, 1, 0, 0.0)],
    )


def test_load_volumes_are_compared_with_trailing_median(spark):
    loads = [
        (january_date(day),)
        for day, row_count in {1: 4, 2: 6, 4: 9, 5: 2}.items()
        for _ in range(row_count)
    ]
    volumes_df = quality.load_volumes(
        create_local_df(spark, loads, f"{schemas.LOADED_AT} timestamp_ntz")
    )
    assert [row[1:] for row in volumes_df.orderBy("load_date").collect()] == [
        (4, None, "normal"),
        (6, 4, "normal"),
        (0, 5, "missing"),
        (9, 4, "high"),
        (2, 5, "low"),
    ]


def test_ambiguous_product_names_excludes_best_selling_duplicate(spark):
    product_rows = [
        (1, "Lime"),
        (2, "LIME "),
        (3, "lime"),
        (4, " lime"),
        (5, None),
        (6, None),
    ]
    products_df = create_local_df(
        spark, product_rows, "product_id bigint, product_name string"
    )
    ambiguous_df = quality.ambiguous_product_names(
        products_df,
        create_local_df(spark, [(2,), (3,), (4,), (4,)], "product_id bigint"),
    )
    assert_same_rows(
        ambiguous_df.collect(),
        [(1, "Lime", 0, 3, 2), (2, "LIME ", 1, 3, 2), (3, "lime", 1, 3, 2)],
    )


def test_churn_risk_is_not_flagged_at_exactly_twice_the_average_gap(spark):
    gaps_by_user = {
        1: (0.7, 1.4),
        2: (1 / 3, 2 / 3),
        3: (2.0, 4.0, 6.5),
        4: (9.0,),
        5: (2.0**100, 2.0**102),
    }
    orders = [
        (100 * user_id + n, user_id, n, gap)
        for user_id in gaps_by_user
        for n, gap in enumerate(gaps_by_user[user_id])
    ]
    assert sorted(
        customers.churn_risk(create_local_df(spark, orders, ORDERS_SCHEMA)).collect()
    ) == [
        (1, 1.4, 1, 0.7, False),
        (2, 2 / 3, 1, 1 / 3, False),
        (3, 6.5, 2, 3.0, True),
        (5, 2.0**102, 1, 2.0**100, True),
    ]


def test_order_corrections_downgrade_close_and_reopen_segments(spark):
    loads = [(order_id, 1, 1) for order_id in range(4)]
    loads += [(4, 1, 2), (4, 2, 3), (4, None, 4), (4, 2, 5), (0, 1, 6), (0, 1, 6)]
    rows = [(order_id, user_id, january_date(day)) for order_id, user_id, day in loads]
    headers_df = create_local_df(
        spark,
        rows,
        f"order_id bigint, user_id bigint, {schemas.LOADED_AT} timestamp_ntz",
    )
    assert_same_rows(
        versions.segment_history(headers_df).collect(),
        [
            (1, 1, "Low Frequency", 4, january_date(1), january_date(2)),
            (1, 2, "Medium Frequency", 5, january_date(2), january_date(3)),
            (1, 3, "Low Frequency", 4, january_date(3), None),
            (2, 1, "Low Frequency", 1, january_date(3), january_date(4)),
            (2, 2, "Low Frequency", 1, january_date(5), None),
        ],
    )
