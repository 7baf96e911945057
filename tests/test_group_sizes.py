"""Test that no task aggregates a large share of the order lines, regardless of the session's partition size limits."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id, when

from basketry import schemas
from basketry.dataset import open_dataset
from basketry.models import classifier
from basketry.plans.dashboards import FEATURED_PRODUCT
from basketry.queries import all_queries
from basketry.sources.tables import SILVER_TABLE_NAMES

LINES, ORDERS, PRODUCTS = 24_000, 1200, 60
QUERIES = [
    "category_hourly_performance",
    "item_deep_dive",
    "product_repurchase_interval",
    "related_items",
    "next_order_rules",
    "product_substitutes",
    "product_retention",
    "cart_position_audit",
    "approx_heavy_pairs",
    "basket_size_distribution",
]


@pytest.fixture
def generous_session(spark):
    """Return a session whose partition size limits let one task process an entire table or shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    session.conf.set("spark.sql.shuffle.partitions", 13)
    return session


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    """Write one file per table. Each customer has four 20-line orders, all starting with the same product."""
    data_dir = tmp_path_factory.mktemp("shop")
    row_id = col("id")
    one = lit(1)
    name = when(row_id == 0, FEATURED_PRODUCT).otherwise(row_id.cast("string"))
    cart_position = (row_id / ORDERS + 1).cast("int")
    product_id = when(cart_position == 1, 0).otherwise(
        pmod(F.hash(row_id), lit(PRODUCTS))
    )
    order_columns = {
        "order_id": row_id,
        "user_id": floor(row_id / 4),
        "order_number": row_id % 4 + 1,
        "order_dow": one,
    }
    order_columns |= {"order_hour_of_day": one, "days_since_prior_order": row_id % 31}
    order_columns |= {
        "eval_set": when(row_id % 8 == 3, "train")
        .when(row_id % 8 == 7, "test")
        .otherwise("prior")
    }
    tables = {
        "aisles": (30, {"aisle_id": row_id, "aisle": name}),
        "departments": (2, {"department_id": row_id, "department": name}),
        "products": (
            PRODUCTS,
            {
                "product_id": row_id,
                "product_name": name,
                "aisle_id": row_id % 30,
                "department_id": one,
            },
        ),
        "orders": (ORDERS, order_columns),
        "order_products": (
            LINES,
            {
                "order_id": row_id % ORDERS,
                "product_id": product_id,
                "add_to_cart_order": cart_position,
            },
        ),
    }
    for table, (num_rows, columns) in tables.items():
        df = spark.range(num_rows, numPartitions=1).withColumns(columns)
        timestamped_df = df.withColumn(
            schemas.LOADED_AT, lit("2026-01-01").cast("timestamp_ntz")
        )
        timestamped_df.to(schemas.SILVER_SCHEMAS[table]).write.parquet(
            str(data_dir / f"{SILVER_TABLE_NAMES[table]}.parquet")
        )
    return str(data_dir)


def groups_per_task(rows) -> float:
    """Execute ``rows`` and return the highest mean number of groups per task among its hash aggregates."""

    def walk_plan(node) -> Iterator[float]:
        if node.nodeName() == "HashAggregate":
            yield node.metrics().apply("numOutputRows").value() / max(
                node.inputRDDs().head().getNumPartitions(), 1
            )
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan()
    return max(
        walk_plan(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        ),
        default=0,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_groups_per_task_are_bounded_for_order_lines(
    generous_session, shop_dir, monkeypatch, name
):
    dataframe_cls = type(generous_session.range(0))
    intermediate_dfs = []
    original_write = DataFrameWriter.parquet
    original_first = dataframe_cls.first

    def spy_write(writer, *args, **kwargs):
        intermediate_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def spy_first(rows):
        intermediate_dfs.append(rows)
        return original_first(rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "first", spy_first)
    result_df = all_queries()[name](generous_session, shop_dir)

    assert 0 < max(map(groups_per_task, [*intermediate_dfs, result_df])) < LINES / 4


def test_groups_per_task_are_bounded_for_order_headers(generous_session, shop_dir):
    order_users_df = open_dataset(generous_session, shop_dir).orders.select(
        "order_id", "user_id"
    )
    assert 0 < groups_per_task(order_users_df) < ORDERS / 4


def test_large_training_set_is_repartitioned_without_changing_weights(
    spark, monkeypatch
):
    columns = {
        "label": (col("id") % 10 < col("id") % 7).cast("int"),
        "hint": col("id") % 7 / 7,
    }
    examples_df = spark.range(2000, numPartitions=1).withColumns(
        columns | {"user_examples": lit(1)}
    )
    baseline_model = classifier.fit_classifier(examples_df, ["hint"])
    original_fit = classifier.LogisticRegression.fit
    partition_sizes = []

    def spy_fit(estimator, training_df):
        partition_sizes.extend(
            count
            for _, count in training_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(classifier, "EXAMPLES_PER_TASK", 500)
    monkeypatch.setattr(classifier.LogisticRegression, "fit", spy_fit)

    assert classifier.fit_classifier(examples_df, ["hint"]).weights == pytest.approx(
        baseline_model.weights
    )
    assert sum(partition_sizes) == 2002 and max(partition_sizes) < 600
