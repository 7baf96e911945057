"""Queries for the product dashboards."""

from pyspark.sql import DataFrame, SparkSession

from basketry.dataset import open_dataset, open_star_schema
from basketry.operators import products
from basketry.operators.customers import user_product_history
from basketry.plans.dashboards import REPORTS


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order line count."""
    return REPORTS["best_sellers"](open_star_schema(spark, data_dir))


def best_sellers_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order line count in each department."""
    data = open_star_schema(spark, data_dir)
    return products.best_sellers_by_department(data.items, data.catalogue)


def first_in_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often added to the cart first."""
    return REPORTS["first_in_cart"](open_star_schema(spark, data_dir))


def product_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each product's order lines that are reorders, as an indicator of customer retention."""
    return REPORTS["product_reorder_rate"](open_star_schema(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by ABC analysis as core range, mid-range, long tail or unsold."""
    data = open_star_schema(spark, data_dir)
    return products.product_abc_classes(data.items, data.products)


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of days between repeat purchases of each product."""
    data = open_star_schema(spark, data_dir)
    return products.product_repurchase_interval(
        products.repurchase_intervals(data.orders, data.lines)
    )


def item_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a drill-down row per product: orders, buyers, reorder rate, cart position and top co-purchased product."""
    return REPORTS["item_deep_dive"](open_star_schema(spark, data_dir))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product substitutes from same-aisle swaps between a customer's consecutive orders."""
    data = open_dataset(spark, data_dir)
    return products.product_substitutes(data.orders, data.lines, data.products)


def product_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repurchase rate among its buyers who placed a later order."""
    data = open_star_schema(spark, data_dir)
    return products.product_retention(user_product_history(data.orders, data.lines))


def gateway_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in first orders, with the share of their buyers who became high-frequency customers."""
    data = open_star_schema(spark, data_dir)
    return products.gateway_products(data.orders, data.lines, data.products)
