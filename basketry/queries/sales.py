"""Queries for the executive and category dashboards."""

from pyspark.sql import DataFrame, SparkSession

from basketry.dataset import open_dataset, open_star_schema
from basketry.operators import sales, sketches
from basketry.plans.dashboards import REPORTS, refresh_dashboards, summarise_reports
from basketry.plans.gold import refresh_gold
from basketry.queries import open_store, publish_and_read
from basketry.sources.warehouse import Warehouse


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs: orders, customers, products, lines, basket size, reorder rate and mean days between orders."""
    return REPORTS["executive_kpis"](open_star_schema(spark, data_dir))


def order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume by day of week and hour."""
    return REPORTS["order_trend"](open_star_schema(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order volume between weekends and weekdays."""
    return REPORTS["weekend_vs_weekday"](open_star_schema(spark, data_dir))


def department_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare department demand by daypart: morning, afternoon, evening and night."""
    return REPORTS["department_daypart"](open_star_schema(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order lines across departments and aisles."""
    return REPORTS["category_distribution"](open_star_schema(spark, data_dir))


def category_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder rates per aisle, with department subtotals and a grand total."""
    return REPORTS["category_reorder_rate"](open_star_schema(spark, data_dir))


def category_hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and reorder rate per aisle and hour of day."""
    return REPORTS["category_hourly_performance"](open_star_schema(spark, data_dir))


def order_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four order categories on order-level and line-level metrics."""
    data = open_star_schema(spark, data_dir)
    return sales.order_category_summary(data.orders, data.lines)


def dashboard_cube(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a cube of measures for every combination of the segment, department and day type filters."""
    data = open_star_schema(spark, data_dir)
    return publish_and_read(
        "dashboard_cube",
        sales.dashboard_cube(data.orders, data.lines, data.catalogue),
        store_dir,
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the star schema, refresh the sixteen dashboard reports solely from it, and return their control totals."""
    warehouse = Warehouse(spark, open_store(spark, store_dir).root)
    refresh_gold(open_dataset(spark, data_dir), warehouse.gold, with_pairs=True)
    refresh_dashboards(warehouse.gold, warehouse.reports)
    return summarise_reports(warehouse.reports)


def approx_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, aisle and department, and overall."""
    data = open_dataset(spark, data_dir)
    return sketches.approx_buyer_reach(data.items, data.products)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of basket size and days between orders, by day of week."""
    data = open_dataset(spark, data_dir)
    return sketches.approx_basket_quantiles(data.orders, data.lines)


def cart_position_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by cart position."""
    return sales.cart_position_reorders(open_star_schema(spark, data_dir).items)
