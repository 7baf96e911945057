"""Build the report tables for the executive, customer, product and basket dashboards."""

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from basketry.dataset import StarSchema, StoredStarSchema
from basketry.operators import baskets, customers, products, sales
from basketry.operators.quality import union_with_label
from basketry.session import Result, map_concurrently
from basketry.sources.scratch import materialize, scratch_scope
from basketry.sources.store import Store

FEATURED_PRODUCT = "Ombrelo Snack Bananas"


class ReportBuildError(RuntimeError):
    """Raised when some reports fail to build. They keep their previous tables, while the others are replaced."""


class _CachedStar(StoredStarSchema):
    """The stored star schema for one refresh. Aggregates shared by several reports are materialized on first use."""

    def __init__(self, gold: Store):
        super().__init__(gold)
        self.totals = _memoize(lambda: sales.line_totals(self.items))
        self.buyers = _memoize(lambda: sales.compute_buyer_totals(self.items))
        self.per_user = _memoize(
            lambda: materialize(sales.compute_order_totals(self.orders))
        )
        self.trend = _memoize(lambda: materialize(sales.order_trend(self.orders)))
        self.hourly = _memoize(
            lambda: materialize(
                sales.category_hourly_performance(self.items, self.catalogue)
            )
        )


def related_items(star: StarSchema, product_name: str = FEATURED_PRODUCT) -> DataFrame:
    """Return the ten products most often bought together with the named product."""
    product_id = baskets.find_product_id(star.products, product_name)
    return baskets.related_items(star.pairs_of(product_id), star.products, product_id)


REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "executive_kpis": lambda star: sales.executive_kpis(
        star.orders,
        star.items,
        _get_cached_line_totals(star),
        _get_cached_user_totals(star),
    ),
    "order_trend": lambda star: _get_cached_trend(star)
    or sales.order_trend(star.orders),
    "weekend_vs_weekday": lambda star: sales.weekend_vs_weekday(
        star.orders, _get_cached_trend(star)
    ),
    "department_daypart": lambda star: sales.department_daypart(
        star.items, star.catalogue, _get_cached_hourly_counts(star)
    ),
    "customer_360": lambda star: customers.customer_360(
        star.users,
        star.items,
        _get_cached_line_totals(star),
        _get_cached_buyer_totals(star),
    ),
    "segment_summary": lambda star: customers.segment_summary(
        star.orders, _get_cached_user_totals(star)
    ),
    "churn_risk": lambda star: customers.churn_risk(star.orders),
    "customer_value_tiers": lambda star: customers.customer_value_tiers(
        star.orders,
        star.lines,
        _get_cached_line_totals(star),
        _get_cached_user_totals(star),
    ),
    "best_sellers": lambda star: products.best_sellers(
        star.items, star.products, totals=_get_cached_line_totals(star)
    ),
    "first_in_cart": lambda star: products.first_in_cart(
        star.items, star.products, totals=_get_cached_line_totals(star)
    ),
    "product_reorder_rate": lambda star: products.product_reorder_rate(
        star.items, star.products, totals=_get_cached_line_totals(star)
    ),
    "category_distribution": lambda star: sales.category_distribution(
        star.items, star.catalogue, _get_cached_line_totals(star)
    ),
    "category_reorder_rate": lambda star: sales.category_reorder_rate(
        star.items, star.catalogue, _get_cached_line_totals(star)
    ),
    "category_hourly_performance": lambda star: (
        _get_cached_hourly_counts(star)
        or sales.category_hourly_performance(star.items, star.catalogue)
    ),
    "item_deep_dive": lambda star: products.item_deep_dive(
        star.items, star.pairs, star.products, _get_cached_buyer_totals(star)
    ),
    "related_items": related_items,
}


def refresh_dashboards(
    gold: Store, reports: Store, featured_product: str = FEATURED_PRODUCT
) -> None:
    """Rebuild all ``REPORTS`` using only the stored gold tables. A failed report does not block the others."""
    star, failures = _CachedStar(gold), {}
    builders = REPORTS | {
        "related_items": lambda star_schema: related_items(
            star_schema, featured_product
        )
    }
    with scratch_scope(gold.spark), reports.batch() as batch:

        def refresh_report(name: str) -> None:
            try:
                batch.replace(name, builders[name](star))
            except Exception as error:
                failures[name] = error

        map_concurrently(gold.spark, refresh_report, builders)
    if failures:
        causes = ExceptionGroup("failed reports", list(failures.values()))
        raise ReportBuildError(
            "; ".join(f"{name}: {failures[name]}" for name in sorted(failures))
        ) from causes


def summarise_reports(reports: Store) -> DataFrame:
    """Return control totals per report and column: row count, non-null count and sum (of lengths, for strings)."""

    def summarise_columns(df: DataFrame) -> DataFrame:
        value_exprs = {
            name: length(name) if dtype == "string" else col(name)
            for name, dtype in df.dtypes
        }
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count(name).alias("non_null_count"),
                zeroifnull(F.sum(value_expr.cast("double"))).alias("column_total"),
            )
            for name, value_expr in value_exprs.items()
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_with_label(
        {name: summarise_columns(reports.read(name)) for name in REPORTS}, "report_name"
    )


def _get_cached_line_totals(star: StarSchema) -> sales.LineTotals | None:
    return star.totals() if isinstance(star, _CachedStar) else None


def _get_cached_buyer_totals(star: StarSchema) -> sales.BuyerTotals | None:
    return star.buyers() if isinstance(star, _CachedStar) else None


def _get_cached_user_totals(star: StarSchema) -> DataFrame | None:
    return star.per_user() if isinstance(star, _CachedStar) else None


def _get_cached_trend(star: StarSchema) -> DataFrame | None:
    return star.trend() if isinstance(star, _CachedStar) else None


def _get_cached_hourly_counts(star: StarSchema) -> DataFrame | None:
    return star.hourly() if isinstance(star, _CachedStar) else None


def _memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized version of ``func``. Exceptions are not cached, so the next caller retries."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
