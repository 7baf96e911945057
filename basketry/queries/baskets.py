"""Market-basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from basketry.dataset import open_dataset, open_star_schema
from basketry.models import zones
from basketry.operators import baskets, itemsets, network, sketches
from basketry.plans import dashboards, gold
from basketry.plans.dashboards import FEATURED_PRODUCT
from basketry.queries import open_store, publish_and_read


def fact_market_basket(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the product pairs that were bought together in more than ten orders."""
    store = open_store(spark, store_dir)
    gold.refresh_pairs(open_dataset(spark, data_dir).lines, store)
    return store.read(gold.PAIR_TABLE)


def related_items(
    spark: SparkSession, data_dir: str, product_name: str = FEATURED_PRODUCT
) -> DataFrame:
    """Return the ten products most often bought together with the named product."""
    return dashboards.related_items(open_star_schema(spark, data_dir), product_name)


def related_items_all(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the top ten co-purchased products for each product."""
    data = open_star_schema(spark, data_dir)
    lookup_df = baskets.build_related_items_lookup(data.pairs, data.products)
    return publish_and_read("related_items", lookup_df, store_dir)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of distinct products per order."""
    return baskets.basket_size_distribution(open_dataset(spark, data_dir).lines)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for frequent product pairs, with support, confidence and lift."""
    return baskets.association_rules(open_dataset(spark, data_dir).lines)


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of aisles within orders."""
    data = open_dataset(spark, data_dir)
    return baskets.aisle_affinity(data.lines, data.products)


def cart_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three cross-sell products for each basket."""
    data = open_dataset(spark, data_dir)
    related_products = baskets.top_related_products(
        baskets.fact_market_basket(data.lines), data.products
    )
    return baskets.cart_cross_sell(data.lines, related_products)


def next_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules from products in one order to products in the customer's next order."""
    data = open_dataset(spark, data_dir)
    return baskets.next_order_rules(data.orders, data.lines)


def combo_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with two antecedent products and one consequent, for promotional bundles."""
    return itemsets.mine_association_rules(open_dataset(spark, data_dir).lines)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size with a minimum support of 0.1%."""
    return itemsets.find_frequent_itemsets(open_dataset(spark, data_dir).lines).select(
        array_join(col("items").cast("array<string>"), ",").alias("itemset"),
        size("items").alias("item_count"),
        "basket_count",
        "support",
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent product pairs (heavy hitters) without keeping a count for every pair."""
    return sketches.approx_heavy_pairs(open_dataset(spark, data_dir).lines)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by strong edges in the co-purchase graph."""
    return network.product_families(open_dataset(spark, data_dir).lines)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return network.product_centrality(open_dataset(spark, data_dir).lines)


def shelf_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-purchased products into zones for shelf layout planning."""
    data = open_dataset(spark, data_dir)
    return zones.shelf_zones(data.lines, data.products)
