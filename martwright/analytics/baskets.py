"""Market basket analysis. Two products are linked if they appear together in at least two live orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.graph import (
    to_bidirectional_edges,
    connected_components,
    page_rank,
)
from martwright.operators.joins import lookup
from martwright.operators.pairs import find_frequent_pairs
from martwright.sources.scratch import materialize


def get_basket_items(items: DataFrame) -> DataFrame:
    """Return the distinct products (``item``) in each order (``basket``), materialized for reuse."""
    basket_items = items.filter("product_key IS NOT NULL").selectExpr(
        "order_id AS basket", "product_key AS item"
    )
    return materialize(basket_items.distinct())


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return every linked product pair with its ``lift``, the ratio of observed to expected co-occurrence."""
    basket_items = get_basket_items(open_warehouse(spark, source).live_items)
    order_counts = basket_items.groupBy("item").count()
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift = (
        expr("double(orders_both)") * basket_count / expr("double(orders_a) * orders_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def copurchase_product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products by connected component of the co-purchase graph. A group's id is its smallest product key."""
    edges = _build_copurchase_edges(open_warehouse(spark, source))
    degrees = edges.groupBy("node").agg(count("*").alias("linked_products"))
    products = materialize(connected_components(edges).join(degrees, "node"))
    groups = products.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(products, groups, "component").selectExpr(
        "node AS product_key", "group_id", "group_size", "linked_products"
    )


def copurchase_product_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score product centrality with PageRank on the co-purchase graph, weighting edges by shared order count."""
    ranks = page_rank(
        _build_copurchase_edges(open_warehouse(spark, source)), iterations, damping
    )
    return ranks.selectExpr("node AS product_key", "weight AS link_weight", "score")


def _build_copurchase_edges(warehouse: Warehouse) -> DataFrame:
    pairs = find_frequent_pairs(get_basket_items(warehouse.live_items))
    return materialize(
        to_bidirectional_edges(pairs, "item_a", "item_b", "baskets AS weight")
    )
