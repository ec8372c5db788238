"""Exact co-occurrence counts for item pairs that share at least two baskets, using prefix filtering.

An item's *anchor* is its largest basket. Among the baskets two items share, only the smaller of their two
anchors can be an anchor of either item. A pair that shares two baskets must therefore co-occur in a basket
that is neither item's anchor. This allows items to be excluded from their anchors during candidate
generation; a single lookup per candidate then restores the exact count.

As a result, the largest basket generates no pairs, and every other basket only pairs items that also
appear in a larger basket. No baskets or items are capped or skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from martwright.operators.joins import lookup
from martwright.session import get_shuffle_partitions

# The self-join of a large basket is split into a grid of tiles to distribute it across tasks.
ITEMS_PER_STRIP = 500


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that share at least two baskets, with the count in ``baskets``.

    ``basket_items`` must be materialized and contain distinct (``basket``, ``item``) rows.
    """
    basket_sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    items_with_size = lookup(basket_items, basket_sizes, "basket")
    anchors = items_with_size.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("anchor")
    )
    non_anchor_items = lookup(items_with_size, anchors, "item").filter(
        "basket != anchor.basket"
    )

    candidates = (
        generate_candidate_pairs(non_anchor_items)
        .groupBy(
            "item_a",
            "item_b",
            expr("least(anchor_a, anchor_b).basket AS basket"),
            expr("if(anchor_a < anchor_b, item_b, item_a) AS item"),
        )
        .count()
    )
    return (
        lookup(
            candidates,
            basket_items.withColumn("in_anchor", lit(1)),
            ["basket", "item"],
            "left",
        )
        .selectExpr("item_a", "item_b", "count + coalesce(in_anchor, 0) AS baskets")
        .filter("baskets >= 2")
    )


def generate_candidate_pairs(basket_items: DataFrame) -> DataFrame:
    """Return all item pairs in each ``basket``, with each item's ``anchor``. Requires the basket ``size`` column."""
    num_strips = f"int(ceil(size / {ITEMS_PER_STRIP}))"
    tile_keys = ["basket", "strip_a", "strip_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        tiled = basket_items.selectExpr(
            "basket",
            f"item AS item_{suffix}",
            f"anchor AS anchor_{suffix}",
            f"pmod(hash(item), {num_strips}) AS strip_{suffix}",
            f"explode(sequence(0, {num_strips} - 1)) AS strip_{other_suffix}",
        )
        # The input is far smaller than the output, so Spark would otherwise broadcast or coalesce it into one task.
        return tiled.repartition(
            get_shuffle_partitions(basket_items.sparkSession), *tile_keys
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), tile_keys)
        .filter("item_a < item_b")
    )
