"""Product recommendations based on co-purchases.

A product's score for a customer is its highest co-purchase score with any product they have bought; products
without one follow in order of popularity. Because the score is a maximum, the top ``k`` new products for a
customer who has bought ``h`` products are within the first ``k + h`` entries of each ranked list. Reading to
that depth gives the exact top ``k`` without scoring a customer against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    row_number,
)

from martwright.analytics.baskets import get_basket_items
from martwright.learning.training import DEFAULT_CUTOFF
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.graph import to_bidirectional_edges
from martwright.operators.joins import lookup
from martwright.operators.ordering import add_running_totals
from martwright.operators.pairs import find_frequent_pairs
from martwright.operators.sieve import bloom_filter_matches
from martwright.operators.summaries import combine_summaries, union_by_name
from martwright.plans.quarantine import with_validated_inputs
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import FACT_ITEMS
from martwright.sources.scratch import materialize
from martwright.sources.store import open_target

# Sentinel key for the best-seller list. It cannot collide with a product key.
BEST_SELLERS_KEY = ""
# Smoothing term added to a product's buyer count, so chance co-purchases of a rare product do not score highly.
PRIOR_BUYERS = 20
# Lists are split into pages of doubling size, so six pages hold the first 511 entries.
FIRST_PAGE_ENTRIES = 16
BROADCAST_PAGES = 6
# Beyond this read depth, a customer's candidates are salted across several tasks to limit skew.
DEPTH_PER_BUCKET = 100
PURCHASE_KEYS = ["customer_key", "product_key"]


def product_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    per_customer: int = 10,
) -> DataFrame:
    """Recommend new products to every customer who bought before ``cutoff``, using only data from before it.

    Also writes ``product_recommendation_quality``, which counts the returning customers who later bought
    a recommended product, alongside the same count for a best-seller baseline.
    """
    store = open_target(spark, target, "recommendations")
    warehouse = with_validated_inputs(
        spark, open_warehouse(spark, source), [FACT_ITEMS]
    )
    purchases = filter_dated_rows(warehouse.live_items).dropna(subset=PURCHASE_KEYS)
    purchases = purchases.selectExpr(
        "order_id", *PURCHASE_KEYS, f"purchase_date_key < {cutoff:%Y%m%d} AS is_history"
    )
    purchases = materialize(purchases, compact=True)
    history = purchases.filter("is_history")
    owned_products = materialize(
        history.select(*PURCHASE_KEYS).distinct(), compact=True
    )
    candidate_lists = materialize(_build_candidate_lists(history, owned_products))

    depths = materialize(
        owned_products.groupBy("customer_key").agg(
            (count("*") + per_customer).alias("depth")
        )
    )
    owned_products = materialize(
        lookup(owned_products, depths, "customer_key"), compact=True
    )
    best_seller_requests = depths.withColumn("list", lit(BEST_SELLERS_KEY))
    copurchase_requests = owned_products.withColumnRenamed("product_key", "list")
    recommendations = store.write(
        "product_recommendations",
        _get_top_unpurchased_products(
            union_by_name([copurchase_requests, best_seller_requests]),
            candidate_lists,
            owned_products,
            per_customer,
        ),
    )

    holdout = purchases.filter("NOT is_history").select(*PURCHASE_KEYS)
    holdout = holdout.distinct().join(
        bloom_filter_matches(owned_products, holdout), PURCHASE_KEYS, "left_anti"
    )
    holdout = lookup(
        holdout,
        candidate_lists.filter(col("list") == BEST_SELLERS_KEY).select("product_key"),
        "product_key",
    )
    holdout = materialize(holdout)
    returning_customers = materialize(
        best_seller_requests.join(
            holdout.select("customer_key").distinct(), "customer_key"
        )
    )
    best_sellers = _get_top_unpurchased_products(
        returning_customers,
        candidate_lists,
        bloom_filter_matches(
            owned_products, returning_customers.select("customer_key")
        ),
        per_customer,
    )
    metric_inputs = {
        "returning_customers": returning_customers,
        "hits": holdout.join(
            bloom_filter_matches(recommendations, holdout), PURCHASE_KEYS
        ),
        "best_seller_hits": holdout.join(
            bloom_filter_matches(best_sellers, holdout), PURCHASE_KEYS
        ),
    }
    counts = (
        df.agg(count_distinct("customer_key").alias(name))
        for name, df in metric_inputs.items()
    )
    store.write("product_recommendation_quality", combine_summaries(*counts))
    store.publish()
    return recommendations


def _build_candidate_lists(history: DataFrame, owned_products: DataFrame) -> DataFrame:
    """Build a ranked ``list`` of co-purchased products for each product, plus one of all products by popularity.

    Co-purchase scores are positive and popularity scores negative, so any co-purchase outranks any best seller.
    """
    buyer_counts = owned_products.groupBy("product_key").agg(count("*").alias("buyers"))
    edges = to_bidirectional_edges(
        find_frequent_pairs(get_basket_items(history)), "item_a", "item_b", "baskets"
    )
    copurchase_scores = lookup(
        edges, buyer_counts.withColumnRenamed("product_key", "node"), "node"
    ).selectExpr(
        "node AS list",
        "neighbour AS product_key",
        f"baskets / (buyers + {PRIOR_BUYERS}) AS score",
    )
    popularity_scores = buyer_counts.selectExpr(
        f"'{BEST_SELLERS_KEY}' AS list", "product_key", "-1 / buyers AS score"
    )
    sort_order = [desc("score"), "product_key"]
    return add_running_totals(
        union_by_name([copurchase_scores, popularity_scores]),
        sort_order,
        {"position": lit(1)},
        within=["list"],
    )


def _get_top_list_entries(requests: DataFrame, candidate_lists: DataFrame) -> DataFrame:
    """Return the first ``depth`` entries of each ``list`` requested for a customer.

    Joining by page matches each request to at most twice the entries it needs. Every customer needs the first
    best-seller pages, so those are broadcast to avoid a hot key in the shuffle.
    """

    def page_expr(position_col: str) -> str:
        return f"length(bin({position_col} div {FIRST_PAGE_ENTRIES // 2}))"

    page_requests = requests.selectExpr(
        "*", f"explode(sequence(1, {page_expr('depth')})) AS page"
    )
    pages = candidate_lists.withColumn("page", expr(page_expr("position")))
    is_hot_page = (col("list") == BEST_SELLERS_KEY) & (col("page") <= BROADCAST_PAGES)
    hot_entries = page_requests.filter(is_hot_page).join(
        broadcast(pages.filter(is_hot_page)), ["list", "page"]
    )
    other_entries = page_requests.filter(~is_hot_page).join(pages, ["list", "page"])
    return (
        hot_entries.unionByName(other_entries)
        .filter("position <= depth")
        .select(*PURCHASE_KEYS, "depth", "score")
    )


def _get_top_unpurchased_products(
    requests: DataFrame,
    candidate_lists: DataFrame,
    owned_products: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products from their requested lists.

    Candidates are shuffled once, by customer, then scored and limited to ``top_k`` within each partition. For
    customers with many purchases, the limit is first applied per product hash bucket.
    """

    def keep_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("score"), "product_key")
        )
        return df.withColumn("recommendation_rank", rank).filter(
            col("recommendation_rank") <= top_k
        )

    return (
        union_by_name(
            [_get_top_list_entries(requests, candidate_lists), owned_products]
        )
        .selectExpr(
            *PURCHASE_KEYS,
            "score",
            f"pmod(xxhash64(product_key), 1 + depth div {DEPTH_PER_BUCKET}) AS strip",
        )
        .repartition("customer_key", "strip")
        .groupBy(*PURCHASE_KEYS, "strip")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter("NOT is_owned")
        .transform(keep_top_k, "customer_key", "strip")
        .transform(keep_top_k, "customer_key")
        .select("customer_key", "recommendation_rank", "product_key")
    )
