"""Allocate payments to order items so that amounts received can be reported by seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from martwright.audits.validation import raise_on_violations
from martwright.functions.money import coalesce_zero
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.joins import lookup
from martwright.operators.ordering import add_running_totals
from martwright.operators.summaries import combine_summaries, union_by_name
from martwright.schemas import AMOUNT, FACT_PAYMENTS
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import open_target

ALLOCATIONS = "payment_allocations"
PAYMENT_KEY = list(FACT_PAYMENTS.key)


@scratch_scope()
def allocate_payments_to_items(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Prorate each payment across its order's items by price plus freight, exact to the cent.

    Uses the largest remainder method: shares are truncated to whole cents, and leftover cents go to the items with
    the largest remainders, with ties going to the earlier item. Negative weights are clamped to zero, and items are
    weighted equally if the order's total weight is zero. A payment with no items is kept in full as a single row.
    Nothing is published unless the allocated total reconciles with the payment fact table.
    """
    warehouse = open_warehouse(spark, source)
    store = open_target(spark, target, ALLOCATIONS)
    payments = materialize(
        warehouse.payments.select(*PAYMENT_KEY, "payment_type", "payment_value")
    )
    shares = materialize(_compute_prorated_shares(payments, warehouse.items))

    # Only items with a nonzero remainder can receive an extra cent, so most payments need no ranking.
    truncated = shares.filter("lost > 0")
    leftover = truncated.groupBy(*PAYMENT_KEY).agg(
        expr("sum(lost) div max(order_weight) AS spare_cents")
    )
    ranked = add_running_totals(
        truncated, [desc("lost"), "order_item_id"], {"turn": lit(1)}, within=PAYMENT_KEY
    )
    adjusted = lookup(ranked, leftover, PAYMENT_KEY).withColumn(
        "cents", expr("cents + int(turn <= spare_cents)")
    )
    allocated = union_by_name([shares.filter("lost = 0"), adjusted]).selectExpr(
        *PAYMENT_KEY,
        "order_item_id",
        "product_key",
        "seller_key",
        "payment_type",
        f"CAST(if(payment_value < 0, -cents, cents) * 0.01 AS {AMOUNT}) AS allocated_value",
    )

    stored = store.write(ALLOCATIONS, allocated)
    totals = combine_summaries(
        payments.agg(coalesce_zero("sum(payment_value)").alias("paid")),
        stored.agg(coalesce_zero("sum(allocated_value)").alias("allocated")),
    )
    raise_on_violations(
        store.write(f"reconciliation_{ALLOCATIONS}", totals).filter("paid != allocated")
    )
    store.publish()
    return stored


def _compute_prorated_shares(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item's share of each payment as whole ``cents`` plus a remainder, ``lost`` / ``order_weight``."""
    weight_expr = (
        "CAST(greatest(price + freight_value, 0) * 100 AS decimal(12, 0)) AS worth"
    )
    items = materialize(
        items.selectExpr(
            "order_id", "order_item_id", "product_key", "seller_key", weight_expr
        )
    )
    order_totals = items.groupBy("order_id").agg(
        F.sum("worth").alias("order_worth"), count("*").alias("items")
    )
    order_payments = lookup(payments, order_totals, "order_id", "left")
    # Unlike a left join, an inner join lets Spark split skewed partitions on the items side for very large orders.
    return (
        union_by_name(
            [
                order_payments.join(items, "order_id"),
                order_payments.filter("items IS NULL"),
            ]
        )
        .selectExpr(
            "*",
            "if(order_worth > 0, order_worth, coalesce(items, 1)) AS order_weight",
            "CAST(abs(payment_value) * 100 AS decimal(10, 0)) * if(order_worth > 0, worth, 1) AS claim",
            "claim div order_weight AS cents",
            "claim % order_weight AS lost",
        )
        .drop("worth", "order_worth", "items", "claim")
    )
