"""Publishing all standing reports from one version of the warehouse."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.summaries import union_by_name
from martwright.plans.quarantine import with_validated_inputs
from martwright.reports import (
    customers,
    fulfillment,
    payments,
    products,
    revenue,
    sellers,
    trends,
    views,
)
from martwright.schemas import FACT_KEYS, FACTS, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import open_target

REPORTS = (
    revenue.monthly_revenue,
    revenue.category_revenue,
    revenue.seller_revenue,
    revenue.order_value_by_segment,
    customers.customer_acquisition,
    customers.repeat_purchase_segments,
    customers.customer_geography,
    customers.customer_lifetime_value,
    customers.customer_churn,
    fulfillment.order_status_distribution,
    fulfillment.delivery_vs_estimate,
    fulfillment.on_time_rate,
    fulfillment.fulfillment_cycle_time,
    fulfillment.shipping_delays,
    products.top_products,
    products.category_trends,
    products.product_attributes_vs_sales,
    sellers.seller_category_share,
    sellers.seller_geography,
    sellers.seller_reliability,
    sellers.seller_scaling,
    sellers.freight_cost_ratio,
    payments.payment_methods,
    payments.payment_value_distribution,
    payments.multi_payment_orders,
    payments.payment_method_risk,
    payments.installment_analysis,
    trends.seasonal_patterns,
    trends.weekend_vs_weekday,
    trends.trend_breaks,
)


def publish_business_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    limits: Mapping[str, int] | None = None,
    as_of: date = customers.DEFAULT_AS_OF,
) -> DataFrame:
    """Store each report as a table of its name under ``target``, all in one step, and count their rows.

    ``limits`` changes the length of top lists, by report name. Tables that ``source`` has only in staged
    form are stored once beforehand, so that thirty reports do not each derive them.
    """
    options = {report.__name__: {} for report in REPORTS}
    options["customer_churn"]["as_of"] = as_of
    for name, limit in (limits or {}).items():
        options[name]["limit"] = limit

    store = open_target(spark, target, "reports")

    def write(report: Callable[..., DataFrame], warehouse: Warehouse) -> DataFrame:
        name = report.__name__
        stored = store.write(name, report(spark, warehouse, **options[name]))
        return stored.agg(lit(name).alias("report_name"), count("*").alias("row_count"))

    with scratch_scope():
        warehouse = _with_shared_inputs(spark, open_warehouse(spark, source))
        counts = run_concurrently(
            spark, [partial(write, report, warehouse) for report in REPORTS]
        )
    store.publish()
    return union_by_name(counts)


def _with_shared_inputs(spark: SparkSession, opened: Warehouse) -> Warehouse:
    """The same warehouse, with the work that many reports have in common done once."""
    tables = (*FACTS, *FACT_KEYS)
    opened = with_validated_inputs(spark, opened, tables)
    warehouse = Warehouse(opened.staging, opened.store, opened.cancelled)

    def keep(table: Table) -> None:
        rows = opened[table]
        warehouse.use_stored(
            table, rows if opened.is_stored(table) else materialize(rows, compact=True)
        )

    run_concurrently(spark, [partial(keep, table) for table in tables])
    shared = (views.product_sales, views.seller_sales, views.categorised_items)
    run_concurrently(
        spark,
        [
            warehouse.keep_orders,
            *(partial(warehouse.keep_view, view) for view in shared),
        ],
    )
    warehouse.keep_view(views.seller_category_sales)
    return warehouse
