"""Expensive intermediate results shared by several reports. Each is read through ``Warehouse.view``."""

from pyspark.sql import DataFrame

from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import Warehouse
from martwright.reports.measures import item_sales_measures
from martwright.schemas import DIM_PRODUCTS


def product_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate non-cancelled sales by product key."""
    return warehouse.live_items.groupBy("product_key").agg(*item_sales_measures())


def seller_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate non-cancelled sales by seller key."""
    return warehouse.live_items.groupBy("seller_key").agg(*item_sales_measures())


def categorised_items(warehouse: Warehouse) -> DataFrame:
    """Left join category names onto non-cancelled items.

    The English category name is null if and only if the product has no match in the product dimension.
    """
    category_columns = (CATEGORY_COLUMN, "product_category_name")
    items = warehouse.describe(
        warehouse.live_items, DIM_PRODUCTS, *category_columns, how="left"
    )
    return items.select(
        "order_id",
        "customer_key",
        "seller_key",
        "purchase_date_key",
        "price",
        "freight_value",
        *category_columns,
    )


def seller_category_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate non-cancelled sales by seller key and category, excluding unknown products."""
    items = warehouse.view(categorised_items).filter(f"{CATEGORY_COLUMN} IS NOT NULL")
    return items.groupBy("seller_key", CATEGORY_COLUMN).agg(*item_sales_measures())
