"""Write the fact tables in a lookup-optimized layout and query them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import total
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.joins import lookup, push_down_key_filter
from martwright.operators.summaries import union_by_name
from martwright.plans.build import store_tables
from martwright.schemas import DATE_KEYS, FACT_KEYS, FACTS, Table
from martwright.sources.layout import MONTH_COLUMN, DateRange
from martwright.sources.scratch import materialize
from martwright.sources.staging import read_lookup_requests
from martwright.sources.store import TableStore, open_target

# Keys that a request can filter on, most selective first.
REQUEST_KEYS = tuple(FACT_KEYS.values())
RESULT_COLUMNS = (
    "request_id",
    "table_name",
    "order_id",
    "line_number",
    *REQUEST_KEYS,
    *DATE_KEYS,
    "order_status",
    "price",
    "freight_value",
    "payment_type",
    "payment_installments",
    "payment_value",
)


def fact_lookup_layout(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write both fact tables in the lookup layout and return statistics for each month partition."""
    store = open_target(spark, target, "facts")
    store_tables(Warehouse(open_warehouse(spark, source).staging), store, FACTS)
    store.publish()
    return union_by_name(
        store.read(fact.name)
        .groupBy(lit(fact.name).alias("table_name"), MONTH_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_key").alias("customers"),
            F.min("purchase_date_key").alias("first_date_key"),
            F.max("purchase_date_key").alias("last_date_key"),
            total(" + ".join(fact.export.amounts)).alias("total_amount"),
        )
        for fact in FACTS
    )


def find_fact_rows(
    store: TableStore,
    fact: Table,
    first_day: date | None = None,
    last_day: date | None = None,
    **keys: str,
) -> DataFrame:
    """Return the rows of a stored fact table that match a purchase date range and the given ``keys``.

    The range is also applied to the month column for partition pruning. Keys such as ``seller_key="..."``
    are pushed down as equality predicates, so Parquet can skip data using its statistics and Bloom filters.
    """
    df = DateRange(first_day, last_day).select(store.read(fact.name))
    for column, value in keys.items():
        df = df.filter(col(column) == value)
    return df.select(*fact.columns)


def fact_key_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the ``lookup_requests`` in ``source`` against the fact tables at ``target``.

    Missing fact tables are first built from the staging tables in ``source``.
    """
    store = open_target(spark, target, "facts")
    if missing := [fact for fact in FACTS if not store.holds(fact.name)]:
        store_tables(Warehouse(open_warehouse(spark, source).staging), store, missing)
        store.publish()
    return run_lookup_requests(store, read_lookup_requests(spark, source))


def run_lookup_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    """Return, for each request, the rows from either fact table that match all of its filters.

    A request can specify ``customer_keys``, ``product_keys``, ``seller_keys``, ``first_date`` and ``last_date``;
    null means no filter. Payments never match a product or seller filter, and a request with no filters returns
    no rows. Each request is joined on its first non-null key list, falling back to the months in its date range.
    """
    # The date dimension spans at most 1,200 months, which bounds the size of both collect() calls below.
    stored_months = (
        union_by_name(store.read(fact.name).select(MONTH_COLUMN) for fact in FACTS)
        .dropna()
        .distinct()
    )
    months = [month for (month,) in stored_months.collect()]
    months_in_range = F.filter(
        lit(months).cast("array<int>"),
        lambda month: month.between(
            *(
                coalesce(_month_key(bound), month)
                for bound in ("first_date", "last_date")
            )
        ),
    )
    has_dates = expr("first_date IS NOT NULL OR last_date IS NOT NULL")
    join_key = coalesce(
        *(when(isnotnull(f"{key}s"), key) for key in REQUEST_KEYS),
        when(has_dates, MONTH_COLUMN),
    )
    requests = materialize(
        requests.dropDuplicates(["request_id"]).withColumns(
            {f"{MONTH_COLUMN}s": months_in_range, "joined_on": join_key}
        )
    )
    requested_months = requests.select(
        "joined_on",
        explode(when(has_dates, months_in_range).otherwise(array(lit(None)))),
    )
    months_by_key = {key: [] for key in (*REQUEST_KEYS, MONTH_COLUMN, None)}
    for key, month in requested_months.distinct().collect():
        months_by_key[key].append(month)
    return union_by_name(
        _match_requests(
            store,
            fact,
            requests.filter(col("joined_on") == key),
            key,
            months_by_key[key],
        )
        for fact in FACTS
        for key in (*(key for key in REQUEST_KEYS if key in fact.columns), MONTH_COLUMN)
    ).select(*RESULT_COLUMNS)


def _month_key(date_col: str) -> Column:
    return year(date_col) * 100 + F.month(date_col)


def _match_requests(
    store: TableStore,
    fact: Table,
    requests: DataFrame,
    key: str,
    months: list[int | None],
) -> DataFrame:
    """Match requests to one fact table, joining on ``key``. A null in ``months`` means a request has no date range."""

    def explode_keys(column: str, *extra_cols: Column | str) -> DataFrame:
        return requests.select(
            "request_id",
            explode(array_distinct(f"{column}s")).alias(column),
            *extra_cols,
        )

    remaining_keys = (
        REQUEST_KEYS[REQUEST_KEYS.index(key) + 1 :] if key in REQUEST_KEYS else ()
    )
    requested_keys = explode_keys(
        key,
        "first_date",
        "last_date",
        *(isnull(f"{name}s").alias(f"any_{name}") for name in remaining_keys),
    )
    df = store.read(fact.name)
    df = df if None in months else df.filter(col(MONTH_COLUMN).isin(months))
    df = (
        df
        if key == MONTH_COLUMN
        else push_down_key_filter(df, requested_keys.select(key))
    )
    matches = (
        df.withColumn("bought", date_from_key("purchase_date_key"))
        .join(requested_keys, key)
        .filter(
            "(first_date IS NULL OR bought >= first_date) AND (last_date IS NULL OR bought <= last_date)"
        )
    )
    for name in remaining_keys:
        if name in fact.columns:
            allowed_keys = explode_keys(name, lit(True).alias(f"has_{name}"))
            matches = lookup(
                matches, allowed_keys, ["request_id", name], "left"
            ).filter(f"any_{name} OR has_{name}")
        else:
            matches = matches.filter(f"any_{name}")
    id_exprs = (
        "request_id",
        f"'{fact.name}' AS table_name",
        f"{fact.key[1]} AS line_number",
    )
    return matches.selectExpr(*id_exprs, *fact.columns)
