"""A single interface to the dimensional model for all analyses, whether tables are stored or derived on demand."""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from martwright.model.calendar import build_calendar_dimension, get_date_key_bounds
from martwright.model.dimensions import (
    build_geolocation_dimension,
    build_product_dimension,
    with_coordinates,
)
from martwright.model.facts import (
    HEADER_COLUMNS,
    build_item_fact,
    item_aggregations,
    build_order_headers,
    payment_fact_rows,
)
from martwright.operators.acceptance import (
    get_accepted_raw_rows,
    validate_keys,
    get_rejected_rows,
    validate_keys_batch,
    cast_columns,
)
from martwright.operators.joins import lookup
from martwright.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ITEMS,
    FACT_KEYS,
    FACT_PAYMENTS,
    GEOLOCATION,
    ITEMS,
    MODEL_TABLES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Export,
    Table,
)
from martwright.sources.layout import MONTH_COLUMN, DateRange, with_purchase_month
from martwright.sources.scratch import materialize
from martwright.sources.staging import Staging
from martwright.sources.store import TableStore, conform_to_schema

CANCELLED = ("cancelled",)
DELIVERED = "delivered"

View = Callable[["Warehouse"], DataFrame]


class Warehouse:
    """Provides the seven model tables, as ``warehouse[table]``, and the base views used by analyses.

    A table is read from ``store`` if it exists there and is otherwise derived from ``staging``. Rows are
    *live* if their order status is non-null and not in ``cancelled``; only those count as sales. Fact tables
    are filtered to purchases within ``period``.
    """

    def __init__(
        self,
        staging: Mapping[Export, DataFrame],
        store: TableStore | None = None,
        cancelled: Sequence[str] = CANCELLED,
        period: DateRange = DateRange(),
    ):
        self.staging = staging
        self.store = store
        self.cancelled = list(cancelled)
        self.period = period
        self._stored = {
            table
            for table in MODEL_TABLES
            if store is not None and store.holds(table.name)
        }
        self._tables: dict[Table, DataFrame] = {}
        self._verdicts: dict[Export, DataFrame] = {}
        self._orders: DataFrame | None = None
        self._views: dict[View, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        return conform_to_schema(self._rows(table), table)

    def copy(self) -> "Warehouse":
        """Return a copy with its own caches, so a job's intermediate results do not leak into the caller's instance."""
        clone = copy(self)
        clone._stored, clone._tables = set(self._stored), dict(self._tables)
        clone._verdicts, clone._views = dict(self._verdicts), dict(self._views)
        return clone

    def is_stored(self, table: Table) -> bool:
        return table in self._stored

    def use_stored(self, table: Table, rows: DataFrame) -> None:
        """Register newly written ``rows`` as the stored table, so later reads do not derive it again."""
        self._tables[table] = rows
        self._stored.add(table)

    def verdicts(self, export: Export) -> DataFrame:
        """Return the validation result for each key of an export."""
        if export not in self._verdicts:
            self._verdicts[export] = validate_keys(self.staging[export], export)
        return self._verdicts[export]

    def keep_verdicts(self, export: Export) -> None:
        """Materialize validation results for an export's duplicate keys, so later steps avoid that shuffle."""
        self._verdicts[export] = validate_keys_batch(self.staging[export], export)

    def accepted(self, export: Export) -> DataFrame:
        """Return the typed rows of an export that passed validation."""
        return cast_columns(
            get_accepted_raw_rows(self.verdicts(export), export), export
        )

    def rejected(self, export: Export) -> DataFrame:
        """Return an export's staged rows that are excluded from the model, with the rejection reason."""
        order_ids = (
            self.headers.select("order_id") if export in (ITEMS, PAYMENTS) else None
        )
        return get_rejected_rows(
            self.staging[export],
            self.verdicts(export) if export.key else None,
            export,
            order_ids,
        )

    @property
    def is_cancelled(self) -> Column:
        return col("order_status").isin(self.cancelled)

    @property
    def is_live(self) -> Column:
        return isnotnull("order_status") & ~self.is_cancelled

    @property
    def headers(self) -> DataFrame:
        """Customer, status and date keys of every accepted order, with or without items."""
        return build_order_headers(get_accepted_raw_rows(self.verdicts(ORDERS), ORDERS))

    @property
    def items(self) -> DataFrame:
        return self[FACT_ITEMS]

    @property
    def live_items(self) -> DataFrame:
        return self.items.filter(self.is_live)

    @property
    def payments(self) -> DataFrame:
        return self[FACT_PAYMENTS]

    def orders(self, *header: str) -> DataFrame:
        """Aggregate items to order grain with the ``header`` columns, ``items``, ``price``, ``freight`` and ``revenue``.

        Counting these rows avoids a distinct count. If the item fact is not stored, items are aggregated before
        the join to their order, which keeps the join one-to-one regardless of order size.
        """
        if self._orders is not None:
            orders = self._orders
        elif self.is_stored(FACT_ITEMS):
            orders = self.items.groupBy("order_id", *header).agg(*item_aggregations())
        else:
            totals = self.accepted(ITEMS).groupBy("order_id").agg(*item_aggregations())
            orders = self.period.select(self.headers).join(totals, "order_id")
        return orders.drop(
            *(column for column in HEADER_COLUMNS if column not in header)
        )

    def live_orders(self, *header: str) -> DataFrame:
        return self.orders(*header, "order_status").filter(self.is_live)

    def keep_orders(self) -> None:
        """Materialize :meth:`orders` for jobs that run many analyses at order grain."""
        self._orders = materialize(self.orders(*HEADER_COLUMNS), compact=True)

    def view(self, build_view: View) -> DataFrame:
        """Return a shared view, reusing the result of :meth:`keep_view` if available and deriving it otherwise."""
        return (
            self._views[build_view] if build_view in self._views else build_view(self)
        )

    def keep_view(self, build_view: View) -> None:
        """Materialize a view for jobs that run several analyses on it."""
        self._views[build_view] = materialize(build_view(self), compact=True)

    def dimension(self, table: Table, *columns: str) -> DataFrame:
        """Select ``columns`` from the customer, product or seller dimension, aliasing its key to the fact foreign key."""
        can_skip_lookup = not self.is_stored(table) and set(columns) <= set(
            table.export.columns
        )
        rows = self.accepted(table.export) if can_skip_lookup else self[table]
        return rows.selectExpr(f"{table.key[0]} AS {FACT_KEYS[table]}", *columns)

    def describe(
        self, rows: DataFrame, table: Table, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join a dimension's ``columns`` onto ``rows`` by foreign key. Unmatched rows are dropped by default."""
        return lookup(rows, self.dimension(table, *columns), FACT_KEYS[table], how)

    def create_views(self) -> None:
        """Register the seven tables as temporary views under their own names for ad hoc ``spark.sql`` queries.

        Fact views include ``purchase_month``; filtering on it enables partition pruning.
        """
        for table in MODEL_TABLES:
            rows = self._rows(table)
            needs_month_column = table.layout and MONTH_COLUMN not in rows.columns
            (
                with_purchase_month(rows) if needs_month_column else rows
            ).createOrReplaceTempView(table.name)

    def _rows(self, table: Table) -> DataFrame:
        if table not in self._tables:
            rows = (
                self.store.read(table.name)
                if self.is_stored(table)
                else conform_to_schema(self._derive(table), table)
            )
            self._tables[table] = self.period.select(rows) if table.layout else rows
        return self._tables[table]

    def _derive(self, table: Table) -> DataFrame:
        staging, accepted = self.staging, self.accepted
        builders = {
            DIM_PRODUCTS: lambda: build_product_dimension(
                accepted(PRODUCTS), accepted(TRANSLATIONS)
            ),
            DIM_GEOLOCATION: lambda: build_geolocation_dimension(staging[GEOLOCATION]),
            DIM_CUSTOMERS: lambda: with_coordinates(
                accepted(CUSTOMERS), "customer", self[DIM_GEOLOCATION]
            ),
            DIM_SELLERS: lambda: with_coordinates(
                accepted(SELLERS), "seller", self[DIM_GEOLOCATION]
            ),
            DIM_DATE: lambda: build_calendar_dimension(
                get_date_key_bounds(staging[ORDERS])
            ),
            FACT_ITEMS: lambda: build_item_fact(accepted(ITEMS), self.headers),
            FACT_PAYMENTS: lambda: payment_fact_rows(accepted(PAYMENTS), self.headers),
        }
        return builders[table]()


Source = str | Warehouse


def open_warehouse(
    spark: SparkSession,
    source: Source,
    cancelled: Sequence[str] = CANCELLED,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Warehouse:
    """Open a built warehouse or a folder of staged tables. An existing :class:`Warehouse` is returned unchanged.

    ``first_day`` and ``last_day`` restrict all analyses to purchases in that date range.
    The result is pinned to the version that was current when it was opened, even if a newer one is published.
    """
    if isinstance(source, Warehouse):
        return source
    store = TableStore(spark, source)
    return Warehouse(Staging(store), store, cancelled, DateRange(first_day, last_day))
