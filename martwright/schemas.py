"""Schema definitions for the staged exports, the input feeds and the dimensional model."""

from dataclasses import dataclass

TEXT = "string"
INTEGER = "int"
AMOUNT = "decimal(10,2)"
LATITUDE = "decimal(10,8)"
LONGITUDE = "decimal(11,8)"
TIMESTAMP = "timestamp_ntz"
TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A staged string column, with its target type and the maximum length the model allows."""

    name: str
    type: str = TEXT
    max_length: int | None = None


@dataclass(frozen=True, eq=False)
class Export:
    """A CSV export definition. A row is valid only if its ``key`` and ``required`` columns can be parsed."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def amounts(self) -> list[str]:
        """The monetary columns used for control totals, with the primary amount first."""
        return [field.name for field in self.fields if field.type == AMOUNT]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {TEXT}" for column in self.columns)


@dataclass(frozen=True)
class FactLayout:
    """The sort order and Bloom filter columns of a fact table within each purchase month partition."""

    sorted_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table with a unique ``key``, sourced from ``export`` and enriched from ``looks_up``."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    export: Export | None = None
    looks_up: Export | None = None
    layout: FactLayout | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def inputs(self) -> set[Export]:
        return {self.export, self.looks_up} - {None}

    @property
    def date_keys(self) -> list[str]:
        """The columns that reference the date dimension."""
        return [key for key in DATE_KEYS if key in self.types]


@dataclass(frozen=True)
class LifecycleStage:
    """An order lifecycle milestone: its staging column, parsed timestamp column and date key."""

    staged: str
    moment: str
    date_key: str


LIFECYCLE_STAGES = (
    LifecycleStage("order_purchase_timestamp", "purchased_at", "purchase_date_key"),
    LifecycleStage("order_approved_at", "approved_at", "approved_date_key"),
    LifecycleStage(
        "order_delivered_carrier_date", "carrier_at", "carrier_delivered_date_key"
    ),
    LifecycleStage(
        "order_delivered_customer_date", "delivered_at", "customer_delivered_date_key"
    ),
    LifecycleStage(
        "order_estimated_delivery_date", "estimated_at", "estimated_delivery_date_key"
    ),
)
DATE_KEYS = tuple(stage.date_key for stage in LIFECYCLE_STAGES)

ORDERS = Export(
    "stg_orders",
    (
        Field("order_id", max_length=50),
        Field("customer_id", max_length=50),
        Field("order_status", max_length=20),
        *(Field(stage.staged, TIMESTAMP) for stage in LIFECYCLE_STAGES),
    ),
    key=("order_id",),
)
ITEMS = Export(
    "stg_order_items",
    (
        Field("order_id", max_length=50),
        Field("order_item_id", INTEGER),
        Field("product_id", max_length=50),
        Field("seller_id", max_length=50),
        Field("shipping_limit_date"),
        Field("price", AMOUNT),
        Field("freight_value", AMOUNT),
    ),
    key=("order_id", "order_item_id"),
    required=("price", "freight_value"),
)
PAYMENTS = Export(
    "stg_order_payments",
    (
        Field("order_id", max_length=50),
        Field("payment_sequential", INTEGER),
        Field("payment_type", max_length=30),
        Field("payment_installments", INTEGER),
        Field("payment_value", AMOUNT),
    ),
    key=("order_id", "payment_sequential"),
    required=("payment_value",),
)
CUSTOMERS = Export(
    "stg_customers",
    (
        Field("customer_id", max_length=50),
        Field("customer_unique_id", max_length=50),
        Field("customer_zip_code_prefix", max_length=10),
        Field("customer_city", max_length=100),
        Field("customer_state", max_length=5),
    ),
    key=("customer_id",),
)
SELLERS = Export(
    "stg_sellers",
    (
        Field("seller_id", max_length=50),
        Field("seller_zip_code_prefix", max_length=10),
        Field("seller_city", max_length=100),
        Field("seller_state", max_length=5),
    ),
    key=("seller_id",),
)
# "lenght" is how the export spells it; the dimension corrects it.
PRODUCTS = Export(
    "stg_products",
    (
        Field("product_id", max_length=50),
        Field("product_category_name", max_length=100),
        Field("product_name_lenght", INTEGER),
        Field("product_description_lenght", INTEGER),
        Field("product_photos_qty", INTEGER),
        Field("product_weight_g", INTEGER),
        Field("product_length_cm", INTEGER),
        Field("product_height_cm", INTEGER),
        Field("product_width_cm", INTEGER),
    ),
    key=("product_id",),
)
TRANSLATIONS = Export(
    "stg_category_translation",
    (
        Field("product_category_name", max_length=100),
        Field("product_category_name_english", max_length=100),
    ),
    key=("product_category_name",),
)
GEOLOCATION = Export(
    "stg_geolocation",
    (
        Field("geolocation_zip_code_prefix", max_length=10),
        Field("geolocation_lat", LATITUDE),
        Field("geolocation_lng", LONGITUDE),
        Field("geolocation_city", max_length=100),
        Field("geolocation_state", max_length=5),
    ),
    required=("geolocation_zip_code_prefix",),
)

KEYED_EXPORTS = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS)
EXPORTS = (*KEYED_EXPORTS, GEOLOCATION)

ORDER_UPDATES_SCHEMA = f"update_id bigint, changed_at {TIMESTAMP}, {ORDERS.schema}"
UPDATE_ORDER = ("changed_at", "update_id")
EXPORT_LINES_SCHEMA = (
    "file_name string, line_no bigint, source_table string, line_text string"
)
LOOKUP_REQUESTS_SCHEMA = (
    "request_id bigint, customer_keys array<string>, product_keys array<string>, seller_keys array<string>, "
    "first_date date, last_date date"
)

PRODUCT_ATTRIBUTES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
        **dict.fromkeys(PRODUCT_ATTRIBUTES, INTEGER),
    },
    key=("product_id",),
    required=("product_category_name_english",),
    export=PRODUCTS,
    looks_up=TRANSLATIONS,
)
DIM_GEOLOCATION = Table(
    "dim_geolocation",
    GEOLOCATION.types,
    key=("geolocation_zip_code_prefix",),
    export=GEOLOCATION,
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    {**CUSTOMERS.types, "latitude": LATITUDE, "longitude": LONGITUDE},
    key=("customer_id",),
    export=CUSTOMERS,
    looks_up=GEOLOCATION,
)
DIM_SELLERS = Table(
    "dim_sellers",
    {**SELLERS.types, "latitude": LATITUDE, "longitude": LONGITUDE},
    key=("seller_id",),
    export=SELLERS,
    looks_up=GEOLOCATION,
)
CALENDAR_FIELDS = {
    "full_date": "date",
    "year": "int",
    "quarter": "tinyint",
    "month": "tinyint",
    "month_name": TEXT,
    "day_of_month": "tinyint",
    "day_of_week": "tinyint",
    "day_name": TEXT,
    "is_weekend": "tinyint",
}
DIM_DATE = Table(
    "dim_date",
    {"date_key": "int", **CALENDAR_FIELDS},
    key=("date_key",),
    required=tuple(CALENDAR_FIELDS),
    looks_up=ORDERS,
)
FACT_ITEMS = Table(
    "fact_order_items",
    {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "customer_zip_code_prefix": TEXT,
        "customer_key": TEXT,
        "product_key": TEXT,
        "seller_key": TEXT,
        **dict.fromkeys(DATE_KEYS, "int"),
        "order_status": TEXT,
        "price": AMOUNT,
        "freight_value": AMOUNT,
    },
    key=ITEMS.key,
    required=ITEMS.required,
    export=ITEMS,
    looks_up=ORDERS,
    layout=FactLayout(
        ("seller_key", "product_key"), bloom_filters=("customer_key", "product_key")
    ),
)
FACT_PAYMENTS = Table(
    "fact_order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "customer_key": TEXT,
        "purchase_date_key": "int",
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": AMOUNT,
    },
    key=PAYMENTS.key,
    required=PAYMENTS.required,
    export=PAYMENTS,
    looks_up=ORDERS,
    layout=FactLayout(("customer_key",)),
)

DIMENSIONS = (DIM_PRODUCTS, DIM_GEOLOCATION, DIM_CUSTOMERS, DIM_SELLERS, DIM_DATE)
FACTS = (FACT_ITEMS, FACT_PAYMENTS)
MODEL_TABLES = (*DIMENSIONS, *FACTS)

# The foreign key column that the fact tables use for each dimension.
FACT_KEYS = {
    DIM_CUSTOMERS: "customer_key",
    DIM_PRODUCTS: "product_key",
    DIM_SELLERS: "seller_key",
}
