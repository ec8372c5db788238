"""Helpers for building small test inputs and comparing Spark results with DuckDB. All rows are synthetic."""

import csv
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.schemas import (
    EXPORT_LINES_SCHEMA,
    EXPORTS,
    LOOKUP_REQUESTS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
)
from martwright.sql_checks import statement

SCHEMAS = {
    **{export.name: export.schema for export in EXPORTS},
    "order_updates": ORDER_UPDATES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def order(
    order_id,
    customer="c1",
    status="delivered",
    bought="01-03-18 10:00",
    **stage_timestamps,
):
    lifecycle_timestamps = (
        stage_timestamps.get(stage, "")
        for stage in ("approved", "picked_up", "arrived", "promised")
    )
    return (order_id, customer, status, bought, *lifecycle_timestamps)


def item(
    order_id,
    number=1,
    product="p1",
    seller="s1",
    price="10.00",
    freight="1.00",
    ship_by="",
):
    return (order_id, str(number), product, seller, ship_by, price, freight)


def payment(
    order_id, number=1, value="11.00", payment_type="credit_card", installments="1"
):
    return (order_id, str(number), payment_type, installments, value)


def format_timestamp(timestamp):
    return f"{timestamp:%d-%m-%y %H:%M}"


def write_rows(path, table, rows):
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(directory, **tables):
    """Write staging tables and feeds to a directory as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(Path(directory) / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def write_exports(directory, **tables):
    """Write CSV exports to a directory. Omitted exports contain only a header row."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for export in EXPORTS:
        with open(
            Path(directory) / f"{export.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [export.columns, *tables.get(export.name, [])]
            )
    return str(directory)


def stop(*_):
    """Simulate a job being killed at the step this stub replaces."""
    raise InterruptedError


def connect_duckdb(directory):
    """Open an in-process DuckDB connection with a view for each table in a directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(directory) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(directory, statement_name):
    """Run a named SQL statement against the tables in a directory and return an Arrow table."""
    return connect_duckdb(directory).sql(statement(statement_name)).to_arrow_table()


def collect_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def query_non_null_rows(directory, statement_name, *columns):
    """Return the given columns of a statement's result, dropping rows where any of them is null."""
    return collect_tuples(
        run_reference_sql(directory, statement_name).select(columns).drop_null()
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_frames_equal(df, expected):
    """Assert that columns, types and rows match, ignoring row order. Only doubles have a rounding tolerance."""
    actual = _as_arrow(df)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(collect_tuples(actual)), sort_rows(collect_tuples(expected))
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def shuffled(df, metric="shuffleRecordsWritten"):
    """Execute a DataFrame and sum a metric (records written by default) over all shuffles in its plan."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def generate_dirty_tables(seed, num_orders=400):
    """Generate random staging tables and feeds with deliberately corrupted values, duplicates and conflicts."""
    generator = _DirtyDataGenerator(seed, num_orders)
    tables = generator.exports(range(num_orders))
    incremental_batch = generator.exports(
        [*range(0, num_orders, 7), *range(num_orders, num_orders + 30)]
    )
    feeds = {
        "order_updates": generator.updates(),
        "export_lines": generator.lines(incremental_batch),
    }
    return {**tables, **feeds, "lookup_requests": generator.requests()}


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other


class _DirtyDataGenerator:
    ODD_TEXT = (None, "", " ", "x" * 120, "ｚ", "😀", 'a "quoted", text', "back\\slash")
    ODD_NUMBERS = (
        None,
        "",
        "01",
        "0",
        "-1",
        "1.0",
        " 1",
        "+1",
        "1\n",
        "١",
        "999999999",
        "1234567890",
    )
    ODD_AMOUNTS = (
        None,
        "",
        "0",
        "-7.5",
        "1.005",
        "1,50",
        "5.",
        ".5",
        "1e2",
        "99999999.99",
        "100000000",
        "50",
        "500",
    )
    ODD_MOMENTS = (
        None,
        "",
        "",
        " ",
        "31-02-18 10:00",
        "2018-03-01 10:00",
        "1-1-18 0:00",
        "01-03-18 24:00",
    )
    STATUSES = ("delivered",) * 9 + (
        "cancelled",
        "shipped",
        "canceled",
        "Cancelled",
        "cancelled ",
    )
    CITIES = (
        "são vito",
        "Sao Vito",
        "SÃO VITO",
        "sa\u0303o vito",
        " são vito",
        "água fria",
        "Zeta",
        "beira",
    )

    def __init__(self, seed, num_orders):
        self.random = random.Random(seed)
        self.orders = num_orders

    def exports(self, order_numbers):
        choice = self.random.choice
        randint = self.random.randint
        dimension_ids = [number for number in order_numbers if number < 120]
        tables = {
            "stg_orders": [
                self.order(number)
                for number in order_numbers
                if self.random.random() > 0.03
            ],
            "stg_order_items": [
                self.item(number, line + 1)
                for number in order_numbers
                for line in range(randint(0, 5))
            ],
            "stg_order_payments": [
                self.payment(number, line + 1)
                for number in order_numbers
                for line in range(choice((0, 1, 1, 1, 2, 5)))
            ],
            "stg_customers": [
                (self.text(f"c{n}"), self.text(f"u{n // 2}"), *self.place())
                for n in dimension_ids
            ],
            "stg_sellers": [
                (self.text(f"s{n}"), *self.place()) for n in dimension_ids if n < 18
            ],
            "stg_products": [
                (
                    self.text(f"p{n}"),
                    self.text(f"k{randint(0, 7)}"),
                    *(self.number(randint(1, 60)) for _ in range(7)),
                )
                for n in dimension_ids
            ],
            "stg_category_translation": [
                (self.text(f"k{n}"), self.text(f"e{randint(0, 3)}")) for n in range(6)
            ],
            "stg_geolocation": [self.position() for _ in order_numbers],
        }
        return {name: self.repeated(rows) for name, rows in tables.items()}

    def updates(self):
        rows = []
        for update_id in self.random.sample(range(10_000), 300):
            changed_at = datetime(2018, 11, 3, 20) + timedelta(
                minutes=20 * self.random.randrange(30)
            )
            order_number = self.random.choice(
                (1, self.random.randrange(self.orders + 20), self.random.randrange(40))
            )
            rows.append((update_id, changed_at, *self.order(order_number)))
        return rows + self.random.sample(rows, 40)

    def requests(self):
        def sample_keys(prefix, num_ids):
            keys = [
                self.text(f"{prefix}{self.random.randrange(num_ids)}")
                for _ in range(self.random.randrange(30))
            ]
            return self.random.choice((None, None, keys))

        def sample_date_bound():
            return self.random.choice(
                (None, date(2017, 9, 1) + timedelta(self.random.randrange(450)))
            )

        rows = [
            (
                request_id,
                sample_keys("c", 130),
                sample_keys("p", 130),
                sample_keys("s", 20),
                sample_date_bound(),
                sample_date_bound(),
            )
            for request_id in range(120)
        ]
        return (
            rows
            + rows[:10]
            + [
                (120, None, None, None, date(1600, 1, 1), date.max),
                (121, [], *[None] * 4),
            ]
        )

    def lines(self, tables):
        rows = []
        for table, records in tables.items():
            csv_lines = [
                "\ufeffheader",
                *(",".join(map(self.field, record)) for record in records),
                "",
                'a,"b',
                "a,b,c",
            ]
            rows += [
                (f"{table}.csv", n, table, line + "\r" * (n % 2))
                for n, line in enumerate(csv_lines, 1)
            ]
        return [*rows, ("reviews.csv", 2, "stg_reviews", "a,b")]

    def field(self, value):
        if value is None:
            return self.random.choice((r"\N", r'"\N"', ""))
        should_quote = (
            any(character in value for character in ',"') or self.random.random() < 0.2
        )
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    def repeated(self, rows):
        duplicates = self.random.choices(rows, k=len(rows) // 10)
        conflicting_rows = [
            (*row[:-1], self.random.choice(rows)[-1])
            for row in self.random.choices(rows, k=len(rows) // 15)
        ]
        all_rows = rows + duplicates + conflicting_rows
        return self.random.sample(all_rows, len(all_rows))

    def order(self, number):
        purchased_at = datetime(2017, 10, 1) + timedelta(
            minutes=self.random.randrange(390 * 24 * 60)
        )
        timestamps = [
            purchased_at,
            *(
                purchased_at + timedelta(days=self.random.randint(-1, max_days))
                for max_days in (2, 6, 30, 25)
            ),
        ]
        customer = self.text(
            f"c{min(self.random.randrange(130), self.random.randrange(130))}"
        )
        raw_timestamps = (
            self.sometimes(format_timestamp(timestamp), self.ODD_MOMENTS)
            for timestamp in timestamps
        )
        return (
            self.text(f"o{number}"),
            customer,
            self.text(self.random.choice(self.STATUSES)),
            *raw_timestamps,
        )

    def item(self, number, line_number):
        product = self.text(f"p{number % 25 * 5 + self.random.randrange(6)}")
        seller = self.text(f"s{self.random.randrange(20)}")
        ship_by = self.sometimes(
            format_timestamp(datetime(2018, self.random.randint(1, 9), 5)),
            self.ODD_MOMENTS,
        )
        return (
            self.text(f"o{number}"),
            self.number(line_number),
            product,
            seller,
            ship_by,
            self.amount(300),
            self.amount(40),
        )

    def payment(self, number, line_number):
        payment_type = self.text(
            self.random.choice(("credit_card", "boleto", "voucher"))
        )
        installments = self.number(self.random.randrange(5))
        return (
            self.text(f"o{number}"),
            self.number(line_number),
            payment_type,
            installments,
            self.amount(600),
        )

    def place(self):
        zip_prefix = f"{self.random.randrange(25):05d}"
        city = self.random.choice(self.CITIES)
        return (
            self.text(zip_prefix),
            self.text(city),
            self.text(self.random.choice(("AA", "BB", "aa"))),
        )

    def position(self):
        zip_prefix, city, state = self.place()
        lat, lng = (
            self.sometimes(f"{self.random.uniform(-40, 5):.11f}", self.ODD_AMOUNTS)
            for _ in range(2)
        )
        return (zip_prefix if zip_prefix != "00003" else "3", lat, lng, city, state)

    def text(self, value):
        return self.sometimes(value, self.ODD_TEXT, 0.04)

    def number(self, value):
        return self.sometimes(str(value), self.ODD_NUMBERS)

    def amount(self, max_amount):
        return self.sometimes(
            f"{self.random.uniform(0, max_amount):.2f}", self.ODD_AMOUNTS
        )

    def sometimes(self, value, dirty_values, corruption_rate=0.08):
        return (
            self.random.choice(dirty_values)
            if self.random.random() < corruption_rate
            else value
        )
