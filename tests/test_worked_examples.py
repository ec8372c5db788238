"""Query tests with a small synthetic marketplace dataset and hand-computed results.

The non-cancelled orders are a (22.00), b (80.00), c (15.00), d (5.00) and the undated f (22.00); e is cancelled.
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.cli import discover_jobs
from tests.support import sort_rows, item, order, payment, collect_tuples, write_tables

JOBS = discover_jobs()
ONE_DEGREE_KM = math.pi * 6371 / 180
TIMESTAMPS = [datetime(2018, 1, 1, hour) for hour in range(3)]


def day(month, day_of_month):
    return date(2018, month, day_of_month)


def at(month, day_of_month):
    return f"{day_of_month}-{month}-18 12:00"


EXAMPLE_TABLES = {
    "stg_orders": [
        order(
            "a",
            "c1",
            bought=at(1, 1),
            picked_up=at(1, 2),
            arrived=at(1, 4),
            promised="04-01-18 00:00",
        ),
        order(
            "b",
            "c2",
            bought=at(1, 30),
            picked_up=at(2, 1),
            arrived=at(2, 9),
            promised=at(2, 5),
        ),
        order("c", "c1", "shipped", at(1, 31), picked_up=at(2, 3), promised=at(2, 10)),
        order("d", "c3", bought=at(4, 2), approved="soon", arrived=at(4, 1)),
        order("e", "c4", "cancelled", at(4, 2), arrived=at(4, 5), promised=at(4, 6)),
        order("f", "c9", bought="2018-03-01"),
    ],
    "stg_order_items": [
        item("a", 1, "p1", "s1", "10", "1", ship_by=at(1, 1)),
        item("a", 2, "p1", "s1", "10", "1", ship_by=at(1, 2)),
        item("b", 1, "p2", "s1", "70", "10", ship_by=at(1, 30)),
        item("c", 1, "p1", "s1", "12", "3"),
        item("d", 1, "p3", "s2", "0", "5"),
        item("e", 1, "p2", "s2", "50", "5"),
        item("f", 1, "p1", "s9", "20", "2"),
    ],
    "stg_order_payments": [
        payment("a", 1, "22"),
        payment("b", 1, "40", "voucher"),
        payment("b", 2, "40", "boleto"),
        payment("b", 3, "forty"),
        *(payment("e", sequence, "1", "voucher") for sequence in range(1, 5)),
        payment("z", 1, "9"),
    ],
    "stg_customers": [
        *[("c1", "u1", "1", "alfa", "AA")] * 2,
        ("c2", "u2", "2", "beta", "AA"),
        ("c3", "u1", "1", "alfa", "BB"),
        ("c4", "u4", "9", "gama", "AA"),
    ],
    "stg_sellers": [("s1", "1", "alfa", "AA"), ("s2", "2", "beta", "TOOLONG")],
    "stg_products": [
        (product_id, category, "", "", "", weight)
        for product_id, category, weight in [
            ("p1", "k1", "100"),
            ("p2", "k1", "300"),
            ("p3", "k2", "200"),
            ("p4", "", "big"),
        ]
    ],
    "stg_category_translation": [("k1", "toys")],
    "stg_geolocation": [
        ("1", "0", "0", "alfa", "AA"),
        ("1", "0", "0", "Alfa", "AA"),
        ("1", "north", "0", "alfa", "AA"),
        ("2", "0", "0.5", "beta", "AA"),
        ("2", "0", "1.5", "beta", "BB"),
    ],
    "order_updates": [
        (sequence, TIMESTAMPS[timestamp_index], *order("a", status=status))
        for sequence, timestamp_index, status in [
            (4, 2, "created"),
            (2, 0, "shipped"),
            (1, 0, "created"),
            (3, 1, "shipped"),
        ]
        * 2
    ],
}

JOB_OPTIONS = {
    "product_attributes_vs_sales": {"units_above": 1},
    "customer_rfm_scores": {"as_of": day(4, 2)},
    "time_to_second_purchase": {"as_of": day(4, 2)},
    "period_sales_comparison": {"first_day": day(1, 31), "last_day": day(3, 1)},
}
# For large results, only the rows that cover edge cases are checked.
EDGE_CASE_FILTERS = {
    "attribute_sales_correlation": "attribute = 'product_weight_g'",
    "order_lifecycle_dates": "order_id IN ('d', 'f')",
    "open_order_backlog": "month(full_date) * 100 + day(full_date) IN (101, 102, 104, 205, 206, 209, 402, 403)",
}


def normalize_numbers(rows):
    return sort_rows(
        tuple(round(float(v), 6) if isinstance(v, Decimal | float) else v for v in row)
        for row in rows
    )


def test_abc_thresholds_are_exclusive_and_even_count_median_is_interpolated(
    spark, tmp_path
):
    sales_tables = {
        "stg_orders": [
            order("a", arrived=at(3, 3)),
            order("b", arrived=at(3, 6)),
            order("c"),
        ],
        "stg_order_items": [
            item("a", price="79"),
            item("b", 1, "p2", price="14"),
            item("c", 1, "p3", price="4"),
        ],
    }
    source = write_tables(tmp_path, **EXAMPLE_TABLES | sales_tables)
    classes_df = JOBS["product_revenue_classes"](spark, source).orderBy("revenue_rank")
    assert [row[3:] for row in collect_tuples(classes_df)] == [
        (80, "A"),
        (95, "B"),
        (100, "C"),
        (100, "unsold"),
    ]
    assert (
        JOBS["shipping_lane_performance"](spark, source).first().median_delivery_days
        == 3.5
    )


def test_payments_are_allocated_to_the_cent(spark, tmp_path, as_if_large):
    prices = {
        "thirds": ["1", "1", "1"],
        "losses": ["1", "2", "4", "-9"],
        "free": ["0", "-1"],
        "giant": ["1"] * 300,
    }
    payments = [
        ("thirds", "1.00"),
        ("losses", "-0.10"),
        ("free", "99999999.99"),
        ("giant", "1.50"),
        ("empty", "7"),
    ]
    source = write_tables(
        tmp_path,
        stg_orders=[order(order_id) for order_id, _ in payments],
        stg_order_items=[
            item(order_id, n, price=p, freight="0")
            for order_id in prices
            for n, p in enumerate(prices[order_id], 1)
        ],
        stg_order_payments=[
            payment(order_id, 1, value) for order_id, value in payments
        ],
    )
    allocations = collect_tuples(
        JOBS["allocate_payments_to_items"](spark, source).orderBy("order_item_id")
    )
    assert {
        order_id: [str(row[-1]) for row in allocations if row[0] == order_id]
        for order_id, _ in payments
    } == {
        "thirds": ["0.34", "0.33", "0.33"],
        "losses": ["-0.01", "-0.03", "-0.06", "0.00"],
        "free": ["50000000.00", "49999999.99"],
        "giant": ["0.01"] * 150 + ["0.00"] * 150,
        "empty": ["7.00"],
    }
