"""Report tests with synthetic data and hand-computed results, to catch logic errors shared by the Spark and SQL versions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from martwright import open_warehouse
from martwright.audits.lifecycle import calendar_bounds
from martwright.audits.reconciliation import (
    cross_fact_mismatches,
    orphaned_payments,
    reconcile_item_fact,
)
from martwright.reports import (
    customers,
    fulfillment,
    payments,
    products,
    revenue,
    sellers,
    trends,
)
from martwright.schemas import DIM_CUSTOMERS, DIM_GEOLOCATION, DIM_PRODUCTS
from tests.support import (
    item,
    order,
    payment,
    format_timestamp,
    collect_tuples,
    write_tables,
)


def collect_formatted_rows(df):
    """Collect rows in order, converting decimals to strings so that assertions also check their scale."""
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_tuples(df)
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        stg_orders=[
            (
                "o1",
                "c1",
                "delivered",
                "04-09-16 21:15",
                "5-9-16 10:00",
                "7-9-16 8:00",
                "12-9-16 18:00",
                "12-9-16 0:00",
            ),
            ("o2", "c2", "cancelled", "10-09-16 09:00", "", "", "", "20-09-16 00:00"),
            (
                "o3",
                "c3",
                "delivered",
                "05-11-16 12:00",
                "",
                "08-11-16 12:00",
                "23-11-16 12:00",
                "15-11-16 00:00",
            ),
            ("o4", "c1", "created", "06-11-16 1:05", "", "", "", "30-11-16 00:00"),
        ],
        stg_order_items=[
            item("o1", 1, "p1", "s1", "1.00", "0.50"),
            item("o1", 2, "p1", "s1", "1.01", "0.50"),
            item("o2", 1, "p2", "s2", "50.00", "5.00"),
            item("o3", 1, "p3", "s1", "490.00", "10.00"),
            item("o9", 1, "p1", "s1", "7.00", "1.00"),
        ],
        stg_order_payments=[
            payment("o1", 1, "2.00", "credit_card", "2"),
            payment("o1", 2, "1.02", "voucher", ""),
            payment("o2", 1, "50.00", "boleto"),
            payment("o3", 1, "500.00", "credit_card", "0"),
            payment("o4", 1, "20.00", "debit_card"),
            payment("o8", 1, "9.00", "not_defined"),
        ],
        stg_products=[("p1", "livros"), ("p2", "jogos"), ("p3", "")],
        stg_category_translation=[("livros", "books")],
        stg_customers=[
            ("c1", "u1", "01001", "beira", "AA"),
            ("c2", "u1", "1001", "beira", "AA"),
            ("c3", "u2", ""),
        ],
        stg_sellers=[("s1", "01001", "beira", "AA"), ("s2", "88888", "zeta", "BB")],
        stg_geolocation=[
            ("01001", "-23.50000001", "-46.60000000", "beira", "AA"),
            ("01001", "-23.50000002", "-46.70000000", "Beira", "AA"),
            ("01001", "", "far", "Água", ""),
        ],
    )


def test_dimensions(spark, shop):
    warehouse = open_warehouse(spark, shop)
    assert sorted(row[2] for row in collect_tuples(warehouse[DIM_PRODUCTS])) == [
        "books",
        "jogos",
        "unknown",
    ]
    assert collect_formatted_rows(warehouse[DIM_GEOLOCATION]) == [
        ("01001", "-23.50000002", "-46.65000000", "beira", "AA")
    ]
    assert collect_tuples(
        warehouse[DIM_CUSTOMERS].filter("latitude IS NOT NULL").select("customer_id")
    ) == [("c1",)]


def test_audits(spark, shop):
    first = datetime(2016, 9, 4, 21, 15)
    last = datetime(2016, 11, 30)
    assert collect_formatted_rows(calendar_bounds(spark, shop)) == [
        (first, last, 88, first.date(), last.date())
    ]
    assert collect_formatted_rows(reconcile_item_fact(spark, shop)) == [
        ("stg_order_items", 5, "549.01", "17.00"),
        ("fact_order_items", 4, "542.01", "16.00"),
    ]
    assert collect_formatted_rows(orphaned_payments(spark, shop)) == [(1,)]
    assert collect_formatted_rows(cross_fact_mismatches(spark, shop)) == [
        ("o2", "55.00", "50.00", "5.00")
    ]


def test_months_are_sorted_descending_and_compared_across_gaps(spark, shop):
    assert collect_formatted_rows(revenue.monthly_revenue(spark, shop)) == [
        (2016, 11, "November", 1, 1, "490.00", "10.00", "500.00"),
        (2016, 9, "September", 1, 2, "2.01", "1.00", "3.01"),
    ]
    assert collect_formatted_rows(trends.trend_breaks(spark, shop)) == [
        (
            2016,
            11,
            "November",
            1,
            1,
            "500.00",
            "500.00",
            "16511.30",
            "0.00",
            "Significant Shift",
        )
    ]


def test_semantics_of_misleadingly_named_metrics(spark, shop):
    assert collect_formatted_rows(customers.repeat_purchase_segments(spark, shop)) == [
        ("One-time", 2, "66.67", "1.00")
    ]
    assert (
        collect_formatted_rows(fulfillment.fulfillment_cycle_time(spark, shop))
        == [("o1", 1, 2, 5, 8)] * 2
    )
    assert collect_formatted_rows(payments.payment_methods(spark, shop))[0][:4] == (
        "credit_card",
        2,
        2,
        "502.00",
    )
    assert collect_formatted_rows(payments.payment_method_risk(spark, shop))[0][:4] == (
        "credit_card",
        2,
        3,
        "504.00",
    )
    assert [
        row[-1]
        for row in collect_formatted_rows(payments.installment_analysis(spark, shop))
    ] == ["12.24", "0.35"]


def test_half_a_cent_rounds_up(spark, shop):
    assert [
        row[-2:] for row in collect_formatted_rows(products.top_products(spark, shop))
    ] == [("490.00", 1), ("1.01", 2)]


def test_only_configured_statuses_count_as_cancelled(spark, tmp_path):
    statuses = ["delivered", "cancelled", "canceled", "Cancelled", None]
    source = write_tables(
        tmp_path,
        stg_orders=[
            order(f"o{number}", status=status) for number, status in enumerate(statuses)
        ],
        stg_order_items=[item(f"o{number}") for number in range(5)],
    )
    assert revenue.monthly_revenue(spark, source).first().total_orders == 3
    strict_warehouse = open_warehouse(
        spark, source, cancelled=("cancelled", "canceled", "Cancelled")
    )
    assert revenue.monthly_revenue(spark, strict_warehouse).first().total_orders == 1


def test_boundary_values_fall_in_upper_bucket(spark, tmp_path):
    today = datetime(2019, 1, 1)
    day_offsets = list(zip((29, 30, 89, 90, 179, 180), (-1, 0, 1, 7, 8, 9)))
    orders = [
        order(
            f"o{days_inactive}",
            f"c{days_inactive}",
            bought=format_timestamp(today - timedelta(days_inactive)),
            promised=format_timestamp(today),
            arrived=format_timestamp(today + timedelta(days_late)),
        )
        for days_inactive, days_late in day_offsets
    ]
    values = ("49.99", "50", "100", "250", "499.99", "500")
    source = write_tables(
        tmp_path,
        stg_orders=orders,
        stg_order_items=[item(row[0]) for row in orders],
        stg_order_payments=[
            payment(row[0], value=value) for row, value in zip(orders, values)
        ],
    )
    churn_counts = {
        row[0].split()[0]: row[1]
        for row in collect_tuples(
            customers.customer_churn(spark, source, date(2019, 1, 1))
        )
    }
    assert churn_counts == {"Active": 1, "At": 2, "Dormant": 2, "Churned": 1}
    delay_buckets = [
        row[5]
        for row in collect_tuples(fulfillment.delivery_vs_estimate(spark, source))
    ]
    assert delay_buckets == ["Late (8+ days)"] * 2 + ["Late (1-7 days)"] * 2 + [
        "On Time",
        "Early",
    ]
    payment_counts = {
        row[0]: row[1]
        for row in collect_tuples(payments.payment_value_distribution(spark, source))
    }
    assert payment_counts == {
        "Under $50": 1,
        "$50-$100": 1,
        "$100-$250": 1,
        "$250-$500": 2,
        "Over $500": 1,
    }


def test_trend_breaks_use_unrounded_change_and_ignore_zero_baseline(spark, tmp_path):
    prices = ["1000", "1200", "1440.05", "0", "5"]
    source = write_tables(
        tmp_path,
        stg_orders=[
            order(f"o{month}", bought=f"01-{month}-18 10:00") for month in range(1, 6)
        ],
        stg_order_items=[
            item(f"o{month}", price=price, freight="0")
            for month, price in enumerate(prices, 1)
        ],
    )
    assert [
        (row[7], row[9])
        for row in collect_formatted_rows(trends.trend_breaks(spark, source))
    ] == [
        (None, "Normal"),
        ("-100.00", "Significant Shift"),
        ("20.00", "Significant Shift"),
        ("20.00", "Normal"),
    ]


def test_seller_thresholds_ties_and_unknown_sellers(spark, tmp_path):
    sales = [
        ("flaky", "cancelled", 11, 2),
        ("b", "delivered", 10, 1),
        ("a", "delivered", 10, 1),
        ("ghost", "shipped", 20, 1),
    ]
    source = write_tables(
        tmp_path,
        stg_orders=[
            order(f"{seller}{n}", status=status)
            for seller, status, order_count, _ in sales
            for n in range(order_count)
        ],
        stg_order_items=[
            item(f"{seller}{n}", item_id, seller=seller)
            for seller, _, order_count, items_per_order in sales
            for n in range(order_count)
            for item_id in range(items_per_order)
        ],
        stg_sellers=[("flaky",), ("a",), ("b",)],
        stg_products=[("p1",)],
    )
    assert collect_formatted_rows(sellers.seller_reliability(spark, source)) == [
        ("flaky", None, None, 11, 22, 0, "200.00", None)
    ]
    (top_seller,) = collect_formatted_rows(
        sellers.seller_category_share(spark, source, limit=1)
    )
    assert (top_seller[0], top_seller[-1]) == ("a", "25.00")


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (revenue.category_revenue, "total_revenue"),
        (customers.customer_geography, "total_revenue"),
        (customers.customer_churn, "customer_count"),
        (fulfillment.order_status_distribution, "total_orders"),
        (fulfillment.shipping_delays, "days_late"),
        (products.top_products, "total_revenue"),
        (sellers.seller_geography, "total_revenue"),
        (sellers.seller_scaling, "total_revenue"),
        (payments.installment_analysis, "payment_records"),
    ],
)
def test_reports_are_sorted_descending(spark, sample_warehouse, report, column):
    values = [row[column] for row in report(spark, sample_warehouse).collect()]
    assert values == sorted(values, reverse=True)


def test_week_starts_on_sunday(spark, sample_warehouse):
    days = [
        row[:2]
        for row in collect_tuples(trends.weekend_vs_weekday(spark, sample_warehouse))
    ]
    assert days[:2] == [("Weekend", "Sunday"), ("Weekday", "Monday")]
    assert days[6:] == [("Weekend", "Saturday")]
