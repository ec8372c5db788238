"""Test models for holdout performance, scoring of edge-case rows and leakage of future data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from martwright import TableStore, open_warehouse
from martwright.learning.anomalies import order_anomaly_scores
from martwright.learning.demand import category_demand_forecast, forecast_total
from martwright.learning.freight import freight_cost_model, predict_item_freight
from martwright.learning.late_delivery import late_delivery_model, score_open_orders
from martwright.learning.recommendations import product_recommendations
from martwright.learning.repeat_purchase import repeat_purchase_model, score_customers
from martwright.learning.training import fit_regression, predict
from martwright.plans.build import store_tables
from martwright.schemas import DATE_KEYS, FACT_ITEMS, MODEL_TABLES
from tests.support import (
    query_non_null_rows,
    run_reference_sql,
    item,
    order,
    payment,
    format_timestamp,
    collect_tuples,
    write_tables,
)

CUTOFF = date(2018, 6, 1)


@pytest.fixture(scope="module")
def large(spark, data_dir, tmp_path_factory):
    warehouse = open_warehouse(spark, str(data_dir / "sf0.1"))
    store_tables(
        warehouse,
        TableStore(spark, str(tmp_path_factory.mktemp("large"))),
        MODEL_TABLES,
    )
    return warehouse


def quality(spark, model_dir, model_name):
    return TableStore(spark, str(model_dir)).read(f"{model_name}_quality").first()


def area_under_roc(rows):
    """Compute ROC AUC (how often a positive outscores a negative) for rows ending in a label and a score."""
    pos, neg = (
        np.sort([score for *_, label, score in rows if label == target])
        for target in (True, False)
    )
    return np.searchsorted(neg, pos).mean() / len(neg)


def with_modified_future_items(spark, source, cutoff, **overrides):
    """Return a warehouse with column overrides applied to items purchased on or after ``cutoff``."""
    warehouse = open_warehouse(spark, source)
    is_future = f"purchase_date_key >= {cutoff:%Y%m%d}"
    columns = {
        name: expr(f"if({is_future}, {value}, {name})")
        for name, value in overrides.items()
    }
    warehouse.use_stored(FACT_ITEMS, warehouse.items.withColumns(columns))
    return warehouse


def test_late_delivery_model_meets_auc_threshold(spark, large, tmp_path):
    scores = collect_tuples(late_delivery_model(spark, large, str(tmp_path)))
    auc = area_under_roc(scores)
    assert auc > 0.8
    assert quality(spark, tmp_path, "late_delivery").area_under_roc == pytest.approx(
        auc, abs=0.002
    )

    risks_df = score_open_orders(large, TableStore(spark, str(tmp_path)))
    undelivered_df = large.live_orders(*DATE_KEYS).filter(
        "customer_delivered_date_key IS NULL"
    )
    undelivered_df = undelivered_df.dropna(
        subset=["purchase_date_key", "estimated_delivery_date_key"]
    )
    assert (
        risks_df.filter("late_probability BETWEEN 0 AND 1").count()
        == undelivered_df.count()
        > 0
    )


def test_late_delivery_model_has_no_target_leakage(spark, messy):
    scores = collect_tuples(late_delivery_model(spark, messy))
    orders = set(
        query_non_null_rows(
            messy, "sold_items", "order_id", "bought", "arrived", "promised"
        )
    )
    labels = [
        (key, delivered > estimated)
        for key, purchased, delivered, estimated in orders
        if purchased >= CUTOFF
    ]
    assert sorted(row[:2] for row in scores) == sorted(labels)

    next_year = {
        key: f"{key} + 10000"
        for key in ("carrier_delivered_date_key", "customer_delivered_date_key")
    }
    rescored_df = late_delivery_model(
        spark,
        with_modified_future_items(
            spark, messy, CUTOFF, order_status="'lost'", **next_year
        ),
    )
    assert {row[0]: row[2] for row in collect_tuples(rescored_df)} == pytest.approx(
        {row[0]: row[2] for row in scores}, abs=1e-9
    )


def test_seller_handling_time_reflects_very_slow_seller(spark, tmp_path):
    pickups = {"slow": "10-05-18 10:00", "usual": "04-03-18 10:00"}
    delivery_dates = {"arrived": "20-05-18 10:00", "promised": "20-03-18 00:00"}
    source = write_tables(
        tmp_path / "source",
        stg_orders=[
            order(f"{key}{n}", picked_up=pickups[key], **delivery_dates)
            for key in pickups
            for n in range(30)
        ],
        stg_order_items=[
            item(f"{key}{n}", seller=key) for key in pickups for n in range(30)
        ],
    )
    late_delivery_model(spark, source, str(tmp_path / "model"))
    handling_df = TableStore(spark, str(tmp_path / "model")).read(
        "late_delivery_seller_handling"
    )
    handling_days = dict(collect_tuples(handling_df.select("seller_key", "usual_days")))
    assert (
        handling_days["usual"] == pytest.approx(3, abs=1e-4)
        and 50 < handling_days["slow"] < 70
    )


def test_feature_outliers_are_clipped_only_when_enabled(spark):
    train_df = spark.range(1, 2000).selectExpr("id AS weight", "2D * id AS label")
    outlier_df = spark.range(1).selectExpr("10000 AS weight")
    models = (
        fit_regression(train_df, ["weight"], ["{weight}"], clip_fraction)
        for clip_fraction in (0.001, 0)
    )
    assert [
        predict(model, outlier_df, "cost").first().cost for model in models
    ] == pytest.approx([4000, 20_000], rel=0.02)


def test_freight_model_outperforms_median_baseline(spark, large, tmp_path):
    predictions = collect_tuples(freight_cost_model(spark, large, str(tmp_path)))
    metrics = quality(spark, tmp_path, "freight_cost")
    assert metrics.mean_absolute_error == pytest.approx(
        np.mean([abs(float(row[2]) - row[3]) for row in predictions])
    )
    assert metrics.mean_absolute_error < 0.5 * metrics.baseline_error


def test_freight_model_has_no_target_leakage(spark, messy, tmp_path):
    predictions = {
        row[:2]: row[3] for row in collect_tuples(freight_cost_model(spark, messy))
    }
    items = query_non_null_rows(
        messy, "sold_items", "order_id", "order_item_id", "bought"
    )
    assert predictions.keys() == {row[:2] for row in items if row[2] >= CUTOFF}
    assert all(0 <= price < math.inf for price in predictions.values())

    modified = with_modified_future_items(spark, messy, CUTOFF, freight_value="999")
    freight_cost_model(spark, modified, str(tmp_path))
    rescored_df = predict_item_freight(
        modified,
        TableStore(spark, str(tmp_path)),
        modified.items.filter("freight_value = 999"),
    )
    assert {row[:2]: row[3] for row in collect_tuples(rescored_df)} == pytest.approx(
        predictions, abs=1e-9
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, large, tmp_path):
    auc = area_under_roc(
        collect_tuples(repeat_purchase_model(spark, large, str(tmp_path)))
    )
    assert auc > 0.8
    assert quality(spark, tmp_path, "repeat_purchase").area_under_roc == pytest.approx(
        auc, abs=0.002
    )


def test_repeat_purchase_scores_use_only_orders_before_cutoff(spark, messy, tmp_path):
    cutoff = date(2018, 7, 15)
    scores = collect_tuples(repeat_purchase_model(spark, messy))
    orders = set(
        query_non_null_rows(messy, "live_items", "order_id", "customer_key", "bought")
    )
    prior_counts = Counter(customer for _, customer, day in orders if day < cutoff)
    future_buyers = {
        customer for _, customer, day in orders if 0 <= (day - cutoff).days < 90
    }
    assert sorted(row[:3] for row in scores) == sorted(
        (key, n, key in future_buyers) for key, n in prior_counts.items()
    )

    modified = with_modified_future_items(spark, messy, cutoff, customer_key="'c1'")
    repeat_purchase_model(spark, modified, str(tmp_path))
    rescored = dict(
        collect_tuples(
            score_customers(modified, TableStore(spark, str(tmp_path)), cutoff)
        )
    )
    assert rescored == pytest.approx({row[0]: row[3] for row in scores}, abs=1e-9)


def test_models_score_without_training_data(spark, tmp_path):
    recent_order = order(
        "o1",
        bought="01-07-18 10:00",
        arrived="09-07-18 10:00",
        promised="05-07-18 00:00",
    )
    source = write_tables(
        tmp_path, stg_orders=[recent_order], stg_order_items=[item("o1")]
    )
    assert collect_tuples(late_delivery_model(spark, source)) == [("o1", True, 0.0)]
    assert collect_tuples(repeat_purchase_model(spark, source)) == [
        ("c1", 1, False, 0.0)
    ]
    assert collect_tuples(freight_cost_model(spark, source)) == [("o1", 1, 1, 0.0)]


def test_recommendations_outperform_best_seller_baseline(
    spark, data_dir, large, tmp_path
):
    recommended = {
        (row[0], row[2])
        for row in collect_tuples(product_recommendations(spark, large, str(tmp_path)))
    }
    purchases = query_non_null_rows(
        data_dir / "sf0.1", "live_items", "customer_key", "product_key", "bought"
    )
    hits = {
        customer
        for customer, product, day in purchases
        if day >= CUTOFF and (customer, product) in recommended
    }
    metrics = quality(spark, tmp_path, "product_recommendation")
    assert metrics.hits == len(hits)
    assert metrics.returning_customers > metrics.hits > 2 * metrics.best_seller_hits > 0


def test_recommendations_match_brute_force_scoring(spark, messy):
    rows = query_non_null_rows(
        messy, "live_items", "order_id", "customer_key", "product_key", "bought"
    )
    baskets = defaultdict(set)
    products_by_customer = defaultdict(set)
    for order_id, customer, product, purchase_date in rows:
        if purchase_date < CUTOFF:
            baskets[order_id].add(product)
            products_by_customer[customer].add(product)
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )

    def score(purchased, product):
        similarities = (
            pair_counts[p, product] / (buyer_counts[p] + 20)
            for p in purchased
            if pair_counts[p, product] > 1
        )
        return max(similarities, default=-1 / buyer_counts[product])

    expected = []
    for customer, purchased in products_by_customer.items():
        ranked = sorted(
            (-score(purchased, product), product)
            for product in buyer_counts.keys() - purchased
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:10], 1)
        ]
    assert sorted(collect_tuples(product_recommendations(spark, messy))) == sorted(
        expected
    )


def test_recommends_remaining_product_when_all_others_are_purchased(spark, tmp_path):
    items = [item("all", i, product=f"p{i:03d}") for i in range(900)] + [
        item("one", product="rare")
    ]
    source = write_tables(
        tmp_path,
        stg_orders=[order("all", "reseller"), order("one", "c2")],
        stg_order_items=items,
    )
    recommended_df = product_recommendations(spark, source)
    assert collect_tuples(recommended_df.filter("customer_key = 'reseller'")) == [
        ("reseller", 1, "rare")
    ]
    assert recommended_df.filter("customer_key = 'c2'").count() == 10


def count_weekly_units(source, week_start):
    categories = {
        row[0]: row[2]
        for row in collect_tuples(run_reference_sql(source, "dim_products"))
    }
    sales = query_non_null_rows(source, "live_items", "product_key", "bought")
    return Counter(
        (categories[key], (day - week_start).days // 7)
        for key, day in sales
        if key in categories
    )


def test_forecast_outperforms_naive_baseline(spark, data_dir, large, tmp_path):
    forecasts = collect_tuples(category_demand_forecast(spark, large, str(tmp_path)))
    units = count_weekly_units(data_dir / "sf0.1", date(2018, 8, 20))
    error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - units[category, -1]) for category, _, actual, _ in forecasts
    )
    assert error < 0.9 * baseline_error
    assert quality(spark, tmp_path, "category_demand")[1:] == pytest.approx(
        (error, baseline_error)
    )


def test_every_category_with_history_is_forecast_for_every_week(spark, messy):
    week_start = date(2018, 8, 20)
    units = count_weekly_units(messy, week_start)
    known = {category for category, week in units if week < 0}
    forecasts = collect_tuples(category_demand_forecast(spark, messy))
    assert sorted(row[:3] for row in forecasts) == sorted(
        (category, week_start + timedelta(weeks=week), units[category, week])
        for category in known
        for week in range(8)
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecast_trend_ignores_outliers_and_gaps_but_keeps_yearly_seasonality():
    totals = {
        week: 2000 + 10 * week for week in range(-100, 0) if week not in (-30, -29)
    }
    totals[-50] *= 2
    totals[-2] *= 3
    assert forecast_total(totals, 4) == pytest.approx(
        [2000, 2010, 2 * 2020, 2030], rel=0.01
    )
    assert forecast_total({week: -10 * week - 9 for week in range(-9, 0)}, 2) == [0, 0]
    assert forecast_total({}, 1) == [0]


def test_injected_anomalies_score_highest_with_correct_reason(spark, tmp_path):
    rng = np.random.default_rng(6)
    tables = defaultdict(list)

    def add_order(order_id, price, freight, overpayment=0.0, transit_days=6):
        days = np.cumsum(
            [
                0,
                rng.integers(0, 2),
                rng.integers(1, 4),
                transit_days + rng.integers(0, 4),
            ]
        )
        timestamps = (
            format_timestamp(datetime(2018, 3, 1) + timedelta(int(day))) for day in days
        )
        tables["stg_orders"].append((order_id, "c1", "delivered", *timestamps))
        tables["stg_order_items"].append(
            item(order_id, price=f"{price:.2f}", freight=f"{freight:.2f}")
        )
        tables["stg_order_payments"].append(
            payment(order_id, value=f"{price + freight + overpayment:.2f}")
        )

    for i, price in enumerate(np.exp(rng.uniform(3, 6, 500))):
        add_order(f"o{i}", price, price * rng.uniform(0.09, 0.11))
    add_order("overpaid", 100, 10, overpayment=400)
    add_order("time travel", 100, 10, transit_days=-20)
    add_order("cheap but costly to send", 22, 38)

    ranked = (
        order_anomaly_scores(spark, write_tables(tmp_path, **tables))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(ranked) == 503
    reasons = {row.order_id: row.main_reason for row in ranked[:3]}
    assert reasons.pop("cheap but costly to send") in ("item_price", "item_freight")
    assert reasons == {"overpaid": "payment_gap", "time travel": "transit_time"}
