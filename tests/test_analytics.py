"""Check analyses that have no exact SQL equivalent against brute-force results or their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from martwright import TableStore
from martwright.analytics.baskets import (
    copurchase_product_groups,
    copurchase_product_rank,
)
from martwright.analytics.cities import city_name_resolution
from martwright.analytics.estimates import (
    REACH_SKETCHES_TABLE,
    approx_customer_reach,
    approx_delivery_percentiles,
    approx_dominant_keys,
    estimate_reach_from_sketches,
)
from martwright.analytics.logistics import delivery_hub_placement
from martwright.audits.profiling import staging_profile
from tests.support import (
    query_non_null_rows,
    run_reference_sql,
    sort_rows,
    item,
    order,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def neighbours(messy):
    adjacency = defaultdict(dict)
    for product_a, product_b, weight, *_ in collect_tuples(
        run_reference_sql(messy, "products_bought_together")
    ):
        adjacency[product_a][product_b] = adjacency[product_b][product_a] = weight
    return dict(adjacency)


def assert_close_counts(actual, expected):
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    actual, expected = sort_rows(collect_tuples(actual)), sort_rows(
        collect_tuples(expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        abs(actual_row[-1] - expected_row[-1]) <= max(2, 0.05 * expected_row[-1])
        for actual_row, expected_row in zip(actual, expected)
    )


def test_product_groups(spark, messy, neighbours):
    def find_component(start):
        component = {start}
        while (
            frontier := {
                neighbour for product in component for neighbour in neighbours[product]
            }
            - component
        ):
            component |= frontier
        return component

    expected = [
        (key, min(find_component(key)), len(find_component(key)), len(edges))
        for key, edges in neighbours.items()
    ]
    assert len({row[1] for row in expected}) > 1
    assert sorted(collect_tuples(copurchase_product_groups(spark, messy))) == sorted(
        expected
    )


def test_product_rank(spark, messy, neighbours):
    weights = {product: sum(edges.values()) for product, edges in neighbours.items()}
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(20):
        scores = {
            product: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[neighbour] * n / weights[neighbour]
                for neighbour, n in edges.items()
            )
            for product, edges in neighbours.items()
        }
    actual = collect_tuples(copurchase_product_rank(spark, messy))
    assert {product: weight for product, weight, _ in actual} == weights
    assert {product: score for product, _, score in actual} == pytest.approx(
        scores, rel=1e-12
    )


def test_hub_placement(spark, messy):
    customers = query_non_null_rows(
        messy,
        "dim_customers",
        "customer_id",
        "customer_zip_code_prefix",
        "latitude",
        "longitude",
    )
    locations = {row[0]: row[1:] for row in customers}
    customer_keys = run_reference_sql(messy, "live_items")["customer_key"].to_pylist()
    demand = sorted(
        Counter(locations[key] for key in customer_keys if key in locations).items(),
        key=lambda row: (-row[1], row[0]),
    )
    points = np.array([location[1:] for location, _ in demand], dtype=float)
    weights = np.array([weight for _, weight in demand])
    hubs = points[:8].copy()
    for _ in range(10):
        nearest = ((points[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        for hub in set(nearest):
            hubs[hub] = np.average(
                points[nearest == hub], axis=0, weights=weights[nearest == hub]
            )
    expected = [
        (hub + 1, *hubs[hub], (nearest == hub).sum(), weights[nearest == hub].sum())
        for hub in range(8)
    ]
    assert np.array(
        collect_tuples(delivery_hub_placement(spark, messy))
    ) == pytest.approx(np.array(expected), rel=1e-12)


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy, data_dir):
    """Return the path to the dirty dataset, or to one large enough for sketches to become approximate."""
    return messy if request.param == "messy" else str(data_dir / request.param)


def test_staging_profile(spark, folder):
    assert_close_counts(
        staging_profile(spark, folder),
        run_reference_sql(folder, "exact_staging_profile"),
    )


def test_customer_reach_from_source_and_stored_sketches(spark, folder, tmp_path):
    expected = run_reference_sql(folder, "exact_customer_reach")
    assert_close_counts(approx_customer_reach(spark, folder, str(tmp_path)), expected)
    assert_close_counts(
        estimate_reach_from_sketches(
            TableStore(spark, str(tmp_path)).read(REACH_SKETCHES_TABLE)
        ),
        expected,
    )


def test_delivery_percentiles(spark, folder):
    states = dict(
        collect_tuples(
            run_reference_sql(folder, "dim_customers").select(
                ["customer_id", "customer_state"]
            )
        )
    )
    orders = set(
        collect_tuples(
            run_reference_sql(folder, "sold_items").select(
                ["order_id", "customer_key", "bought", "arrived"]
            )
        )
    )
    durations = defaultdict(list)
    for _, customer, purchased_at, delivered_at in orders:
        if customer in states and purchased_at and delivered_at:
            durations[states[customer]].append((delivered_at - purchased_at).days)

    actual = collect_tuples(approx_delivery_percentiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        state: len(days) for state, days in durations.items()
    }
    for state, count, *estimates in actual:
        days = np.array(durations[state])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in days
            assert (days < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (days <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_dominant_keys(spark, folder, as_if_large):
    fact = run_reference_sql(folder, "fact_order_items")
    columns = ("seller_key", "product_key", "customer_key")
    counts = Counter(
        (column, key)
        for column in columns
        for key in fact[column].to_pylist()
        if key is not None
    )
    actual = {
        row[:2]: row[2:] for row in collect_tuples(approx_dominant_keys(spark, folder))
    }
    assert {
        key for key, count in counts.items() if count > 0.005 * fact.num_rows
    } <= actual.keys()
    for key, (estimate, fact_row_count) in actual.items():
        assert fact_row_count == fact.num_rows
        assert counts[key] >= 0.0025 * fact_row_count
        assert abs(estimate - counts[key]) <= 0.001 * fact_row_count


def test_missing_keys_are_never_dominant(spark, tmp_path):
    items = [item("o1", number, product=None, seller="") for number in range(5)]
    source = write_tables(tmp_path, stg_orders=[order("o1")], stg_order_items=items)
    assert collect_tuples(approx_dominant_keys(spark, source)) == [
        ("customer_key", "c1", 5, 5)
    ]


def test_city_resolution_merges_spelling_variants_but_not_distinct_cities(
    spark, tmp_path
):
    # The city names and their misspellings are synthetic.
    cities = [("100", "são vito", "AA")] * 40 + [("200", "são vita", "AA")] * 4
    expected_by_spelling = {
        ("AA", "SAO VITO"): ("são vito", "normalised"),
        ("aa", " sa\u0303o  vito"): ("são vito", "normalised"),
        ("AA (north)", "São Vito, " + "long remark " * 20): ("são vito", "district"),
        (None, 'são vito "velha"'): ("são vito", "district"),
        ("AA", "são vto"): ("são vito", "misspelling"),
        ("AA", "são vtio"): ("são vito", "misspelling"),
        ("AA", "São Vito Norte"): ("são vito", "district"),
        ("BB", "são vto"): ("são vto", "unchanged"),
        ("AA", "outra"): ("outra", "unchanged"),
        ("AA", "???"): ("???", "unchanged"),
    }
    source = write_tables(
        tmp_path,
        stg_geolocation=[
            (zip_prefix, "0", "0", city, state) for zip_prefix, city, state in cities
        ],
        stg_customers=[
            ("c", "u", "100", city, state) for state, city in expected_by_spelling
        ],
        stg_sellers=[("s", "100", None, "AA"), ("s", None, "são vito", "AA")],
    )
    actual = {
        row[:2]: row[2:] for row in collect_tuples(city_name_resolution(spark, source))
    }
    assert actual.pop(("AA", "são vito")) == ("AA", "são vito", "unchanged", 0, 1, 40)
    assert actual.pop(("AA", "são vita")) == ("AA", "são vita", "unchanged", 0, 0, 4)
    assert {
        spelling: row[1:3] for spelling, row in actual.items()
    } == expected_by_spelling


@pytest.mark.parametrize("scale", [1, 20])
def test_city_resolution_uses_full_names_and_zip_prefixes_at_any_scale(
    spark, tmp_path, scale
):
    # The city names and their misspellings are synthetic.
    city_counts = {
        ("1", "Rio (Norte)"): 30,
        ("2", "Rio (Sul)"): 10,
        ("3", 'Vila "Alta"'): 9,
        ("3", 'Vila "Baixa"'): 1,
    }
    city_counts |= {("4", "Itu"): 12, ("4", "Iut"): 1, ("5", "Ita"): 2, ("1", "Ito"): 1}
    rows = [
        (zip_prefix, "0", "0", city, "AA")
        for (zip_prefix, city), count in city_counts.items()
        for _ in range(count * scale)
    ]
    resolved_df = city_name_resolution(
        spark, write_tables(tmp_path, stg_geolocation=rows)
    )
    assert dict(collect_tuples(resolved_df.select("city", "resolved_city"))) == {
        city: city for _, city in city_counts
    } | {"Iut": "Itu"}
