"""The shape of physical plans, which decides whether a query survives large and skewed data."""

import re
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from martwright import TableStore, Warehouse, open_warehouse
from martwright.audits.validation import rule_breaches
from martwright.learning import recommendations
from martwright.operators.joins import lookup, filter_by_keys
from martwright.operators.pairs import generate_candidate_pairs, find_frequent_pairs
from martwright.plans import history, publish
from martwright.plans.build import validate
from martwright.plans.lookups import run_lookup_requests, find_fact_rows
from martwright.plans.publish import REPORTS
from martwright.plans.surrogate_keys import assign_surrogate_keys
from martwright.reports.revenue import (
    monthly_revenue,
    order_value_by_segment,
    seller_revenue,
)
from martwright.schemas import (
    DIM_SELLERS,
    FACT_ITEMS,
    LOOKUP_REQUESTS_SCHEMA,
    ORDERS,
    Table,
)
from martwright.sources.scratch import materialize
from martwright.sources.staging import Staging, write_revision
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    get_final_plan,
    item,
    order,
    shuffled,
    collect_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture
def tiny_skew_thresholds(settings, as_if_large):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_a_lookup_in_an_aggregated_table_splits_its_hot_key(
    spark, tiny_skew_thresholds
):
    rows = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id % 500) AS key", "md5(string(id))"
    )
    table = spark.range(5_000).selectExpr("id % 500 AS key").groupBy("key").count()
    assert "skew=true" not in get_final_plan(rows.join(table, "key"))
    assert "skew=true" in get_final_plan(lookup(rows, table, "key"))


def test_a_giant_order_is_split_when_items_meet_their_orders(
    spark, tmp_path, tiny_skew_thresholds
):
    items = [item("o0", number, price=str(number)) for number in range(20_000)] + [
        item(f"o{n}") for n in range(1, 99)
    ]
    source = write_tables(
        tmp_path,
        stg_orders=[order(f"o{n}") for n in range(99)],
        stg_order_items=items,
        stg_sellers=[("s1",)],
    )
    plan = get_final_plan(seller_revenue(spark, source))
    assert "skew=true" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Window|Python|Cartesian|NestedLoop|Broadcast", plan)


def test_a_report_reads_only_its_columns_and_filters_in_the_scan(
    spark, sample_warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(monthly_revenue(spark, sample_warehouse))
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert "Join" not in plan
    columns = set(re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]))
    assert columns == {
        "order_id",
        "order_status",
        "purchase_date_key",
        "price",
        "freight_value",
    }


def test_all_segments_come_from_one_derivation_of_the_fact(spark, messy):
    plan = (
        order_value_by_segment(spark, messy)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert len(re.findall(r"Relation \[order_id\S*order_item_id", plan)) == 1


def test_no_report_writes_a_file_or_changes_the_session(spark, sample_warehouse):
    session = spark.newSession()
    before = session.conf.getAll
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    files = set(shared.iterdir())
    for report in REPORTS:
        report(session, sample_warehouse)
    assert set(shared.iterdir()) == files
    assert session.conf.getAll == before


def test_a_period_opens_only_its_months(spark, data_dir, sample_warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    march = {"first_day": date(2018, 3, 1), "last_day": date(2018, 3, 31)}
    wanted = [
        row
        for row in collect_tuples(
            run_reference_sql(data_dir / "sf0.01", "monthly_revenue")
        )
        if row[:2] == (2018, 3)
    ]
    for source in (str(data_dir / "sf0.01"), sample_warehouse):
        report = monthly_revenue(spark, open_warehouse(spark, source, **march))
        assert collect_tuples(report) == wanted != []

    open_warehouse(spark, sample_warehouse).create_views()
    viewed = spark.sql(
        "SELECT sum(price) FROM fact_order_items WHERE purchase_month = 201803"
    )
    request = spark.createDataFrame(
        [(1, None, None, None, *march.values())], LOOKUP_REQUESTS_SCHEMA
    )
    for frame in (
        report,
        viewed,
        run_lookup_requests(TableStore(spark, sample_warehouse), request),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*= 201803", get_final_plan(frame))


def test_keys_too_varied_for_a_dictionary_get_bloom_filters(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stg_orders=[order(f"o{n}", customer=f"key {n}") for n in range(500)],
        stg_order_items=[item(f"o{n}", product=f"key {n}") for n in range(500)],
    )
    stored = TableStore(spark, str(tmp_path / "facts")).write_table(
        FACT_ITEMS, open_warehouse(spark, source).items
    )
    (file,) = (name.removeprefix("file://") for name in stored.inputFiles())
    for column in FACT_ITEMS.layout.bloom_filters:
        for key, is_absent in (("key 7", False), ("key 7 and a half", True)):
            probe = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', '{column}', '{key}')"
            assert duckdb.sql(probe).fetchall() == [(is_absent,)]


def test_a_giant_order_is_split_when_a_merge_derives_it_again(
    spark, tmp_path, tiny_skew_thresholds
):
    write_rows(
        tmp_path / "stg_orders.parquet",
        "stg_orders",
        [order(f"o{n}") for n in range(99)],
    )
    items = [item("o0", number, price=str(number)) for number in range(20_000)] + [
        item(f"o{n}") for n in range(1, 99)
    ]
    for part in range(8):
        write_rows(
            tmp_path / "stg_order_items.parquet" / f"{part}.parquet",
            "stg_order_items",
            items[part::8],
        )
    scope = materialize(spark.range(50).selectExpr("'o' || id AS order_id"))
    plan = get_final_plan(
        Warehouse(Staging(TableStore(spark, str(tmp_path)), within=scope)).items
    )
    assert re.search(r"skew=true\).*LeftSemi", plan) and re.search(
        r"skew=true\).*Inner", plan
    )


def test_the_pairs_of_a_large_basket_are_formed_by_many_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "64"})
    basket = materialize(
        spark.range(3000).selectExpr(
            "1 AS basket", "id AS item", "3000 AS size", "2 AS anchor"
        )
    )
    by_task = (
        generate_candidate_pairs(basket)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in collect_tuples(by_task)]
    assert sum(counts) == 3000 * 2999 // 2
    assert max(counts) < sum(counts) / 8

    twins = materialize(
        spark.range(6000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    )
    assert collect_tuples(find_frequent_pairs(twins).groupBy("baskets").count()) == [
        (2, sum(counts))
    ]


def test_a_lookup_prunes_months_and_pushes_its_key_down(
    spark, data_dir, sample_warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    first_day = date(2018, 2, 10)
    last_day = date(2018, 3, 5)
    sold = run_reference_sql(data_dir / "sf0.01", "sold_items").select(
        ["order_id", "order_item_id", "seller_key", "bought"]
    )
    in_range = sorted(
        row
        for row in collect_tuples(sold.drop_null())
        if first_day <= row[3] <= last_day
    )
    seller = in_range[0][2]

    found = find_fact_rows(
        TableStore(spark, sample_warehouse),
        FACT_ITEMS,
        first_day,
        last_day,
        seller_key=seller,
    )
    assert sorted(row[:2] for row in collect_tuples(found)) == [
        row[:2] for row in in_range if row[2] == seller
    ]
    plan = get_final_plan(found)
    assert re.search(r"PartitionFilters: \[[^\]]*>= 201802[^\]]*<= 201803", plan)
    assert f"EqualTo(seller_key,{seller})" in plan


def test_published_reports_share_their_passes_over_the_items(
    spark, messy, tmp_path, monkeypatch
):
    names = (
        "category_revenue",
        "top_products",
        "seller_revenue",
        "seller_category_share",
        "freight_cost_ratio",
    )
    plans, write = {}, TableStore.write

    def noting_plan(store, name, rows):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(store, name, rows)

    monkeypatch.setattr(
        publish,
        "REPORTS",
        [r for r in REPORTS if r.__name__ in (*names, "customer_churn")],
    )
    monkeypatch.setattr(TableStore, "write", noting_plan)
    warehouse = open_warehouse(spark, messy)
    publish.publish_business_reports(spark, warehouse, str(tmp_path))
    for name in names:
        assert "order_id" not in plans[name]
        assert_frames_equal(
            TableStore(spark, str(tmp_path)).read(name), run_reference_sql(messy, name)
        )
    assert_frames_equal(warehouse.items, run_reference_sql(messy, "fact_order_items"))


def test_sales_are_summed_across_days_before_they_meet_their_versions(spark, tmp_path):
    days = [f"{day}-{month}-18 10:00" for day in range(1, 26) for month in range(1, 13)]
    orders = [order(day, bought=day) for day in days]
    items = [item(day) for day in days]
    source = write_tables(
        tmp_path, stg_orders=orders, stg_order_items=items, stg_sellers=[("s1",)]
    )
    store = TableStore(spark, str(tmp_path / "warehouse"))
    warehouse = open_warehouse(spark, source)
    for table in (DIM_SELLERS, FACT_ITEMS):
        store.write_table(table, warehouse[table])
    history.record_versions(store, date(2018, 6, 1))
    sales = history._aggregate_sales_by_version(store, DIM_SELLERS).select(
        "natural_key", "item_rows"
    )
    assert shuffled(sales) < 20
    assert collect_tuples(sales) == [("s1", 300)]


def test_a_few_updated_orders_do_not_shuffle_the_others(spark, tmp_path, as_if_large):
    store = TableStore(
        spark, write_tables(tmp_path, stg_orders=[order(f"o{n}") for n in range(3000)])
    )
    store.write("orders", Staging(store)[ORDERS])
    scope = write_revision(
        store, ORDERS, Staging(store)[ORDERS].filter("order_id IN ('o1', 'o2')")
    ).select("order_id")
    whole = Staging(store)[ORDERS]
    narrowed = Staging(store, within=scope)[ORDERS]
    for rows, count in ((whole, 3000), (narrowed, 2), (store.read("orders", scope), 2)):
        assert shuffled(rows) < 50
        assert rows.count() == count


def test_rows_are_picked_out_unshuffled_even_if_the_keys_are_too_many_to_broadcast(
    spark, as_if_large
):
    picked = filter_by_keys(spark.range(5000), spark.range(0, 5000, 500))
    assert shuffled(picked) < 50
    assert sorted(collect_tuples(picked)) == [
        (number,) for number in range(0, 5000, 500)
    ]


def test_the_candidates_of_a_customer_are_shuffled_together(spark, as_if_large):
    customers = spark.range(2000, numPartitions=1).selectExpr(
        "md5(string(id)) AS customer_key", "11L AS depth"
    )
    entries = (
        "'' AS list",
        "md5(string(id)) AS product_key",
        "-1D - id AS score",
        "id + 1 AS position",
    )
    owned = customers.selectExpr("*", "md5('0') AS product_key")
    lists = spark.range(30).selectExpr(*entries)
    picks = recommendations._get_top_unpurchased_products(
        customers.selectExpr("*", "'' AS list"), lists, owned, 10
    )
    assert not re.search(
        r"hashpartitioning\(customer_key#\d+, product_key", get_final_plan(picks)
    )
    assert sorted(collect_tuples(picks.groupBy("recommendation_rank").count())) == [
        (rank, 2000) for rank in range(1, 11)
    ]


def test_keying_the_facts_does_not_judge_the_staged_rows_again(
    spark, messy, tmp_path, monkeypatch
):
    plans, write_table = [], TableStore.write_table

    def noting_plan(store, table, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write_table(store, table, rows)

    monkeypatch.setattr(TableStore, "write_table", noting_plan)
    assign_surrogate_keys(spark, messy, str(tmp_path))
    assert ["min(struct" in plan for plan in plans] == [False, False]
    keyed = TableStore(spark, str(tmp_path)).read("keyed_fact_order_items")
    assert keyed.count() == run_reference_sql(messy, "fact_order_items").num_rows


def test_keys_are_checked_by_their_hashes_and_a_collision_is_no_breach(spark):
    table = Table("pairs", {"one": "string", "other": "string"}, key=("one", "other"))
    rows = spark.range(20_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS one", "'x' AS other"
    )
    hashed, exact = (
        shuffled(rule_breaches(table, rows, hashed=flag), "shuffleBytesWritten")
        for flag in (True, False)
    )
    assert hashed < exact / 2

    warehouse = Warehouse({})
    warehouse.use_stored(table, rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(F, "xxhash64", lambda one, other: length(one))
        assert collect_tuples(rule_breaches(table, rows, hashed=True)) == [
            ("pairs", "repeated_key", 1)
        ]
        validate(warehouse, table)
