"""Streaming results must match batch results regardless of micro-batch boundaries, input order and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from martwright import TableStore, open_warehouse
from martwright.schemas import ITEMS
from martwright.streaming.items import (
    lookup_order_headers,
    stream_daily_revenue,
    stream_item_fact,
)
from martwright.streaming.orders import stream_hourly_status_counts, stream_order_state
from martwright.streaming.runner import Pace
from martwright.streaming.settlement import stream_payment_matching
from tests.support import (
    get_final_plan,
    order,
    shuffled,
    stop,
    collect_tuples,
    write_rows,
)

STREAMED_TABLES = ("stg_order_items", "stg_order_payments", "order_updates")
STREAMS = {
    "fact_order_items": stream_item_fact,
    "daily_revenue": stream_daily_revenue,
    "order_settlements": stream_payment_matching,
    "order_state": stream_order_state,
    "hourly_status_counts": stream_hourly_status_counts,
}


def test_only_malformed_lines_are_quarantined(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    write_rows(source / "stg_orders.parquet", "stg_orders", [order("o1")])
    (source / ITEMS.name).mkdir()
    # Both malformed lines are synthetic test data.
    malformed_lines = ['o1,0,"p1,s1,,1,1', "o1,101,p1,s1,,1,1,1"]
    lines = [
        ",".join(ITEMS.columns),
        *malformed_lines,
        *(f'o1,{item_id},"p ""1""",s1,,1,1' for item_id in range(1, 101)),
    ]
    (source / ITEMS.name / "items.csv").write_text("\r\n".join(lines))
    assert (
        collect_tuples(
            stream_item_fact(spark, str(source), target).select("product_key")
        )
        == [('p "1"',)] * 100
    )
    assert (
        sorted(
            row.record
            for row in TableStore(spark, target)
            .read("quarantine_streamed_lines")
            .collect()
        )
        == malformed_lines
    )


def test_small_batch_header_lookup_uses_predicate_pushdown(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    write_rows(
        tmp_path / "stg_orders.parquet",
        "stg_orders",
        [order(f"o{number}") for number in range(4000)],
    )
    batch_df = spark.createDataFrame([("o77",)], "order_id string")
    headers_df = lookup_order_headers(
        TableStore(spark, str(tmp_path / "target")),
        open_warehouse(spark, str(tmp_path)),
        batch_df,
    )
    assert "EqualTo(order_id,o77)" in get_final_plan(headers_df)
    scan = headers_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 1000


def test_late_conflict_permanently_retracts_item(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    write_rows(source / "stg_orders.parquet", "stg_orders", [order("o1")])
    (source / ITEMS.name).mkdir()
    assert stream_daily_revenue(spark, str(source), target).count() == 0

    item_counts = []
    for number, price in enumerate(["5.00", "6.00", "5.00"]):
        (source / ITEMS.name / f"{number}.csv").write_text(
            f'{",".join(ITEMS.columns)}\no1,1,"p,1",s1,,{price},1\n'
        )
        item_counts.append(
            collect_tuples(
                stream_daily_revenue(spark, str(source), target).select("total_items")
            )
        )
    assert item_counts == [[(1,)], [], []]


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    feed_dir = tmp_path / "source" / "order_updates.parquet"
    target = str(tmp_path / "target")
    feed_dir.mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_order_state,
            spark,
            str(feed_dir.parent),
            target,
            Pace(every="1 second"),
        )
        try:
            for version, status in enumerate(["shipped", "delivered"], 1):
                update = (
                    version,
                    datetime(2018, 5, version),
                    *order("o1", status=status),
                )
                write_rows(tmp_path / "next.parquet", "order_updates", [update])
                (tmp_path / "next.parquet").rename(feed_dir / f"{version}.parquet")
                deadline = time.monotonic() + 120
                while TableStore(spark, target).version < version:
                    assert time.monotonic() < deadline and not stream_future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(
        stream_future.result().select("order_id", "order_status")
    ) == [("o1", "delivered")]


def test_large_batch_lookup_avoids_shuffling_headers(spark, tmp_path, as_if_large):
    write_rows(
        tmp_path / "stg_orders.parquet",
        "stg_orders",
        [order(f"o{number}") for number in range(9000)],
    )
    batch_df = spark.range(3000).selectExpr("'o' || id AS order_id")
    headers_df = lookup_order_headers(
        TableStore(spark, str(tmp_path / "target")),
        open_warehouse(spark, str(tmp_path)),
        batch_df,
    )
    assert shuffled(headers_df) <= 3000
    assert headers_df.join(batch_df, "order_id").count() == 3000
