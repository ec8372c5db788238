"""Incremental jobs must produce the same output as a full rebuild from the merged input."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from martwright import TableStore
from martwright.plans.build import build_from_staging
from martwright.plans.history import dimension_history
from martwright.schemas import (
    EXPORTS,
    ITEMS,
    PAYMENTS,
)
from tests.support import (
    run_reference_sql,
    sort_rows,
    item,
    generate_dirty_tables,
    order,
    stop,
    collect_tuples,
    write_tables,
)


def reference_merge(source, output_dir):
    """Upsert the delivery's accepted rows into the staging tables and write the merged result."""
    lines = collect_tuples(run_reference_sql(source, "parsed_export_lines"))
    incoming_rows = {
        export.name: [
            line[4 : 4 + len(export.fields)]
            for line in lines
            if line[2] == export.name and line[3]
        ]
        for export in EXPORTS
    }
    delivery_dir = write_tables(output_dir / "delivery", **incoming_rows)
    tables = generate_dirty_tables(seed=1)
    for export in EXPORTS:
        rows = incoming_rows[export.name]
        if export in (ITEMS, PAYMENTS):
            accepted = run_reference_sql(
                delivery_dir,
                "accepted_items" if export is ITEMS else "accepted_payments",
            )
            rows = collect_tuples(accepted.select(export.columns))
        elif export.key:
            rows = [
                row
                for row in set(rows)
                if row[0] and {other for other in rows if other[0] == row[0]} == {row}
            ]
        upsert_keys = (
            {get_row_key(row, export) for row in rows} if export.key else set()
        )
        tables[export.name] = [
            row
            for row in tables[export.name]
            if get_row_key(row, export) not in upsert_keys
        ] + rows
    return write_tables(output_dir / "merged", **tables)


def get_row_key(row, export):
    return (row[0], row[1] and row[1].zfill(9)) if len(export.key) == 2 else row[0]


def expected_change_counts(table, before, after):
    old, new = (
        {
            row[: len(table.key)]: row
            for row in collect_tuples(run_reference_sql(source, table.name))
        }
        for source in (before, after)
    )
    unchanged = sum(old.get(key) == row for key, row in new.items())
    inserted = len(new.keys() - old.keys())
    deleted = len(old.keys() - new.keys())
    return (
        table.name,
        inserted,
        len(new) - inserted - unchanged,
        deleted,
        unchanged,
        len(new),
    )


def expected_audit_rows(load_no, source):
    mismatches = run_reference_sql(source, "cross_fact_mismatches").num_rows
    for table, staged, stored, _ in collect_tuples(
        run_reference_sql(source, "reconcile_dimensions")
    ):
        yield load_no, table, staged, stored, *[None] * 5
    for audit in ("reconcile_item_fact", "reconcile_payment_fact"):
        (table, *stored), (_, *staged) = (
            (*row, None)[:4]
            for row in sorted(collect_tuples(run_reference_sql(source, audit)))
        )
        yield load_no, table, *(
            metric for pair in zip(staged, stored) for metric in pair
        ), mismatches


def test_sales_are_attributed_to_dimension_version_valid_at_purchase(spark, tmp_path):
    incoming = [
        ("stg_customers", "c1,u1,2,Beta,AA"),
        ("stg_customers", "c2,u2,1,alfa,AA"),
        ("stg_customers", "c3,,,,"),
        ("stg_geolocation", "1,4,4,alfa,AA"),
    ]
    purchase_times = {"before": "14-10-18 23:59", "on": "15-10-18 00:00", "undated": ""}
    source = write_tables(
        tmp_path / "source",
        stg_customers=[
            ("c1", "u1", "1", "alfa", "AA"),
            ("c2", "u2", "1", "alfa", "AA"),
        ],
        stg_orders=[
            order(key, bought=timestamp) for key, timestamp in purchase_times.items()
        ],
        stg_order_items=[item(key) for key in purchase_times],
        export_lines=[
            (f"{table}.csv", line_no, table, text)
            for line_no, (table, text) in enumerate(incoming, 2)
        ],
    )
    effective_date = date(2018, 10, 15)
    target = str(tmp_path / "warehouse")
    for _ in range(2):
        assert sort_rows(
            row[1:]
            for row in collect_tuples(
                dimension_history(spark, source, target, effective_date)
            )
        ) == [
            ("c1", 1, None, effective_date, False, None, 2, 22),
            (
                "c1",
                2,
                effective_date,
                None,
                True,
                "customer_city,customer_zip_code_prefix",
                1,
                11,
            ),
            ("c2", 1, None, None, True, None, 0, 0),
            ("c3", 1, None, None, True, None, 0, 0),
        ]
    versions_df = (
        TableStore(spark, target)
        .read("history_dim_customers")
        .orderBy("customer_id", "version")
    )
    locations = collect_tuples(versions_df.select("customer_city", "latitude"))
    assert locations == [("alfa", None), ("Beta", None), ("alfa", 4), (None,) * 2]
