from datetime import date

import pytest
from pyspark.sql.functions import lit

from martwright import TableStore, open_warehouse
from martwright.audits.constraints import foreign_key_violations, key_violations
from martwright.audits.lifecycle import unmapped_lifecycle_dates
from martwright.errors import IntegrityError
from martwright.model import warehouse as warehouse_module
from martwright.plans.build import build_warehouse, fact_order_payments
from martwright.plans.publish import publish_business_reports
from martwright.plans.surrogate_keys import assign_surrogate_keys
from martwright.schemas import DIM_DATE
from tests.support import item, order, payment, collect_tuples, write_tables


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (lambda df: df.withColumn("payment_sequential", lit(1)), "repeated_key"),
        (lambda df: df.withColumn("order_id", lit(None)), "missing_value"),
        (
            lambda df: df.withColumn("purchase_date_key", lit(19990101)),
            "unmapped_date_key",
        ),
        (lambda df: df.withColumn("payment_value", lit(1)), "payment_value"),
    ],
    ids=["repeated key", "missing key", "date outside the calendar", "money lost"],
)
def test_table_failing_integrity_checks_is_not_published(
    spark, tmp_path, monkeypatch, damage, finding
):
    source = write_tables(
        tmp_path / "source",
        stg_orders=[order("o1")],
        stg_order_payments=[payment("o1", 1), payment("o1", 2)],
    )
    original_payment_fact_rows = warehouse_module.payment_fact_rows
    monkeypatch.setattr(
        warehouse_module,
        "payment_fact_rows",
        lambda *args: damage(original_payment_fact_rows(*args)),
    )
    with pytest.raises(IntegrityError, match=finding):
        fact_order_payments(spark, source, str(tmp_path / "target"))
    assert TableStore(spark, str(tmp_path / "target")).names == []


def test_audits_detect_dates_missing_from_date_dimension(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stg_orders=[order("o1", arrived="09-03-18 10:00")],
        stg_order_items=[item("o1", 1), item("o1", 2)],
    )
    warehouse = open_warehouse(spark, source)
    warehouse.use_stored(DIM_DATE, warehouse[DIM_DATE].filter("date_key < 20180305"))
    assert collect_tuples(unmapped_lifecycle_dates(spark, warehouse)) == [
        (0, 0, 0, 1, 0)
    ]
    violations_df = foreign_key_violations(spark, warehouse).filter(
        "declared AND violations > 0"
    )
    assert collect_tuples(violations_df) == [
        ("fact_order_items", "customer_delivered_date_key", True, 2)
    ]


def test_audits_of_empty_tables_still_list_every_rule(spark, tmp_path):
    source = write_tables(tmp_path)
    assert [row[2:] for row in collect_tuples(key_violations(spark, source))] == [
        (0, 0, 0)
    ] * 7
    assert [
        row[3] for row in collect_tuples(foreign_key_violations(spark, source))
    ] == [0] * 10


def test_surrogate_keys_are_stable_and_all_fact_rows_are_preserved(spark, tmp_path):
    def assign_keys(batch_name, customer_ids):
        source = write_tables(
            tmp_path / batch_name,
            stg_customers=[(customer_id,) for customer_id in customer_ids],
            stg_sellers=[("s1",)],
            stg_orders=[order("o1", "m"), order("o2", "stranger")],
            stg_order_items=[item("o1", 1), item("o1", 2, seller=None), item("o2", 1)],
            stg_order_payments=[payment("o1")],
        )
        return {
            row[1]: row[2:]
            for row in collect_tuples(
                assign_surrogate_keys(spark, source, str(tmp_path / "keyed"))
            )
        }

    assert assign_keys("first", "mz") == {
        "m": (1, 2, 1),
        "z": (2, 0, 0),
        "s1": (1, 2, 0),
    }
    assert assign_keys("second", "am") == {
        "a": (3, 0, 0),
        "m": (1, 2, 1),
        "s1": (1, 2, 0),
    }
    keyed_fact_df = TableStore(spark, str(tmp_path / "keyed")).read(
        "keyed_fact_order_items"
    )
    assert collect_tuples(
        keyed_fact_df.orderBy("order_id", "order_item_id").select(
            "customer_key", "product_key", "seller_key"
        )
    ) == [
        (1, None, 1),
        (1, None, None),
        (None, None, 1),
    ]
