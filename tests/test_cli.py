import pytest

from martwright.cli import discover_jobs, main
from tests.support import item, order, write_tables


def test_options_are_passed_to_job(spark, sample_warehouse, capsys):
    main(["customer_churn", sample_warehouse, "--as-of", "2030-01-01"])
    output = capsys.readouterr().out
    assert "Churned (180+ days)" in output
    assert "Active" not in output


def test_analysis_accepts_date_range_and_cancelled_statuses(spark, tmp_path, capsys):
    orders = [
        order("o1"),
        order("o2", status="canceled"),
        order("o3", bought="01-04-18 10:00"),
    ]
    source = write_tables(
        tmp_path,
        stg_orders=orders,
        stg_order_items=[item("o1"), item("o2"), item("o3")],
    )
    main(
        [
            "monthly_revenue",
            source,
            "--last-day",
            "2018-03-31",
            "--cancelled",
            "cancelled,canceled",
        ]
    )
    output = capsys.readouterr().out
    assert "March" in output and "11.00" in output
    assert "April" not in output


def test_stored_tables_can_be_shown_and_queried(spark, sample_warehouse, capsys):
    main(["show", sample_warehouse, "reconciliation_fact_order_items"])
    main(
        [
            "sql",
            sample_warehouse,
            "SELECT day_name FROM dim_date WHERE date_key = 20180101",
        ]
    )
    output = capsys.readouterr().out
    assert "freight_value" in output
    assert "Monday" in output


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    output = capsys.readouterr().out
    assert {
        "build_warehouse",
        "stream_item_fact",
        "late_delivery_model",
    } < discover_jobs().keys()
    assert all(name in output for name in discover_jobs())
