from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from martwright import TableStore
from martwright.schemas import FactLayout, Table
from martwright.session import run_concurrently
from martwright.sources import store as store_module
from martwright.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.support import sort_rows, collect_tuples

NOTES = Table("notes", {"id": "int", "text": "string"}, key=("id",))
SALES = Table(
    "sales",
    {"id": "int", "purchase_date_key": "int", "price": "decimal(10,2)"},
    key=("id",),
    layout=FactLayout(("price",)),
)


def make_note_changes(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, text string, is_deleted boolean")


def make_sale_changes(spark, *rows):
    return spark.createDataFrame(
        list(rows), "id int, purchase_date_key int, price int, is_deleted boolean"
    )


def test_writes_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    writer = TableStore(spark, str(tmp_path))
    writer.write("numbers", spark.range(2))
    assert TableStore(spark, str(tmp_path)).names == []
    writer.publish()

    snapshot_reader = TableStore(spark, str(tmp_path))
    writer.write("numbers", spark.range(5))
    writer.append("numbers", spark.range(1))
    writer.publish()
    assert snapshot_reader.read("numbers").count() == 2
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 6


def test_conflicting_publish_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.notes["writer"], second_writer.notes["writer"] = "first", "second"
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert TableStore(spark, str(tmp_path)).notes == {"writer": "first"}


def test_upserts_are_consistent_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGE_SETS", 3)
    store = TableStore(spark, str(tmp_path))
    store.upsert(
        NOTES,
        make_note_changes(
            spark, (1, "a", False), (2, "b", False), (None, "n", False), (9, "x", True)
        ),
    )
    store.upsert(
        NOTES,
        make_note_changes(spark, (1, None, True), (None, "m", False), (3, "c", False)),
    )
    store.upsert(NOTES, make_note_changes(spark, (1, "back", False), (3, None, True)))
    assert sort_rows(collect_tuples(store.read("notes"))) == [
        (None, "m"),
        (1, "back"),
        (2, "b"),
    ]
    assert store.unused_folders() == []

    store.upsert(NOTES, make_note_changes(spark, (2, "d", False)))
    assert sort_rows(collect_tuples(store.read("notes"))) == [
        (None, "m"),
        (1, "back"),
        (2, "d"),
    ]
    assert len(store.unused_folders()) == 4


def test_small_upserts_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGE_SETS", 2)
    store = TableStore(spark, str(tmp_path))
    base_df = store.write_table(
        NOTES, spark.range(20_000).selectExpr("id", "md5(string(id)) AS text")
    )
    for change in [(1, "a", False), (0, None, True), (1, "b", False)]:
        store.upsert(NOTES, make_note_changes(spark, change))
    assert collect_tuples(store.read("notes").filter("id < 2")) == [(1, "b")]
    assert set(base_df.inputFiles()) < set(store.read("notes").inputFiles())
    assert len({Path(path).parent for path in store.read("notes").inputFiles()}) == 2


def test_compaction_rewrites_only_affected_month_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    date_keys = (20180105, 20180205, 20180305, None)
    store.write_table(
        SALES,
        make_sale_changes(
            spark,
            *(
                (sale_id, date_key, 1, False)
                for sale_id, date_key in enumerate(date_keys)
            ),
        ),
    )
    files_before = set(store.read("sales").inputFiles())

    store.upsert(
        SALES, make_sale_changes(spark, (1, 20180405, 2, False), (3, None, None, True))
    )
    store.compact(SALES)
    old_price = Decimal("1.00")
    new_price = Decimal("2.00")
    assert sorted(collect_tuples(store.read_table(SALES))) == [
        (0, 20180105, old_price),
        (1, 20180405, new_price),
        (2, 20180305, old_price),
    ]
    unchanged_files = files_before & set(store.read("sales").inputFiles())
    assert {Path(path).parent.name for path in unchanged_files} == {
        "purchase_month=201801",
        "purchase_month=201803",
    }


def test_empty_fact_table_supports_read_and_upsert(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.write_table(SALES, make_sale_changes(spark)).count() == 0
    store.upsert(SALES, make_sale_changes(spark, (1, None, 2, False)))
    assert collect_tuples(store.read("sales")) == [(1, None, Decimal("2.00"), None)]


def test_intermediate_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    unscoped_file = write_scratch_file()
    with scratch_scope():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_and_intermediate_results_use_zstd_compression(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(1, numPartitions=1).selectExpr(
        "id", "20180105 AS purchase_date_key", "1 AS price"
    )
    for stored_df in (
        store.write("plain", df),
        store.write_table(SALES, df),
        materialize(df, compact=True),
    ):
        (file,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(file.removeprefix("file://"))
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )
