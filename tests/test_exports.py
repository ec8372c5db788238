"""Tests for reading CSV exports and deliveries. Edge-case and malformed lines are synthetic."""

import random

import pytest

from martwright import TableStore
from martwright.errors import IntegrityError
from martwright.schemas import SELLERS, TRANSLATIONS
from martwright.sources.csv_exports import load_staging, read_export, stage_exports
from tests.support import sort_rows, collect_tuples, write_exports


def normalize_loaded_rows(rows):
    return sort_rows(
        [
            tuple(None if value in ("", r"\N") else value for value in row)
            for row in rows
        ]
    )


@pytest.mark.parametrize(
    "line_breaks", [[], ["\n", "\r\n", "\r"]], ids=["whole lines", "quoted breaks"]
)
def test_load_preserves_arbitrary_text(spark, settings, tmp_path, line_breaks):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    rng = random.Random(4)
    tokens = [*"a0 ,\"\\\t\0\ufeff#ã😀'", '""', r"\N", "null", *line_breaks]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4))
        for _ in range(2000)
    ]
    rows += [
        (None,) * 4,
        ("",) * 4,
        tuple(SELLERS.columns),
        ("x" * 30_000, "01001", " padded ", "aa"),
    ]
    store = TableStore(spark, str(tmp_path / "staging"))
    stage_exports(store, write_exports(tmp_path / "exports", stg_sellers=rows))
    assert sort_rows(collect_tuples(store.read(SELLERS.name))) == normalize_loaded_rows(
        rows
    )
    assert line_breaks or len(store.read(SELLERS.name).inputFiles()) > 1


@pytest.mark.parametrize("csv_options", [None, {"multiLine": "false"}])
def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path, csv_options):
    export_dir = tmp_path / TRANSLATIONS.name
    export_dir.mkdir()
    (export_dir / "1.csv").write_bytes(
        '\ufeffany,names\r\na,"b, c"\r\nd,e\r\n'.encode()
    )
    (export_dir / "2.csv").write_bytes(b'"english","source"\n"",\\N\nf,"say ""g"""')
    result_df, count = read_export(spark, str(tmp_path), TRANSLATIONS, csv_options)
    assert count == 4
    assert sort_rows(collect_tuples(result_df)) == [
        (None, None),
        ("a", "b, c"),
        ("d", "e"),
        ("f", 'say "g"'),
    ]


@pytest.mark.parametrize("endings", [["\r\n"], ["\r\n", "\n"]], ids=["CRLF", "mixed"])
def test_multiline_fields_are_preserved_across_line_endings_and_file_splits(
    spark, settings, tmp_path, endings
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    rows = [
        ("a", "x\r\ny"),
        ("b", "AA"),
        ("c", "\n\n" * 400),
        ("d", 'say\r"hi"\n'),
        ("e", "BB"),
    ]
    lines = [
        "any,names",
        *('{},"{}"'.format(key, text.replace('"', '""')) for key, text in rows),
        "",
        "f,CC",
    ]
    text = "".join(line + endings[i % len(endings)] for i, line in enumerate(lines))
    (tmp_path / f"{TRANSLATIONS.name}.csv").write_bytes(text.encode())
    result_df, count = read_export(spark, str(tmp_path), TRANSLATIONS)
    assert (sort_rows(collect_tuples(result_df)), count) == ([*rows, ("f", "CC")], 6)


@pytest.mark.parametrize(
    ("unclosed", "complaint"), [([0], "ends inside quotes"), ([0, 500], "runs on")]
)
def test_unclosed_quote_raises_error_with_file_name(
    spark, tmp_path, unclosed, complaint
):
    lines = [f'k{i},"open' if i in unclosed else f"k{i},fine" for i in range(1000)]
    (tmp_path / f"{TRANSLATIONS.name}.csv").write_text("\n".join(["any,names", *lines]))
    with pytest.raises(IntegrityError, match=rf"{TRANSLATIONS.name}\.csv {complaint}"):
        read_export(spark, str(tmp_path), TRANSLATIONS)


def test_multiline_file_does_not_prevent_splitting_other_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    export_dir = tmp_path / TRANSLATIONS.name
    export_dir.mkdir()
    (export_dir / "clean.csv").write_text("any,names\n" + "key,clean\n" * 1000)
    (export_dir / "with breaks.csv").write_text('any,names\nkey,"two\nlines"\n')
    result_df, count = read_export(spark, str(tmp_path), TRANSLATIONS)
    row_partitions = collect_tuples(
        result_df.selectExpr("product_category_name_english", "spark_partition_id()")
    )
    assert count == len(row_partitions) == 1001
    assert (
        len({partition_id for text, partition_id in row_partitions if text == "clean"})
        > 3
    )


def test_reload_overwrites_previous_load_unless_row_count_check_fails(spark, tmp_path):
    exports = write_exports(
        tmp_path / "exports",
        stg_category_translation=[("ã😀", ""), ("ã😀", "b"), (None, None)],
    )
    target = str(tmp_path / "staging")
    load_staging(spark, exports, target)
    column_stats = collect_tuples(
        load_staging(spark, exports, target, expected_rows={TRANSLATIONS.name: 3})
    )
    assert len(column_stats) == 45
    assert [row[2:] for row in column_stats if row[0] == TRANSLATIONS.name] == [
        (3, 2, 4),
        (3, 1, 1),
    ]
    assert {row[2:] for row in column_stats if row[0] != TRANSLATIONS.name} == {
        (0, 0, 0)
    }

    with pytest.raises(IntegrityError, match="should have 4 rows"):
        load_staging(spark, exports, target, expected_rows={TRANSLATIONS.name: 4})
    assert TableStore(spark, target).version == 2
