"""Test the jobs on the sample corpus against reference SQL or independently computed values."""

import hashlib
import runpy
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from martwright.llm import jobs, statements
from tests.llm.support import corpus
from tests.support import assert_frames_equal, collect_tuples

JOB_SQL_CASES = [
    (jobs.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
    (jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    (jobs.url_verdicts, statements.URL_VERDICTS_SQL),
]


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def read_texts(folder, table, *columns):
    return dict(
        collect_tuples(
            pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
        )
    )


@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_CASES, ids=[job.__name__ for job, _ in JOB_SQL_CASES]
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    assert_frames_equal(job(spark, sample), connection.sql(statement).to_arrow_table())


def test_job_runs_from_cli(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "licence_families", sample, "--output", str(tmp_path / "families")],
    )
    runpy.run_module("martwright.llm", run_name="__main__")
    families = dict(
        collect_tuples(
            pq.read_table(tmp_path / "families", columns=["doc_id", "family"])
        )
    )
    mit_doc_ids = {
        doc_id
        for doc_id, text in read_texts(sample, "documents", "doc_id", "text").items()
        if "MIT License" in text
    }
    assert (
        mit_doc_ids
        and {doc_id for doc_id, family in families.items() if family == "mit"}
        == mit_doc_ids
    )


def test_shard_metadata_covers_all_documents(spark, sample):
    payloads = {
        doc_id: text.encode()
        for doc_id, text in read_texts(sample, "documents", "doc_id", "text").items()
    }
    actual = collect_tuples(jobs.mixture_shards(spark, sample))
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in payloads.items()
    )
    assert {row[4] for row in actual} == set(range(40))


def test_archive_round_trips_all_pages(spark, sample):
    sizes = {
        page_id: len(html.encode())
        for page_id, html in read_texts(sample, "pages", "page_id", "html").items()
    }
    assert sorted(
        row[:2] for row in collect_tuples(jobs.archived_pages(spark, sample))
    ) == sorted(sizes.items())


def test_flags_verbatim_contamination_with_few_extra_matches(spark, sample):
    docs = read_texts(sample, "documents", "doc_id", "text")
    items = read_texts(sample, "benchmark", "item_id", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }
    flagged_ids = {
        row[0]
        for row in collect_tuples(jobs.benchmark_contamination(spark, sample))
        if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_pii_spans_are_listed_and_hashed(spark, tmp_path):
    # The contact details are synthetic.
    rows = [(1, "😀 +1 555 010 0000, a@example.org"), (2, None)]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "phone:2:17,email:19:32"
    assert sorted(collect_tuples(jobs.personal_data_spans(spark, str(tmp_path)))) == [
        (
            1,
            1,
            0,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
