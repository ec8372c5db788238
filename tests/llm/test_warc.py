import base64
import gzip
import hashlib
import json

import pytest
from pyspark.errors import PythonException

from martwright.llm.warc import (
    find_captures,
    find_site_captures,
    read_records,
    write_archive,
)
from tests.llm.support import random_text, with_clashing_columns
from tests.support import sort_rows, collect_tuples

HOSTS = [
    "example.com",
    "www.example.com",
    "a.example.com",
    "example-a.com",
    "example.org",
    "hot.example.net",
]
PAGES = [
    (
        n,
        f"http://{HOSTS[n % 6]}/{n % 6 != 5 and n}",
        "copy" if n % 3 == 0 else random_text(n, 20),
    )
    for n in range(120)
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


def reference_warc_records(rows, min_bytes=0):
    for page_id, url, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        response_id = (
            max(same_payload_ids, default=None)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, url, *type_and_reference, base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), payload


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_archive(pages(spark, PAGES), str(archive_dir), lines_per_block=4)
    return archive_dir


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no scheme", "é"),
        (4, "http://a/ b\r\nX: y\u2028é", "é"),
    ]
    rows += [
        (5, "x://", forged_record),
        (None, "http://a/", forged_record),
        (None, None, "alone"),
    ]
    rows += [(6, "http://a/" + "x" * 99_000, "y" * 3_000_000)] * 2
    write_archive(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=min_bytes, file_bytes=1
    )
    records_df = read_records(
        find_captures(pages(spark, rows), str(tmp_path)), str(tmp_path)
    )
    assert sort_rows(collect_tuples(records_df)) == sort_rows(
        reference_warc_records(rows, min_bytes)
    )


def test_url_lookup_returns_all_captures_and_resolves_revisits(spark, archive):
    lookup_urls = [
        "https://WWW.example.com/6#top",
        "http://hot.example.net/False",
        "http://example.com/",
        "zzz://zzz",
    ]
    records_df = read_records(
        find_captures(
            spark.createDataFrame(lookup_urls, "string").toDF("url"), str(archive)
        ),
        str(archive),
    )
    assert sorted(collect_tuples(records_df)) == [
        row for row in reference_warc_records(PAGES) if row[0] == 6 or row[0] % 6 == 5
    ]


def test_site_lookup_returns_captures_for_domain_and_subdomains(spark, archive):
    captures_df = find_site_captures(
        spark.createDataFrame([("example.com",), (None,)], "host string"), str(archive)
    )
    assert sorted(row.url for row in captures_df.collect()) == sorted(
        url for n, url, _ in PAGES if n % 6 < 3
    )


def test_archive_files_are_gzip_in_standard_warc_and_cdxj_formats(archive):
    shards = json.loads((archive / "index" / "manifest.json").read_text())
    lines = [
        line
        for *_, shard in shards
        for line in gzip.open(archive / "index" / f"{shard}.cdxj.gz", "rt")
    ]
    keys = [line.split()[0] for line in lines]
    assert (
        keys == sorted(keys) and len(keys) == len(PAGES) and keys[0] == "com,example)/0"
    )

    records = []
    for path in (archive / "records").iterdir():
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                records.append(
                    dict(
                        line.decode().strip().split(": ", 1)
                        for line in iter(stream.readline, b"\r\n")
                    )
                )
                assert stream.read(int(records[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    records_by_id = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] != "warcinfo"
    }
    assert len(records_by_id) == len(PAGES)
    assert {
        records_by_id[r["WARC-Refers-To"]]["WARC-Page-ID"]
        for r in records
        if r["WARC-Type"] == "revisit"
    } == {"117"}


def test_payload_digest_mismatch_raises(spark, archive):
    captures_df = find_captures(pages(spark, PAGES), str(archive))
    unresolved_df = captures_df.selectExpr(
        "* EXCEPT (original)", "if(false, original, NULL) AS original"
    )
    with pytest.raises(PythonException, match="digest"):
        read_records(unresolved_df, str(archive)).collect()


def test_empty_archive_returns_no_records_and_is_not_overwritten(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert (
        read_records(
            find_captures(pages(spark, PAGES), str(tmp_path)), str(tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(tmp_path))
