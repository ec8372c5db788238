import random

import pytest

from martwright.llm.jobs import URL_RULES
from martwright.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.llm.support import with_clashing_columns
from tests.support import sort_rows, collect_tuples


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "martwright.llm.url_filter.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(5)

    def make_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "é", "d"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3, 5)) for _ in range(60)
    ]
    url_parts = [make_host_and_path(5, 8) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = pages(
        spark, enumerate(f"http://{host}{path}?q=/x" for host, path in url_parts)
    )
    actual_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, RULES_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert sorted(collect_tuples(actual_df)) == expected
    assert len({row[3] for row in expected}) > 15


def test_handles_edge_case_urls_and_rules(spark):
    deep_path = "/en/" + "x/" * 100_000
    expected_by_url = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "HTTP://É.Example.NET/en/#/de/": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a?to=b://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
        f"http://example.net{deep_path}": (
            "example.net",
            deep_path,
            "example.net/en/",
            "allow",
        ),
    }
    incomplete_rules = [("block", "", ""), ("block", None, None), (None, "org", "")]
    rules_df = spark.createDataFrame(URL_RULES * 2 + incomplete_rules, RULES_SCHEMA)
    rows = [*enumerate(expected_by_url), (None, "http://example.net/EN/"), (0, None)]
    assert sort_rows(
        collect_tuples(apply_url_rules(pages(spark, rows), rules_df))
    ) == sort_rows((n, *expected_by_url[url]) for n, url in rows)
    assert {
        row[3:]
        for row in collect_tuples(
            apply_url_rules(pages(spark, rows), rules_df.limit(0))
        )
    } == {(None, "allow")}
    assert apply_url_rules(pages(spark, []), rules_df).count() == 0
