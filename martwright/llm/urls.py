"""Lenient URL parsing. Crawled URLs are often malformed, so these functions never reject their input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    when,
)

from martwright.llm.frames import ascii_lower

HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def surt_key(url: Column) -> Column:
    """Build a SURT key, reversing the host labels so that a site sorts together with its subdomains.

    ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``. Spaces and control characters become
    ``%20``. Input without ``://`` is treated as a path with no host, and null is treated as empty.
    """
    labels = split(regexp_replace(url_host(url), r"^www\.", ""), r"\.")
    path_and_query = when(
        url.contains("://"), concat(url_path(url), _extract_url_part(url, 3))
    ).otherwise(coalesce(url, lit("")))
    key = concat(
        array_join(reverse(labels), ","),
        lit(")/"),
        regexp_replace(path_and_query, "^/", ""),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, HOST_PATH_QUERY, group), lit(""))
