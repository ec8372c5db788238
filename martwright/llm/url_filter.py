"""Allow and block lists for URLs, applied by an equi-join however many rules there are.

A URL is expanded into the few *expressions* that a rule for it could be filed under: each suffix of its host
with each folder that its path lies in. URLs and rules meet on a short prefix of the expression's SHA-256. The
full digest then confirms a meeting, and the most specific rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    unhex,
    when,
)

from martwright.llm.frames import ascii_lower
from martwright.llm.urls import url_host, url_path
from martwright.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_RULE = 100


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """For each row: its id, the ``host`` and ``path`` of its ``url``, the deciding ``rule`` and the ``verdict``.

    A rule (verdict, host, path) fits its host and all subdomains if the URL's path starts with the rule's; a
    null path fits every path. The longest rule wins, then the one with the longer host, then ``block``. Without
    a rule that fits, ``rule`` is null and the verdict is ``default``: so too for a URL that is null or has no
    ``://``, whose host and path are empty. Rules without a host or a verdict are ignored, and repeated rules
    count once. Every row is judged, whether its id is null or repeated, and each address only once.
    """
    urls = pages.select(
        col(id_column).alias("id"),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    filed = _index_rules(rules, prefix_bytes)
    labels, folders, size = filed.agg(
        F.max(regexp_count("rule_host", lit(r"\.")) + 1),
        F.max(regexp_count("rule_path", lit("/"))),
        F.sum(octet_length("rule_host") + octet_length("rule_path") + BYTES_PER_RULE),
    ).first()
    if (size or 0) <= MAX_BROADCAST_BYTES:
        filed = broadcast(filed)

    rule = concat("rule_host", "rule_path")
    precedence = struct(
        length(rule), length("rule_host"), "verdict", rule.alias("rule")
    )
    # Written as an equality, the digest would become part of the join key, which is meant to stay short.
    decisions = (
        _explode_lookup_expressions(
            urls.select("host", "path").distinct(),
            labels or 1,
            folders or 0,
            prefix_bytes,
        )
        .join(filed, "prefix")
        .filter(startswith("digest", "rule_digest") & startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    return lookup(urls, decisions, ["host", "path"], "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Each rule under its host and the last whole folder of its path."""
    known = col("verdict").isin(ALLOW, BLOCK)
    usable = rules.filter("host != '' AND verdict IS NOT NULL").select(
        when(known, col("verdict"))
        .otherwise(raise_error("A verdict is allow or block."))
        .alias("verdict"),
        ascii_lower(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
    )
    digest = _digest(col("rule_host"), regexp_extract("rule_path", r"(?s)^.*/", 0))
    return usable.withColumns(
        {"rule_digest": digest, "prefix": substring(digest, 1, prefix_bytes)}
    )


def _explode_lookup_expressions(
    addresses: DataFrame, max_labels: int, max_folders: int, prefix_bytes: int
) -> DataFrame:
    """One row per host suffix and folder of each address, as deep as the deepest rule goes."""
    labels = f"least(regexp_count(host, '[.]') + 1, {max_labels})"
    folders = f"least(regexp_count(path, '/'), {max_folders})"
    suffixes = expr(
        f"transform(sequence(1, {labels}), n -> substring_index(host, '.', -n))"
    )
    prefixes = expr(
        f"transform(sequence(0, {folders}), n -> if(n = 0, '', substring_index(path, '/', n) || '/'))"
    )
    return (
        addresses.withColumn("suffix", explode(suffixes))
        .withColumn("folder", explode(prefixes))
        .select("host", "path", _digest(col("suffix"), col("folder")).alias("digest"))
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
    )


def _digest(host: Column, folder: Column) -> Column:
    return unhex(sha2(concat(host, folder), 256))
