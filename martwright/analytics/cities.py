"""Resolve city spelling variants to a canonical name.

Each spelling is first normalised to a *name* by folding case and removing accents and punctuation, keeping all
words. Zip prefixes then distinguish real cities from typos. A name is *established* if enough of its rows fall in
prefixes where it is the most frequent name. Established names are never merged, however similar they are. Any other
name maps to a much more frequent established name in its state if it is one typo away, or if it is the most
frequent name of its own prefix followed by a suffix such as a district or a note.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    nullif,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from martwright.functions.parsing import is_non_empty, read_text
from martwright.functions.text import fold_case_and_accents
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.joins import lookup
from martwright.operators.summaries import union_by_name
from martwright.schemas import CUSTOMERS, GEOLOCATION, SELLERS
from martwright.sources.scratch import materialize

# Exports with a city column, keyed by their column name prefix.
CITY_EXPORTS = {"customer": CUSTOMERS, "seller": SELLERS, "geolocation": GEOLOCATION}

MIN_TOP_NAME_SHARE = 1 / 3
MIN_FREQUENCY_RATIO = 3
# Without a shared zip prefix to support a match, one typo may be at most this fraction of the name's length.
MAX_UNSUPPORTED_TYPO_SHARE = 0.2


def city_name_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Map every staged pair of ``state`` and ``city`` to a ``resolved_state`` and ``resolved_city``.

    The resolved city is the most frequent spelling of the name. ``method`` records how it was resolved:
    ``unchanged``, ``normalised``, ``misspelling``, or ``district`` for appended words. Row counts are reported
    per export.
    """
    spelling_counts = materialize(_count_city_spellings(open_warehouse(spark, source)))
    top_names = _get_top_name_per_prefix(spelling_counts)
    top_name_counts = (
        top_names.groupBy("target_region", "target")
        .sum("rows")
        .toDF("region", "name", "led")
    )
    names = materialize(
        spelling_counts.groupBy("region", "name")
        .agg(F.sum("rows").alias("name_rows"))
        .join(top_name_counts, ["region", "name"], "left")
        .withColumn(
            "is_established",
            coalesce("led", lit(0)) >= MIN_TOP_NAME_SHARE * col("name_rows"),
        )
    )

    corrections = (
        union_by_name(
            [
                _find_typos(names),
                _find_top_name_variants(spelling_counts, top_names.drop("rows"), names),
            ]
        )
        .filter(f"target_rows >= {MIN_FREQUENCY_RATIO} * name_rows")
        .groupBy("region", "name")
        .agg(
            F.max(
                struct(
                    "shared_rows", "target_rows", "target_region", "target", "method"
                )
            ).alias("correction")
        )
    )
    export_counts = (
        F.sum(f"{prefix}_rows").alias(f"{prefix}_rows") for prefix in CITY_EXPORTS
    )
    spellings = spelling_counts.groupBy("state", "city", "region", "name").agg(
        *export_counts
    )
    corrected = lookup(spellings, corrections, ["region", "name"], "left")
    corrected = corrected.withColumn("name", coalesce("correction.target", "name"))
    return lookup(
        corrected, _get_most_common_spellings(spelling_counts), "name"
    ).selectExpr(
        "state",
        "city",
        "nullif(coalesce(correction.target_region, region), '') AS resolved_state",
        "resolved_city",
        "coalesce(correction.method, if(city = resolved_city, 'unchanged', 'normalised')) AS method",
        *(f"{prefix}_rows" for prefix in CITY_EXPORTS),
    )


def _count_city_spellings(warehouse: Warehouse) -> DataFrame:
    """Count staged rows by state, spelling and zip prefix, so normalisation runs only once per group."""
    locations = union_by_name(
        warehouse.staging[export]
        .filter(is_non_empty(f"{prefix}_city"))
        .select(
            lit(prefix).alias("party"),
            *(
                read_text(f"{prefix}_{column}").alias(column)
                for column in ("state", "city", "zip_code_prefix")
            ),
        )
        for prefix, export in CITY_EXPORTS.items()
    )
    export_counts = (
        expr(f"count_if(party = '{prefix}') AS {prefix}_rows")
        for prefix in CITY_EXPORTS
    )
    return (
        locations.groupBy("state", "city", "zip_code_prefix")
        .agg(count("*").alias("rows"), *export_counts)
        .withColumns(
            {
                "name": _normalise_text("city"),
                "region": coalesce(upper(_normalise_text("state")), lit("")),
            }
        )
    )


def _normalise_text(column: str) -> Column:
    """Lowercase a column and strip accents and punctuation, keeping all words."""
    normalised = trim(
        regexp_replace(fold_case_and_accents(column), r"[^\p{L}\p{N}]+", " ")
    )
    return coalesce(nullif(normalised, lit("")), column)


def _deletion_variants_sql(column: str) -> str:
    """Build SQL for an array of a name and its single-character deletions. Names one typo apart share a variant."""
    return f"transform(sequence(1, length({column}) + 1), at -> overlay({column} PLACING '' FROM at FOR 1))"


def _get_top_name_per_prefix(spelling_counts: DataFrame) -> DataFrame:
    """Return the most frequent state and name per zip prefix, with its row count. Ties go to the shorter name."""
    return (
        spelling_counts.filter("zip_code_prefix IS NOT NULL")
        .groupBy("zip_code_prefix", "region", "name")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("zip_code_prefix")
        .agg(F.max(struct("rows", -length("name"), "region", "name")).alias("top"))
        .selectExpr(
            "zip_code_prefix",
            "top.region AS target_region",
            "top.name AS target",
            "top.rows",
        )
    )


def _find_typos(names: DataFrame) -> DataFrame:
    """Find unestablished names that are one typo away from an established name in the same state.

    Deletion variants serve as the join key. Only the most frequent established name per variant can be chosen,
    so it is selected before the join, which avoids pairwise comparison.
    """
    eligible_names = names.filter(1 / length("name") <= MAX_UNSUPPORTED_TYPO_SHARE)
    variants = eligible_names.selectExpr(
        "*", f"explode({_deletion_variants_sql('name')}) AS form"
    )
    targets = (
        variants.filter("is_established")
        .groupBy("region", "form")
        .agg(F.max(struct("name_rows", "name")).alias("top"))
        .selectExpr(
            "region",
            "form",
            "region AS target_region",
            "top.name AS target",
            "top.name_rows AS target_rows",
        )
    )
    typos = lookup(variants.filter("NOT is_established"), targets, ["region", "form"])
    return typos.withColumns({"method": lit("misspelling"), "shared_rows": lit(0)})


def _find_top_name_variants(
    spelling_counts: DataFrame, top_names: DataFrame, names: DataFrame
) -> DataFrame:
    """Find unestablished names of any length that misspell or add a suffix to their zip prefix's most frequent name.

    ``shared_rows`` counts the variant's rows in those prefixes. The state may also be missing or have a suffix.
    """
    variants = (
        lookup(spelling_counts, top_names, "zip_code_prefix")
        .filter("region = '' OR startswith(region || ' ', target_region || ' ')")
        .groupBy("region", "name", "target_region", "target")
        .agg(F.sum("rows").alias("shared_rows"))
    )
    has_suffix = expr("startswith(name, target || ' ')")
    is_typo = expr(
        f"arrays_overlap({_deletion_variants_sql('name')}, {_deletion_variants_sql('target')})"
    )
    method = when(has_suffix, "district").when(
        col("name") != col("target"), "misspelling"
    )
    variants = lookup(
        variants, names.filter("NOT is_established"), ["region", "name"]
    ).filter(has_suffix | is_typo)
    targets = names.filter("is_established").selectExpr(
        "region AS target_region", "name AS target", "name_rows AS target_rows"
    )
    return lookup(variants, targets, ["target_region", "target"]).withColumn(
        "method", method
    )


def _get_most_common_spellings(spelling_counts: DataFrame) -> DataFrame:
    spellings = spelling_counts.groupBy("name", trim("city").alias("spelling")).agg(
        F.sum("rows").alias("rows")
    )
    return spellings.groupBy("name").agg(
        max_by("spelling", struct("rows", "spelling")).alias("resolved_city")
    )
