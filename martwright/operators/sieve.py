"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join.

The filter is built from the join keys as a table of 64-bit words. It has at most ``WORDS`` rows regardless of the
key count, so it is always broadcast. There are no false negatives. The false positive rate is about 3% at four
million keys and grows beyond that, which adds work to the subsequent exact join but never changes its result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

WORDS = 2**19
# The low bits of a key's hash select the word. The six hash bits at each of these offsets select a bit within it.
BIT_OFFSETS = (32, 38, 44, 50)


def bloom_filter_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` on every key column (null-safe), plus any false positives."""
    return _apply_bloom_filter(rows, keys, "left_semi")


def bloom_filter_misses(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact complement of :func:`bloom_filter_matches`."""
    return _apply_bloom_filter(rows, keys, "left_anti")


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    dtypes = dict(rows.dtypes)
    word_index = f"pmod({key_hash}, {WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in BIT_OFFSETS
    )
    # Equal values only produce the same hash if they have the same data type.
    keys = keys.selectExpr(
        *(f"try_cast({name} AS {dtypes[name]}) AS {name}" for name in keys.columns)
    )
    bitset = keys.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({mask}) AS sieve_bits")
    )
    return rows.join(
        broadcast(bitset),
        expr(f"{word_index} = sieve_word AND (({mask}) & ~sieve_bits) = 0"),
        how,
    )
