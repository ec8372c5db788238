"""Helpers for building small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random

from pyspark.sql.functions import lit

VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in ("ka", "lo", "mi", "nu", "pe", "ri", "só", "tü")
    for suffix in range(60)
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "key count content length rank block fraction digest label kept row identity n_shingles signature text_hash"
    " graded findings spans host path rule verdict start ids stratum bucket text_sha256 keep_id row_hash peers"
).split()


def random_text(seed, num_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def corpus(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, with up to three partitions and extra clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )
