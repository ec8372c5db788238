"""Text normalisation for case- and accent-insensitive comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)


def fold_case_and_accents(column: Column | str) -> Column:
    """Lowercase a string and strip its accents, handling both precomposed characters and combining marks."""
    accented, unaccented = _build_accent_mapping()
    lowercased = lower(column)
    normalised = regexp_replace(
        translate(lowercased, accented, unaccented), r"\p{M}", ""
    )
    is_ascii = octet_length(column) == length(column)
    return when(is_ascii, lowercased).otherwise(normalised)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return aligned strings for ``translate``: characters that decompose into a base plus marks, and their bases."""
    base_by_character = {}
    for character in map(chr, range(0x80, 0xD800)):
        if unicodedata.decomposition(character) and not character.isupper():
            base, *marks = unicodedata.normalize("NFD", character)
            if marks and all(
                unicodedata.category(mark).startswith("M") for mark in marks
            ):
                base_by_character[character] = base
    return "".join(base_by_character), "".join(base_by_character.values())
