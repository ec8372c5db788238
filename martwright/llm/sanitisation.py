"""Redact personal data (PII) and the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an email address is not enough if its owner's rare surname remains in the text. An entity that occurs in a
fraction p of the documents has information content ``-log p``, and the amount a term discloses is their pointwise
mutual information (PMI). Both are estimated from the whole corpus. A term that reaches the disclosure threshold is
generalised, or removed if its generalisation also reaches the threshold.

Most identifiers occur in a single document. Their PMI with a term then equals the term's own information content,
so a single co-occurrence flags a rare word but never a common one.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    exp,
    explode,
    lit,
    log,
    xxhash64,
)

from martwright.llm.frames import select_id_and_text, materialize_result
from martwright.llm.identifiers import PREFILTER_PATTERN, Mention, find_identifiers
from martwright.llm.words import (
    UNSPACED_CHARACTER,
    hash_strings,
    extract_normalised_words,
    iter_text_slices,
)
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"
# Matches the same words as ``extract_normalised_words``; used when their offsets are needed.
TERM_PATTERN = regex.compile(rf"(?V1)[[\pL\pM\pN]--{UNSPACED_CHARACTER}]+|[\pL\pM\pN]")
STEM_LENGTH = 2

SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
HASHES = pa.list_(pa.int64())


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration of the protected entities, term generalisations and disclosure threshold.

    Entities are all detected identifiers plus the ``protected`` phrases, matched case-insensitively. A term
    co-occurs with an entity if it appears anywhere in the same document. It is revealing if it discloses at least
    the fraction ``max_disclosure`` of the entity's information content, however rarely they co-occur. ``broader``
    maps lowercase terms to their generalisations; any other term is generalised to its prefix.
    """

    protected: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.8

    def mentions(self, texts: pa.Array) -> dict[int, list[Mention]]:
        """Return entity mentions keyed by row index, omitting texts that have none."""
        phrases = [phrase for phrase in self.protected if phrase]
        pattern = (
            regex.compile(r"(?i)(?<!\w)\L<phrases>(?!\w)", phrases=phrases)
            if phrases
            else None
        )
        is_candidate = pc.match_substring_regex(
            texts, "" if pattern else PREFILTER_PATTERN
        )
        mentions_by_row = {}
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row].as_py()
            protected = (
                (
                    Mention(PROTECTED, *m.span(), m[0].lower())
                    for m in pattern.finditer(text)
                )
                if pattern
                else ()
            )
            if mentions := [*find_identifiers(text), *protected]:
                mentions_by_row[row] = mentions
        return mentions_by_row

    def generalise(self, terms: pa.Array) -> pa.Array:
        """Return each term's generalisation. Unmapped terms too short to mask with a prefix are left unchanged."""
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), "*", ""
        )
        originals, replacements = (
            pa.array(list(items), pa.string())
            for items in (self.broader, self.broader.values())
        )
        fallback = pc.if_else(
            pc.greater(pc.utf8_length(terms), 2 * STEM_LENGTH), stems, terms
        )
        return pc.coalesce(replacements.take(pc.index_in(terms, originals)), fallback)


def sanitise(
    docs_df: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the changed ``spans`` (kind, start, end) for each row.

    Spans are code point offsets into the original text, ordered by start and then, for identifiers, by kind. Each
    entity is replaced by its kind in brackets, such as ``[EMAIL]``. Terms that reveal it are ``generalised`` or
    ``removed`` throughout that document. Documents without entities are unchanged, and null text becomes empty.
    Every row is counted and returned, including those with null or duplicate ids.
    """
    texts_df = select_id_and_text(docs_df)

    def redact_documents() -> DataFrame:
        schema = "doc_id long, text string, entities array<long>, terms array<long>, joined array<long>"
        pii_df = texts_df.mapInArrow(
            lambda batches: _extract_entities_and_terms(batches, policy), schema
        )
        pii_df = materialize(pii_df.withColumn("row_hash", xxhash64("doc_id", "text")))
        revealing_df = _find_revealing_terms(pii_df, texts_df, policy)
        annotated_df = lookup(
            pii_df.select("doc_id", "text", "row_hash"),
            revealing_df,
            "row_hash",
            "left",
        )
        schema = f"doc_id long, text string, spans {SPANS_TYPE}"
        return annotated_df.mapInArrow(
            lambda batches: _rewrite(batches, policy), schema
        )

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(np.arange(len(texts)), list(policy.mentions(texts)), invert=True)
        )

    clean_df = texts_df.filter(is_clean("text")).withColumn(
        "spans", array().cast(SPANS_TYPE)
    )
    return materialize_result(docs_df.sparkSession, redact_documents).unionByName(
        clean_df
    )


def _find_revealing_terms(
    pii_df: DataFrame, texts_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the hashes of the ``revealing`` terms and generalisations for each ``row_hash``.

    A co-occurrence count cannot exceed the entity's document frequency. A term whose document frequency is above
    the entity's ``ceiling`` cannot reach the disclosure threshold even then, so it is pruned before pairing.
    """
    information = log(texts_df.count() / col("with_entity"))
    max_frequency = ceil(
        col("with_entity") * exp((1 - policy.max_disclosure) * information)
    )
    entities_df = materialize(
        _explode_entities(pii_df)
        .filter(information > 0)
        .withColumn("ceiling", max_frequency)
    )
    ceilings_df = entities_df.groupBy("row_hash").agg(F.max("ceiling").alias("ceiling"))
    terms_df = lookup(pii_df, ceilings_df, "row_hash").select(
        "row_hash", "ceiling", explode("terms").alias("term")
    )

    counts_df = texts_df.select("text").mapInArrow(
        lambda batches: _count_document_frequencies(batches, policy),
        "term long, count long",
    )
    adjoining_df = pii_df.select(explode("joined").alias("term"), lit(1).alias("count"))
    frequencies_df = (
        counts_df.unionByName(adjoining_df)
        .groupBy("term")
        .agg(F.sum("count").alias("with_term"))
    )

    is_rare = col("with_term") <= col("ceiling")
    rare_terms_df = (
        lookup(terms_df, frequencies_df, "term").filter(is_rare).drop("ceiling")
    )
    candidates_df = materialize(
        rare_terms_df.join(entities_df, "row_hash").filter(is_rare).drop("ceiling")
    )

    pairs_df = candidates_df.groupBy("entity", "with_entity", "term", "with_term").agg(
        count("*").alias("together")
    )
    pmi = information + log(col("together") / col("with_term"))
    revealing_pairs_df = pairs_df.filter(pmi >= policy.max_disclosure * information)
    matched_df = candidates_df.join(revealing_pairs_df, ["entity", "term"], "left_semi")
    return matched_df.groupBy("row_hash").agg(collect_set("term").alias("revealing"))


def _explode_entities(pii_df: DataFrame) -> DataFrame:
    """Return one row per (``row_hash``, ``entity``), with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same rows are disclosed by the same terms, so only one representative is
    kept. A list of thousands of addresses then produces no more pairs than a single address.
    """
    exploded_df = pii_df.select("row_hash", explode("entities").alias("entity"))
    fingerprint = F.sum(col("row_hash").cast("decimal(38, 0)"))
    entities_df = exploded_df.groupBy("entity").agg(
        count("*").alias("with_entity"), fingerprint.alias("fingerprint")
    )
    representatives_df = entities_df.groupBy("with_entity", "fingerprint").agg(
        F.min("entity").alias("entity")
    )
    return lookup(
        exploded_df, representatives_df.drop("fingerprint"), "entity"
    ).distinct()


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return hash_strings(terms).view(np.int64)


def _find_non_entity_terms(
    text: str, mentions: list[Mention]
) -> tuple[list[tuple[int, int]], pa.Array]:
    """Return the spans and lowercase forms of the terms outside all entity mentions."""
    parts, cursor = [], 0
    for _, start, end, _ in sorted(mentions, key=lambda mention: mention.start):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    matches = list(TERM_PATTERN.finditer("".join(parts) + text[cursor:]))
    return [m.span() for m in matches], pc.utf8_lower(
        pa.array([m[0] for m in matches], pa.string())
    )


def _hash_with_generalisations(
    terms: pa.Array, policy: SanitisationPolicy
) -> np.ndarray:
    """Return the distinct hashes of the terms and their generalisations."""
    unique_terms = terms.unique()
    return _hash_terms(
        pa.concat_arrays([unique_terms, policy.generalise(unique_terms)]).unique()
    )


def _extract_entities_and_terms(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield rows containing entities, with hashes of their distinct ``entities`` and ``terms``.

    The terms include generalisations, and also words inside entities because those count towards document
    frequency too. Terms that adjoin an entity with no separator are also listed in ``joined``, because
    ``_count_document_frequencies`` misses them.
    """
    for batch in iter_text_slices(batches):
        mentions_by_row = policy.mentions(batch["text"])
        columns = {"entities": [], "terms": [], "joined": []}
        if not mentions_by_row:
            continue
        pii_batch = batch.take(pa.array(list(mentions_by_row), pa.int64()))
        words = extract_normalised_words(pii_batch["text"])
        for text, mentions, codes in zip(
            pii_batch["text"],
            mentions_by_row.values(),
            np.split(words.codes, words.bounds[1:-1]),
        ):
            full_text_hashes = _hash_with_generalisations(
                words.spellings.take(codes), policy
            )
            non_entity_hashes = _hash_with_generalisations(
                _find_non_entity_terms(text.as_py(), mentions)[1], policy
            )
            entity_keys = pa.array(
                [f"{mention.kind} {mention.value}" for mention in mentions]
            )
            columns["entities"].append(_hash_terms(entity_keys.unique()))
            columns["terms"].append(np.union1d(full_text_hashes, non_entity_hashes))
            columns["joined"].append(np.setdiff1d(non_entity_hashes, full_text_hashes))
        for name, values in columns.items():
            pii_batch = pii_batch.append_column(name, pa.array(values, HASHES))
        yield pii_batch


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Count the texts in each slice that contain each term, either directly or as another term's generalisation."""
    for batch in iter_text_slices(batches):
        words = extract_normalised_words(batch["text"])
        terms = pa.concat_arrays(
            [words.spellings, policy.generalise(words.spellings)]
        ).dictionary_encode()
        codes = terms.indices.to_numpy().reshape(2, len(words.spellings))
        vocab_size = len(terms.dictionary)
        doc_term_keys, _ = np.unique(
            words.owners() * vocab_size + codes[:, words.codes], return_counts=True
        )
        counts = np.bincount(doc_term_keys % max(vocab_size, 1), minlength=vocab_size)
        yield pa.record_batch({"term": _hash_terms(terms.dictionary), "count": counts})


def _rewrite(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        texts, spans = [], []
        for row, mentions in policy.mentions(batch["text"]).items():
            text = batch["text"][row].as_py()
            revealing_hashes = batch["revealing"][row].as_py()
            replacements = [
                mention._replace(value=f"[{mention.kind.upper()}]")
                for mention in mentions
            ]
            replacements += (
                _build_term_replacements(text, mentions, revealing_hashes, policy)
                if revealing_hashes
                else []
            )
            replacements.sort(key=lambda replacement: replacement.start)
            texts.append(_apply_replacements(text, replacements))
            spans.append([replacement[:3] for replacement in replacements])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": texts, "spans": pa.array(spans, SPANS)}
        )


def _build_term_replacements(
    text: str,
    mentions: list[Mention],
    revealing_hashes: list[int],
    policy: SanitisationPolicy,
) -> list[Mention]:
    spans, terms = _find_non_entity_terms(text, mentions)
    indices = np.flatnonzero(np.isin(_hash_terms(terms), revealing_hashes))
    generalised = policy.generalise(terms.take(indices))
    return [
        (
            Mention(REMOVED, *spans[i], "[REMOVED]")
            if is_revealing
            else Mention(GENERALISED, *spans[i], term)
        )
        for i, term, is_revealing in zip(
            indices,
            generalised.to_pylist(),
            np.isin(_hash_terms(generalised), revealing_hashes),
        )
    ]


def _apply_replacements(text: str, replacements: list[Mention]) -> str:
    """Replace each span with its value. Overlapping spans are merged and take the first span's value."""
    parts, cursor = [], 0
    for _, start, end, value in replacements:
        if start >= cursor:
            parts += [text[cursor:start], value]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
