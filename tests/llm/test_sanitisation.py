"""Tests for PII sanitisation. All addresses, card numbers and names are synthetic."""

import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.identifiers import find_identifiers
from martwright.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import corpus, random_text
from tests.support import sort_rows, collect_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(d * (1 + position % 2), 10))
            for position, d in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.+- (é😀0",
    "b.c",
    "256",
    "0255",
    "1.2.",
    "4111 1111 1111 1111",
    "+1 (555) 010-0000",
    "x@y.z",
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [mention[:3] for mention in find_identifiers(text)] == expected


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark):
    texts = [
        f"Write to Quillon Zybart of Thornby, q@example.org, about the {n} plans. Zybart!"
        for n in range(4)
    ]
    texts += [
        "Thornby is a town.",
        *(f"Write to the town of {n} about quiet plans." for n in range(300)),
    ]
    texts += [f"Nightjar Syndrome is helped by velocitol {n}." for n in range(3)] + [
        "is helped by"
    ] * 40
    policy = SanitisationPolicy(
        protected=("nightjar syndrome",), broader={"thornby": "town"}
    )
    actual = {
        row.doc_id: row
        for row in sanitise(corpus(spark, enumerate(texts)), policy).collect()
    }
    assert (
        actual[0].text
        == "Write to qu* [REMOVED] of town, [EMAIL], about the 0 plans. [REMOVED]!"
    )
    assert [texts[0][span.start : span.end] for span in actual[0].spans][2:] == [
        "Thornby",
        "q@example.org",
        "Zybart",
    ]
    assert actual[305].text == "[PROTECTED] is helped by [REMOVED] 0."
    assert all(
        actual[n].text == texts[n] and not actual[n].spans for n in range(4, 305)
    )


def test_rare_name_is_removed_after_single_cooccurrence_with_identifier(spark):
    texts = [
        "Write to Zybart at q@example.org.",
        "Write to Vexmoor at v@example.org.",
        "Write to v@example.org.",
    ]
    texts += ["Write to us at home."] * 100
    actual = {
        row.doc_id: row.text
        for row in sanitise(corpus(spark, enumerate(texts))).collect()
    }
    assert actual[0] == actual[1] == "Write to [REMOVED] at [EMAIL]."
    assert actual[2] == "Write to [EMAIL]."


def test_cooccurrence_is_counted_regardless_of_term_position(spark):
    body = "plain words " * 500
    texts = [f"Zybart {body}q@example.org"] * 2
    texts += ["Vexmoor v@example.org", *[f"v@example.org {body}Vexmoor"] * 4]
    texts += ["Juxley juxley@example.org", *["juxley@example.org"] * 4]
    texts += ["plain words"] * 100
    actual = {
        row.doc_id: row.text
        for row in sanitise(corpus(spark, enumerate(texts))).collect()
    }
    assert [actual[n].replace(body, "... ") for n in (0, 2, 3, 7)] == [
        "[REMOVED] ... [EMAIL]",
        "[REMOVED] [EMAIL]",
        "[EMAIL] ... [REMOVED]",
        "[REMOVED] [EMAIL]",
    ]


def test_document_frequency_includes_words_concatenated_with_identifiers(spark):
    texts = ["Zybart10.0.1.1", *(f"host10.0.0.{n}" for n in range(100))]
    text_counts = Counter(
        row.text for row in sanitise(corpus(spark, enumerate(texts))).collect()
    )
    assert text_counts == {"[REMOVED][IP]": 1, "host[IP]": 100}


def test_long_address_list_is_scored_without_truncation(spark):
    address_list = " ".join(f"Zybart{n} member{n}@example.org" for n in range(2000))
    texts = [
        f"Vexmoor {address_list}",
        *["Vexmoor member7@example.org"] * 9,
        *["plain words"] * 100,
    ]
    actual = {
        row.doc_id: row.text
        for row in sanitise(corpus(spark, enumerate(texts))).collect()
    }
    # Vexmoor is too frequent to disclose any address except the one it repeatedly co-occurs with.
    assert Counter(actual[0].split()) == {"[REMOVED]": 2001, "[EMAIL]": 2000}


def test_flagged_terms_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("martwright.llm.frames.MAX_BROADCAST_ROWS", 0)
    doc_terms = [
        f"{random_text(n % 9, 3) if n % 3 == 0 else ''} {random_text(100 + n, 14)}".split()
        for n in range(300)
    ]
    entities = {n: f"10.0.0.{n % 9 * (n % 2)}" for n in range(0, 300, 3)}
    entity_doc_freq = Counter(entities.values())
    term_doc_freq = Counter(term for terms in doc_terms for term in set(terms))
    cooccurrences = Counter(
        (entity, term) for n, entity in entities.items() for term in set(doc_terms[n])
    )

    def is_disclosive(entity, term):
        pair_count = cooccurrences[entity, term]
        information_content = math.log(300 / entity_doc_freq[entity])
        return (
            information_content + math.log(pair_count / term_doc_freq[term])
            >= 0.55 * information_content
        )

    texts = [
        " ".join([entities.get(n, ""), *terms]) for n, terms in enumerate(doc_terms)
    ]
    policy = SanitisationPolicy(max_disclosure=0.55)
    rows = sanitise(corpus(spark, enumerate(texts)), policy).collect()
    flagged_terms = {
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans[1:]
    }
    assert flagged_terms == {
        (n, term)
        for n, entity in entities.items()
        for term in doc_terms[n]
        if is_disclosive(entity, term)
    }
    assert 30 < len(flagged_terms) < 600


def test_edge_case_rows_are_sanitised_individually_without_truncation(spark):
    long_prefix = f"{'a' * 500_000} {'7' * 500_000}.1.2.3 😀 "
    rows = [
        (1, None),
        (2, ""),
        (None, "1.2.3.4@example.org"),
        *[(3, f"{long_prefix}b@example.org")] * 2,
    ]
    actual = [
        (*row[:2], [tuple(span.values()) for span in row[2]])
        for row in collect_tuples(sanitise(corpus(spark, rows)))
    ]
    # The two long words only ever co-occur with the address, so they disclose it.
    expected_spans = [
        ("removed", 0, 500_000),
        ("removed", 500_001, 1_000_001),
        ("email", len(long_prefix), len(long_prefix) + 13),
    ]
    assert sort_rows(actual) == [
        (None, "[EMAIL]", [("email", 0, 19), ("ip", 0, 7)]),
        (1, "", []),
        (2, "", []),
        *[(3, "[REMOVED] [REMOVED].1.2.3 😀 [EMAIL]", expected_spans)] * 2,
    ]
    assert sanitise(corpus(spark, [])).count() == 0


def test_entity_in_every_document_does_not_flag_cooccurring_terms(spark):
    sanitised_df = sanitise(corpus(spark, [(n, "ask a@example.org") for n in range(5)]))
    assert {row.text for row in sanitised_df.collect()} == {"ask [EMAIL]"}
