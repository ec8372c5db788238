import pytest

from martwright.llm.licences import fit_licence_model, scan_licences
from tests.llm.support import corpus, random_text
from tests.support import collect_tuples

# Held-out examples that do not appear in the training templates.
HELD_OUT = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "apache",
    "Our code is released under an MIT licence, so feel free.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and"
    " associated\n# documentation files (the Software), to deal in it.": "mit",
    "You can redistribute it under the terms of the GNU General Public License as published by the FSF.": "gpl",
    "You can redistribute it under the terms of the GNU Lesser General Public License, version 2.1.": "lgpl",
    "// SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by a reader, licensed under CC BY 2.0.": "cc-by",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "cc-by-sa",
    "LICENSED UNDER CC BY-NC 3.0!": "cc-by-nc",
    "Slides published under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "© 2021 Example Ltd. All Rights Reserved.": "proprietary",
    "Taxis must be licensed under city rules.": "unknown",
    "The patient was released under the care of a doctor from MIT.": "unknown",
    "We compared the GPL with the Apache License in class.": "unknown",
    "All rights of way are reserved for walkers.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    lines = [
        random_text(n, 30) if n % 10 else "Released under the MIT License."
        for n in range(300)
    ]
    return fit_licence_model(corpus(spark, enumerate([*lines, None])))


def test_classifies_held_out_statements_without_false_positives(spark, model):
    docs = corpus(
        spark,
        [
            (n, f"{random_text(n, 40)}.\n\n{text}\n{random_text(-n, 40)}")
            for n, text in enumerate(HELD_OUT)
        ],
    )
    predictions = scan_licences(docs, model).collect()
    assert dict(zip(HELD_OUT, (row.family for row in predictions))) == HELD_OUT
    assert {finding.line for row in predictions for finding in row.findings} == {3}
    assert all(row.probability > 0.5 for row in predictions if row.findings)


def test_prediction_requires_minimum_template_similarity(spark, model):
    docs = corpus(spark, [(1, "The GNU General Public License is long.")])
    assert scan_licences(docs, model, min_similarity=0).first().family == "gpl"
    assert scan_licences(docs, model).first().family == "unknown"


def test_scans_full_text_of_each_edge_case_row(spark, model):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, "\n\n"),
        (None, f"{notice}\n{notice}"),
        *[(3, f"{random_text(1, 9)}.\n" * 50_000 + notice)] * 2,
    ]
    actual = [
        (*row[:2], [f["line"] for f in row[3]])
        for row in collect_tuples(scan_licences(corpus(spark, rows), model))
    ]
    assert (
        actual
        == [(1, "unknown", []), (2, "unknown", []), (None, "proprietary", [1, 2])]
        + [(3, "proprietary", [50_001])] * 2
    )


def test_fits_custom_templates_with_empty_corpus(spark):
    empty_corpus = corpus(spark, [])
    model = fit_licence_model(
        empty_corpus, {"house": ["for use within the company only"]}
    )
    assert scan_licences(empty_corpus, model).count() == 0
    docs = corpus(spark, [(1, "Note: for use within the company only.")])
    assert scan_licences(docs, model).first().family == "house"
