"""Test license detection on statements held out from the model's training data."""

import re
from pathlib import Path

import numpy as np
import pytest

from slicewright.llm import license_model, licenses, queries
from slicewright.llm.license_texts import FAMILIES, UNKNOWN
from tests.compare import assert_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose, read_stored_rows

# Synthetic statements with fictional copyright holders, mapped to the expected license family.
STATEMENTS = {
    "Our code is offered to you under the MIT license, have fun.": "MIT",
    "Copyright 1999 Ada Example. All rights reserved. Provided under the Apache License 2.0.": "Apache",
    "# it under the terms of the GNU General\n# Public License as published by the FSF": "GPL",
    "The library comes under the GNU Lesser General Public License v2.1.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    " that the following conditions\nare met:": "BSD",
    "Photo by a friend, CC BY-SA 2.5.": "CC-BY-SA",
    "Shared as CC BY-NC-ND 3.0.": "CC-BY-NC",
    "Figures: CC BY 4.0.": "CC-BY",
    "© 2031 Example Corp. ALL RIGHTS RESERVED.": "proprietary",
    "Er kam mit dem Zug und mit seiner Schwester.": UNKNOWN,
    "You need a fishing license, says the general manager.": UNKNOWN,
    "Apache helicopters were shown to the public.": UNKNOWN,
    "Licensed under the Imaginary Sharing License.": UNKNOWN,
    "This code is released under GPLv3.": "GPL",
    "This project is not licensed under the MIT License.": UNKNOWN,
    "A friend of mine keeps telling me how short the MIT License is.": UNKNOWN,
}
# Synthetic templates held out from training, mapped to whether they grant the license.
STATEMENT_TEMPLATES = {
    "Everything here comes under the {}.": True,
    "The firmware is offered under the terms of the {}.": True,
    "Feel free to reuse these slides, they are licensed under {}.": True,
    "Source and binaries: {}": True,
    "The authors have released their dataset under the {} for everyone.": True,
    "Our logo is not distributed under the {}.": False,
    "The manual was never licensed under {}.": False,
    "Lawyers still disagree on how the {} treats plugins.": False,
    "Chapter four explains why the {} became so common.": False,
    "Is the {} any good for a game?": False,
}
# Public license texts installed on many systems, mapped to families by filename prefix.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_FAMILIES = {
    name: name for name in "Apache Artistic BSD GFDL GPL LGPL MPL".split()
} | {"CC0": "public-domain"}
SAMPLE_TABLE_LICENSES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


def predict(paragraph: str) -> list[tuple]:
    """Classify a paragraph, returning ``(family, probability, template_share, n_matched, confirmed)`` tuples."""
    model = license_model.standard_model()
    ngrams = license_model.ngrams(paragraph)
    if not (
        feature_ids := {n for n, ngram in enumerate(model.features) if ngram in ngrams}
    ):
        return []
    length_bucket = min(
        int(np.log2(len(license_model.tokenize_words(paragraph)))), len(model.bias) - 1
    )
    probs = 1 / (
        1
        + np.exp(
            -model.bias[length_bucket]
            - model.weights[sorted(feature_ids)].sum(axis=0) / len(feature_ids) ** 0.5
        )
    )
    predictions = []
    for family, prob in zip(model.families, (probs[0] * probs[1:]).tolist()):
        if prob >= 0.5:
            overlaps = [
                (n := len(feature_ids.intersection(template)), n / len(template))
                for template in model.templates[family]
            ]
            n_matched = max(
                (n for n, coverage in overlaps if coverage >= 0.8), default=0
            )
            predictions.append(
                (
                    family,
                    prob,
                    max(coverage for _, coverage in overlaps),
                    n_matched,
                    n_matched > 0,
                )
            )
    return predictions or [
        (UNKNOWN, float(1 - probs[0] * (1 - np.prod(1 - probs[1:]))), 0.0, 0, False)
    ]


def test_detects_license_statements_within_documents(spark):
    statement_rows = [
        (100 + n, f"{generate_prose(n, 50)}.\n{text}\n\n{generate_prose(n, 9)}")
        for n, text in enumerate(STATEMENTS)
    ]
    rows = edge_case_rows(generate_prose(1, 30_000))
    result = licenses.scan(
        documents(
            spark,
            [*rows, *statement_rows, statement_rows[0], (None, statement_rows[0][1])],
        )
    ).toArrow()
    expected = [
        *((i, UNKNOWN) for i, _ in rows),
        *enumerate(STATEMENTS.values(), 100),
        (100, "MIT"),
        (None, "MIT"),
    ]
    assert_rows(result.select(["doc_id", "license"]), expected)
    assert set(result["paragraph"].to_pylist()) == {None, 1}


def test_spark_predictions_match_reference_implementation(spark):
    texts = [
        *STATEMENTS,
        "MIT OR Apache-2.0",
        "zzz",
        *(text for spec in FAMILIES.values() for text in spec.passages),
    ]
    predictions_df = licenses.classify_paragraphs(
        documents(spark, [(1, "\n\n".join(texts))])
    ).drop("text_key")
    assert_rows(
        predictions_df,
        [(1, n, *pred) for n, text in enumerate(texts) for pred in predict(text)],
    )
    assert [(pred[0], pred[-1]) for pred in predict("MIT OR Apache-2.0")] == [
        ("MIT", True),
        ("Apache", True),
    ]


def test_generalizes_to_unseen_templates_and_licenses_without_overconfidence():
    labeled_names = [
        (name, family) for family, spec in FAMILIES.items() for name in spec.names
    ]
    labeled_names += [
        (name, UNKNOWN)
        for name in (
            "Sleepycat License",
            "Vim License",
            "Q Public License",
            "Fair License",
        )
    ]
    outcomes = [
        (prob, predicted_family == (family if grants_license else UNKNOWN))
        for template, grants_license in STATEMENT_TEMPLATES.items()
        for name, family in labeled_names
        for predicted_family, prob, *_ in predict(template.format(name))
    ]
    assert np.mean(outcomes, axis=0)[1] > 0.9
    for threshold in 0.5, 0.7, 0.9:
        confidence, accuracy = np.mean(
            [outcome for outcome in outcomes if outcome[0] >= threshold], axis=0
        )
        assert confidence <= accuracy + 0.02


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_classifies_full_license_texts(spark):
    paths = [
        path
        for path in SYSTEM_LICENSES_DIR.iterdir()
        if re.match(r"\w+", path.name)[0] in SYSTEM_FAMILIES
    ]
    findings = licenses.scan(
        documents(spark, [(n, path.read_text()) for n, path in enumerate(paths)])
    ).collect()
    assert {paths[row.doc_id].name: row.license for row in findings} == {
        path.name: SYSTEM_FAMILIES[re.match(r"\w+", path.name)[0]] for path in paths
    }
    assert not any("proprietary" in row.licenses for row in findings)


def test_license_findings_query_detects_all_statements_without_python_udfs(
    spark, sample_tables
):
    result = queries.license_findings(spark, sample_tables).select("doc_id", "licenses")
    expected = [
        (
            doc_id,
            [
                family
                for phrase, family in SAMPLE_TABLE_LICENSES.items()
                if phrase in text
            ],
        )
        for doc_id, text in read_stored_rows(sample_tables)
    ]
    assert_rows(result, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))


def test_handles_empty_input(spark):
    assert licenses.scan(documents(spark, [])).isEmpty()
