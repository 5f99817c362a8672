import re
from collections import Counter

import pytest

from quayside.llm.jobs import license_findings
from quayside.llm.license_expressions import evaluate_expression
from quayside.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    generate_text,
    read_sample_rows,
)

# The license notices and SPDX tags below are synthetic test data and do not apply to this file.
SPDX_TAG = "SPDX-License-Identifier:"


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = {
        n: label
        for n in range(len(words))
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("mit", "mit", 0.1),
        ("gpl-2.0+ or mit", "gpl mit", 0.1),
        ("mit and gpl-3.0-or-later", "gpl mit", 0.6),
        ("mit or gpl-2.0 and agpl-3.0", "agpl gpl mit", 0.1),
        ("agpl-3.0 and gpl-2.0 or mit", "agpl gpl mit", 0.1),
        ("(mit or gpl-2.0) and agpl-3.0", "agpl gpl mit", 0.7),
        ("mit and gpl-2.0 with classpath-exception-2.0", "gpl mit", 0.4),
        ("gpl-2.0 with font-exception-2.0", "gpl", 0.6),
        ("licenseref-house and cc-by-nc-sa-4.0", "cc-by-nc-sa unknown", 1.0),
        ("apache-2.0) */ or gpl-2.0", "apache", 0.1),
        pytest.param("(" * 5000 + "mit" + ")" * 5000, "mit", 0.1, id="deep"),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    assert evaluate_expression(expression)[0] == (set(labels.split()), restriction)


@pytest.mark.parametrize(
    "expression",
    ["", "or mit", "mit and", "(mit", "()", "(a or b) with c", "a with b with c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_scan_returns_expected_labels_restriction_and_spans(spark):
    cases = {
        "Released under the MIT\n  License.": (["mit"], 0.1, [(3, 5)]),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.4, [(1, 5), (2, 5)]),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.8, [(2, 5), (2, 4)]),
        f"é /* {SPDX_TAG} MIT OR CC-BY-4.0 */": (
            ["cc-by", "mit"],
            0.1,
            [(1, 10), (6, 8)],
        ),
        f"{SPDX_TAG} MIT\nor not. All rights reserved": (
            ["mit", "proprietary"],
            1.0,
            [(0, 4), (6, 9)],
        ),
        f"{SPDX_TAG} (MIT {SPDX_TAG} ISC": (
            ["isc", "malformed-expression"],
            1.0,
            [(0, 3), (4, 8)],
        ),
        **dict.fromkeys(
            ["permit licensed mit licenses", "émit license", "", None], ([], 0.0, [])
        ),
    }
    for row in scan_licenses(documents(spark, enumerate(cases))).collect():
        spans = [(finding.start, finding.stop) for finding in row.license.findings]
        assert (row.license.labels, row.license.restriction, spans) == cases[
            row.text
        ] and row.start == "extra"


def test_detects_creative_commons_conditions_across_spellings(spark):
    cases = {
        "Creative Commons Attribution 4.0": ("cc-by", 0.2),
        "Creative Commons Attribution-Share Alike 3.0": ("cc-by-sa", 0.5),
        "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", 0.8),
        "Creative Commons Attribution Non-Commercial": ("cc-by-nc", 0.8),
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": (
            "cc-by-nc-nd",
            0.9,
        ),
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ("cc-by-nc-sa", 0.8),
    }
    for row in scan_licenses(documents(spark, enumerate(cases))).collect():
        assert (max(row.license.labels, key=len), row.license.restriction) == cases[
            row.text
        ]


def test_job_matches_sliding_window_reference(spark, odd_corpus, tmp_path):
    rows = [
        *read_sample_rows(odd_corpus, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows += [
        (-1, "mit license_MIT-LICENSE apache license"),
        (-2, f"{generate_text(1, 100_000)} general public license"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = license_findings(spark, str(tmp_path))
    assert row_counts(findings_df, *findings_df.columns[:6]) == Counter(
        reference_license_scan(*row) for row in rows
    )
    for base_labels, labels, score in row_counts(
        findings_df, "base_labels", "labels", "score"
    ):
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
