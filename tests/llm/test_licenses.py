import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskweave.llm.license_rules import RULES
from riskweave.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.brute_force import alphanumeric_words
from tests.llm.corpora import documents, empty_documents, edge_case_documents

# Synthetic license notices, mapped to the labels expected after overlap suppression.
NOTICES = {
    "Licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Affero General Public License": ["agpl"],
    "Dual-licensed: GPLv2, or the MIT license": ["dual-licensed", "gpl-2.0", "mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Photo: CC BY": ["cc-by"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "Released under the MIT License.": ["mit"],
    "the new BSD license": ["bsd-3-clause"],
    "Redistribution and use in source and binary forms is allowed. Redistributions in binary form must reproduce "
    "this. No name may be used to endorse or promote products.": ["bsd-3-clause"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "©2020 Someone. Tous droits réservés.": ["copyright", "reserved"],
    "ALL\nRIGHTS -- reserved": ["reserved"],
    "Submit licenses by acc by Monday, mit Dank; small rights reserved": [],
}


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_most_specific_rule_takes_precedence(notice, labels):
    _, detections = LicenseScanner(RULES).scan(notice.encode())
    assert (
        sorted(detection.label for detection in detections if not detection.suppressed)
        == labels
    )


def test_keyword_prefilter_drops_no_matches():
    assert len(RULES) > 200
    patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in RULES]
    scanner = LicenseScanner(RULES)
    for notice in NOTICES:
        normalized = f" {b' '.join(alphanumeric_words(notice)).decode()} "
        assert len(scanner.scan(notice.encode())[1]) == sum(
            len(pattern.findall(normalized)) for pattern in patterns
        )


def test_every_pattern_match_contains_a_rule_keyword():
    def check_rule(rule):
        @settings(
            max_examples=15,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(text):
            assert any(f" {keyword}" in f" {text}" for keyword in rule.keywords), rule

        assert_contains_keyword()

    for rule in RULES:
        check_rule(rule)


@given(
    st.lists(
        st.tuples(st.integers(0, 8), st.integers(1, 5), st.integers(1, 3)),
        unique=True,
        max_size=8,
    )
)
def test_suppression_matches_pairwise_comparison(spans):
    detections = [
        Detection(start, start + length, "any", priority)
        for start, length, priority in spans
    ]
    for detection in resolve_overlaps(detections):
        overlapping = [
            other
            for other in detections
            if other.start < detection.end and detection.start < other.end
        ]
        overlapping.remove(detection._replace(suppressed=False))
        assert detection.suppressed == any(
            other.priority > detection.priority
            or (
                other.priority == detection.priority
                and other.start <= detection.start
                and other.end >= detection.end
            )
            for other in overlapping
        )


def test_detections_use_word_offsets(spark):
    (row,) = scan_licenses(
        documents(spark, ["é cc by CC-BY 4.0, x all rights reserved"])
    ).collect()
    assert [tuple(detection) for detection in row.detections] == [
        (1, 3, "cc-by", 40, False),
        (3, 7, "cc-by-4.0", 80, False),
        (3, 5, "cc-by", 40, True),
        (8, 11, "reserved", 40, False),
    ]
    assert (row.n_words, row.licenses, row.score) == (
        11,
        ["cc-by", "cc-by-4.0", "reserved"],
        0.8,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = scan_licenses(edge_case_documents(spark)).collect()
    assert sorted(row.n_words for row in rows) == [
        0,
        0,
        0,
        0,
        1,
        2,
        100,
        100,
        120,
        120,
        329,
        40_000,
    ]
    assert all(row.licenses == [] and row.score == 0 for row in rows)
    assert scan_licenses(empty_documents(spark)).count() == 0
