"""Test license scanning. The notices and surrounding texts are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm.license_templates import TEMPLATES, LicenseTemplate
from clientela.llm.licenses import LicenseScanner, align, scan_licenses
from clientela.llm.queries import license_matches, read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "All-Rights-Reserved",
}
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9)


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, 0.75)
    return lambda *texts: scanner.scan(pa.array(texts))


@settings(max_examples=300)
@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    scores = {}
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal_score = scores.get((row - 1, column - 1), 0) + (
                2 if word == template_word else -1
            )
            gap_score = (
                max(scores.get((row - 1, column), 0), scores.get((row, column - 1), 0))
                - 1
            )
            scores[row, column] = max(0, diagonal_score, gap_score)
    assert align(template, words, -9, 9).score == max(scores.values(), default=0)


def test_every_template_matches_fully_with_correct_span(scan):
    prefix = generate_text(30, 1, "cc") + " “"
    notices = [t.text.strip().rstrip(".") for t in TEMPLATES]
    results = scan(*(f"{prefix}{notice}” {generate_text(30, 2)}" for notice in notices))
    for template, notice, matches in zip(TEMPLATES, notices, results):
        expected = [template.license, 1.0, 1.0, len(prefix), len(prefix + notice)]
        assert [list(match.values()) for match in matches] == [expected]


def test_reworded_license_comment_matches_with_partial_coverage(scan):
    mit_text = next(
        t.text for t in TEMPLATES if t.text.startswith("\nPermission is hereby")
    )
    modified_text = mit_text.replace(
        "free of charge", "by Example Ltd and its many friends"
    )
    [[match]] = scan(
        modified_text.replace("merge, publish, ", "").replace("\n", "\n * ").upper()
    )
    assert match["license"] == "MIT"
    assert 0.9 < match["coverage"] < 1
    assert 0.9 < match["identity"] < 1


def test_detects_all_consecutive_notices(scan):
    [matches] = scan("All rights reserved. " * 50 + "Released under the MIT License.")
    assert [match["license"] for match in matches] == ["All-Rights-Reserved"] * 50 + [
        "MIT"
    ]


@pytest.mark.parametrize(
    ("name", "license_id"),
    [
        ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
            "CC-BY-NC-SA-4.0",
        ),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
            "CC-BY-NC-ND-4.0",
        ),
    ],
)
def test_prefers_full_license_name_over_shorter_overlapping_name(
    scan, name, license_id
):
    [matches] = scan(f"This page is licensed under a {name} licence.")
    assert [match["license"] for match in matches] == [license_id]


def test_detects_spdx_tags_in_source_files(scan):
    tags = "MIT", "GPL-2.0-or-later", "LGPL-3.0-only", "BSD-3-Clause", "Example-1.0"
    results = scan(*(f"// SPDX-License-Identifier: {tag}\nint main();" for tag in tags))
    expected = [["MIT"], ["GPL-2.0"], ["LGPL-3.0"], ["BSD-3-Clause"], []]
    assert [[match["license"] for match in matches] for matches in results] == expected


def test_near_misses_do_not_match(scan):
    texts = (
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.1.",
        "All tables are reserved. All rights",
        "reserved for later",
    )
    assert scan(*texts) == [[]] * len(texts)


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="too short"):
        LicenseScanner([LicenseTemplate("MIT", "MIT")], 0.75)


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(100_000, 1) + "\nUse as the example club permits"),
    ]
    custom_templates = [LicenseTemplate("Club", "use as the Example Club permits")]
    actual_df = scan_licenses(
        make_documents_df(spark, rows), custom_templates
    ).selectExpr("doc_id", "get(licenses, 0)")
    assert_rows(
        actual_df, [(doc_id, "Club" if doc_id == 1 else None) for doc_id, _ in rows]
    )
    assert_rows(scan_licenses(make_documents_df(spark, [])), [])
    assert collect_rows(scan_licenses(make_documents_df(spark, [(1, None)]))) == [
        (1, [], [])
    ]


def test_scan_matches_substring_search_on_sample(spark, sample_dir):
    expected = [
        (
            row.doc_id,
            license_id,
            row.text.index(notice),
            row.text.index(notice) + len(notice),
        )
        for row in read_table(spark, sample_dir, "documents").collect()
        for notice, license_id in NOTICES.items()
        if notice in row.text
    ]
    assert expected
    assert_rows(
        license_matches(spark, sample_dir).dropna().drop("coverage", "identity"),
        expected,
    )
