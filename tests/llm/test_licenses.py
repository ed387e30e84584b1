"""Tests for detecting license notices in synthetic text."""

import pytest

from rigwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from rigwatch.llm.licenses import compute_required_bands, find_licenses, license_report
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    get_physical_plan,
    random_text,
    read_sample_table,
)


def test_finds_every_template_at_every_window_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(14)]
    texts = [
        f"{random_text(i, offset)} {template.text.upper()}. {random_text(-i, offset % 3 * 5)}"
        for i, (template, offset) in enumerate(cases)
    ]
    matches = find_licenses(corpus(spark, texts))
    assert_rows_equal(
        matches.drop("near_word"),
        [(i, template.license, 1.0) for i, (template, _) in enumerate(cases)],
    )
    assert "Python" not in get_physical_plan(matches)


def test_edited_notices_match_by_exact_containment(spark):
    notice = random_text("notice", 52)
    texts = [
        f"{random_text(seed, 100)} {replace_random_words(notice, seed, seed % 7)} {random_text(-seed, 100)}"
        for seed in range(1, 200)
    ]

    def compute_containment(text):
        notice_shingles, text_shingles = (
            {*zip(words, words[1:], words[2:])}
            for words in (notice.split(), text.split())
        )
        return len(notice_shingles & text_shingles) / len(notice_shingles)

    expected = [
        (doc_id, score)
        for doc_id, score in enumerate(map(compute_containment, texts))
        if score >= 0.8
    ]
    assert 0.8 in dict(expected).values() and len(expected) < len(texts)
    matches = find_licenses(
        corpus(spark, texts), [LicenseTemplate("Own", "Own", notice)]
    )
    assert_rows_equal(matches.select("doc_id", "containment"), expected)


def test_ignores_scattered_fragments_and_detects_dual_licenses(spark):
    scattered = (
        f"GNU General Public License {random_text(1, 60)} Public License, version 3"
    )
    dual_licensed = f"Released under the MIT license. {random_text(2, 30)} Or the Apache License (version 2.0), as you like."
    matches = find_licenses(corpus(spark, [scattered, dual_licensed]))
    assert_rows_equal(
        matches.select("doc_id", "license"), [(1, "MIT"), (1, "Apache-2.0")]
    )


def test_finds_edited_notice_alongside_exact_match_from_same_family(spark):
    grants = {
        template.license: template.text
        for template in TEMPLATES
        if "redistribute it" in template.text
    }
    exact, rows, expected = grants["GPL-3.0"], [], []
    for license_id in ("LGPL-2.1", "AGPL-3.0"):
        # The edited wording is synthetic, not real license text.
        edited = grants[license_id].replace("GNU", "new")
        layouts = [
            [f"{a} {random_text(gap, gap)} {b}"]
            for gap in (5, 300)
            for a, b in ((exact, edited), (edited, exact))
        ]
        for texts in [*layouts, [exact, edited]]:
            doc_id = len(rows)
            rows += [{"doc_id": doc_id, "text": text} for text in texts]
            expected += [(doc_id, "GPL-3.0", True), (doc_id, license_id, False)]
    matches = find_licenses(corpus(spark, rows))
    assert_rows_equal(
        matches.select("doc_id", "license", matches["containment"] == 1), expected
    )


def test_required_bands_cover_worst_case():
    assert [
        compute_required_bands(num_shingles, 0.8, 0.9999)
        for num_shingles in (1, 2, 5, 100)
    ] == [69, 33, 37, 20]


def test_edge_case_rows_are_fully_scanned(awkward, empty):
    templates = [
        LicenseTemplate(name, name, random_text(name, 40))
        for name in ("long 399", "repeated", "no id")
    ]
    matches = find_licenses(awkward, templates)
    assert_rows_equal(
        matches.select("doc_id", "license"),
        [(3, "long 399"), (5, "repeated"), (None, "no id")],
    )
    assert find_licenses(empty).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(empty, [LicenseTemplate("Short", "Short", "Public domain")])


def test_sample_report_matches_substring_search(spark, sample_dir):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                license_id
                for license_id, phrase in phrases.items()
                if phrase in doc["text"]
            ),
        )
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert sorted(
        collect_rows(license_report(spark, sample_dir), "doc_id", "licenses")
    ) == sorted(expected)
