"""Tests for line-level deduplication across documents."""

import random

import pytest

from rigwatch.llm.line_dedup import dedup_lines, deduplicated_lines, drop_repeated_lines
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import corpus, random_text, read_sample_table


def page(outline):
    """Build a text with one line per character of ``outline``: long for uppercase, blank for a dot, otherwise short."""
    return "\n".join(
        random_text(char, 15) if char.isupper() else char.strip(".") for char in outline
    )


def assert_long_lines_deduplicated(before, after):
    seen = set()
    for doc_id, text in sorted(before.items()):
        lines, remaining_lines = text.split("\n"), after[doc_id].split("\n")
        assert [
            line for line in remaining_lines if line.strip() not in seen and line
        ] == [line for line in lines if line.strip() not in seen and line]
        assert not [
            line
            for line in remaining_lines
            if line.strip() in seen and len(line.strip()) >= 40
        ]
        seen.update(line.strip() for line in lines)


def test_removes_duplicate_blocks_from_later_documents(spark):
    outlines = {
        "Ax.ByC": "Ax.ByC",
        "DAx.BE": "DE",
        "xFy.": "xFy.",
        "yCGAx": "G",
        "BzBH": "zH",
        "IIDG": "II",
    }
    duplicates = [page("Ax.ByC"), "  " + page("Ax").replace("\n", "\r\n")]
    result = dedup_lines(corpus(spark, [*map(page, outlines), *duplicates]))
    expected = [
        (page(after), len(before) - len(after)) for before, after in outlines.items()
    ] + [("", 6), ("", 2)]
    assert collect_rows(result.orderBy("doc_id"), "text", "lines_removed") == expected


def test_removes_high_frequency_duplicates_and_boilerplate(spark):
    texts = [page("AxB")] * 200 + [
        f"x\n{random_text(i, 20)}\n{page('Cy')}" for i in range(200)
    ]
    result = drop_repeated_lines(corpus(spark, texts))
    expected = {0: texts[0], 200: texts[200]} | {
        200 + i: f"x\n{random_text(i, 20)}" for i in range(1, 200)
    }
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )


def test_removes_isolated_short_phrase_above_frequency_threshold(spark):
    doc_frequencies = {
        "Share this page": 65,
        "Thank you.": 64,
        "The.": 70,
        "} else {": 70,
    }
    short_lines = [
        line for line, count in doc_frequencies.items() for _ in range(count)
    ]
    texts = [
        f"{random_text(doc_id, 15)}\n{line}" for doc_id, line in enumerate(short_lines)
    ]
    expected = [
        (doc_id, random_text(doc_id, 15) if 0 < doc_id < 65 else text)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        dedup_lines(corpus(spark, texts)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("max_rare", [1, 12, 1000])
def test_deduplicates_long_lines_for_any_rarity_threshold(spark, max_rare):
    rng = random.Random(4)
    lines = [random_text(i, 12) for i in range(150)] + ["", "}", "ok"] * 10
    texts = dict(
        enumerate(
            "\n".join(rng.choices(lines, k=rng.randint(1, 40))) for _ in range(90)
        )
    )
    result = dedup_lines(corpus(spark, texts.values()), max_rare=max_rare)
    assert_long_lines_deduplicated(texts, dict(collect_rows(result, "doc_id", "text")))


@pytest.mark.parametrize("max_rare", [1, 64])
def test_short_line_block_removal_matches_brute_force(spark, max_rare):
    rng = random.Random(9)
    sections = [
        [random_text(f"{i} {j}", rng.randint(1, 4)) for j in range(rng.randint(2, 14))]
        for i in range(12)
    ]
    docs = [
        [
            line
            for section in rng.sample(sections, 4)
            for line in section[rng.randint(0, 2) :]
        ]
        + [f"page {doc_id}"]
        for doc_id in range(25)
    ]

    def find_blocks(lines):
        spans = ((start, end) for end in range(len(lines) + 1) for start in range(end))
        return [
            (start, end)
            for start, end in spans
            if sum(map(len, lines[start:end])) >= 120
        ]

    seen, expected = set(), []
    for lines in docs:
        removed_indices = {
            i
            for start, end in find_blocks(lines)
            if tuple(lines[start:end]) in seen
            for i in range(start, end)
        }
        expected.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
        seen.update(tuple(lines[start:end]) for start, end in find_blocks(lines))

    result = dedup_lines(corpus(spark, map("\n".join, docs)), max_rare=max_rare)
    assert collect_rows(result.orderBy("doc_id"), "text", "lines_removed") == expected
    assert sum(lines_removed > 0 for _, lines_removed in expected) > 10


@pytest.mark.parametrize("max_rare", [1, 12, 1000])
def test_output_matches_brute_force_for_any_rarity_threshold(spark, max_rare):
    rng = random.Random(5)
    short_lines = [f"line {i} of a verse with short lines" for i in range(5)]
    fragments = [[page(char)] for char in "ABCxy}.."] + [
        short_lines,
        short_lines[1:],
        short_lines[:2],
    ]
    docs = [
        page(outline).split("\n") for outline in ("Ar", "D}", "E}", "F}A", "GAr", "H}A")
    ]
    docs += [
        [
            line
            for fragment in rng.choices(fragments, k=rng.randint(1, 8))
            for line in fragment
        ]
        for _ in range(50)
    ]

    def find_blocks(lines):
        spans = ((start, end) for end in range(len(lines) + 1) for start in range(end))
        weights = [120 if len(line) >= 40 else len(line) for line in lines]
        return [(start, end) for start, end in spans if sum(weights[start:end]) >= 120]

    seen, expected = set(), []
    for lines in docs:
        removed_indices = {
            i
            for start, end in find_blocks(lines)
            if tuple(lines[start:end]) in seen
            for i in range(start, end)
        }
        expected.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
        seen.update(tuple(lines[start:end]) for start, end in find_blocks(lines))

    assert expected[3:6] == [page("F}"), page("G"), page("H")]
    result = dedup_lines(corpus(spark, map("\n".join, docs)), max_rare=max_rare)
    assert_rows_equal(result.select("doc_id", "text"), enumerate(expected))


def test_long_runs_of_blank_or_identical_short_lines_scale_linearly(spark):
    texts = ["\n" * 100_000, "\n" * 100_000, "\n".join(["same short line"] * 20_000)]
    lines_removed = collect_rows(
        dedup_lines(corpus(spark, [*texts, texts[-1]])).orderBy("doc_id"),
        "lines_removed",
    )
    assert lines_removed == [(0,), (0,), (0,), (20_000,)]


def test_document_with_high_fan_in_and_fan_out_scales_linearly(spark):
    shared_lines = [f"{i} {random_text(i % 7, 10)}" for i in range(40_000)]
    texts = [*shared_lines[:20_000], "\n".join(shared_lines), *shared_lines[20_000:]]
    lines_removed = collect_rows(
        dedup_lines(corpus(spark, texts)).orderBy("doc_id"), "lines_removed"
    )
    assert lines_removed == [(0,)] * 20_000 + [(20_000,)] + [(1,)] * 20_000


def test_edge_case_rows_pass_through_and_can_be_dedup_sources(spark, awkward, empty):
    assert_rows_equal(drop_repeated_lines(awkward), awkward)
    assert drop_repeated_lines(awkward).dtypes == awkward.dtypes
    assert drop_repeated_lines(empty).isEmpty()

    rows = [(1, "A"), (1, "B"), (2, "AC"), (2, "AC"), (2, "DB"), (None, "AE"), (3, "E")]
    result = dedup_lines(
        corpus(
            spark,
            [{"doc_id": doc_id, "text": page(outline)} for doc_id, outline in rows],
        )
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), map(page, ["A", "B", "C", "C", "D", "AE", "E"])
    )
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_deduplicates_long_lines_in_sample(spark, sample_dir):
    before = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    after = dict(collect_rows(deduplicated_lines(spark, sample_dir), "doc_id", "text"))
    assert_long_lines_deduplicated(before, after)
