"""Tests for decontamination, using exact and edited copies of synthetic benchmark items."""

import pytest

from rigwatch.llm.decontamination import benchmark_leaks, drop_contaminated, find_leaks
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    corpus,
    random_vocabulary_text,
    replace_random_words,
    random_text,
    read_sample_table,
)

BENCHMARK_ITEM = random_text("item", 40)


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def around(passage, seed=0):
    return f"{random_text(f'before {seed}', 300)} {passage} {random_text(f'after {seed}', 300)}"


def test_finds_exact_edited_and_partial_leaks_with_offsets(spark):
    words = BENCHMARK_ITEM.split()
    edited_words = [
        word if position % 5 < 4 else "other" for position, word in enumerate(words)
    ]
    passages = [
        BENCHMARK_ITEM,
        "!\n".join(words).upper(),
        " ".join(edited_words),
        " ".join(words[:10] + ["three", "new", "words"] + words[10:30] + words[32:]),
        " ".join(words[:13]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
    ]
    leaks = find_leaks(
        corpus(spark, [*map(around, passages), BENCHMARK_ITEM]),
        benchmark(spark, random_text("unleaked", 30), BENCHMARK_ITEM),
    )
    assert_rows_equal(
        leaks.drop("version"),
        [
            (0, 1, 1.0, 300, 340),
            (1, 1, 1.0, 300, 340),
            (2, 1, (64 - 7) / 80, 300, 339),
            (3, 1, (76 - 5) / 80, 300, 341),
            (4, 1, 13 / 40, 300, 313),
            (7, 1, 1.0, 0, 40),
        ],
    )


def test_finds_edited_items_in_documents_with_same_vocabulary(spark):
    items = [random_vocabulary_text("exam", f"item {i}", 20 + i) for i in range(40)]
    clean_texts = [random_vocabulary_text("exam", i, 400) for i in range(120)]
    contaminated_texts = [
        f"{clean_texts[i]} {replace_random_words(item, i, (20 + i) // 5)} {clean_texts[-i]}"
        for i, item in enumerate(items)
    ]
    leaks = find_leaks(
        corpus(spark, contaminated_texts + clean_texts), benchmark(spark, *items)
    )
    assert set(collect_rows(leaks, "doc_id", "item_id")) == {(i, i) for i in range(40)}


def test_frequently_leaked_item_is_not_treated_as_boilerplate(spark):
    other_items = [random_text(f"other {i}", 30) for i in range(50)]
    docs = corpus(
        spark,
        [f"{random_text(i, 3)} {BENCHMARK_ITEM}" for i in range(500)]
        + [" ".join(other_items)],
    )
    leaks = find_leaks(docs, benchmark(spark, *other_items, BENCHMARK_ITEM))
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "similarity").distinct(),
        [(doc_id, 50, 1.0) for doc_id in range(500)]
        + [(500, item_id, 1.0) for item_id in range(50)],
    )


def test_drops_only_contaminated_edge_case_rows(spark, awkward, empty):
    leaked_texts = [
        random_text("first version", 40),
        random_text("no id", 40),
        random_text("long 399", 100),
    ]
    items = benchmark(spark, None, "", "two words", *leaked_texts, leaked_texts[0])
    clean_docs = drop_contaminated(awkward, items)
    assert clean_docs.columns == awkward.columns
    assert_rows_equal(
        clean_docs,
        [
            row
            for row in collect_rows(awkward)
            if not (row[1] or "").endswith(tuple(leaked_texts))
        ],
    )
    assert drop_contaminated(empty, items).isEmpty()


@pytest.mark.parametrize("texts", [(), (None, "")])
def test_empty_benchmark_drops_no_rows(spark, awkward, texts):
    assert (
        drop_contaminated(awkward, benchmark(spark, *texts)).count() == awkward.count()
    )


def test_reports_all_verbatim_leaks_in_sample(spark, sample_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    expected = [
        (doc["doc_id"], any(item in " ".join(doc["text"].split()) for item in items))
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )
