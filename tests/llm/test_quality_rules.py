"""Test quality metrics against a pure Python reference, and adaptive per-source limits."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.llm.quality_rules import (
    compute_adaptive_limits,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    quality_verdicts,
    sketch_signals,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    corpus,
    get_physical_plan,
    random_text,
    read_sample_table,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return *counts, len(words) < 10 or 100 * repeated_word_count > 20 * len(words)


def make_text_with_symbols(seed, symbol_count):
    return random_text(seed, 100).replace(" ", "# ", symbol_count)


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(3), [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "é😀|",
        "<#>\x0b",
        "\n",
        "\r\n",
        " \n",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    repeated_ngram = random_text("twice", 5)
    texts += [
        None,
        f"{repeated_ngram} {random_text(1, 40)} {repeated_ngram}",
        f"{repeated_ngram} {random_text(1, 39)} {repeated_ngram}",
        random_text(1, 9),
        random_text(1, 10),
    ]
    assert [reference_counts(text)[-1] for text in texts[-4:]] == [
        False,
        True,
        True,
        False,
    ]
    metrics_df = compute_quality_metrics(corpus(spark, texts))
    assert_rows_equal(
        metrics_df.select(BASE_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert "Python" not in get_physical_plan(metrics_df)


def test_outlier_limits_adapt_to_language_and_source(spark):
    baseline_docs = [
        {
            "lang": "code",
            "source": "repos",
            "text": make_text_with_symbols(seed, 30 + seed % 20),
        }
        for seed in range(40)
    ]
    baseline_docs += [
        {"lang": "en", "source": "news", "text": make_text_with_symbols(seed, seed % 2)}
        for seed in range(200)
    ]
    groups = [
        ("code", "repos"),
        ("code", "tiny"),
        ("en", "news"),
        ("en", None),
        (None, "repos"),
    ]
    probe_docs = [
        {"lang": lang, "source": source, "text": make_text_with_symbols("probe", 40)}
        for lang, source in groups
    ]
    rejected_df = evaluate_quality(corpus(spark, probe_docs + baseline_docs)).where(
        ~F.col("kept")
    )
    assert_rows_equal(
        rejected_df.select("doc_id", "outliers"),
        [(doc_id, ["symbols"]) for doc_id in (2, 3, 4)],
    )


def test_rejects_text_with_every_word_repeated_but_allows_a_single_repeat(spark):
    # Synthetic corrupted text with no repeated 5-grams.
    doubled_text = " ".join(
        word for word in random_text("stutter", 20).split() for _ in range(2)
    )
    texts = [
        doubled_text,
        f"that that {random_text('short', 8)}",
        *(random_text(seed, 50) for seed in range(40)),
    ]
    rejected_df = evaluate_quality(corpus(spark, texts)).where(~F.col("kept"))
    assert collect_rows(rejected_df, "doc_id", "base_failed", "n_echoes") == [
        (0, False, 20)
    ]


def test_merged_sketches_estimate_iqr_fence_within_two_percent(spark):
    symbol_counts = [10 + seed * 37 % 80 for seed in range(201)]
    metrics_df = compute_quality_metrics(
        corpus(
            spark,
            [
                make_text_with_symbols(seed, count)
                for seed, count in enumerate(symbol_counts)
            ],
        )
    )
    sketches = [
        sketch_signals(metrics_df.where(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    ((upper_limit,),) = collect_rows(
        compute_adaptive_limits(sketches[0].union(sketches[1]), fence=1.0),
        "limits.symbols.high",
    )
    q1, q3 = np.quantile(symbol_counts, [0.25, 0.75]) / 100
    assert upper_limit == pytest.approx(2 * q3 - q1, rel=0.02)


def test_edge_case_rows_are_filtered_individually(spark, awkward, empty):
    filtered_df = drop_low_quality(awkward)
    assert filtered_df.dtypes == awkward.dtypes
    assert_rows_equal(
        filtered_df,
        [row for row in collect_rows(awkward) if len(split_words(row[1])) >= 10],
    )
    assert drop_low_quality(empty).isEmpty()


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    docs = read_sample_table(sample_dir, "documents")
    assert_rows_equal(
        verdicts_df.select(BASE_COLUMNS),
        [(doc["doc_id"], *reference_counts(doc["text"])) for doc in docs],
    )

    kept_by_doc_id = dict(
        collect_rows(verdicts_df.where(~F.col("base_failed")), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id.get(row["doc_id"]))
        for row in read_sample_table(sample_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()
