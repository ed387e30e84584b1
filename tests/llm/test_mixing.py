"""Test source mixing: target sizes, sampling rates and the sampled output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rigwatch.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_cyclic_rates,
    source_mix,
    compute_source_sizes,
)
from rigwatch.workspace import saved
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import corpus, get_physical_plan, read_sample_table, split_words


def reference_targets(sizes):
    """Compute target sizes for the default weights, redistributing excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3.0 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 1000, "a": 10, "é": 130, "￮": 0, "😀": 500, None: 700}
    docs_df = corpus(
        spark,
        [{"source": source, "text": "w " * size} for source, size in sizes.items()],
    )
    rates_df = compute_cyclic_rates(docs_df)
    assert dict(collect_rows(rates_df, "source", "target")) == pytest.approx(
        reference_targets(sizes)
    )
    assert dict(collect_rows(rates_df, "source", "rate")) == pytest.approx(
        {"B": 0.32, "a": 3.0, "é": 3.0, "￮": 0.0, "😀": 1.28, None: 960 / 700}
    )


def test_copy_count_is_sampling_rate_rounded_down_or_up(spark):
    docs_df = corpus(
        spark,
        [
            {"source": source, "text": "one two"}
            for source in "abc"
            for _ in range(2000)
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("b", 5), ("absent", 9)], "source string, weight int"
    )
    rates_df = compute_sampling_rates(
        compute_source_sizes(docs_df), weights_df, budget=10_000
    )
    assert_rows_equal(
        rates_df.select("source", "rate"), [("a", 0.25), ("b", 2.25), ("c", 0.0)]
    )

    mixed_rows = collect_rows(
        mix_sources(docs_df, rates_df), "source", "doc_id", "copy"
    )
    copy_counts = Counter((source, copy) for source, _, copy in mixed_rows)
    assert copy_counts == pytest.approx(
        {("a", 0): 500, ("b", 0): 2000, ("b", 1): 2000, ("b", 2): 500}, abs=70
    )
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), rates_df).select(
            "source", "doc_id", "copy"
        ),
        mixed_rows,
    )
    assert set(
        collect_rows(mix_sources(docs_df, rates_df, seed=1), "source", "doc_id", "copy")
    ) != set(mixed_rows)


def test_each_source_uses_the_seed_that_minimizes_target_error(spark):
    sizes = [3000 // rank for rank in range(1, 61)]
    docs_df = saved(
        corpus(
            spark,
            [
                {"source": source, "text": "w " * size}
                for source in ("a", None)
                for size in sizes
            ],
        )
    )
    rates_df = compute_cyclic_rates(docs_df)
    targets = dict(collect_rows(rates_df, "source", "target"))

    def compute_relative_errors(mixed_df):
        sampled_sizes = collect_rows(
            mixed_df.groupBy("source").agg(F.sum("n_chars") / 2)
        )
        return {
            source: abs(word_count / targets[source] - 1)
            for source, word_count in sampled_sizes
        }

    auto_seed_errors = compute_relative_errors(mix_sources(docs_df, rates_df))
    fixed_seed_errors = [
        compute_relative_errors(mix_sources(docs_df, rates_df, seed))
        for seed in range(4)
    ]
    assert all(
        auto_seed_errors[source] <= errors[source]
        for errors in fixed_seed_errors
        for source in targets
    )
    assert (
        max(auto_seed_errors.values()) < 0.05
        and max(max(errors.values()) for errors in fixed_seed_errors) > 0.1
    )


def test_oversized_budget_samples_every_source_at_its_cap(spark):
    docs_df = corpus(spark, ["one two three"])
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    assert collect_rows(
        compute_sampling_rates(compute_source_sizes(docs_df), weights_df, budget=100),
        "target",
        "rate",
    ) == [(9.0, 3.0)]


def test_mixing_edge_case_rows_preserves_columns_without_python_udfs(awkward, empty):
    mixed_df = mix_sources(awkward, compute_cyclic_rates(awkward))
    assert mixed_df.columns == [*awkward.columns, "copy"]
    assert set(collect_rows(mixed_df.drop("copy"))) <= set(collect_rows(awkward))
    assert mixed_df.where("source IS NULL").count() == 2 * 3
    assert "Python" not in get_physical_plan(mixed_df)
    assert mix_sources(empty, compute_cyclic_rates(empty)).isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(sizes)
    report_df = source_mix(spark, sample_dir)
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"),
        [
            (
                doc["doc_id"],
                len(split_words(doc["text"])),
                sizes[doc["source"]],
                targets[doc["source"]],
            )
            for doc in docs
        ],
    )
    for source, size, word_count in collect_rows(report_df, "source", "size", "taken"):
        assert word_count in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += word_count
    assert sampled_sizes.total() == pytest.approx(sizes.total(), rel=0.05)
