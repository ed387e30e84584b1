"""Test cross-entropy difference scoring against leave-one-out reference models."""

import math
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from rigwatch.llm.lm_scoring import score_cross_entropy_difference, target_likeness
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    corpus,
    random_vocabulary_text,
    read_sample_table,
    split_words,
)


def reference_scores(texts, is_target, prior_weight):
    words = [[word.encode().lower() for word in split_words(text)] for text in texts]
    target_counts = Counter(
        word for row, in_target in zip(words, is_target) if in_target for word in row
    )
    vocabulary = {word for word, count in target_counts.items() if count >= 2}
    tokens = [
        [word if word in vocabulary else "unknown" for word in row]
        + ["edge"] * bool(row)
        for row in words
    ]

    def compute_loss(row, train_docs, target_size):
        unigrams = Counter(token for doc in train_docs for token in doc)
        bigrams = Counter(
            pair for doc in train_docs for pair in zip(["edge", *doc], doc)
        )
        scale, bits = target_size / unigrams.total(), 0.0
        for context, token in zip(["edge", *row], row):
            unigram_prob = (scale * unigrams[token] + 1) / (
                target_size + len(vocabulary) + 2
            )
            smoothed_count = (
                scale * bigrams[context, token] + prior_weight * unigram_prob
            )
            bits -= math.log2(
                smoothed_count / (scale * unigrams[context] + prior_weight)
            )
        return bits / len(row)

    for doc_id, row in enumerate(tokens):
        target = [doc for i, doc in enumerate(tokens) if i != doc_id and is_target[i]]
        background, target_size = tokens[:doc_id] + tokens[doc_id + 1 :], sum(
            map(len, target)
        )
        losses = (
            (
                compute_loss(row, target, target_size),
                compute_loss(row, background, target_size),
            )
            if row
            else (None, None)
        )
        yield doc_id, is_target[doc_id], len(row), *losses, row and losses[0] - losses[
            1
        ] or None


@pytest.mark.parametrize(("block_bytes", "shard_bytes"), [(2**22, 2**23), (1500, 400)])
def test_scores_match_reference_across_block_and_shard_sizes(
    spark, block_bytes, shard_bytes
):
    texts = [
        random_vocabulary_text("law" if i % 3 == 0 else "chat", i, 1 + 5 * i)
        for i in range(24)
    ]
    texts += [None, "", texts[3].upper(), texts[4], None, None, None]
    scored_df = score_cross_entropy_difference(
        corpus(spark, texts),
        F.col("doc_id") % 3 == 0,
        2,
        5.0,
        block_bytes=block_bytes,
        shard_bytes=shard_bytes,
    )
    assert_rows_equal(
        scored_df, reference_scores(texts, [i % 3 == 0 for i in range(len(texts))], 5.0)
    )


def test_large_target_vocabulary_includes_every_word_seen_twice(spark):
    num_pairs = 1100
    doc_length = 1000
    prior_weight = 5.0
    first_word = F.col("id") % num_pairs * doc_length
    text = F.array_join(
        F.sequence(first_word, first_word + doc_length - 1).cast("array<string>"), " "
    )
    docs_df = spark.range(2 * num_pairs).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    scored_df = score_cross_entropy_difference(
        docs_df, F.lit(True), prior_weight=prior_weight
    )

    # With a document left out, each of its words and bigrams still occurs once, in its duplicate.
    num_boundaries = 2 * num_pairs - 1
    smoothed_total = num_boundaries * (doc_length + 1) + num_pairs * doc_length + 2
    word_mass, boundary_mass = (
        1 + prior_weight * (count + 1) / smoothed_total for count in (1, num_boundaries)
    )
    probs = [
        word_mass / (num_boundaries + prior_weight),
        *[word_mass / (1 + prior_weight)] * (doc_length - 1),
        boundary_mass / (1 + prior_weight),
    ]
    loss = -sum(map(math.log2, probs)) / len(probs)
    assert_rows_equal(
        scored_df.select("doc_id", "target_loss"),
        [(doc_id, loss) for doc_id in range(2 * num_pairs)],
    )


def test_unseen_in_domain_documents_score_lowest(spark):
    rows = [
        {"text": random_vocabulary_text(source, seed, 200), "source": source}
        for source in ("law", "chat")
        for seed in range(60)
    ]
    scores = dict(
        collect_rows(
            score_cross_entropy_difference(corpus(spark, rows), F.col("doc_id") < 40),
            "doc_id",
            "score",
        )
    )
    assert (
        max(scores[doc_id] for doc_id in range(40, 60))
        < 0
        < min(scores[doc_id] for doc_id in range(60, 120))
    )


def test_edge_case_rows_are_preserved_and_blank_documents_score_null(awkward, empty):
    scored_df = score_cross_entropy_difference(awkward, F.col("doc_id") >= 5)
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", F.isnotnull("score")),
        [(doc_id, 0, False) for doc_id in (0, 1, 2, None)]
        + [(3, 40_001, True), (4, 2, True)]
        + [(doc_id, 41, True) for doc_id in (5, 5, 6, 6, None)],
    )
    assert set(
        collect_rows(score_cross_entropy_difference(awkward, F.lit(False)), "score")
    ) == {(None,)}
    assert score_cross_entropy_difference(empty, F.lit(True)).isEmpty()


def test_low_quality_sample_documents_score_worse_than_high_quality(spark, sample_dir):
    scores = dict(collect_rows(target_likeness(spark, sample_dir), "doc_id", "score"))
    labels = read_sample_table(sample_dir, "labels")
    high_quality_scores, low_quality_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(
        score > median(high_quality_scores) for score in low_quality_scores
    ) >= 0.9 * len(low_quality_scores)
