"""Tests for the NumPy text kernels and alignment algorithms against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rigwatch.llm.alignment import GAP, MATCH, MISMATCH, patience_diff, smith_waterman
from rigwatch.llm.batches import (
    Ragged,
    iter_chunks,
    hash_ngrams,
    count_row_occurrences,
    hash_normalised_words,
    hash_words,
)
from tests.llm.corpora import split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(
    st.none() | st.text("abAB\0éÉ😀 \n\x0b\xa0", max_size=40), min_size=1, max_size=6
)
sequences = st.lists(st.integers(0, 5), max_size=14)


def assert_one_to_one(hashes, expected_rows):
    assert hashes.sizes.tolist() == [len(row) for row in expected_rows]
    expected = [value for row in expected_rows for value in row]
    assert (
        len(set(hashes.values))
        == len(set(expected))
        == len(set(zip(hashes.values, expected)))
    )


@deterministic_settings
@given(texts)
def test_word_and_ngram_hashes_are_one_to_one(batch):
    words = [[word.encode().lower() for word in split_words(text)] for text in batch]
    hashes = hash_words(pa.array(["sliced off", *batch]).slice(1))
    assert_one_to_one(hashes, words)
    assert count_row_occurrences(hashes).tolist() == [
        row.count(word) for row in words for word in row
    ]

    ngrams = [[tuple(row[i : i + 3]) for i in range(len(row) - 2)] for row in words]
    assert_one_to_one(hash_ngrams(hashes, 3), ngrams)
    ngrams_with_short = [
        row_ngrams or [tuple(row)] * bool(row) for row_ngrams, row in zip(ngrams, words)
    ]
    assert_one_to_one(hash_ngrams(hashes, 3, keep_short=True), ngrams_with_short)


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**64 - 1) | st.sampled_from([127, 128, 2**14]), max_size=5
        ),
        min_size=2,
    )
)
def test_ragged_pack_unpack_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    unpacked = Ragged.unpacked(
        Ragged(values, np.cumsum([0, *map(len, rows)])).packed().slice(1)
    )
    assert [unpacked[i].tolist() for i in range(len(unpacked))] == rows[1:]


def test_normalised_word_hashes_ignore_case_and_punctuation():
    hashes = hash_normalised_words(
        pa.array(["“Élan”, WON’T—stop…42!", "élan won't stop 42"])
    )
    assert hashes[0].tolist() == hashes[1].tolist() and len(hashes[0]) == 5


def test_chunks_are_bounded_and_do_not_split_texts():
    batch = pa.record_batch({"text": ["a" * 3000] * 10 + ["b" * 50_000] + [None] * 100})
    chunks = list(iter_chunks([batch, batch.slice(0, 0)], 10_000))
    assert pa.Table.from_batches(chunks) == pa.table(batch)
    for chunk in chunks:
        assert (
            len(chunk) <= 20
            and sum(len(text or "") for text in chunk["text"].to_pylist()[1:]) < 10_000
        )


def best_local_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


@deterministic_settings
@given(sequences, sequences)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


@deterministic_settings
@given(sequences, sequences)
def test_patience_diff_matches_equal_lines_in_order(new, old):
    matches = patience_diff(new, old)
    assert all(new[i] == old[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert patience_diff(new, new) == [(i, i) for i in range(len(new))]


def test_patience_diff_matches_repeated_lines_between_unique_anchors():
    assert patience_diff("xA}B}Cy", "Cp}A}B}q") == [(1, 3), (2, 4), (3, 5), (4, 6)]
