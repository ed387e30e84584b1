"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rigwatch.llm.minhash import MinHash
from rigwatch.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicates,
)
from rigwatch.registry import get_reference_sql
from rigwatch.session import configured
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpora import corpus, replace_random_words, random_text, split_words
from tests.test_jobs_match_sql import LARGE_DATA_SETTINGS


def shingle_set(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts):
    shingles, group_ids = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def test_jaccard_threshold_is_exact_and_grouping_is_transitive(spark):
    words = random_text("base", 300).split()
    boundary_texts = [
        " ".join(words[:34]),
        " ".join(words[:44]),
        " ".join(words[100:133]),
        " ".join(words[100:143]),
    ]
    chained_texts = [
        " ".join(words[200 + 5 * step : 260 + 5 * step]) for step in (4, 0, 2, 1, 3)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        None,
        " ",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = boundary_texts + chained_texts + short_texts
    expected = brute_force_groups(texts)
    assert [group_id for _, _, group_id, _ in expected] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        9,
        9,
        11,
        12,
        13,
        14,
        15,
        16,
        17,
        17,
    ]
    assert_rows_equal(find_near_duplicates(corpus(spark, texts)), expected)


@pytest.mark.parametrize(
    ("tile_shingles", "settings"), [(250_000, {}), (20_000, LARGE_DATA_SETTINGS)]
)
def test_finds_all_matches_in_large_sparse_groups_and_shared_boilerplate(
    spark, tile_shingles, settings
):
    rng = random.Random(1)
    variants = [
        replace_random_words(random_text("popular", 120), seed, rng.randint(1, 5))
        for seed in range(250)
    ]
    derived_variants = [
        replace_random_words(text, 1000 + seed, rng.randint(0, 3))
        for seed, text in enumerate(rng.sample(variants, 80))
    ]
    boilerplate_texts = [
        f"{random_text('boilerplate', 60)} {random_text(seed % 220, rng.randint(8, 40))}"
        for seed in range(260)
    ]
    texts = variants + derived_variants + boilerplate_texts + [variants[0]] * 50
    rng.shuffle(texts)
    with configured(spark, settings):
        assert_rows_equal(
            find_near_duplicates(corpus(spark, texts), tile_shingles=tile_shingles),
            brute_force_groups(texts),
        )


def test_pairs_at_threshold_share_an_lsh_band_and_sketches_estimate_similarity():
    minhash = MinHash()
    texts = [random_text(seed, 84) for seed in range(1000)]
    full_signatures, prefix_signatures = (
        minhash.signatures(
            minhash.shingles(
                pa.array(" ".join(text.split()[:word_count]) for text in texts)
            )
        )
        for word_count in (84, 64)
    )
    assert (
        (minhash.band_keys(full_signatures) == minhash.band_keys(prefix_signatures))
        .any(axis=1)
        .all()
    )
    estimates = np.diag(
        minhash.estimates(
            minhash.odd_sketches(full_signatures),
            minhash.odd_sketches(prefix_signatures),
        )
    )
    expected_std = (minhash.threshold - minhash.least_estimate) / minhash.deviations
    assert (estimates.mean(), estimates.std()) == pytest.approx(
        (0.75, expected_std), abs=0.003
    )
    assert estimates.min() > minhash.least_estimate


def test_drops_only_the_duplicate_from_edge_case_rows(awkward, empty):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    assert_rows_equal(deduplicated_df, set(collect_rows(awkward)))
    assert drop_near_duplicates(empty).isEmpty()


def test_groups_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir),
        get_reference_sql(near_duplicate_groups),
        sample_dir,
    )
