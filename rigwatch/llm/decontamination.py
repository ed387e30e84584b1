"""Detect exact and edited copies of benchmark items in training text using seed-and-extend alignment.

Seeds are item word n-grams that are unlikely to occur by chance, based on corpus-wide word
frequencies. The n-gram's own count is not used, because a heavily duplicated leak would inflate it.
Passages around seeds are joined to their items, and each pair is scored with Smith-Waterman alignment.
Documents are never shuffled, and passages are deduplicated across documents before alignment.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.alignment import MATCH, smith_waterman
from rigwatch.llm.batches import (
    Ragged,
    hash_ngrams,
    select_id_and_text,
    map_chunks,
    hash_normalised_words,
    sanitise_text,
)
from rigwatch.llm.corpus import (
    load_benchmark_items,
    documents,
    materialise_lookup,
    exclude_documents,
)
from rigwatch.operators.joins import null_safe_join, with_join_hint
from rigwatch.workspace import saved

# Maximum length of an edited copy relative to the original item.
_MAX_SPAN_RATIO = 1.5
_FILTER_BITS_PER_KEY = 512
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for selecting seeds and classifying alignments as leaks.

    An n-gram of ``seed_words`` words is a seed if its probability per corpus position, times the number
    of items containing it, is at most ``max_chance``, or if it is among its item's ``min_seeds``
    rarest. An alignment is a leak if it reaches ``min_similarity`` of an exact copy's score and scores
    at least as high as ``min_words`` exact word matches (or the whole item, if shorter). An alignment
    that scores at least as high as ``sure_words`` exact word matches is always a leak.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_seeds: int = 8
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


@dataclass(frozen=True)
class _HashFilter:
    """A Bloom filter capped at 32 MiB. Extra keys only add false positives, which a downstream join removes."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "_HashFilter":
        num_bits = min(
            _MAX_FILTER_BITS,
            2 ** math.ceil(math.log2(_FILTER_BITS_PER_KEY * (hashes.count() + 1))),
        )
        probes = F.array(
            *(
                F.pmod(F.shiftrightunsigned(hashes[0], shift), num_bits)
                for shift in (0, 32)
            )
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int")
        )
        blocks = (
            hashes.select(F.explode(probes).alias("slot"))
            .groupBy(F.shiftright("slot", 6))
            .agg(F.bit_or(mask))
        )
        indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
        bits = np.zeros(num_bits // 64, np.int64)
        bits[indices] = values
        return cls(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        maybe_present = self._is_set(hashes)
        maybe_present[maybe_present] = self._is_set(hashes[maybe_present] >> 32)
        return maybe_present

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.int64) & (64 * len(self.bits) - 1)
        return (self.bits[slots >> 6] >> (slots & 63)) & 1 == 1


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per leaked item and passage: ``doc_id``, ``item_id``, ``similarity``, ``start_word``, ``end_word``.

    ``items`` must have ``item_id`` and ``text``. Matching ignores case and punctuation. Similarity is
    the alignment score divided by that of an exact copy. Word offsets are zero-based and end-exclusive.
    Null texts and items shorter than a seed never match. Rows with duplicate or null ids are
    distinguished by ``version``, a hash of their text; duplicate rows are reported once.
    """
    texts = select_id_and_text(docs, F.xxhash64("text").alias("version"))
    items = saved(_tokenise_items(items, config))
    seeds = saved(_find_rare_seeds(items, texts, config))
    max_span = math.ceil(
        _MAX_SPAN_RATIO * (items.agg(F.max(F.size("item_words"))).first()[0] or 0)
    )
    passages = saved(
        _extract_candidate_passages(
            texts, _HashFilter.of(seeds.select("gram")), max_span, config
        )
    )

    unique_passages = saved(
        passages.select("passage", "words", "grams", "places").dropDuplicates(
            ["passage"]
        )
    )
    hits = unique_passages.select(
        "passage", F.inline(F.arrays_zip("grams", "places")).alias("gram", "place")
    )
    item_start = F.col("place") - F.col("item_place")
    pairs = hits.join(with_join_hint(seeds), "gram").groupBy("passage", "item")
    pairs = pairs.agg(F.min(item_start).alias("first"), F.max(item_start).alias("last"))
    item_lookup = with_join_hint(items.select("item", "item_id", "item_words"))
    leaks = _align_candidates(
        pairs.join(item_lookup, "item").join(unique_passages, "passage"), config
    )

    doc_leaks = passages.join(materialise_lookup(leaks), "passage")
    span_columns = (
        (F.col("offset") + F.col(bound)).alias(f"{bound}_word")
        for bound in ("start", "end")
    )
    return doc_leaks.select(
        "doc_id", "version", "item_id", "similarity", *span_columns
    ).distinct()


def _tokenise_items(items: DataFrame, config: LeakDetectionConfig) -> DataFrame:
    def tokenise(chunk: pa.RecordBatch) -> dict:
        words = hash_normalised_words(chunk["text"])
        ngrams = hash_ngrams(words, config.seed_words)
        return {
            "item_id": chunk["item_id"],
            "item_words": _to_signed_hashes(words),
            "item_grams": _to_signed_hashes(ngrams),
        }

    schema = f"item_id {dict(items.dtypes)['item_id']}, item_words array<bigint>, item_grams array<bigint>"
    tokenised = map_chunks(items.select("item_id", sanitise_text()), tokenise, schema)
    return tokenised.withColumn(
        "item", F.xxhash64("item_id", "item_words")
    ).dropDuplicates(["item"])


def _to_signed_hashes(hashes: Ragged) -> pa.ListArray:
    return Ragged(hashes.values.view(np.int64), hashes.offsets).to_arrow()


def _find_rare_seeds(
    items: DataFrame, texts: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Return ``gram``, ``item`` and ``item_place`` for each seed n-gram."""
    words = items.select(
        "item", "item_grams", F.posexplode("item_words").alias("item_place", "word")
    )
    words = words.select(
        "item",
        "item_place",
        "word",
        F.get("item_grams", F.col("item_place")).alias("gram"),
    )
    counts = saved(
        _count_corpus_words(texts, _HashFilter.of(words.select("word").distinct()))
    )
    total_words = counts.agg(F.sum("n")).first()[0] or 1

    item_window = Window.partitionBy("item")
    word_prob = F.coalesce("n", F.lit(0.5)) / total_words
    ngram_prob = F.product(word_prob).over(
        item_window.orderBy("item_place").rowsBetween(0, config.seed_words - 1)
    )
    ngrams = (
        words.join(with_join_hint(counts), "word", "left")
        .withColumn("chance", ngram_prob)
        .dropna(subset="gram")
    )
    ngrams = ngrams.join(
        materialise_lookup(
            words.groupBy("gram").agg(F.count_distinct("item").alias("holders"))
        ),
        "gram",
    )
    random_match_rate = F.col("chance") * F.col("holders")
    ranked = ngrams.withColumn(
        "rank", F.row_number().over(item_window.orderBy(random_match_rate, "gram"))
    )
    seeds = ranked.where(
        (random_match_rate <= config.max_chance) | (F.col("rank") <= config.min_seeds)
    )
    return seeds.select("gram", "item", "item_place")


def _count_corpus_words(texts: DataFrame, word_filter: _HashFilter) -> DataFrame:
    """Return the count ``n`` of each ``word`` that passes ``word_filter``. All other words are grouped under null."""

    def count_words(chunk: pa.RecordBatch) -> dict:
        words = hash_normalised_words(chunk["text"]).values
        values, counts = pc.value_counts(
            pa.array(words.view(np.int64), mask=~word_filter.passes(words))
        ).flatten()
        return {"word": values, "n": counts}

    return (
        map_chunks(texts.select("text"), count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _extract_candidate_passages(
    texts: DataFrame,
    seed_filter: _HashFilter,
    max_span: int,
    config: LeakDetectionConfig,
) -> DataFrame:
    """Extract the words within ``max_span`` of candidate seeds. Seeds within that distance share a passage."""

    def extract_passages(chunk: pa.RecordBatch) -> dict:
        words = hash_normalised_words(chunk["text"])
        ngrams = hash_ngrams(words, config.seed_words)
        hits = np.flatnonzero(seed_filter.passes(ngrams.values))
        rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
        positions = hits - ngrams.offsets[rows]
        is_chain_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(positions, prepend=0) > max_span
        )
        # Also split long seed chains to cap each passage at 3 * max_span words.
        split_ids = (
            positions - positions[is_chain_start][np.cumsum(is_chain_start) - 1]
        ) // max(max_span, 1)
        bounds = np.append(
            np.flatnonzero(is_chain_start | (np.diff(split_ids, prepend=0) > 0)),
            len(hits),
        )
        rows = rows[bounds[:-1]]
        first_hit = positions[bounds[:-1]]
        last_hit = positions[bounds[1:] - 1]
        starts = np.maximum(first_hit - max_span, 0)
        spans = Ragged.ranges(
            words.offsets[rows] + starts,
            np.minimum(last_hit + max_span, words.sizes[rows]) - starts,
        )
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "version": chunk["version"].take(rows),
            "offset": starts,
            "words": _to_signed_hashes(
                Ragged(words.values[spans.values], spans.offsets)
            ),
            "grams": _to_signed_hashes(Ragged(ngrams.values[hits], bounds)),
            "places": Ragged(
                positions - np.repeat(starts, np.diff(bounds)), bounds
            ).to_arrow(),
        }

    array_fields = "words array<bigint>, grams array<bigint>, places array<bigint>"
    passages = map_chunks(
        texts,
        extract_passages,
        f"doc_id bigint, version bigint, offset bigint, {array_fields}",
    )
    return passages.withColumn("passage", F.xxhash64("words", "places"))


def _align_candidates(pairs: DataFrame, config: LeakDetectionConfig) -> DataFrame:
    """Align each item with the passage region around its seeds and keep pairs that meet the leak threshold."""

    @F.arrow_udf("array<bigint>")
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            smith_waterman(*(words.values.to_numpy() for words in pair))
            for pair in zip(items, passages)
        ]
        return pa.array(alignments, pa.list_(pa.int64()))

    item_len = F.size("item_words")
    padding = F.ceil((_MAX_SPAN_RATIO - 1) * item_len)
    region_start = F.greatest(F.col("first") - padding, F.lit(0)).cast("int")
    region = F.slice(
        "words",
        region_start + 1,
        (F.col("last") + item_len + padding - region_start).cast("int"),
    )
    aligned = pairs.withColumn(
        "found", align.asNondeterministic()("item_words", region)
    )
    score = F.col("found")[0] / MATCH
    min_score = F.least(
        F.lit(config.sure_words),
        item_len,
        F.greatest(config.min_similarity * item_len, F.lit(config.min_words)),
    )
    return aligned.where(score >= min_score).select(
        "passage",
        "item_id",
        (score / item_len).alias("similarity"),
        (region_start + F.col("found")[1]).alias("start"),
        (region_start + F.col("found")[2]).alias("end"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all input columns."""
    leaks = find_leaks(docs, items, config)
    return exclude_documents(
        docs, leaks, doc_id=F.col("doc_id").cast("bigint"), version=F.xxhash64("text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, leaked benchmark items and best match location."""
    docs = documents(spark, data_dir)
    leaks = find_leaks(docs, load_benchmark_items(spark, data_dir)).groupBy("doc_id")
    best_match = F.max(
        F.struct("similarity", "item_id", "start_word", "end_word")
    ).alias("closest")
    item_ids = F.sort_array(F.collect_set("item_id"))
    leaks = leaks.agg(
        F.size(item_ids).alias("n_items"),
        F.array_join(item_ids, ",").alias("items"),
        best_match,
    )
    report = null_safe_join(docs.select("doc_id"), leaks, ["doc_id"], "left")
    report = report.select(
        "doc_id",
        F.isnotnull("closest").alias("contaminated"),
        "n_items",
        "items",
        "closest.*",
    )
    return report.fillna({"n_items": 0, "items": "", "similarity": 0.0})
