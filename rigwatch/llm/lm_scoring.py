"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

The target and background bigram models share the same vocabulary, smoothing and total mass. The
vocabulary and counts grow with the corpus, so they stay distributed. Documents are stored in blocks,
and each block performs two lookups against hash-partitioned shards. The first maps its distinct
words to global ids. The second aggregates its n-gram counts into corpus-wide totals, which the block
uses to score its tokens locally. A frequent word or n-gram therefore costs one entry per block.
Entries are packed into one row per block and shard for the shuffle. No step loops over those rows,
so the cost stays below that of one row per n-gram regardless of the number of shards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.batches import (
    Ragged,
    spark_to_arrow_schema,
    select_id_and_text,
    map_chunks,
    splitmix64,
    count_row_occurrences,
    hash_words,
)
from rigwatch.llm.corpus import documents, materialise_lookup, load_quality_labels
from rigwatch.workspace import saved

# Reserved ids: the empty context of a unigram, the document boundary, and out-of-vocabulary words.
_NO_CONTEXT, _EDGE, _UNKNOWN = 0, 1, 2


def score_cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    min_count: int = 2,
    prior_weight: float = 1000.0,
    block_bytes: int = 2**22,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Score each input row by the difference between its target and background cross-entropy.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    The background model is trained on all rows, and the target model on rows where ``is_target`` is
    true (null counts as false). Tokens are lower-cased words plus an end-of-text token. The vocabulary
    is every word that occurs at least ``min_count`` times in the target, with no size limit. Bigram
    estimates are smoothed towards the unigram estimate with ``prior_weight``. Scoring is leave-one-out:
    a text's own counts are excluded so that neither model can memorise it, although duplicate rows
    still contribute to each other's counts.

    Losses are in bits per token. ``score`` is the target loss minus the background loss, so lower means
    more similar to the target. All three are null for texts without words, and for every row if the
    target has no words. ``block_bytes`` and ``shard_bytes``, measured in bytes of text, bound task
    memory and do not affect the result.
    """
    texts = select_id_and_text(
        docs, F.coalesce(is_target, F.lit(False)).alias("in_target")
    )
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = corpus_bytes // shard_bytes + 1
    hashed_blocks = _build_hashed_blocks(texts, n_shards, block_bytes)
    blocks = _encode_blocks(
        hashed_blocks, _assign_word_ids(hashed_blocks, n_shards, min_count)
    )
    totals = blocks.agg(
        *map(F.sum, ("target_tokens", "all_tokens", "new_words"))
    ).first()
    target_tokens, all_tokens, vocab_size = (total or 0 for total in totals)
    ngram_totals = _aggregate_shard_counts(_count_block_ngrams(blocks, n_shards))
    return _score_blocks(
        blocks,
        ngram_totals,
        n_shards,
        (target_tokens, all_tokens),
        vocab_size + _UNKNOWN,
        prior_weight,
    )


def _find_shard_offsets(shard_ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each shard in the sorted ``shard_ids``, followed by the final end offset."""
    return np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids))


def _build_hashed_blocks(
    texts: DataFrame, n_shards: int, block_bytes: int
) -> DataFrame:
    """Return one row per block of documents, with ``words`` dictionary-encoded as block-local ids.

    For each ``shard``, the row lists the ``hashes`` of its distinct words and their ``counts`` in the
    target. ``numbers`` holds the local ids of those words, in the same order.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        words = hash_words(chunk["text"])
        local_ids, hashes = pd.factorize(words.values)
        in_target = np.repeat(
            chunk["in_target"].to_numpy(zero_copy_only=False), words.sizes
        )
        counts = np.bincount(local_ids[in_target], minlength=len(hashes))
        shard_ids = (hashes % n_shards).view(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        offsets = _find_shard_offsets(shard_ids[order])
        return {
            "doc_ids": [chunk["doc_id"]],
            "in_target": [chunk["in_target"]],
            "words": [Ragged(local_ids, words.offsets).packed()],
            "numbers": [Ragged(order, offsets).packed()],
            "shard": [shard_ids[order][offsets[:-1]]],
            "hashes": [Ragged(hashes[order], offsets).packed()],
            "counts": [Ragged(counts[order], offsets).packed()],
        }

    document_fields = (
        "doc_ids array<bigint>, in_target array<boolean>, words array<binary>"
    )
    shard_fields = "numbers array<binary>, shard array<bigint>, hashes array<binary>, counts array<binary>"
    blocks = map_chunks(
        texts, encode_chunk, f"{document_fields}, {shard_fields}", block_bytes
    )
    return saved(blocks.withColumn("block", F.monotonically_increasing_id()))


def _assign_word_ids(
    hashed_blocks: DataFrame, n_shards: int, min_count: int
) -> DataFrame:
    """Return the global word ``ids`` for each block and shard, in the same order as the input hashes.

    Ids are interleaved across shards and assigned by descending frequency within each, so common words
    pack into few bytes. Each vocabulary word is counted in ``new_words`` of exactly one output row.
    """
    schema = "block bigint, shard bigint, ids binary, new_words bigint"
    arrow_schema = spark_to_arrow_schema(schema)

    def assign_ids(shard: pa.Table) -> pa.Table:
        hashes, counts = (
            Ragged.unpacked(shard[name].combine_chunks())
            for name in ("hashes", "counts")
        )
        _, first_indices, codes = np.unique(
            hashes.values, return_index=True, return_inverse=True
        )
        totals = np.bincount(codes, counts.values)
        vocab_codes = np.argsort(-totals, kind="stable")[
            : np.count_nonzero(totals >= max(min_count, 1))
        ]
        ids = np.full(len(totals), _UNKNOWN)
        is_new = np.zeros(len(codes), np.int64)
        ids[vocab_codes] = (
            _UNKNOWN
            + 1
            + shard["shard"][0].as_py()
            + n_shards * np.arange(len(vocab_codes))
        )
        is_new[first_indices[vocab_codes]] = 1
        result_cols = Ragged(ids[codes], hashes.offsets).packed(), hashes.sums(is_new)
        return pa.table(
            [shard["block"], shard["shard"], *result_cols], schema=arrow_schema
        )

    word_counts = hashed_blocks.select(
        "block", F.inline(F.arrays_zip("shard", "hashes", "counts"))
    )
    return word_counts.groupBy("shard").applyInArrow(assign_ids, schema)


def _encode_blocks(hashed_blocks: DataFrame, word_ids: DataFrame) -> DataFrame:
    """Return one row per block, encoding each document as global word ids followed by a boundary token."""
    array_fields = (
        "doc_ids array<bigint>, in_target array<boolean>, tokens array<binary>"
    )
    schema = f"block bigint, {array_fields}, target_tokens bigint, all_tokens bigint, new_words bigint"
    arrow_schema = spark_to_arrow_schema(schema)

    def encode_block(row: pa.Table, id_lookup: pa.Table) -> pa.Table:
        words = Ragged.unpacked(row["words"][0].values)
        ids = np.zeros(0, np.uint64)
        if len(id_lookup):
            ids_by_shard = Ragged.unpacked(
                id_lookup.sort_by("shard")["ids"].combine_chunks()
            )
            ids = ids_by_shard.values[
                np.argsort(Ragged.unpacked(row["numbers"][0].values).values)
            ]
        has_words = words.sizes > 0
        boundary_counts = np.append(0, np.cumsum(has_words))
        tokens = Ragged(
            np.insert(ids[words.values], words.offsets[1:][has_words], _EDGE),
            words.offsets + boundary_counts,
        )
        columns = {
            **{name: row[name] for name in ("block", "doc_ids", "in_target")},
            "tokens": [tokens.packed()],
            "target_tokens": [
                tokens.sizes[
                    row["in_target"][0].values.to_numpy(zero_copy_only=False)
                ].sum()
            ],
            "all_tokens": [len(tokens.values)],
            "new_words": [id_lookup["new_words"].to_numpy().sum()],
        }
        return pa.table(columns, schema=arrow_schema)

    blocks = hashed_blocks.select("block", "doc_ids", "in_target", "words", "numbers")
    return saved(
        blocks.groupBy("block")
        .cogroup(word_ids.groupBy("block"))
        .applyInArrow(encode_block, schema)
    )


def _hash_ngram_ids(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(contexts) + words)


class _Block:
    """An unpacked block. Its distinct n-grams are (context, word) id pairs, sorted by shard and context."""

    def __init__(self, row: pa.Table, n_shards: int) -> None:
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)
        self.tokens = Ragged.unpacked(row["tokens"][0].values)
        ids = self.tokens.values
        # Every text ends with a boundary token, which also serves as the context of the next text's first word.
        contexts = np.append(np.full_like(ids, _NO_CONTEXT), np.roll(ids, 1))
        words = np.tile(ids, 2)
        hashes = _hash_ngram_ids(contexts, words)
        self.bigrams = Ragged(hashes[len(ids) :], self.tokens.offsets)
        codes, ngrams = pd.factorize(hashes)
        positions = np.empty(len(ngrams), np.int64)
        positions[codes] = np.arange(len(codes))
        shard_ids = (ngrams % n_shards).view(np.int64)
        self.order = np.lexsort((contexts[positions], shard_ids))
        positions = positions[self.order]
        self.shard = shard_ids[self.order]
        self.contexts = contexts[positions]
        self.words = words[positions]
        self.codes = codes.reshape(2, -1)

    def counts(self) -> np.ndarray:
        """Return each n-gram's count in the block's target texts and in all of its texts."""
        target_codes = self.codes[:, np.repeat(self.in_target, self.tokens.sizes)]
        model_counts = (
            np.bincount(codes.ravel(), minlength=len(self.order))
            for codes in (target_codes, self.codes)
        )
        return np.column_stack(
            [ngram_counts[self.order] for ngram_counts in model_counts]
        )


def _count_block_ngrams(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Count n-grams per block and shard.

    ``steps`` holds the sorted, delta-encoded context ids, ``words`` the word ids, and ``counts`` the
    target and background count of each n-gram.
    """
    schema = "block bigint, shard bigint, steps binary, words binary, counts binary"
    arrow_schema = spark_to_arrow_schema(schema)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _Block(pa.table(row), n_shards)
            deltas = np.diff(block.contexts, prepend=np.uint64(0))
            offsets = _find_shard_offsets(block.shard)
            starts = offsets[:-1]
            deltas[starts] = block.contexts[starts]
            ragged_cols = (
                Ragged(deltas, offsets),
                Ragged(block.words, offsets),
                Ragged(block.counts().ravel(), 2 * offsets),
            )
            block_ids = pa.repeat(row["block"][0], len(starts))
            yield pa.record_batch(
                [block_ids, block.shard[starts], *map(Ragged.packed, ragged_cols)],
                schema=arrow_schema,
            )

    return blocks.select("block", "in_target", "tokens").mapInArrow(
        count_ngrams, schema
    )


def _aggregate_shard_counts(ngram_counts: DataFrame) -> DataFrame:
    """Return the corpus-wide n-gram counts for each block and shard, in the same order as the input n-grams."""
    schema = "block bigint, shard bigint, totals binary"
    arrow_schema = spark_to_arrow_schema(schema)

    def sum_counts(shard: pa.Table) -> pa.Table:
        deltas, words, counts = (
            Ragged.unpacked(shard[name].combine_chunks())
            for name in ("steps", "words", "counts")
        )
        prefix_sums = np.cumsum(deltas.values)
        starts = deltas.offsets[:-1]
        contexts = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas.values[starts], deltas.sizes
        )
        codes, _ = pd.factorize(_hash_ngram_ids(contexts, words.values))
        totals = np.column_stack(
            [np.bincount(codes, counts.values[model::2])[codes] for model in (0, 1)]
        )
        return pa.table(
            [
                shard["block"],
                shard["shard"],
                Ragged(totals.ravel(), counts.offsets).packed(),
            ],
            schema=arrow_schema,
        )

    return ngram_counts.groupBy("shard").applyInArrow(sum_counts, schema)


def _score_blocks(
    blocks: DataFrame,
    ngram_totals: DataFrame,
    n_shards: int,
    token_totals: tuple[int, int],
    n_token_types: int,
    prior_weight: float,
) -> DataFrame:
    schema = "doc_id bigint, in_target boolean, n_tokens bigint, target_bits double, background_bits double"
    arrow_schema = spark_to_arrow_schema(schema)

    def score_block(row: pa.Table, count_lookup: pa.Table) -> pa.Table:
        block = _Block(row, n_shards)
        sizes = block.tokens.sizes
        counts = np.zeros((2, len(block.order)))
        if len(count_lookup):
            totals_by_shard = Ragged.unpacked(
                count_lookup.sort_by("shard")["totals"].combine_chunks()
            )
            counts[:, block.order] = totals_by_shard.values.reshape(-1, 2).T
        in_doc_counts = np.stack(
            [count_row_occurrences(block.tokens), count_row_occurrences(block.bigrams)]
        )
        target_mass = token_totals[0] - sizes * block.in_target

        def compute_loss_bits(model: int, in_training: np.ndarray) -> np.ndarray:
            scale = np.repeat(
                target_mass / np.maximum(token_totals[model] - sizes * in_training, 1),
                sizes,
            )
            word_count, bigram_count = (
                counts[model][block.codes]
                - in_doc_counts * np.repeat(in_training, sizes)
            ) * scale
            unigram_prob = (word_count + 1) / np.repeat(
                target_mass + n_token_types, sizes
            )
            context_count = np.roll(word_count, 1)
            context_count[block.tokens.offsets[:-1][sizes > 0]] = word_count[
                block.tokens.offsets[1:][sizes > 0] - 1
            ]
            return block.tokens.sums(
                np.log2(
                    (context_count + prior_weight)
                    / (bigram_count + prior_weight * unigram_prob)
                )
            )

        losses = compute_loss_bits(0, block.in_target), compute_loss_bits(
            1, np.ones(len(sizes), bool)
        )
        return pa.table(
            [row["doc_ids"][0].values, block.in_target, sizes, *losses],
            schema=arrow_schema,
        )

    scored = (
        blocks.groupBy("block")
        .cogroup(ngram_totals.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    target_loss, background_loss = (
        F.when(F.lit(token_totals[0] > 0), F.try_divide(f"{model}_bits", "n_tokens"))
        for model in ("target", "background")
    )
    loss_cols = (
        target_loss.alias("target_loss"),
        background_loss.alias("background_loss"),
        (target_loss - background_loss).alias("score"),
    )
    return scored.select("doc_id", "in_target", "n_tokens", *loss_cols)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, using the documents labelled as good as the target."""
    positive_labels = (
        load_quality_labels(spark, data_dir).where(F.col("label") == 1).distinct()
    )
    docs = (
        documents(spark, data_dir)
        .select("doc_id", "text")
        .join(materialise_lookup(positive_labels), "doc_id", "left")
    )
    return score_cross_entropy_difference(docs, F.col("label") == 1)
