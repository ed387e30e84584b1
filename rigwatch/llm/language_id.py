"""Language identification for monolingual and multilingual text.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014). Text is split into short segments, each assumed to come from one language's
byte n-gram model. Expectation-maximisation (EM) estimates the mixture weights, and a language is
added to a text's set only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.batches import (
    SPACE,
    Ragged,
    spark_to_arrow_schema,
    build_translation_table,
    iter_chunks,
    select_id_and_text,
    map_chunks,
    plain,
    encode_texts,
    sanitise_text,
)
from rigwatch.llm.corpus import documents, assign_fold

UNDETERMINED = "und"

_GRAM_BYTES = (2, 3, 4)
_SEGMENT_BYTES = 48
_SMOOTHING_WEIGHT = 0.02
# Cap each segment's evidence against a language, in nats, so a name or loanword cannot dominate the result.
_MAX_EVIDENCE = 10.0
_EM_STEPS = 8
_MAX_MODEL_CELLS = 2**24
_ALPHABETIC_TABLE = build_translation_table(bytes.isalpha)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with one row of hashed n-gram log-probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(examples: DataFrame, hash_bits: int = 17) -> LanguageModel:
    """Fit an n-gram model on rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    The model has ``2 ** hash_bits`` buckets per language regardless of corpus size. It is copied to
    every task, so exceeding 2 ** 24 buckets in total raises ``ValueError``.
    """
    examples = examples.select(F.col("lang").cast("string"), sanitise_text()).dropna()
    max_languages = _MAX_MODEL_CELLS >> hash_bits
    languages = sorted(
        lang for (lang,) in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer hash_bits than {hash_bits}"
        )
    schema = "language bigint, slot bigint, n bigint"
    arrow_schema = spark_to_arrow_schema(schema)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for chunk in iter_chunks(batches):
            for lang in chunk["lang"].unique():
                for buckets in _iter_ngram_buckets(
                    _normalise_letters(
                        chunk["text"].filter(pc.equal(chunk["lang"], lang))
                    ),
                    hash_bits,
                ):
                    totals[lang.as_py()] += np.bincount(buckets, minlength=2**hash_bits)
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                [
                    np.full(len(buckets), languages.index(lang)),
                    buckets,
                    counts[buckets],
                ],
                schema=arrow_schema,
            )

    cells = (
        examples.mapInArrow(count_ngrams, schema)
        .groupBy("language", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**hash_bits))
    counts[cells["language"].to_numpy(), cells["slot"].to_numpy()] = cells[
        "n"
    ].to_numpy()
    probabilities = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / 2**hash_bits
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def _normalise_letters(texts: pa.Array) -> Ragged:
    """Normalise each text to lowercase letters, with single spaces between words and one leading space."""
    encoded = encode_texts(plain(texts), _ALPHABETIC_TABLE)
    is_letter = encoded.values != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[encoded.offsets[:-1]] = True
    return encoded.where(keep_mask)


def _iter_ngram_buckets(letters: Ragged, hash_bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket at every byte offset. N-grams never cross text boundaries."""
    byte_windows = np.ndarray(
        len(letters.values), "<u4", np.pad(letters.values, (0, 4)), strides=(1,)
    ).copy()
    for remaining in range(1, 4):
        byte_windows[np.maximum(letters.offsets[1:] - remaining, 0)] &= (
            256**remaining - 1
        )
    for length in _GRAM_BYTES:
        hashed = ((byte_windows & (256**length - 1)) + np.uint32(length)) * np.uint32(
            0x9E3779B1
        )
        yield (hashed >> (32 - hash_bits)).astype(np.intp)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each input row, based only on its text.

    ``mixture`` lists the selected languages as ``lang`` and ``share`` structs, sorted by descending
    share and then by name. Each additional language must improve the log-likelihood by ``penalty`` nats.
    ``lang_pred`` is the top language, and ``score`` is the probability that a segment belongs to it
    when all languages are allowed. Null texts and texts without letters get ``und`` and a score of 0,
    as do all texts if the model is empty.
    """
    labels = pa.array(model.languages or [UNDETERMINED])

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        weights = full_weights = np.zeros((1, len(chunk)))
        if model.languages:
            weights, full_weights = _select_languages(
                *_compute_segment_likelihoods(chunk["text"], model), penalty
            )
        has_letter = (
            pc.match_substring_regex(chunk["text"], r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        order = np.argsort(-weights.T, axis=1, kind="stable")
        ranked = np.take_along_axis(weights.T, order, axis=1) * has_letter[:, None]
        components = pa.StructArray.from_arrays(
            [labels.take(order[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": np.minimum(full_weights[order[:, 0], np.arange(len(chunk))], 1)
            * has_letter,
            "mixture": pa.ListArray.from_arrays(
                np.append(0, np.cumsum((ranked > 0).sum(axis=1))), components
            ),
        }

    schema = "doc_id bigint, score double, mixture array<struct<lang: string, share: double>>"
    predictions = map_chunks(select_id_and_text(docs), predict_chunk, schema, 2**18)
    top_language = F.coalesce(F.get("mixture", 0)["lang"], F.lit(UNDETERMINED))
    return predictions.select(
        "doc_id", top_language.alias("lang_pred"), "score", "mixture"
    )


def _compute_segment_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, Ragged]:
    """Return language-by-segment likelihoods, relative to each segment's best language, and each text's segments."""
    letters = _normalise_letters(texts)
    segments = Ragged.ranges(0, -(-letters.sizes // _SEGMENT_BYTES))
    text_idx = segments.owners
    starts = (
        letters.offsets[text_idx]
        + segments.values * letters.sizes[text_idx] // segments.sizes[text_idx]
    )
    log_liks = np.zeros((len(model.languages), len(starts)))
    for buckets in _iter_ngram_buckets(
        letters, model.log_probabilities.shape[1].bit_length() - 1
    ):
        for lang_idx, log_probs in enumerate(model.log_probabilities):
            log_liks[lang_idx] += np.add.reduceat(log_probs.take(buckets), starts)
    return (
        np.exp(
            np.maximum(
                (log_liks - log_liks.max(axis=0)) / len(_GRAM_BYTES), -_MAX_EVIDENCE
            )
        ),
        segments,
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, segments: Ragged, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return its mixture weights and log-likelihood."""
    sizes = segments.sizes
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS if allowed.sum(axis=0).max() > 1 else 0):
        joint = likelihoods * np.repeat(weights, sizes, axis=1)
        weights = (
            np.add.reduceat(joint / joint.sum(axis=0), segments.offsets[:-1], axis=1)
            / sizes
        )
    return weights, segments.sums(
        np.log((likelihoods * np.repeat(weights, sizes, axis=1)).sum(axis=0))
    )


def _select_languages(
    likelihoods: np.ndarray, segments: Ragged, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights for its best language subset and for the full language set.

    Languages are added in descending order of full-set weight. The search stops when even the full
    set's log-likelihood gain would not exceed the penalty.
    """
    full_weights, full_log_lik = _fit_mixture_weights(
        likelihoods, segments, np.ones((len(likelihoods), len(segments)))
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    best_weights = np.zeros_like(full_weights)
    best_score = np.full(len(segments), -np.inf)
    for num_extra in range(len(likelihoods)):
        cost = num_extra * (penalty + 0.5 * np.log(segments.sizes))
        if not (can_improve := full_log_lik - cost > best_score).any():
            break
        weights, log_lik = _fit_mixture_weights(
            likelihoods, segments, rank <= num_extra
        )
        improved = can_improve & (log_lik - cost > best_score)
        best_weights = np.where(improved, weights, best_weights)
        best_score = np.where(improved, log_lik - cost, best_score)
    return best_weights, full_weights


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three of four folds and predict languages for every document."""
    docs = documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    languages = F.array_join("mixture.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )
