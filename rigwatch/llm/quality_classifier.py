"""Score document quality with weighted k-nearest neighbours in a latent semantic space.

A text's features are its hashed words, its bytes, and its word and n-gram repetition counts. The
space comes from a truncated singular value decomposition of the training examples' weighted terms.
The example vectors are broadcast, and each document is compared with all of them in an exact, blockwise search.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.batches import (
    Ragged,
    to_list_array,
    to_matrix,
    hash_ngrams,
    select_id_and_text,
    map_chunks,
    count_row_occurrences,
    encode_texts,
    hash_words,
)
from rigwatch.llm.corpus import (
    documents,
    assign_fold,
    materialise_lookup,
    load_quality_labels,
)

KEEP_THRESHOLD = 0.3

_WORD_BUCKETS = 512
_BYTE_BUCKETS = 256
_REPETITION_BUCKETS = 8
_NGRAM_SIZES = (1, 2, 4)
_NUM_FEATURES = _WORD_BUCKETS + _BYTE_BUCKETS + _REPETITION_BUCKETS * len(_NGRAM_SIZES)
_BLOCK_CELLS = 2**20


@dataclass(frozen=True)
class KnnModel:
    """Labelled unit vectors and the projection from term weights into their embedding space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, term_weights: np.ndarray) -> np.ndarray:
        return _normalise_rows(term_weights @ self.projection)

    def vote(
        self, vectors: np.ndarray, k: int, weight_exponent: float = 1.0
    ) -> np.ndarray:
        """Return the mean label of the ``k`` nearest examples, including ties, weighted by a power of cosine similarity."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        if not (k := min(k, len(self.labels))):
            return scores
        block_rows = max(1, _BLOCK_CELLS // len(self.labels))
        for start in range(0, len(vectors), block_rows):
            similarities = vectors[start : start + block_rows] @ self.vectors.T
            row_idx, example_idx = np.nonzero(
                similarities >= np.partition(similarities, -k, axis=1)[:, [-k]]
            )
            weights = (
                np.maximum(similarities[row_idx, example_idx], 0, dtype=np.float64)
                ** weight_exponent
            )
            weighted_sum = np.bincount(row_idx, weights * self.labels[example_idx])
            total_weight = np.bincount(row_idx, weights)
            np.divide(
                weighted_sum,
                total_weight,
                out=scores[start : start + block_rows],
                where=total_weight > 0,
            )
        return scores


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency within its feature group, one row per text.

    A text without words gets a row of zeros.
    """

    def sqrt_frequencies(
        tokens: Ragged, buckets: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        flat_indices = (
            np.repeat(np.arange(len(tokens)) * num_buckets, tokens.sizes) + buckets
        )
        counts = np.bincount(flat_indices, minlength=len(tokens) * num_buckets).reshape(
            -1, num_buckets
        )
        return np.sqrt(counts / np.maximum(tokens.sizes, 1)[:, None])

    words = hash_words(texts)
    text_bytes = encode_texts(texts)
    feature_groups = [
        sqrt_frequencies(
            words, (words.values % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        sqrt_frequencies(text_bytes, text_bytes.values, _BYTE_BUCKETS),
    ]
    for ngram_size in _NGRAM_SIZES:
        ngrams = hash_ngrams(words, ngram_size, keep_short=True)
        log2_counts = (
            np.minimum(np.frexp(count_row_occurrences(ngrams))[1], _REPETITION_BUCKETS)
            - 1
        )
        feature_groups.append(
            sqrt_frequencies(ngrams, log2_counts, _REPETITION_BUCKETS)
        )
    return (np.hstack(feature_groups) * (words.sizes > 0)[:, None]).astype(np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def fit_knn_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> KnnModel:
    """Fit a model on a sample of the labelled documents. ``labels`` has ``doc_id`` and a ``label`` from 0 to 1.

    ``max_examples`` bounds the data collected and broadcast; the sample consists of the labelled
    documents with the smallest id hashes. Null labels, null ids and texts without words are ignored.
    Multiple labels for one id are averaged; if an id has multiple texts, the maximum text is used.
    """
    texts = select_id_and_text(docs)
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = materialise_lookup(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def extract_features(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "terms": to_list_array(compute_term_weights(batch["text"])),
        }

    examples = (
        texts.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    features = map_chunks(
        examples, extract_features, "doc_id bigint, label double, terms array<float>"
    )
    table = features.where(F.array_max("terms") > 0).toArrow().sort_by("doc_id")
    term_weights = to_matrix(table["terms"], _NUM_FEATURES)

    idf = (
        1
        + np.log((1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0)))
    ).astype(np.float32)
    tfidf = _normalise_rows(term_weights * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        idf[:, None] * eigenvectors[:, -max(1, min(dimensions, len(term_weights))) :]
    ).astype(np.float32)
    return KnnModel(
        projection,
        _normalise_rows(term_weights @ projection),
        table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: KnnModel, k: int = 10, weight_exponent: float = 32.0
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its text.

    All texts share the most common terms, so cosine similarities cluster near 1. Raising them to
    ``weight_exponent`` lets a few close examples of a rare type of low-quality text outweigh many
    distant ones. Null texts and texts without words score 0. A text with no positive similarity gets
    the mean label, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score_batch(batch: pa.RecordBatch) -> dict:
        term_weights = compute_term_weights(batch["text"])
        knn = KnnModel(*broadcast_model.value)
        return {
            "doc_id": batch["doc_id"],
            "score": knn.vote(knn.embed(term_weights), k, weight_exponent)
            * term_weights.any(axis=1),
        }

    return map_chunks(
        select_id_and_text(docs), score_batch, "doc_id bigint, score double"
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labels from four of five folds, then score every document."""
    docs = documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    scored = score_quality(
        docs, fit_knn_model(docs, load_quality_labels(spark, data_dir).where(~held_out))
    )
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
