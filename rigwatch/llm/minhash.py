"""Shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash sample. Samples
shared by two texts cancel in the XOR of their sketches, so its population count measures only their
difference. For similar texts this is far more precise than storing samples in the same number of bits.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from rigwatch.llm.batches import Ragged, hash_ngrams, splitmix64, hash_words


@dataclass(frozen=True)
class MinHash:
    """Parameters and hashing operations for Jaccard similarity search with MinHash LSH.

    With the defaults, a pair exactly at the threshold shares no band with probability 2.3e-6. It is
    even less likely to fail the sketch filter, which has a margin of ``deviations`` standard deviations.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    samples: int = 384
    sketch_bits: int = 1024
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.bands * self.band_rows > self.samples
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "need a threshold in (0, 1], samples for all bands and whole 64-bit sketch words"
            )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than ``shingle_words`` produces one shingle; a text without words produces none.
        """
        ngrams = hash_ngrams(hash_words(texts), self.shingle_words, keep_short=True)
        for row in range(len(ngrams)):
            ngrams[row].sort()
        is_first = np.ones(len(ngrams.values) + 1, bool)
        is_first[1:-1] = ngrams.values[1:] != ngrams.values[:-1]
        is_first[ngrams.offsets] = True
        return ngrams.where(is_first[:-1])

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return one signature per text. Each sample hashes its permutation id with the minimum permuted shingle."""
        non_empty = shingles.sizes > 0
        values = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1][non_empty]
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(shingles), self.samples), np.uint64)
        for sample, multiplier in enumerate(
            splitmix64(permutation_ids).astype(np.uint32) | 1
        ):
            min_hashes[non_empty, sample] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return splitmix64(min_hashes | permutation_ids << 32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        bit_indices = (signatures % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(signatures))[:, None]
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(signatures) * self.sketch_bits
            )
            % 2
            == 1
        )
        return np.packbits(parity).view(np.int64).reshape(-1, self.sketch_bits // 64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the ``left`` and ``right`` odd sketches."""
        hamming_distances = np.zeros((len(left), len(right)), np.uint16)
        for left_word, right_word in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
        bit_correlation = np.maximum(
            1 - np.float32(2 / self.sketch_bits) * hamming_distances, 1e-9
        )
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(bit_correlation)

    @property
    def least_estimate(self) -> float:
        """The minimum accepted estimate: the threshold minus a margin for sampling error and bit collisions."""
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        collision_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        return self.threshold - self.deviations * math.sqrt(
            sampling_variance + collision_variance
        )

    def reaches(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(str(self.threshold))
        return numerator * threshold.denominator >= denominator * threshold.numerator
