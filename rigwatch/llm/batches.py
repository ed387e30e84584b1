"""Convert text to NumPy arrays of bytes, word hashes and n-gram hashes, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = ord(" ")

_CHUNK_BYTES = 2**20
_ROW_BYTES = 512
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array whose row ``i`` holds ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def unpacked(cls, encoded_rows: pa.BinaryArray) -> "Ragged":
        """Decode the varint-encoded rows produced by :meth:`packed`."""
        encoded_rows = encoded_rows.cast(pa.binary())
        row_offsets = np.frombuffer(encoded_rows.buffers()[1], np.int32)[
            encoded_rows.offset : encoded_rows.offset + len(encoded_rows) + 1
        ]
        data = np.frombuffer(encoded_rows.buffers()[2], np.uint8)[
            row_offsets[0] : row_offsets[-1]
        ]
        byte_indices = cls.ranges(0, np.diff(np.flatnonzero(data > 127), prepend=-1))
        values = byte_indices.sums(
            (data & 127) << 7 * byte_indices.values.view(np.uint64)
        )
        return cls(
            values, np.searchsorted(byte_indices.offsets, row_offsets - row_offsets[0])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per value."""
        totals = np.zeros(len(self), terms.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def packed(self) -> pa.BinaryArray:
        """Varint-encode rows of non-negative integers: seven bits per byte, high bit set on each value's last byte."""
        values = self.values.astype(np.uint64)
        byte_indices = Ragged.ranges(
            0,
            1
            + np.searchsorted(
                128 ** np.arange(1, 10, dtype=np.uint64), values, "right"
            ),
        )
        data = (
            np.repeat(values, byte_indices.sizes)
            >> 7 * byte_indices.values.view(np.uint64)
        ).astype(np.uint8) & 127
        data[byte_indices.offsets[1:] - 1] |= 128
        buffers = map(
            pa.py_buffer, (byte_indices.offsets[self.offsets].astype(np.int32), data)
        )
        return pa.BinaryArray.from_buffers(pa.binary(), len(self), [None, *buffers])


def sanitise_text() -> Column:
    """Replace invalid UTF-8 in the ``text`` column, since Spark tolerates it but Arrow does not."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` in the format the NumPy transforms expect, plus any extra columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitise_text(), *extra_columns)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of ``text`` and a bounded row count. Documents are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of ``df``, which must have a ``text`` column.

    ``transform`` must return a dict of the columns in ``schema``, keyed by name.
    """
    arrow_schema = spark_to_arrow_schema(schema)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(transform(chunk), arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column to a matrix. Every row must have ``width`` elements."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_translation_table(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII characters failing ``predicate`` to spaces."""
    return bytes(
        code if code > 127 or predicate(bytes([code])) else SPACE for code in range(256)
    ).lower()


_NON_WHITESPACE_TABLE = build_translation_table(
    lambda character: not character.isspace()
)
_ALPHANUMERIC_TABLE = build_translation_table(bytes.isalnum)


def encode_texts(texts: pa.Array, translation_table: bytes | None = None) -> Ragged:
    """Encode texts as UTF-8 with a space on each side, then apply ``translation_table``. Nulls are treated as empty."""
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, texts.fill_null("").cast(pa.large_string()), space, separator
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return Ragged(
        np.frombuffer(
            data.to_pybytes().translate(translation_table), np.uint8, offsets[-1]
        ),
        offsets,
    )


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")


def hash_words(texts: pa.Array) -> Ragged:
    """Tokenise on ASCII whitespace, lowercase A-Z and hash each token."""
    return _hash_word_bytes(encode_texts(texts, _NON_WHITESPACE_TABLE))


def hash_normalised_words(texts: pa.Array) -> Ragged:
    """Hash each word, ignoring case and surrounding punctuation."""
    return _hash_word_bytes(encode_texts(plain(texts), _ALPHANUMERIC_TABLE))


def _hash_word_bytes(text_bytes: Ragged) -> Ragged:
    """Hash each word in eight-byte blocks, combining the block contents, block offsets and word length."""
    boundaries = np.flatnonzero(np.diff(text_bytes.values != SPACE)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = Ragged.ranges(0, (lengths + 7) // 8)
    word_indices = blocks.owners
    block_offsets = 8 * blocks.values
    uint64_view = np.ndarray(
        len(text_bytes.values), "<u8", np.pad(text_bytes.values, (0, 8)), strides=(1,)
    )
    excess_bits = 8 * np.maximum(block_offsets + 8 - lengths[word_indices], 0)
    block_values = uint64_view[
        starts[word_indices] + block_offsets
    ] << excess_bits.view(np.uint64)
    hashes = blocks.sums(
        splitmix64(block_values + _ODD_MULTIPLIER * block_offsets.view(np.uint64))
    )
    return Ragged(
        splitmix64(hashes + lengths.view(np.uint64)),
        np.searchsorted(starts, text_bytes.offsets),
    )


def hash_ngrams(words: Ragged, ngram_size: int, keep_short: bool = False) -> Ragged:
    """Hash every word n-gram. With ``keep_short``, a non-empty row shorter than ``ngram_size`` yields one n-gram."""
    starts = words.offsets[:-1] + ngram_size * np.arange(len(words))
    padded = np.zeros(len(words.values) + ngram_size * (len(words) + 1), np.uint64)
    padded[Ragged.ranges(starts, words.sizes).values] = words.values
    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        rolling_hashes = (
            rolling_hashes * _ODD_MULTIPLIER + padded[offset : offset - ngram_size]
        )
    ngram_starts = Ragged.ranges(
        starts, np.maximum(words.sizes - ngram_size + 1, keep_short & (words.sizes > 0))
    )
    return Ragged(splitmix64(rolling_hashes[ngram_starts.values]), ngram_starts.offsets)


def count_row_occurrences(rows: Ragged) -> np.ndarray:
    """Count how often each unsigned 64-bit value occurs within its row."""
    codes = pc.dictionary_encode(
        rows.values
        + np.repeat(splitmix64(np.arange(len(rows), dtype=np.uint64)), rows.sizes)
    )
    codes = codes.indices.to_numpy()
    return np.bincount(codes)[codes]
