"""Corpus table readers and DataFrame helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.joins import with_join_hint
from rigwatch.workspace import saved

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``label`` (1 for good, 0 for bad) for documents that have a quality label."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col("quality").alias("label")).dropna()


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def hash_word_windows(word_list: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words, in order."""

    def hash_windows(tokens: Column) -> Column:
        starts = index_range(F.size(tokens) - (width - 1))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(tokens[start + offset] for offset in range(width))
            ),
        )

    return once(word_list, hash_windows)


def assign_fold(num_folds: int) -> Column:
    """Assign a cross-validation fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup with a join hint: broadcast if small, otherwise sort-merge so skewed keys can be split."""
    return with_join_hint(saved(df))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` alongside the input row, nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, **keys: Column
) -> DataFrame:
    """Drop documents whose ``keys`` match the same-named columns of ``exclusions``, using a null-safe anti join."""
    excluded_keys = materialise_lookup(
        exclusions.select(F.struct(*keys).alias("key")).distinct()
    )
    join_key = F.struct(*(column.alias(name) for name, column in keys.items()))
    return (
        packed(docs, key=join_key)
        .join(excluded_keys, "key", "left_anti")
        .select("row.*")
    )
