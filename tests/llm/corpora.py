"""Builders for small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "n",
        "size",
        "rate",
        "draw",
        "words",
        "lines",
        "cut",
        "version",
        "content",
        "kept",
    ),
    *(
        "score",
        "label",
        "spans",
        "start",
        "band",
        "shingles",
        "bucket",
        "component",
        "item_id",
        "odd name.`x`",
    ),
)


def random_text(
    seed, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, with a different text for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def random_vocabulary_text(
    vocabulary_name: str,
    seed,
    num_words: int,
    alphabet: str = "abcdefghijklmnopqrstuvwxyz",
) -> str:
    """Sample words from the named vocabulary with a Zipf distribution."""
    vocabulary = random_text(vocabulary_name, 300, alphabet).split()
    weights = [1 / rank for rank in range(1, 301)]
    return " ".join(
        random.Random(f"{vocabulary_name} {seed}").choices(
            vocabulary, weights, k=num_words
        )
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of field overrides. Default IDs count up from 0."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    with_defaults = (
        {"doc_id": doc_id, "lang": "xx", "source": "web", **row}
        for doc_id, row in enumerate(records)
    )
    with_lengths = (
        {"n_chars": row["text"] and len(row["text"]) or 0, **row}
        for row in with_defaults
    )
    return make_df(
        spark, with_lengths, StructType.fromDDL(DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows with nulls in every column, empty, blank and very long texts, a duplicate, and an ID with two texts."""
    return [
        {"doc_id": 0, "text": None},
        {"doc_id": 1, "text": ""},
        {"doc_id": 2, "text": " \n\t\r\n"},
        {
            "doc_id": 3,
            "text": "\n".join(random_text(f"long {line}", 100) for line in range(400)),
        },
        {"doc_id": 4, "text": "😀" * 100_000},
        *[{"doc_id": 5, "text": random_text("repeated", 40)}] * 2,
        {"doc_id": 6, "text": random_text("first version", 40), "lang": None},
        {"doc_id": 6, "text": random_text("second version", 40), "source": None},
        {"doc_id": None, "text": random_text("no id", 40)},
        {"doc_id": None, "text": None, "lang": None, "source": None, "n_chars": None},
    ]


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
