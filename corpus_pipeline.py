"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, then mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See each operator's docstring for how it handles
nulls, duplicate rows and ties. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rigwatch.llm.corpus import load_benchmark_items, documents
from rigwatch.llm.decontamination import drop_contaminated
from rigwatch.llm.line_dedup import drop_repeated_lines
from rigwatch.llm.mixing import mix_sources, compute_cyclic_rates
from rigwatch.llm.near_dedup import drop_near_duplicates
from rigwatch.llm.quality_rules import drop_low_quality
from rigwatch.session import build_session
from rigwatch.workspace import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left with no words as a result."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``copy`` indexes the copies of a document."""
    return mix_sources(docs, compute_cyclic_rates(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result to shared storage."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training mix")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
