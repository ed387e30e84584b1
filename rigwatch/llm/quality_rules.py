"""Quality rules with adaptive limits per language and source, using only built-in Spark functions.

Metrics are computed in a single scan. Each signal is summarised per language and source in a quantile
sketch with logarithmic bins (Masson, Rim and Lee, "DDSketch", VLDB 2019). These sketches merge by adding
counts, so the limits do not depend on partitioning or row order. Limits are interquartile range (IQR)
fences rather than fixed percentiles, so a clean source loses no documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions.columns import alias_columns
from rigwatch.llm.corpus import (
    WORD_PATTERN,
    documents,
    materialise_lookup,
    once,
    exclude_documents,
    hash_word_windows,
    words,
)
from rigwatch.operators.joins import null_safe_join
from rigwatch.workspace import saved

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_GROUP_KEYS = ["lang", "source"]
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_BIN_GROWTH = 1.02
_MIN_BIN_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``least_spread`` is a floor on the IQR, because the quartiles often coincide."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("echoes", "n_echoes", "n_words", 0.1),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules for each input row. Null text is treated as empty.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words``
    counts words covered by 5-grams that occur more than once. ``n_echoes`` counts words equal to the
    previous word. ``base_failed`` flags texts that are too short or too repetitive regardless of source.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    derived_columns = {
        "content": _content_hash(),
        "text": text,
        "words": words(text),
        "lines": lines,
    }
    tokenised = docs.select("doc_id", *_GROUP_KEYS, *alias_columns(derived_columns))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": once(
            hash_word_windows(F.col("words"), REPEAT_WINDOW),
            _count_repeated_ngram_words,
        ),
        "n_echoes": once(F.col("words"), _count_consecutive_repeats),
    }
    metrics = tokenised.select(
        "doc_id",
        *_GROUP_KEYS,
        "content",
        *(expr.cast("bigint").alias(name) for name, expr in counts.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_consecutive_repeats(found: Column) -> Column:
    return F.size(F.filter(found, lambda word, i: word == F.get(found, i - 1)))


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash makes duplicates adjacent. In text order, each repeated n-gram then contributes
    the words that the previous one does not cover.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        windows,
        lambda ngram, start: F.struct(ngram.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        once(
            once(F.sort_array(indexed_ngrams), find_repeated_starts),
            count_covered_words,
        )
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Return the count ``n`` per ``lang``, ``source``, ``signal`` and ``bin`` for texts that pass the base rules.

    Each sketch has at most a few hundred bins and is accurate to 1%. The union of two corpora's
    sketches is the sketch of the combined corpus.
    """

    def bin_signal(signal: Signal) -> Column:
        index = F.ceil(
            F.log(F.greatest(signal.value / _MIN_BIN_VALUE, F.lit(1.0)))
            / math.log(_BIN_GROWTH)
        )
        return F.struct(F.lit(signal.name).alias("signal"), index.alias("bin"))

    binned = metrics.where(~F.col("base_failed")).select(
        *_GROUP_KEYS, F.inline(F.array(*map(bin_signal, SIGNALS)))
    )
    return binned.groupBy(*_GROUP_KEYS, "signal", "bin").agg(F.count("*").alias("n"))


def compute_adaptive_limits(
    sketches: DataFrame, fence: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return a ``limits`` struct per ``lang`` and ``source``, with ``low`` and ``high`` bounds for each signal.

    The limits lie ``fence`` interquartile ranges beyond the quartiles. A group smaller than
    ``min_documents`` falls back to the merged sketches of its language, then of the whole corpus. If
    the corpus is also too small, the limits are null.
    """
    sketches = saved(sketches.withColumn("corpus", F.lit("all")))
    groups = sketches.select("corpus", *_GROUP_KEYS).distinct()
    fallback_levels = {
        "own": _GROUP_KEYS,
        "of_language": ["lang"],
        "of_corpus": ["corpus"],
    }
    for level, keys in fallback_levels.items():
        level_limits = _compute_iqr_limits(
            sketches, keys, fence, min_documents
        ).withColumnRenamed("limits", level)
        groups = null_safe_join(groups, materialise_lookup(level_limits), keys, "left")
    return groups.select(*_GROUP_KEYS, F.coalesce(*fallback_levels).alias("limits"))


def _compute_iqr_limits(
    sketches: DataFrame, keys: list[str], fence: float, min_documents: int
) -> DataFrame:
    window = Window.partitionBy(*keys, "signal")
    merged = sketches.groupBy(*keys, "signal", "bin").agg(F.sum("n").alias("n"))
    ranked = merged.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bin")),
            "total": F.sum("n").over(window),
        }
    )

    def estimate_quantile(signal: Signal, probability: float) -> Column:
        reaches_quantile = (F.col("signal") == signal.name) & (
            F.col("rank") >= probability * F.col("total")
        )
        return _MIN_BIN_VALUE * F.pow(
            F.lit(_BIN_GROWTH), F.min(F.when(reaches_quantile, F.col("bin"))) - 0.5
        )

    def compute_limits(signal: Signal) -> Column:
        q1 = estimate_quantile(signal, 0.25)
        q3 = estimate_quantile(signal, 0.75)
        margin = fence * F.greatest(q3 - q1, F.lit(signal.least_spread))
        low = q1 - margin if signal.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    eligible_groups = ranked.where(F.col("total") >= min_documents)
    return eligible_groups.groupBy(*keys).agg(
        F.struct(*map(compute_limits, SIGNALS)).alias("limits")
    )


def evaluate_quality(
    docs: DataFrame, fence: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return the columns of :func:`compute_quality_metrics`, plus ``outliers`` (signal names) and ``kept``.

    There is one output row per input row regardless of id, and duplicate rows are counted separately.
    A null language or source forms its own group. Limits are inclusive. Null and empty texts fail
    the base rules.
    """
    metrics = saved(compute_quality_metrics(docs))
    limits = materialise_lookup(
        compute_adaptive_limits(sketch_signals(metrics), fence, min_documents)
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    evaluated = null_safe_join(metrics, limits, _GROUP_KEYS, "left")
    evaluated = evaluated.withColumn(
        "outliers", F.array_compact(F.array(*map(flag_outlier, SIGNALS)))
    ).drop("limits")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def drop_low_quality(
    docs: DataFrame, fence: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected = evaluate_quality(docs, fence, min_documents).where(~F.col("kept"))
    return exclude_documents(
        docs, rejected, doc_id=F.col("doc_id"), content=_content_hash()
    )


def _content_hash() -> Column:
    """Hash the text, language and source to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text", F.to_json(F.struct(*_GROUP_KEYS)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the limits for its language and source."""
    evaluated = evaluate_quality(documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers")
    )
