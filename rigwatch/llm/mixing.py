"""Mix sources to target weights by upsampling and downsampling documents. Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.corpus import (
    documents,
    materialise_lookup,
    packed,
    index_range,
    words,
)
from rigwatch.operators.joins import null_safe_join
from rigwatch.operators.ranking import with_row_number
from rigwatch.workspace import saved


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``source`` with its word count, ``source_size``.

    A null source forms its own group, and a null text counts as zero words.
    """
    return saved(docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size")))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``source`` and ``size`` per row, enough to plan a mix without the text."""
    return saved(
        docs.select("doc_id", _sampling_key(), "source", _word_count().alias("size"))
    )


def compute_sampling_rates(
    source_sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_rate: float = 3.0,
) -> DataFrame:
    """Allocate a word budget across sources by weight.

    Returns ``source``, ``source_size``, ``weight``, ``target`` and ``rate``.

    ``source_sizes`` comes from :func:`compute_source_sizes`, and ``weights`` has ``source`` and
    ``weight`` columns. The budget defaults to the corpus size. Each target is capped at ``max_rate``
    times the source size, and the excess is redistributed by weight until no source exceeds its cap
    or all are capped. Duplicate weight entries are summed. A source with no words or no positive
    weight gets a target of zero.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(source_sizes, weights, ["source"], "left")
    sources = saved(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    cap = F.col("source_size") * float(max_rate)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, cap, budget)
    )
    rate = (
        F.when(target == 0, 0.0)
        .when(target == cap, float(max_rate))
        .otherwise(target / F.col("source_size"))
    )
    return materialise_lookup(sources.withColumns({"target": target, "rate": rate}))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight by water-filling, until no more sources reach their cap.

    Each iteration runs one aggregation over the sources.
    """
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def with_best_seeds(
    rates: DataFrame, doc_sizes: DataFrame, n_seeds: int = 32
) -> DataFrame:
    """Add, for each source, the ``seed`` in ``range(n_seeds)`` whose sampled word count is closest to the target.

    A single seed can miss the target widely when a few long documents dominate a source. Choosing
    among several is rejective sampling (Fuller, Biometrika 2009), and only shifts the inclusion
    probabilities of those documents. ``doc_sizes`` comes from :func:`compute_document_sizes`. Ties go
    to the smallest seed.
    """
    sampled_words = (
        F.sum(F.col("size") * _sample_copy_count(F.lit(seed)))
        for seed in range(n_seeds)
    )
    seed_totals = (
        null_safe_join(doc_sizes, rates, ["source"])
        .groupBy(*rates.columns)
        .agg(F.array(*sampled_words).alias("taken"))
    )
    errors = F.transform(
        "taken",
        lambda total, seed: F.struct(
            F.abs(total - F.col("target")), seed.alias("seed")
        ),
    )
    return materialise_lookup(
        seed_totals.withColumn("seed", F.array_min(errors)["seed"]).drop("taken")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int | None = None
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once more with probability ``rate % 1``.

    Keeps all columns and adds a 0-based ``copy`` index, overwriting any column with that name.
    Sampling hashes the seed and the id (or the text, if the id is null), so it is deterministic across
    reruns and task retries, and duplicate rows get the same result. If ``seed`` is not given, each
    source uses its seed from ``rates``, defaulting to 0. Documents without words are sampled like any other.
    """
    if seed is not None or "seed" not in rates.columns:
        rates = rates.withColumn("seed", F.lit(seed or 0))
    keyed_docs = packed(docs, source=F.col("source"), identity=_sampling_key())
    docs_with_rates = null_safe_join(
        keyed_docs, rates.select("source", "rate", "seed"), ["source"]
    )
    sampled = docs_with_rates.select(
        "row", F.explode(index_range(_sample_copy_count(F.col("seed")))).alias("copy")
    )
    return sampled.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _sample_copy_count(seed: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(F.xxhash64(seed, "identity"), 11) / float(2**53)
    return (F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("int")).cast(
        "int"
    )


def compute_cyclic_rates(docs: DataFrame) -> DataFrame:
    """Compute the default sampling rates: weights cycle through 1, 2, 3 over sources sorted by name, nulls last."""
    return _compute_cyclic_rates(compute_document_sizes(docs))


def _compute_cyclic_rates(doc_sizes: DataFrame) -> DataFrame:
    source_sizes = saved(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_row_number(
        source_sizes.select("source"), [F.col("source").asc_nulls_last()]
    )
    weights = ranked.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    return with_best_seeds(compute_sampling_rates(source_sizes, weights), doc_sizes)


def _sampling_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias(
        "identity"
    )


def _word_count() -> Column:
    return F.size(words(F.col("text"))).cast("bigint")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the corpus with the default cyclic weights and report how many words each document contributes."""
    docs = documents(spark, data_dir)
    doc_sizes = compute_document_sizes(docs)
    rates = _compute_cyclic_rates(doc_sizes)
    copy_counts = (
        mix_sources(docs, rates)
        .groupBy(_sampling_key(), "source")
        .agg((F.max("copy") + 1).alias("copies"))
    )
    sizes_with_rates = null_safe_join(doc_sizes, rates, ["source"])
    report = null_safe_join(
        sizes_with_rates, copy_counts, ["identity", "source"], "left"
    ).fillna({"copies": 0})
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
