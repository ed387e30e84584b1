"""Detect license notices anywhere in a text using only built-in Spark functions.

Texts are tokenised into three-word shingles, ignoring case and punctuation. MinHash bands are
computed for overlapping document windows and for every short run of template shingles. A band
collision yields a candidate template, which is verified by exact containment in the surrounding
text. All of this runs in the document scan stage; only verified matches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.corpus import documents, index_range, hash_word_windows
from rigwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from rigwatch.operators.joins import null_safe_join

SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = 6

# Windows overlap so that any run of this many shingles fits entirely within one window.
_MIN_RUN_LENGTH = WINDOW - STRIDE + 1
_MAX_INDEX_ROWS = 2_000_000
# ``version`` is a hash of the text, which keeps match positions separate for rows with the same id.
_MATCH_COLUMNS = [
    "doc_id",
    "version",
    "template",
    "family",
    "license",
    "containment",
    "start",
]


def compute_required_bands(
    num_shingles: int, min_containment: float, recall: float
) -> int:
    """Return the number of single-hash bands needed to retrieve a template with probability ``recall``.

    Missing shingles split an edited copy into intact runs, the longest of which has a known minimum
    length. That run appears in one document window and one indexed template run, giving a lower
    bound on their Jaccard similarity, which is the per-band collision probability.
    """
    min_intact = math.ceil(min_containment * num_shingles - 1e-9)
    min_overlap = min(
        _MIN_RUN_LENGTH, math.ceil(min_intact / (num_shingles - min_intact + 1))
    )
    similarity = min_overlap / (
        WINDOW + min(_MIN_RUN_LENGTH, num_shingles) - min_overlap
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-similarity))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``containment`` and ``near_word`` for each license found in a document.

    Containment is the fraction of a template's shingles found in one region of the text, and
    ``near_word`` is the word offset of the matching window. Among overlapping matches in the same
    family, only the best are kept, including ties. Non-overlapping matches are evaluated independently,
    and each license is reported once, with its best match. Null and empty texts never match.
    Rows with the same id, including null, are reported together. Raises ``ValueError`` if a template
    has fewer than three words or the template index is too large to broadcast.
    """
    template_df = _build_template_table(docs.sparkSession, templates)
    sizes = [size for (size,) in template_df.select(F.size("shingles")).collect()]
    if not all(sizes):
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    num_bands = max(
        compute_required_bands(size, min_containment, recall) for size in sizes
    )
    if num_bands * sum(sizes) > _MAX_INDEX_ROWS:
        raise ValueError(
            "too much template text for one scan; pass the templates in several parts"
        )

    band_index = (
        _compute_band_hashes(template_df, _MIN_RUN_LENGTH, 1, num_bands)
        .select("band", "template")
        .distinct()
    )
    shingled = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        _hash_shingles(F.col("text")).alias("shingles"),
    )
    windows = _compute_band_hashes(shingled, WINDOW, STRIDE, num_bands)
    max_span = (F.size("shingles") * 1.5).cast("int").alias("reach")
    template_lookup = template_df.select(
        "template",
        "license",
        "family",
        F.array_distinct("shingles").alias("wanted"),
        max_span,
    )
    candidates = windows.join(F.broadcast(band_index), "band").join(
        F.broadcast(template_lookup), "template"
    )

    region_start = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
    region = F.slice(
        "shingles",
        region_start + 1,
        F.col("start") + WINDOW + F.col("reach") - region_start,
    )
    scored = candidates.withColumn(
        "containment", F.size(F.array_intersect(region, "wanted")) / F.size("wanted")
    )
    matches = scored.where(F.col("containment") >= min_containment)
    region_shingles = matches.select(
        *_MATCH_COLUMNS,
        region_start.alias("first"),
        F.posexplode(region).alias("step", "shingle"),
    )
    template_shingles = template_lookup.select(
        "template",
        F.size("wanted").alias("size"),
        F.posexplode("wanted").alias("order", "shingle"),
    )
    position = F.col("first") + F.col("step")
    hit = F.struct(
        (position - F.col("order")).alias("origin"), "order", position.alias("place")
    )
    hits = region_shingles.join(F.broadcast(template_shingles), ["template", "shingle"])
    match_hits = hits.groupBy(*_MATCH_COLUMNS, "size").agg(
        F.sort_array(F.collect_set(hit)).alias("hits")
    )
    near_word = F.min_by("start", F.struct(-F.col("containment"), "start")).alias(
        "near_word"
    )
    return (
        _keep_best_matches(match_hits)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), near_word)
    )


def _keep_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-scoring match from the same license family.

    ``hits`` holds the template shingles found in the search region, which may extend into the next notice.
    Each hit implies a template start position, ``origin``. Only hits near the median origin are used to
    locate and score a match.
    """
    median_origin = F.col("hits")[(F.size("hits") / 2).cast("int")]["origin"]
    inliers = F.filter(
        "hits", lambda hit: 2 * F.abs(hit["origin"] - median_origin) <= F.col("size")
    )
    score = (F.size(F.array_distinct("own.order")) / F.col("size")).alias("closeness")
    position = F.explode(
        F.sequence(F.array_min("own.place"), F.array_max("own.place"))
    ).alias("place")
    match_positions = matches.withColumn("own", inliers).select(
        *_MATCH_COLUMNS, score, position
    )
    best_score = F.max("closeness").over(
        Window.partitionBy("doc_id", "version", "family", "place")
    )
    flagged_positions = match_positions.withColumn(
        "won", F.col("closeness") == best_score
    )
    return (
        flagged_positions.groupBy(*_MATCH_COLUMNS)
        .agg(F.bool_and("won").alias("won"))
        .where("won")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise ValueError("there are no templates to look for")
    rows = F.array(
        *(
            F.struct(F.lit(index), *map(F.lit, template))
            for index, template in enumerate(templates)
        )
    )
    template_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("template", *LicenseTemplate._fields)
    )
    return template_df.withColumn("shingles", _hash_shingles(F.col("text"))).drop(
        "text"
    )


def _hash_shingles(text: Column) -> Column:
    return hash_word_windows(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), SHINGLE_WORDS
    )


def _compute_band_hashes(
    df: DataFrame, width: int, stride: int, num_bands: int
) -> DataFrame:
    """Return one row per ``shingles`` window and band, with the window's ``start`` and its MinHash as ``band``."""
    size = F.size("shingles")
    num_windows = F.when(
        size > 0, F.ceil(F.greatest(size - width, F.lit(0)) / stride).cast("int") + 1
    )
    windows = df.withColumn("start", F.explode(index_range(num_windows))).withColumn(
        "start", F.col("start") * stride
    )
    shingle_columns = {
        f"member_{i}": F.get("shingles", F.least(F.col("start") + i, size - 1))
        for i in range(width)
    }
    seeded = windows.withColumns(shingle_columns).withColumn(
        "seed", F.explode(F.lit(list(range(num_bands))))
    )
    min_hash = F.least(*(F.xxhash64("seed", name) for name in shingle_columns))
    return seeded.withColumn("band", min_hash).drop("seed", *shingle_columns)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document."""
    docs = documents(spark, data_dir)
    doc_licenses = find_licenses(docs).groupBy("doc_id")
    doc_licenses = doc_licenses.agg(
        F.count("*").alias("n_licenses"),
        F.array_join(F.sort_array(F.collect_list("license")), ",").alias("licenses"),
        F.max("containment").alias("containment"),
    )
    report = null_safe_join(docs.select("doc_id"), doc_licenses, ["doc_id"], "left")
    return report.fillna({"n_licenses": 0, "licenses": "", "containment": 0.0})
