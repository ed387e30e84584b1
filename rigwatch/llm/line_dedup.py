"""Remove blocks of lines that duplicate part of an earlier document.

A rare line that is too long to match by chance pairs each document containing it with the earliest
such document. Each pair is aligned with patience diff, and the common blocks are removed from the
later document, including any short and blank lines inside them. Frequent lines, such as boilerplate
or lines of heavily duplicated documents, would skew the pairs towards a single document. They skip
alignment and are removed from all but the earliest document. Either way, each long line ends up in
exactly one document.

The short lines adjacent to a long line may be copied from any document that contains it. Each is
hashed together with all lines up to the long line, and is removed if an earlier document has the
same hash, regardless of the long line's frequency.

Lists, verse and source code may have no long lines, so a run of short lines serves as the anchor
instead. A phrase (a short line of several words) is removed on its own once it appears in too many
documents to be a chance match.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.columns import prevent_filter_pushdown
from rigwatch.llm.alignment import patience_diff
from rigwatch.llm.batches import spark_to_arrow_schema
from rigwatch.llm.corpus import (
    WORD_PATTERN,
    documents,
    materialise_lookup,
    once,
    packed,
    index_range,
)
from rigwatch.operators.joins import union_tables
from rigwatch.workspace import saved

# Rows are keyed by id and text hash, to distinguish rows that share an id.
_ROW_KEYS = ["doc_id", "version"]
_SIDES = ("new", "old")
_RUNS_SCHEMA = "array<struct<line: bigint, start: int, end: int>>"
_ADJACENT_LINES_SCHEMA = "array<struct<line: bigint, number: int>>"
_MULTI_WORD_PATTERN = r"^\P{L}*+\p{L}\S*+\s\P{L}*+\p{L}"


def find_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    max_rare: int = 64,
    min_run_chars: int = 120,
    max_phrase_freq: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``cut`` (0-based line numbers to remove) for each affected document.

    Lines are split on ``\\n`` and trimmed before comparison. Earlier means a smaller id. A duplicate
    block is removed if it has a line of at least ``min_chars`` characters, or shorter lines totalling
    ``min_run_chars``. A single short line with letters in at least two words is also removed if it
    appears in more than ``max_phrase_freq`` rows. A line or run is rare if it appears in at most
    ``max_rare`` rows; this only selects the execution strategy and does not affect the result.

    Rows with the same id are not deduplicated against each other, repeats within the earliest
    document are kept, and rows with a null id or text are ignored.
    """
    if min_run_chars < 1:
        raise ValueError("min_run_chars must be positive")
    hashed_docs = saved(_hash_document_lines(docs, min_chars))
    run_lists = saved(_extract_runs_and_adjacent_lines(hashed_docs, min_run_chars))
    runs = run_lists.select(*_ROW_KEYS, F.inline("runs"))
    hash_lists = hashed_docs.select("doc_id", "lines").union(
        run_lists.select("doc_id", F.concat("runs.line", "fringes.line"))
    )
    occurrences = hash_lists.select(
        "doc_id", F.explode(F.array_distinct("lines")).alias("line")
    )
    doc_freqs = occurrences.groupBy("line").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("holders")
    )
    shared_hashes = materialise_lookup(doc_freqs.where(F.col("holders") > 1))
    is_rare = F.col("holders") <= max_rare

    overlaps = _find_candidate_overlaps(
        saved(
            _extract_long_lines(hashed_docs)
            .unionByName(runs)
            .join(shared_hashes, "line")
            .where(is_rare)
        )
    )
    lines = hashed_docs.select(
        *_ROW_KEYS, F.posexplode("lines").alias("number", "line")
    )
    adjacent_lines = run_lists.select(*_ROW_KEYS, F.inline("fringes"))
    is_frequent_long = _is_long(F.col("line")) & ~is_rare
    is_boilerplate = _is_phrase(F.col("line")) & (F.col("holders") > max_phrase_freq)
    line_cut = F.array("number").alias("cut")
    run_cut = F.sequence("start", F.col("end") - 1).alias("cut")

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.join(shared_hashes, "line").where(F.col("doc_id") > F.col("earliest"))

    blocks = union_tables(
        _align_overlaps(overlaps, hashed_docs, min_run_chars),
        find_duplicates(lines)
        .where(is_frequent_long | is_boilerplate)
        .select(*_ROW_KEYS, line_cut),
        find_duplicates(runs).where(~is_rare).select(*_ROW_KEYS, run_cut),
        find_duplicates(adjacent_lines).select(*_ROW_KEYS, line_cut),
    )
    line_numbers = blocks.select(*_ROW_KEYS, F.explode_outer("cut").alias("number"))
    return line_numbers.groupBy(*_ROW_KEYS).agg(
        F.sort_array(F.collect_set("number")).alias("cut")
    )


def _hash_document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Convert each document to an array of line hashes, so that only hashes are shuffled.

    Long lines have odd hashes. The low byte of a short line's hash is twice its length, and the
    next bit flags a phrase.
    """

    def hash_line(line: Column) -> Column:
        phrase_flag = 256 * line.rlike(_MULTI_WORD_PATTERN).cast("int")
        short_hash = (
            F.shiftleft(F.xxhash64(line), 9)
            + phrase_flag
            + 2 * F.least(F.length(line), F.lit(127))
        )
        return F.when(
            F.length(line) >= min_chars, F.shiftleft(F.xxhash64(line), 1) + 1
        ).otherwise(short_hash)

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    )
    hash_cols = _text_hash().alias("version"), F.transform(trimmed, hash_line).alias(
        "lines"
    )
    return (
        docs.dropna(subset=["doc_id", "text"])
        .select("doc_id", *hash_cols)
        .dropDuplicates(_ROW_KEYS)
    )


def _is_long(line_hash):
    return line_hash % 2 != 0


def _is_phrase(line_hash: Column) -> Column:
    return ~_is_long(line_hash) & (line_hash.bitwiseAND(256) != 0)


def _short_line_length(line_hash: int) -> int:
    return line_hash % 256 // 2


def _text_hash() -> Column:
    return F.xxhash64("text")


def _extract_long_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return each long ``line`` with the ``start`` and ``end`` of the span of short lines around it."""
    lines, order = F.col("lines"), F.col("order")
    indexed_docs = hashed_docs.withColumn(
        "numbers", F.filter(index_range(F.size(lines)), lambda i: _is_long(lines[i]))
    )
    return indexed_docs.select(
        "*", F.posexplode_outer("numbers").alias("order", "number")
    ).select(
        *_ROW_KEYS,
        lines[F.col("number")].alias("line"),
        F.coalesce(F.get("numbers", order - 1) + 1, F.lit(0)).alias("start"),
        F.coalesce(F.get("numbers", order + 1), F.size(lines)).alias("end"),
    )


def _extract_runs_and_adjacent_lines(
    hashed_docs: DataFrame, min_run_chars: int
) -> DataFrame:
    """Return the ``runs`` and ``fringes`` arrays for each row that has a short line.

    They come from :func:`_iter_short_runs` and :func:`_iter_adjacent_lines`, respectively.
    """

    def apply_extractor(
        extractor: Callable[[list[int], int], Iterator[tuple]], return_type: str
    ) -> Column:
        arrow_type = spark_to_arrow_schema(f"found {return_type}").field("found").type

        @F.arrow_udf(return_type)
        def extract(rows: pa.Array) -> pa.Array:
            return pa.array(
                [
                    list(extractor(row.values.to_numpy().tolist(), min_run_chars))
                    for row in rows
                ],
                arrow_type,
            )

        return extract("lines")

    array_cols = apply_extractor(_iter_short_runs, _RUNS_SCHEMA).alias(
        "runs"
    ), apply_extractor(_iter_adjacent_lines, _ADJACENT_LINES_SCHEMA).alias("fringes")
    return hashed_docs.where(F.exists("lines", lambda line: ~_is_long(line))).select(
        *_ROW_KEYS, *array_cols
    )


def _iter_short_runs(
    lines: list[int], min_run_chars: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(hash, start, end)`` for the minimal runs of short lines that reach ``min_run_chars``.

    These are the shortest such runs starting or ending at each non-blank line. A run does not depend
    on lines outside it, so a block produces the same runs in every document that contains it.
    """
    start, n_chars, run_starts = 0, 0, []
    for end, line in enumerate(lines, 1):
        if _is_long(line):
            start, n_chars, run_starts = end, 0, []
        elif _short_line_length(line):
            n_chars, prev_start = n_chars + _short_line_length(line), start
            while n_chars >= min_run_chars:
                start, n_chars = start + 1, n_chars - _short_line_length(lines[start])
            run_starts = [
                i for i in range(prev_start, start) if _short_line_length(lines[i])
            ] or run_starts[-1:]
            yield from ((hash(tuple(lines[i:end])), i, end) for i in run_starts)


def _iter_adjacent_lines(
    lines: list[int], min_run_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(hash, line number)`` for short lines around a long line and blank lines around a run.

    Each hash covers the anchor (the long line or run) and every line from there to the yielded line,
    so equal hashes imply equal blocks.
    """
    long_lines = {i: line for i, line in enumerate(lines) if _is_long(line)}
    short_indices = set(range(len(lines))) - long_lines.keys()
    blank_indices = {i for i in short_indices if not _short_line_length(lines[i])}
    runs = list(_iter_short_runs(lines, min_run_chars))
    # When several runs share a last or first line, keep the shortest.
    runs_by_last = {end - 1: run for run, _, end in runs}
    runs_by_first = {start: run for run, start, _ in reversed(runs)}
    for anchors, step, eligible in (
        (long_lines, 1, short_indices),
        (long_lines, -1, short_indices),
        (runs_by_last, 1, blank_indices),
        (runs_by_first, -1, blank_indices),
    ):
        for i, chained_hash in anchors.items():
            while (i := i + step) in eligible:
                chained_hash = hash((chained_hash, step, lines[i]))
                yield chained_hash, i


def _find_candidate_overlaps(anchors: DataFrame) -> DataFrame:
    """Return candidate pairs of a ``new`` and an ``old`` row, each with the span their shared anchors cover.

    Only these spans are aligned, so a long page that quotes thousands of others is not rescanned for each.
    """
    location = F.struct(*_ROW_KEYS, "start", "end")
    originals = (
        anchors.where(F.col("doc_id") == F.col("earliest"))
        .groupBy("line")
        .agg(F.min(location).alias("old"))
    )
    duplicates = anchors.where(F.col("doc_id") > F.col("earliest")).select(
        "line", location.alias("new")
    )

    def merge_spans(side: str) -> Column:
        key_cols = (F.col(f"{side}_{key}").alias(key) for key in _ROW_KEYS)
        return F.struct(
            *key_cols,
            F.min(f"{side}.start").alias("start"),
            F.max(f"{side}.end").alias("end"),
        ).alias(side)

    pair_keys = {
        f"{side}_{key}": F.col(side)[key] for side in _SIDES for key in _ROW_KEYS
    }
    return (
        duplicates.join(originals, "line")
        .withColumns(pair_keys)
        .groupBy(*pair_keys)
        .agg(*map(merge_spans, _SIDES))
        .select(*_SIDES)
    )


def _align_overlaps(
    overlaps: DataFrame, hashed_docs: DataFrame, min_run_chars: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def find_common_lines(new: pa.Array, old: pa.Array) -> pa.Array:
        pairs = (
            (new_span.values.to_numpy().tolist(), old_span.values.to_numpy().tolist())
            for new_span, old_span in zip(new, old)
        )
        return pa.array(
            [sorted(set(_iter_common_lines(*pair, min_run_chars))) for pair in pairs],
            pa.list_(pa.int32()),
        )

    for side in _SIDES:
        span = F.col(side)
        span_lines = prevent_filter_pushdown(
            F.slice("lines", span["start"] + 1, span["end"] - span["start"])
        )
        joined = overlaps.join(
            hashed_docs, [span[key] == F.col(key) for key in _ROW_KEYS]
        )
        overlaps = joined.select(*overlaps.columns, span_lines.alias(f"{side}_lines"))
    line_numbers = F.transform(
        find_common_lines("new_lines", "old_lines"), lambda i: i + F.col("new.start")
    )
    return overlaps.select(
        *(f"new.{key}" for key in _ROW_KEYS), line_numbers.alias("cut")
    )


def _iter_common_lines(
    new: list[int], old: list[int], min_run_chars: int
) -> Iterator[int]:
    """Yield the indices of the lines in ``new`` that belong to blocks shared with ``old``.

    The diff misses moved blocks, so those are matched by their long lines or runs instead.
    """
    matches = dict(patience_diff(new, old))
    old_positions = {line: j for j, line in enumerate(old)}
    for anchor, line in enumerate(new):
        if _is_long(line) and anchor not in matches and line in old_positions:
            for step, i, j in (
                (1, anchor, old_positions[line]),
                (-1, anchor - 1, old_positions[line] - 1),
            ):
                while (
                    0 <= i < len(new)
                    and 0 <= j < len(old)
                    and i not in matches
                    and new[i] == old[j]
                ):
                    matches[i] = j
                    i, j = i + step, j + step
    for offset, indices in groupby(
        range(len(new)), key=lambda i: matches[i] - i if i in matches else None
    ):
        block = list(indices)
        n_chars = sum(
            min_run_chars if _is_long(new[i]) else _short_line_length(new[i])
            for i in block
        )
        if offset is not None and n_chars >= min_run_chars:
            yield from block
    old_runs = {run for run, _, _ in _iter_short_runs(old, min_run_chars)}
    for run, start, end in _iter_short_runs(new, min_run_chars):
        if run in old_runs:
            yield from range(start, end)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    max_rare: int = 64,
    min_run_chars: int = 120,
    max_phrase_freq: int = 64,
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from ``text``, keeping all rows and other lines.

    Adds ``lines_removed`` and ``chars_removed``, overwriting existing columns with those names.
    """
    removals = materialise_lookup(
        find_repeated_lines(docs, min_chars, max_rare, min_run_chars, max_phrase_freq)
    )
    joined = packed(docs, doc_id=F.col("doc_id"), version=_text_hash()).join(
        removals, _ROW_KEYS, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(lines)), "cut"), lambda i: lines[i]
            ),
            "\n",
        )

    text = F.col("row.text")
    joined = joined.withColumn(
        "rest",
        F.when(F.col("cut").isNull(), text).otherwise(
            once(F.split(text, "\n"), rebuild_text)
        ),
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("rest"))
        .withField(
            "lines_removed", F.coalesce(F.array_size("cut"), F.lit(0)).cast("bigint")
        )
        .withField(
            "chars_removed",
            F.coalesce(F.length(text) - F.length("rest"), F.lit(0)).cast("bigint"),
        )
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Apply :func:`dedup_lines` while preserving the input schema.

    Drops documents that lose all their words, and updates the bigint ``n_chars`` column if present.
    """
    deduped = dedup_lines(packed(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if dict(docs.dtypes).get("n_chars") == "bigint":
        row = row.withField(
            "n_chars",
            F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(
                row["n_chars"]
            ),
        )
    return (
        deduped.where((F.col("lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and remove from each document the blocks of lines found in an earlier one."""
    return dedup_lines(documents(spark, data_dir).select("doc_id", "text"))
