"""Cluster near-duplicates: generate candidates with MinHash LSH, filter by odd sketch, and verify by exact Jaccard.

No step enumerates all pairs in an LSH bucket or caps the bucket size:

1. Deduplicate documents with identical shingle sets.
2. Pick the most central member of each bucket as its hub. Buckets that share a hub form a star
   cluster. Comparing each member with its hub resolves a near-duplicate group of any size in linear time.
3. If a star still contains several components, compare the members outside its largest component with
   all its members. An exact overlap bound first prunes documents that share only boilerplate.

Comparisons run on pairs of bounded-size tiles, so a skewed star is spread across many tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.batches import (
    Ragged,
    spark_to_arrow_schema,
    to_list_array,
    to_matrix,
    select_id_and_text,
    map_chunks,
    splitmix64,
)
from rigwatch.llm.corpus import documents, materialise_lookup, packed, exclude_documents
from rigwatch.llm.minhash import MinHash
from rigwatch.operators.components import connected_components
from rigwatch.workspace import saved

_TILE_PAIR_KEYS = ["hub", "left_tile", "right_tile"]
_TILE_SHINGLES = 250_000
# Per-document overhead added to the shingle count when sizing tiles; bounds the documents per tile.
_DOCUMENT_WEIGHT = 500


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = _TILE_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    Each component is identified by its minimum id, and that document is kept. Null texts and texts
    without words are never linked. Rows with a null id are never linked and are kept. Rows that share
    an id count as one document; if their texts differ, the maximum text is used for verification.
    """
    texts = select_id_and_text(docs)
    sketches = saved(
        _compute_sketches(
            texts, minhash, "n_shingles bigint, fingerprint binary, bands array<bigint>"
        )
    )
    sketches = _with_canonical_id(sketches)
    canonical_docs = sketches.where(
        (F.col("doc_id") == F.col("original")) & (F.col("n_shingles") > 0)
    )
    stars = saved(_build_star_clusters(_find_shared_buckets(canonical_docs)))
    candidate_ids = materialise_lookup(stars.select("doc_id").distinct())
    candidates = (
        texts.join(candidate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    comparer = _CandidateComparer(
        saved(_compute_sketches(candidates, minhash, "odd array<bigint>, text string")),
        minhash,
        tile_shingles,
    )

    initial_members = stars.withColumns(
        {"component": F.col("doc_id"), "probe": F.col("doc_id") == F.col("hub")}
    )
    initial_components = connected_components(comparer.links(initial_members))
    remaining_edges = comparer.links(
        comparer.without_loners(_find_unresolved_stars(stars, initial_components))
    )
    components = connected_components(initial_components.union(remaining_edges))

    min_ids = materialise_lookup(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    id_mapping = materialise_lookup(
        components.join(min_ids, "component").select(
            F.col("node").alias("original"), "least"
        )
    )
    clustered = sketches.join(id_mapping, "original", "left").withColumn(
        "component_id", F.coalesce("least", "original")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all their columns, deduplicated by id and text."""
    decisions = (
        find_near_duplicates(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = saved(decisions.where(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = exclude_documents(
        docs, duplicates, doc_id=F.col("doc_id").cast("bigint")
    )
    if (repeated_ids := duplicates.where("kept")).isEmpty():
        return unique_docs
    repeated_rows = packed(
        docs, doc_id=F.col("doc_id"), version=F.xxhash64("text")
    ).join(repeated_ids, "doc_id")
    deduplicated = repeated_rows.groupBy("doc_id", "version").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(
    texts: DataFrame, minhash: MinHash, columns_ddl: str
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = minhash.shingles(batch["text"])
        signatures = minhash.signatures(shingles)
        fingerprints = np.stack(
            [
                shingles.sums(shingles.values),
                shingles.sums(splitmix64(shingles.values)),
            ],
            axis=1,
        )
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "n_shingles": shingles.sizes,
            "fingerprint": [fingerprint.tobytes() for fingerprint in fingerprints],
            "bands": to_list_array(minhash.band_keys(signatures)),
            "odd": to_list_array(minhash.odd_sketches(signatures)),
        }

    return map_chunks(texts, sketch_batch, f"doc_id bigint, {columns_ddl}", 2**19)


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the minimum id among documents with the same non-empty shingle set."""
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    groups = (
        sketches.where(is_linkable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    )
    joined = sketches.join(
        materialise_lookup(groups.where(F.col("n") > 1)), "fingerprint", "left"
    )
    return joined.withColumn(
        "original", F.coalesce(F.when(is_linkable, F.col("least")), "doc_id")
    ).drop("least", "n")


def _find_shared_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return the members of all LSH buckets with at least two documents.

    ``pull`` is a centrality score: the total size of a document's shared buckets.
    """
    doc_buckets = canonical_docs.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    shared_buckets = materialise_lookup(
        doc_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    # Repartitioning by document right after the join lets Spark split skewed buckets in the join.
    members = (
        doc_buckets.join(shared_buckets, "bucket").repartition("doc_id").distinct()
    )
    return saved(
        members.withColumn(
            "pull", F.sum("count").over(Window.partitionBy("doc_id"))
        ).drop("count")
    )


def _build_star_clusters(members: DataFrame) -> DataFrame:
    """Return each ``hub`` with the members of all buckets it is the hub of, including itself."""
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "doc_id"))["doc_id"].alias("hub")
    )
    return (
        members.join(materialise_lookup(hubs), "bucket")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )


def _find_unresolved_stars(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return stars whose non-hub members span several components, marking members outside the largest as probes."""
    spokes = stars.where(F.col("doc_id") != F.col("hub"))
    labelled = spokes.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    hub_stats = labelled.groupBy("hub", "component").count().groupBy("hub")
    hub_stats = hub_stats.agg(
        F.count("*").alias("n"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    unresolved = labelled.join(
        materialise_lookup(hub_stats.where(F.col("n") > 1)), "hub"
    )
    return saved(
        unresolved.withColumn("probe", F.col("component") != F.col("largest")).drop(
            "n", "largest"
        )
    )


class _CandidateComparer:
    """Compares the probe documents of each star cluster with all its members.

    ``members`` DataFrames have the columns ``hub``, ``doc_id``, ``n_shingles``, ``component`` and ``probe``.
    """

    def __init__(
        self, candidates: DataFrame, minhash: MinHash, tile_shingles: int
    ) -> None:
        self.sketches = candidates.select("doc_id", "odd")
        self.texts = candidates.select("doc_id", "text")
        self.method = minhash
        self.tile_shingles = tile_shingles

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough verified edges between components to give the same connectivity as the full edge set."""
        tile_pairs = self._cells(members).join(self.sketches, "doc_id")
        return _verify_exact_similarity(
            _filter_by_sketch(tile_pairs, self.method).join(self.texts, "doc_id"),
            self.method,
        )

    def without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents that share too few shingles with all other components combined to match any of them."""
        minhash = self.method

        def explode_shingles(batch: pa.RecordBatch) -> dict:
            shingles = minhash.shingles(batch["text"])
            doc_rows = batch.drop_columns("text").take(shingles.owners)
            return {
                **dict(zip(doc_rows.column_names, doc_rows.columns)),
                "shingle": shingles.values.view(np.int64),
            }

        texts = self.texts.join(
            members.select("doc_id", "component").distinct(), "doc_id"
        )
        doc_shingles = map_chunks(
            texts, explode_shingles, "doc_id bigint, component bigint, shingle bigint"
        )
        shingle_flags = doc_shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("crosses")
        )
        shared_counts = (
            doc_shingles.join(saved(shingle_flags.where("crosses")), "shingle")
            .groupBy("doc_id")
            .count()
        )
        can_match = minhash.reaches(F.col("count"), F.col("n_shingles"))
        return saved(
            members.join(shared_counts, "doc_id").where(can_match).drop("count")
        )

    def _cells(self, members: DataFrame) -> DataFrame:
        """Hash each star's probes and other members into tiles, and replicate each tile to its tile pairs."""

        def count_tiles(condition):
            weight = F.when(
                condition, F.col("n_shingles") + _DOCUMENT_WEIGHT
            ).otherwise(0)
            return F.ceil(F.sum(weight) / self.tile_shingles)

        is_probe = F.col("probe")
        doc_hash = F.xxhash64("doc_id")
        tile_counts = members.groupBy("hub").agg(
            count_tiles(is_probe).alias("probing"),
            count_tiles(~is_probe).alias("resting"),
        )
        joined = members.join(
            materialise_lookup(tile_counts.where(F.col("probing") > 0)), "hub"
        )
        tile = F.when(is_probe, F.pmod(doc_hash, "probing")).otherwise(
            F.col("probing") + F.pmod(doc_hash, "resting")
        )
        paired_tiles = F.sequence(
            F.lit(0),
            F.col("probing") + F.when(is_probe, F.col("resting")).otherwise(0) - 1,
        )
        replicated = joined.withColumn("tile", tile).withColumn(
            "other", F.explode(paired_tiles)
        )
        pair_columns = F.least("tile", "other").alias("left_tile"), F.greatest(
            "tile", "other"
        ).alias("right_tile")
        return replicated.select(
            "hub", *pair_columns, "tile", "doc_id", "n_shingles", "component"
        )


def _filter_by_sketch(tile_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """For each tile pair, return the documents in candidate pairs that pass the sketch filter.

    The left document of each candidate pair lists the right one in ``partners``.
    """
    schema = (
        ", ".join(
            f"{name} bigint" for name in (*_TILE_PAIR_KEYS, "doc_id", "component")
        )
        + ", partners array<bigint>"
    )
    arrow_schema = spark_to_arrow_schema(schema)

    def filter_tile_pair(key: tuple, table: pa.Table) -> pa.Table:
        _, left_tile, right_tile = (part.as_py() for part in key)
        ids, tile, size, component = (
            table[name].to_numpy()
            for name in ("doc_id", "tile", "n_shingles", "component")
        )
        left = np.flatnonzero(tile == left_tile)
        right = np.flatnonzero(tile == right_tile)
        odd_sketches = to_matrix(table["odd"], minhash.sketch_bits // 64)
        is_candidate = (
            minhash.estimates(odd_sketches[left], odd_sketches[right])
            >= minhash.least_estimate
        )
        is_candidate &= (np.less if left_tile == right_tile else np.not_equal).outer(
            component[left], component[right]
        )
        is_candidate &= minhash.reaches(
            size[left, None], size[right]
        ) & minhash.reaches(size[right], size[left, None])
        pairs = np.nonzero(is_candidate)
        left_rows = left[pairs[0]]
        right_rows = right[pairs[1]]
        partners = Ragged(
            ids[right_rows], np.searchsorted(left_rows, np.arange(len(table) + 1))
        ).to_arrow()
        with_partners = table.append_column("partners", partners).select(
            arrow_schema.names
        )
        return with_partners.take(np.union1d(left_rows, right_rows)).cast(arrow_schema)

    return tile_pairs.groupBy(*_TILE_PAIR_KEYS).applyInArrow(filter_tile_pair, schema)


def _verify_exact_similarity(tile_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, skipping those already connected within their tile pair."""
    schema = "a bigint, b bigint"
    arrow_schema = spark_to_arrow_schema(schema)

    def verify_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        component = table["component"].to_numpy().copy()
        shingles = minhash.shingles(table["text"].combine_chunks())
        codes = pc.dictionary_encode(shingles.values).indices.to_numpy()
        sizes = shingles.sizes
        last_seen_row = np.full(len(codes), -1)
        edges = []
        for row in np.flatnonzero(pc.list_value_length(table["partners"])):
            candidates = np.searchsorted(ids, table["partners"][row].values)
            candidates = candidates[component[candidates] != component[row]]
            last_seen_row[codes[shingles.offsets[row] : shingles.offsets[row + 1]]] = (
                row
            )
            shingle_indices = Ragged.ranges(
                shingles.offsets[candidates], sizes[candidates]
            )
            overlap = shingle_indices.sums(
                (last_seen_row[codes[shingle_indices.values]] == row).astype(np.int64)
            )
            matched = np.unique(
                component[
                    candidates[
                        minhash.reaches(
                            overlap, sizes[row] + sizes[candidates] - overlap
                        )
                    ]
                ]
            )
            edges += [{"a": component[row], "b": other} for other in matched]
            component[np.isin(component, matched)] = component[row]
        return pa.Table.from_pylist(edges, arrow_schema)

    return tile_pairs.groupBy(*_TILE_PAIR_KEYS).applyInArrow(verify_tile_pair, schema)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return find_near_duplicates(documents(spark, data_dir))
