"""Near-duplicate detection: LSH generates candidates, and exact Jaccard similarity of shingle sets verifies them.

1. A single scan computes each document's shingle set digest and LSH band keys. Documents with identical sets are
   linked immediately, and only one representative goes on to the later steps.
2. Documents that share a band key are candidates. Each bucket's leader is its member with the most collisions.
   Buckets with the same leader form a *candidate group*, so documents that collide in every band are compared once.
3. Each candidate group is split into blocks of bounded size, with the leader replicated to every block. A task
   compares all sets in a block exactly, and emits at most one edge per document rather than every matching pair.
4. Cross-block edges only matter for groups that still span several components. Members with too little overlap with
   other components are pruned, and blocks outside the leader's component are compared with all other blocks.

Bucket sizes are not capped, so every candidate pair is compared, connected, or proven to be below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import named_exprs
from highground.llm.arrays import (
    SMALL_BATCH_SETTINGS,
    slice_batches,
    to_list_array,
    lengths_to_offsets,
)
from highground.llm.components import connected_components
from highground.llm.shingles import (
    compute_band_keys,
    generate_shingle_sets,
    cluster_by_jaccard,
    compute_similarity_sketch,
)
from highground.operators.ranking import first_per_key
from highground.operators.staging import (
    StagingScope,
    prepare_lookup,
    get_shuffle_partitions,
    stage,
    stage_as_table,
)
from highground.session import with_defaults

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        bands, band_rows: LSH banding parameters. The false negative rate at similarity ``s`` is about
            ``(1 - s ** band_rows) ** bands``. With the defaults that is five in a million at 0.8, and far lower above.
        block_documents, block_shingles: Maximum average block size, which bounds memory use per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_documents: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact decimal fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their full-text word shingles.

    Word matching is case-insensitive for ASCII letters only. A text shorter than a shingle counts as one shingle.
    Null texts, texts without words and rows with a null ``doc_id`` are never linked. Rows that share a ``doc_id`` are
    treated as one document with the edges of all their texts. Other columns are ignored; empty input returns no rows.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
        and ``kept`` (true when ``doc_id`` equals ``component_id``).
    """
    texts = documents.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)")
    with StagingScope() as scope, with_defaults(
        documents.sparkSession, SMALL_BATCH_SETTINGS
    ):
        signatures = scope.stage("signatures", _compute_signatures(texts, config))
        representatives, duplicate_edges = _split_exact_duplicates(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        candidate_groups, metrics = scope.stage_and_measure(
            "crowds",
            _assign_blocks(
                _build_candidate_groups(representatives, scope), ["leader"], config
            ),
            most_blocks="max(blocks)",
        )
        candidates = texts.join(
            prepare_lookup(candidate_groups.select("doc_id").distinct()),
            "doc_id",
            "semi",
        )
        shingle_sets = scope.stage("sets", _compute_shingle_sets(candidates, config))

        tile_expr = "explode(IF(doc_id = leader, sequence(0, blocks - 1), array(block))) AS tile"
        tiles = candidate_groups.selectExpr(
            "leader", "doc_id", "doc_id AS component_id", tile_expr
        )
        components = connected_components(
            _find_edges_within_tiles(tiles, shingle_sets, config).unionByName(
                duplicate_edges
            )
        )
        if (metrics["most_blocks"] or 0) > 1:
            tiles = _build_unresolved_tiles(
                candidate_groups.filter("blocks > 1"),
                components,
                shingle_sets,
                config,
                scope,
            )
            cross_block_edges = stage(
                _find_edges_within_tiles(tiles, shingle_sets, config)
            )
            if not cross_block_edges.isEmpty():
                components = connected_components(cross_block_edges.union(components))

        grouped = _with_component_id(
            signatures.select("doc_id", "n_shingles"), prepare_lookup(components)
        )
        return stage_as_table(
            grouped.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all columns; see :func:`find_near_duplicate_groups`.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, config).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = documents.selectExpr("doc_id", "struct(*) AS document")
    unique_rows = rows.join(
        prepare_lookup(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_id_rows = rows.join(
        prepare_lookup(duplicate_ids.filter("kept").select("doc_id")), "doc_id", "semi"
    )
    deduplicated = first_per_key(
        repeated_id_rows, ["doc_id"], ["document.text NULLS LAST", "to_json(document)"]
    )
    return unique_rows.unionByName(deduplicated).select("document.*")


def _compute_signatures(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    sketch_size = config.bands * config.band_rows

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(
                generate_shingle_sets(batch["text"], config.shingle_words)
            )
            set_sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            sketches = np.array(
                [
                    compute_similarity_sketch(shingles, sketch_size)
                    for shingles in shingle_sets
                    if len(shingles)
                ],
                np.uint64,
            )
            band_keys = compute_band_keys(
                sketches.reshape(-1, sketch_size), config.bands
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": to_list_array(
                    band_keys.ravel(),
                    lengths_to_offsets((set_sizes > 0) * config.bands),
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(
                generate_shingle_sets(batch["text"], config.shingle_words)
            )
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(s) for s in shingle_sets]),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return (
        texts.distinct()
        .mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")
        .filter("size(shingles) > 0")
    )


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document with the smallest id for each distinct shingle set, and edges to it from its duplicates."""
    id_ranges = signatures.groupBy("digest").agg(
        *named_exprs(other_id="min(doc_id)", last="max(doc_id)")
    )
    joined = signatures.join(
        prepare_lookup(id_ranges.filter("other_id < last").drop("last")),
        "digest",
        "left",
    )
    duplicate_edges = joined.filter("doc_id > other_id").select("doc_id", "other_id")
    return joined.filter("other_id IS NULL OR doc_id = other_id"), duplicate_edges


def _build_candidate_groups(signatures: DataFrame, scope: StagingScope) -> DataFrame:
    """Return distinct ``leader``, ``doc_id`` and ``n_shingles`` rows. Documents that share a bucket share a leader."""
    members = signatures.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    members = members.join(prepare_lookup(shared_buckets), "bucket").distinct()
    # Pick leaders by collision count: an original collides more often than its edited copies and matches most of them.
    members = scope.stage(
        "members",
        members.selectExpr("*", "sum(count) OVER (PARTITION BY doc_id) AS collisions"),
    )
    leaders = members.groupBy("bucket").agg(
        *named_exprs(leader="min_by(doc_id, struct(-collisions, doc_id))")
    )
    candidate_groups = (
        members.join(prepare_lookup(leaders), "bucket")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )
    return scope.stage("members", candidate_groups)


def _assign_blocks(
    members: DataFrame, keys: list[str], config: NearDuplicateConfig
) -> DataFrame:
    """Add the number of ``blocks`` required for each key, and hash each member to a ``block``."""
    required_blocks = f"greatest(count(*) / {config.block_documents}, sum(n_shingles) / {config.block_shingles})"
    large_groups = (
        members.groupBy(*keys)
        .agg(*named_exprs(blocks=f"CAST(ceil({required_blocks}) AS INT)"))
        .filter("blocks > 1")
    )
    members = members.join(prepare_lookup(large_groups), keys, "left").fillna(
        {"blocks": 1}
    )
    return members.withColumn(
        "block", F.expr("CAST(pmod(xxhash64(doc_id), blocks) AS INT)")
    )


def _find_edges_within_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges between the ``component_id`` values of similar documents within each ``leader`` and ``tile``."""
    threshold = config.ratio

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component_id")
        ids = tile["component_id"].to_numpy()
        root_ids = ids[
            cluster_by_jaccard(
                [shingles.values.to_numpy() for shingles in tile["shingles"]], threshold
            )
        ]
        return pa.table(
            {"doc_id": ids[root_ids != ids], "other_id": root_ids[root_ids != ids]}
        )

    tiled_sets = shingle_sets.join(prepare_lookup(tiles), "doc_id").repartition(
        get_shuffle_partitions(shingle_sets), "leader", "tile"
    )
    return tiled_sets.groupBy("leader", "tile").applyInArrow(
        find_edges, "doc_id bigint, other_id bigint"
    )


def _build_unresolved_tiles(
    candidate_groups: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    config: NearDuplicateConfig,
    scope: StagingScope,
) -> DataFrame:
    """Build tiles (pairs of blocks) covering every member pair that could still merge two components of a group."""
    members = _with_component_id(
        candidate_groups.select("leader", "doc_id", "n_shingles"),
        prepare_lookup(components),
    )
    group_status = members.groupBy("leader").agg(
        *named_exprs(
            main="max(IF(doc_id = leader, component_id, NULL))",
            divided="min(component_id) < max(component_id)",
        )
    )
    members = scope.stage(
        "members",
        members.join(prepare_lookup(group_status.filter("divided")), "leader"),
    )
    members = _filter_by_shingle_overlap(
        members, shingle_sets, config.ratio
    ).withColumn("inside", F.expr("component_id = main"))
    members = _assign_blocks(
        scope.stage("members", members), ["leader", "inside"], config
    )

    # Blocks outside the leader's component are numbered first. Blocks inside it need no comparison with each other.
    block_counts = members.groupBy("leader").agg(
        *named_exprs(
            n_outer="max(IF(inside, 0, blocks))", n_inner="max(IF(inside, blocks, 0))"
        )
    )
    block_pairs = members.join(
        prepare_lookup(block_counts.filter("n_outer > 0")), "leader"
    ).selectExpr(
        "leader",
        "doc_id",
        "component_id",
        "block + IF(inside, n_outer, 0) AS own",
        "explode(sequence(0, n_outer + IF(inside, 0, n_inner) - 1)) AS other",
    )
    tile_expr = (
        "shiftleft(CAST(least(own, other) AS BIGINT), 32) + greatest(own, other)"
    )
    return block_pairs.selectExpr(
        "leader", "doc_id", "component_id", f"{tile_expr} AS tile"
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that share at least ``threshold`` of their shingles with other components of their group.

    No other member can have a cross-component edge. This prunes documents that only have a passage in common.
    """
    member_shingles = shingle_sets.join(prepare_lookup(members), "doc_id")
    member_shingles = member_shingles.selectExpr(
        "leader", "doc_id", "component_id", "explode(shingles) AS shingle"
    )
    shingle_flags = member_shingles.groupBy("leader", "shingle").agg(
        *named_exprs(spread="min(component_id) < max(component_id)")
    )
    shared_shingles = member_shingles.join(
        prepare_lookup(shingle_flags.filter("spread").drop("spread")),
        ["leader", "shingle"],
        "semi",
    )
    overlap_counts = members.join(
        shared_shingles.groupBy("leader", "doc_id").count(), ["leader", "doc_id"]
    )
    return overlap_counts.filter(
        f"{threshold.denominator} * count >= {threshold.numerator} * n_shingles"
    ).drop("count")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
