"""Exact nearest-neighbour join, implemented as a branch-and-bound search over equi-joins.

Targets are indexed in a hierarchy of blocks, which each source traverses from the top down. At each
level, the source joins the children of its candidate blocks, uses the distance to one sample target
per block as an upper bound, and prunes blocks whose bounding box lies beyond the best bound. Only a
few blocks survive each level, so the cost per source is roughly independent of both the distance to
its match and the skew of the targets. The index is only as deep as the densest block requires.

Temporary columns start with an underscore: ``_to_*`` are target columns, ``_block_*`` identify a block,
``_parent_*`` identify a row's parent block, and ``_held_*`` identify one of a source's candidate blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.spaces import MetricSpace
from highground.functions.sql import double, named_exprs
from highground.operators.blocks import (
    BRANCHING_FACTOR,
    MAX_LEAF_TARGETS,
    IndexLevel,
    build_block_index,
)
from highground.operators.ranking import top_k_per_key
from highground.operators.staging import (
    prepare_lookup,
    broadcast_if_small,
    get_shuffle_partitions,
)

# With at most this many leaf blocks, estimating an initial bound costs more than it saves.
SMALL_BLOCK_COUNT = 500


class ZoneFilter(NamedTuple):
    """Restricts each source to targets in certain zones, such as its neighbouring coarse cells."""

    # Columns that identify a row's zone, present on both sides of the join.
    columns: Sequence[str] = ()
    # SQL predicate: whether a source may search the zone in ``_to_<column>``. Must be true for its own zone.
    visible: str = "true"
    # Additional source columns referenced by ``visible``.
    inputs: Sequence[str] = ()


NO_ZONE_FILTER = ZoneFilter()


def nearest(
    sources: DataFrame,
    targets: DataFrame,
    space: MetricSpace,
    *,
    key: Sequence[str],
    ties: Sequence[str],
    by: Sequence[str] = (),
    zones: ZoneFilter = NO_ZONE_FILTER,
    within: float | None = None,
    k: int = 1,
    tolerance: float = 0.0,
) -> DataFrame:
    """Join each source to its ``k`` nearest targets.

    Both inputs may be scanned more than once, so stage them first if they are expensive to compute.

    Args:
        sources: rows with the space's axis columns, the ``by`` and zone columns, and any payload columns.
        targets: same requirements as ``sources``; payload column names must not collide with the sources'.
        space: the coordinate axes and distance metric.
        key: columns that, together with ``by``, uniquely identify a source. Sources are partitioned by ``key`` only.
        ties: sort expressions over the targets' payload columns, used to break distance ties.
        by: equi-join keys between sources and targets; nulls never match.
        zones: restricts the targets a source may match. Its columns and inputs must not be null.
        within: maximum distance to a target, inclusive; unlimited if omitted.
        k: number of targets to return per source.
        tolerance: accept a target up to ``1 + tolerance`` times as far as the nearest, which prunes
            more blocks at each level. Requires ``k = 1`` and no ``within``.

    Returns:
        The source columns, the targets' payload columns, ``distance`` and a 1-based ``rank``.
        An unmatched source produces one row with null target columns and distance.
    """
    if k < 1 or tolerance < 0:
        raise ValueError(
            f"k must be positive and the tolerance not negative, got {k} and {tolerance}"
        )
    if tolerance and (k > 1 or within is not None):
        raise ValueError("a tolerance is for a single answer at any distance")
    max_distance = space.diameter if within is None else min(within, space.diameter)
    position_cols = [*space.axes, *by, *zones.columns]
    payload_cols = [column for column in targets.columns if column not in position_cols]
    targets = targets.selectExpr(
        *payload_cols, *(f"{column} AS _to_{column}" for column in position_cols)
    )

    levels = build_block_index(
        targets, space, _prefix_target_columns([*by, *zones.columns]), max_distance
    )
    search = _NearestSearch(
        space, levels, by, zones, ties, payload_cols, max_distance, k, tolerance
    )
    leaves = targets.selectExpr(
        "*", *space.blocks("_to_", levels[-1].width, "_parent_")
    )
    if levels[-1].fullest <= MAX_LEAF_TARGETS:
        return search.run(
            sources, key, broadcast_if_small(leaves, levels[-1].target_bytes)
        )

    # Many rows share the same position. Only the first k targets at a position can ever match,
    # and co-located sources can be deduplicated into a single search.
    top_k_leaves = prepare_lookup(
        top_k_per_key(leaves, _prefix_target_columns(position_cols), ties, k).drop(
            "rank"
        )
    )
    search_keys = [*position_cols, *zones.inputs]
    matches = search.run(
        sources.select(*search_keys).distinct(), search_keys, top_k_leaves
    )
    return sources.join(prepare_lookup(matches), search_keys, "left").selectExpr(
        *sources.columns, *payload_cols, "distance", "coalesce(rank, 1) AS rank"
    )


def _prefix_target_columns(columns: Sequence[str]) -> list[str]:
    return [f"_to_{column}" for column in columns]


@dataclass(frozen=True)
class _NearestSearch:
    """The target index and search parameters for one call to :func:`nearest`."""

    space: MetricSpace
    levels: Sequence[IndexLevel]
    by: Sequence[str]
    zones: ZoneFilter
    ties: Sequence[str]
    payload: Sequence[str]
    reach: float
    k: int
    tolerance: float

    def run(
        self, sources: DataFrame, key: Sequence[str], leaves: DataFrame
    ) -> DataFrame:
        """Traverse the index down to ``leaves``, the targets keyed by leaf block.

        Sources must be unique on ``key`` and ``by`` combined.
        """
        id_cols = [*key, *(column for column in self.by if column not in key)]
        top_level, *lower_levels = self.levels
        box_in_bound = f"{self.space.distance_to_box()} <= _bound"
        same_zone = [f"_held_{column} = _to_{column}" for column in self.zones.columns]

        # Broadcast joins preserve this partitioning, in which case the downstream windows need no shuffle.
        # Searches with the same key are co-located, so they compress well and can be combined before a later shuffle.
        candidates = self._with_first_bound(sources).repartition(
            get_shuffle_partitions(sources), *key
        )
        candidates = candidates.selectExpr(
            "*", *self.space.blocks("", top_level.width * BRANCHING_FACTOR, "_held_")
        )
        candidates = self._join_children(
            candidates,
            self._under_all_in_reach(top_level),
            self.zones.visible,
            box_in_bound,
        )
        candidates = self._keep_promising(candidates, id_cols, sources.columns)
        for level in lower_levels:
            candidates = self._join_children(
                candidates, self._under_parents(level), *same_zone, box_in_bound
            )
            candidates = self._keep_promising(candidates, id_cols, sources.columns)

        distance = self.space.distance_to("_to_")
        pairs = self._join_children(
            candidates, leaves, *same_zone, f"{distance} <= _bound"
        ).selectExpr(*sources.columns, *self.payload, f"{distance} AS distance")
        ranked = top_k_per_key(
            pairs, id_cols, ["distance NULLS LAST", *self.ties], self.k
        )
        return ranked.filter("distance IS NOT NULL OR rank = 1")

    def _join_children(
        self, candidates: DataFrame, children: DataFrame, *conditions: str
    ) -> DataFrame:
        """Left-join each source to the child rows of its candidate block."""
        predicates = [f"{column} = _to_{column}" for column in self.by]
        predicates += [f"_held_{axis} = _parent_{axis}" for axis in self.space.axes]
        return candidates.join(
            children,
            F.expr(" AND ".join(f"({term})" for term in [*predicates, *conditions])),
            "left",
        )

    def _keep_promising(
        self, joined: DataFrame, id_cols: Sequence[str], source_cols: Sequence[str]
    ) -> DataFrame:
        """Tighten each source's distance bound using its joined blocks, then prune the blocks beyond that bound."""
        per_source = f"PARTITION BY {', '.join(id_cols)}"
        if self.k == 1:
            kth_upper_bound = f"min(_upper) OVER ({per_source})"
        else:
            full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            kth_upper_bound = f"nth_value(_upper, {self.k}) OVER ({per_source} ORDER BY _upper NULLS LAST {full_frame})"
        return (
            joined.selectExpr(
                *source_cols,
                *(f"_block_{axis} AS _held_{axis}" for axis in self.space.axes),
                *(f"_to_{column} AS _held_{column}" for column in self.zones.columns),
                "_bound",
                f"{self.space.distance_to_box()} AS _lower",
                f"{self.space.distance_to('_sample_')} AS _upper",
            )
            .selectExpr(
                "* EXCEPT (_bound)", f"least(_bound, {kth_upper_bound}) AS _bound"
            )
            .filter(
                f"_upper IS NULL OR least(_upper, _lower * {double(1 + self.tolerance)}) <= _bound"
            )
        )

    def _under_parents(self, level: IndexLevel) -> DataFrame:
        """Key each block by its parent block."""
        children = level.blocks.selectExpr(
            "*", *self.space.blocks("_block_", BRANCHING_FACTOR, "_parent_")
        )
        return broadcast_if_small(children, level.block_bytes)

    def _under_all_in_reach(self, level: IndexLevel) -> DataFrame:
        """Replicate each top-level block to every parent key within the search radius."""
        children = level.blocks
        radius = double(self.reach)
        parent_width = double(level.width * BRANCHING_FACTOR)
        for index, axis in enumerate(self.space.axes):
            first_parent = f"floor((_low_{index} - {radius}) / {parent_width})"
            last_parent = f"floor((_high_{index} + {radius}) / {parent_width})"
            children = children.selectExpr(
                "*",
                f"explode(sequence({first_parent}, {last_parent})) AS _parent_{axis}",
            )
        # The search radius is less than a parent's width, so a block has at most four parents per axis.
        return prepare_lookup(
            children, at_most=level.block_bytes * 4 ** len(self.space.axes)
        )

    def _with_first_bound(self, sources: DataFrame) -> DataFrame:
        """Add the initial ``_bound``, seeded from a nearby target where possible to reduce candidates at every level."""
        leaf_level = self.levels[-1]
        if leaf_level.occupied <= SMALL_BLOCK_COUNT:
            return sources.selectExpr("*", f"{double(self.reach)} AS _bound")
        keyed_sources = sources.selectExpr(
            "*", *self.space.blocks("", leaf_level.width, "_held_")
        )
        same_zone = [f"{column} = _to_{column}" for column in self.zones.columns]
        initial_bound = f"({self.space.distance_to('_sample_')} + _slack) * {double(1 + self.tolerance)}"
        return self._join_children(
            keyed_sources, self._guesses(leaf_level), *same_zone
        ).selectExpr(
            *sources.columns, f"least({double(self.reach)}, {initial_bound}) AS _bound"
        )

    def _guesses(self, level: IndexLevel) -> DataFrame:
        """For each block, return the closest sample in its neighbourhood that has ``k`` targets within ``_slack``."""
        axes = self.space.axes
        slack = f"2 * {self.space.box_diameter()}" if self.k > 1 else "0"
        neighbours = level.blocks.filter(f"_targets >= {self.k}")
        for axis in axes:
            neighbour_range = f"sequence(_block_{axis} - 1, _block_{axis} + 1)"
            neighbours = neighbours.selectExpr(
                "*", f"explode({neighbour_range}) AS _parent_{axis}"
            )
        squared_offsets = (
            f"pow(_sample_{axis} / {double(level.width)} - _parent_{axis} - 0.5D, 2)"
            for axis in axes
        )
        sample_cols = ", ".join(f"_sample_{axis}" for axis in axes)
        keys = [
            *(f"_parent_{axis}" for axis in axes),
            *_prefix_target_columns([*self.by, *self.zones.columns]),
        ]
        closest = f"min(struct({' + '.join(squared_offsets)}, {sample_cols}, {slack} AS _slack))"
        closest_samples = (
            neighbours.groupBy(*keys)
            .agg(*named_exprs(_closest=closest))
            .select(*keys, "_closest.*")
        )
        return prepare_lookup(
            closest_samples, at_most=level.block_bytes * 3 ** len(axes)
        )
