"""Hierarchical spatial index of nested blocks, each one eighth the width of its parent."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from highground.functions.spaces import MetricSpace
from highground.functions.sql import double, named_exprs
from highground.operators.staging import FIELD_BYTES, row_size_expr, stage_and_measure

BRANCHING_FACTOR = 8
# Blocks are split until none contains more than this many targets.
MAX_LEAF_TARGETS = 128
LEVELS_PER_PASS = 4


class IndexLevel(NamedTuple):
    """One level of the index: the non-empty blocks of a given width and their statistics.

    Each row of ``blocks`` has the block key (``_block_<axis>``), the target count (``_targets``), the targets'
    bounding box and one sample position (``_sample_<axis>``). Byte sizes include one extra column per axis.
    """

    width: float
    blocks: DataFrame
    occupied: int
    block_bytes: int
    target_bytes: int
    fullest: int


def build_block_index(
    targets: DataFrame,
    space: MetricSpace,
    group_cols: Sequence[str],
    max_distance: float,
) -> list[IndexLevel]:
    """Build index levels, starting at a block width of about ``max_distance``, until splitting no longer helps.

    Target positions are read from ``_to_<axis>``. Targets that differ in ``group_cols`` never share a block.
    """
    all_widths = _block_widths(space, max_distance)
    levels = []
    for start in range(0, len(all_widths), LEVELS_PER_PASS):
        widths = all_widths[start : start + LEVELS_PER_PASS]
        blocks = _aggregate_blocks(targets, space, group_cols, widths)
        key_bytes = FIELD_BYTES * len(space.axes)
        metric_specs = {
            "occupied": ("sum", "1"),
            "block_bytes": ("sum", f"{row_size_expr(blocks)} + {key_bytes}"),
            "target_bytes": ("sum", f"_bytes + _targets * {key_bytes}"),
            "fullest": ("max", "_targets"),
            # A block whose targets all have the same position can't be split.
            "divisible": ("max", f"IF({space.box_diameter()} > 0, _targets, 0)"),
        }
        metric_exprs = {
            name: f"array({', '.join(f'{agg_func}(IF(_width = {double(width)}, {value}, 0))' for width in widths)})"
            for name, (agg_func, value) in metric_specs.items()
        }
        blocks, metrics = stage_and_measure(blocks, **metric_exprs)
        for index, width in enumerate(widths):
            level_metrics = {
                name: values[index] or 0 for name, values in metrics.items()
            }
            max_splittable_targets = level_metrics.pop("divisible")
            levels.append(
                IndexLevel(
                    width, blocks.filter(f"_width = {double(width)}"), **level_metrics
                )
            )
            if max_splittable_targets <= MAX_LEAF_TARGETS:
                return levels
    return levels


def _block_widths(space: MetricSpace, max_distance: float) -> list[float]:
    """Return block widths from about ``max_distance`` down to ``space.grain``, as powers of two so they nest exactly."""
    widths = [
        float(BRANCHING_FACTOR)
        ** math.floor(math.log(max(max_distance, space.grain), BRANCHING_FACTOR))
    ]
    while widths[-1] / BRANCHING_FACTOR >= space.grain:
        widths.append(widths[-1] / BRANCHING_FACTOR)
    return widths


def _aggregate_blocks(
    targets: DataFrame,
    space: MetricSpace,
    group_cols: Sequence[str],
    widths: Sequence[float],
) -> DataFrame:
    """Compute the blocks for several widths in a single aggregation."""
    aggregates = {"_targets": "count(*)", "_bytes": f"sum({row_size_expr(targets)})"}
    for index, measure in enumerate(space.measures("_to_")):
        aggregates |= {
            f"_low_{index}": f"min({measure})",
            f"_high_{index}": f"max({measure})",
        }
    # Sampling by maximum hash avoids a sort and ensures that a block shares its sample with one of its children.
    aggregates |= {
        f"_sample_{axis}": f"max_by(_to_{axis}, _lot)" for axis in space.axes
    }
    return (
        targets.selectExpr(
            "*", f"xxhash64({', '.join(f'_to_{axis}' for axis in space.axes)}) AS _lot"
        )
        .selectExpr("*", f"explode(array({', '.join(map(double, widths))})) AS _width")
        .groupBy(
            "_width",
            *group_cols,
            *named_exprs(
                **{
                    f"_block_{axis}": f"floor(_to_{axis} / _width)"
                    for axis in space.axes
                }
            ),
        )
        .agg(*named_exprs(**aggregates))
    )
