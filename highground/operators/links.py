"""Distance-bounded joins between hex cells. The grid geometry limits the number of matches per cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.sql import double, named_exprs
from highground.operators.regions import label_connected_regions
from highground.operators.staging import prepare_lookup, get_shuffle_partitions


def join_cells_within_distance(
    origins: DataFrame, destinations: DataFrame, max_distance: int
) -> DataFrame:
    """Join distinct ``from_cell`` rows to distinct ``to_cell`` rows within ``max_distance``, adding ``distance``.

    The join's output is much larger than its input, so it is pinned to the session's full shuffle partition count.
    """
    num_partitions = get_shuffle_partitions(origins)
    origin_blocks = origins.selectExpr(
        "*", f"{hexgrid.cell_to_block('from_cell', max_distance)} AS _block"
    )
    destination_blocks = destinations.selectExpr(
        "*", f"{hexgrid.cell_to_block('to_cell', max_distance)} AS _own"
    ).selectExpr(
        "* EXCEPT (_own)", f"explode({hexgrid.block_neighbourhood('_own')}) AS _block"
    )
    return (
        origin_blocks.repartition(num_partitions, "_block")
        .join(destination_blocks, "_block")
        .selectExpr(
            "* EXCEPT (_block)",
            f"{hexgrid.grid_distance('from_cell', 'to_cell')} AS distance",
        )
        .filter(f"distance <= {max_distance}")
    )


def with_basins(sites: DataFrame, max_distance: int) -> DataFrame:
    """Group rows with ``cell``, ``people`` and ``is_city`` into basins more than ``max_distance`` steps apart.

    Basins are independent: no evacuees move between them. Each is a connected component of patches, which are
    hexagons whose side spans ``max_distance``, so only adjacent patches can be linked.

    Returns:
        The input rows with per-basin totals of ``people``: ``basin_people`` for places and ``basin_room`` for cities.
    """
    q = hexgrid.cell_q("cell")
    r = hexgrid.cell_r("cell")
    patch_key = hexgrid.latlon_to_cell(
        lat=f"{r} * {double(math.sqrt(3) / 2)}",
        lon=f"{q} + {r} / 2",
        size=max_distance + 1,
    )
    sites = sites.selectExpr("*", f"{patch_key} AS _patch")
    agg_exprs = named_exprs(
        people="sum(IF(is_city, 0, people))", room="sum(IF(is_city, people, 0))"
    )
    patches = sites.groupBy(*named_exprs(cell="_patch")).agg(*agg_exprs)
    # The whole grid has about 100,000 patches, which bounds the size of a window partition.
    region_window = "OVER (PARTITION BY region)"
    basins = label_connected_regions(patches).selectExpr(
        "cell AS _patch",
        f"sum(people) {region_window} AS basin_people",
        f"sum(room) {region_window} AS basin_room",
    )
    return sites.join(prepare_lookup(basins), "_patch").drop("_patch")
