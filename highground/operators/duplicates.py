"""Detect settlements that were mapped more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions import hexgrid
from highground.functions.sql import named_exprs
from highground.functions.unicode import normalise_unicode
from highground.operators.grids import FLAT_GRID
from highground.operators.staging import prepare_lookup, get_shuffle_partitions, stage

PACK_SIZE = 256


def find_duplicate_places(places: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find pairs of places within ``max_distance`` grid steps whose names match, ignoring case, padding and Unicode form.

    The join key is the normalised name and cell, so distant places with the same name are never compared and
    there are no false candidates. Ids that share a key are hashed into buckets of bounded size. To handle skew
    from imports with many copies of a place, bucket pairs are repartitioned before they are exploded.
    """
    normalised_name = F.trim(normalise_unicode("name", "NFC", lower=True)).alias(
        "spelling"
    )
    named_places = stage(
        FLAT_GRID.with_cell(places).select("node_id", "cell", normalised_name)
    ).filter("spelling != ''")
    skewed_keys = (
        named_places.groupBy("spelling", "cell")
        .agg(*named_exprs(packs=f"ceil(count(*) / {PACK_SIZE})"))
        .filter("packs > 1")
    )
    buckets = (
        named_places.join(prepare_lookup(skewed_keys), ["spelling", "cell"], "left")
        .groupBy(
            "spelling",
            "cell",
            *named_exprs(pack="pmod(xxhash64(node_id), coalesce(packs, 1))"),
        )
        .agg(*named_exprs(ids="collect_list(node_id)"))
    )
    probe_cells_sql = ", ".join(
        f"cell + {offset}"
        for offset in hexgrid.grid_disk_offsets(max_distance)
        if offset >= 0
    )
    probes = buckets.selectExpr(
        "spelling",
        "cell AS from_cell",
        "pack AS from_pack",
        "ids AS from_ids",
        f"explode(array({probe_cells_sql})) AS cell",
    )
    return (
        probes.join(buckets, ["spelling", "cell"])
        .filter(
            "from_cell < cell OR from_pack < pack OR (from_pack = pack AND size(ids) > 1)"
        )
        .repartition(
            get_shuffle_partitions(buckets),
            "spelling",
            "from_cell",
            "from_pack",
            "cell",
            "pack",
        )
        .selectExpr("*", f"{hexgrid.grid_distance('from_cell', 'cell')} AS distance")
        .selectExpr("*", "explode(from_ids) AS one")
        .selectExpr("*", "explode(ids) AS other")
        .filter("from_cell < cell OR from_pack < pack OR one < other")
        .selectExpr(
            "least(one, other) AS place_id",
            "greatest(one, other) AS twin_id",
            "distance",
        )
    )
