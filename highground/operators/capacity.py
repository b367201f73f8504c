"""Capacity-constrained relocation, where each city admits at most as many people as it has residents.

Allocation runs in rounds called waves. Every place with people remaining applies to the nearest city in range that has
capacity at the start of the wave. Each city admits applicants in order of distance, then id,
until it is full. Admissions are final, and the algorithm terminates when there are no more applicants.

The effects of one wave propagate at most twice the maximum distance. A grid tile with a wide overlap margin can
therefore run several waves independently and determine the first wave in which data beyond the margin could affect its
own places. Each pass commits the waves that are exact in every tile, and the next pass resumes from there. Islands take
one pass. A densely populated continent advances by at least two waves per pass, and by more as its places empty.

Tiling bounds the number of cells per task, but not the number of parties (places and cities). While any tile exceeds
the per-task row limit, each cell's queue is truncated, and the wave that needs rows beyond the cutoff is computed with
joins distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.rise import is_dry
from highground.functions.sql import named_exprs
from highground.kernels.waves import admit_in_waves
from highground.operators.flooding import is_flooded, is_safe_city
from highground.operators.links import join_cells_within_distance, with_basins
from highground.operators.ranking import first_per_key, with_running_total
from highground.operators.staging import (
    ResultCollector,
    StagingScope,
    prepare_lookup,
    get_shuffle_partitions,
    stage,
)
from highground.operators.tiling import (
    TILE_SIDE,
    group_for_kernel,
    replicate_to_overlapping_tiles,
)

MAX_RELOCATION_DISTANCE = 25
GUARANTEED_WAVES = 2
# If any cell has more parties than this, it is worth pruning ineligible parties first.
LONG_QUEUE_THRESHOLD = 2_000
# Maximum number of rows that a tile, including its margin, may send to a task.
MAX_ROWS_PER_TASK = 1_000_000

_PARTY_COLUMNS = ("node_id", "cell", "people", "is_city")
_OUTCOME_SCHEMA = "place_id bigint, city_id bigint, evacuees bigint"


def build_relocation_parties(places: DataFrame, rise: int) -> DataFrame:
    """Return the populated flooded places and safe cities as ``node_id``, ``cell``, ``people`` and ``is_city``.

    A cell is either wet or dry, so it never contains both. Both relocation algorithms rely on this invariant.
    """
    return places.filter(
        f"people > 0 AND ({is_flooded(rise)} OR {is_safe_city(rise)})"
    ).selectExpr(
        "node_id",
        "cell",
        "CAST(people AS BIGINT) AS people",
        f"{is_dry(rise)} AS is_city",
    )


def relocate_within_capacity(
    parties: DataFrame,
    max_distance: int = MAX_RELOCATION_DISTANCE,
    tile_side: int = 2 * TILE_SIDE,
    long_queue: int = LONG_QUEUE_THRESHOLD,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return the number of ``evacuees`` per ``place_id`` and ``city_id``, with a null ``city_id`` for those not admitted.

    ``tile_side``, ``long_queue`` and ``task_rows`` control how the work is partitioned and don't affect the result.
    """
    results = ResultCollector(parties.sparkSession, _OUTCOME_SCHEMA)
    with StagingScope() as staging:
        parties, party_metrics = staging.stage_and_measure(
            "parties", parties, rows="count(*)"
        )
        if (
            not parties.groupBy("cell")
            .count()
            .filter(f"count > {long_queue}")
            .isEmpty()
        ):
            parties = staging.stage(
                "parties", _flag_eligible_parties(parties, max_distance)
            )
            ineligible_places = parties.filter("NOT in_play AND NOT is_city")
            results.add(
                ineligible_places.selectExpr(
                    "node_id AS place_id",
                    "bigint(NULL) AS city_id",
                    "people AS evacuees",
                )
            )
            parties = parties.filter("in_play").select(*_PARTY_COLUMNS)

        def commit_allocations(parties: DataFrame, allocations: DataFrame) -> DataFrame:
            results.add(allocations)
            return staging.stage("parties", _subtract_settled(parties, allocations))

        while (
            party_metrics["rows"] > task_rows
            and (
                queue_limit := _compute_queue_limit(
                    parties, max_distance, tile_side, task_rows
                )
            )
            is not None
        ):
            if queue_limit:
                parties = commit_allocations(
                    parties,
                    _run_truncated_waves(
                        parties, queue_limit, max_distance, tile_side, staging
                    ),
                )
            parties = commit_allocations(
                parties, _run_single_wave(parties, max_distance, staging)
            )
            if parties.filter("NOT is_city").isEmpty():
                return results.read()

        while True:
            wave_results, wave_metrics = staging.stage_and_measure(
                "waves",
                _run_tiled_waves(parties, max_distance, tile_side),
                sure="min(sure_waves)",
            )
            if wave_metrics["sure"] is None:
                results.add(wave_results)
                return results.read()
            parties = commit_allocations(
                parties, wave_results.filter(f"wave <= {wave_metrics['sure']}")
            )


def _assign_tiles(df: DataFrame, max_distance: int, tile_side: int) -> DataFrame:
    return replicate_to_overlapping_tiles(
        df, "cell", tile_side, margin=(2 * GUARANTEED_WAVES + 1) * max_distance
    )


def _run_tiled_waves(
    parties: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    tiles = _assign_tiles(parties, max_distance, tile_side)
    tiles = tiles.selectExpr(
        *_PARTY_COLUMNS,
        "tile",
        "outside = 0 AS home",
        f"outside > {2 * GUARANTEED_WAVES * max_distance} AS exposed",
    )
    schema = f"{_OUTCOME_SCHEMA}, wave bigint, sure_waves bigint"
    return group_for_kernel(tiles, "tile").applyInArrow(
        lambda tile: admit_in_waves(tile, max_distance), schema
    )


def _compute_queue_limit(
    parties: DataFrame, max_distance: int, tile_side: int, task_rows: int
) -> int | None:
    """Return a per-cell row limit that keeps every tile within ``task_rows``, or ``None`` if all parties fit."""
    candidate_limits = [task_rows >> shift for shift in range(task_rows.bit_length())]
    row_count_exprs = [
        "sum(count)",
        *(f"sum(least(count, {limit}))" for limit in candidate_limits),
    ]
    tiles = _assign_tiles(
        parties.groupBy("cell").count(), max_distance, tile_side
    ).groupBy("tile")
    tiles = tiles.agg(
        *named_exprs(
            **{f"load_{index}": expr for index, expr in enumerate(row_count_exprs)}
        )
    )
    full_count, *truncated_counts = tiles.drop("tile").groupBy().max().first()
    if (full_count or 0) <= task_rows:
        return None
    return next(
        (
            limit
            for limit, row_count in zip(candidate_limits, truncated_counts)
            if row_count <= task_rows
        ),
        0,
    )


def _run_truncated_waves(
    parties: DataFrame,
    queue_limit: int,
    max_distance: int,
    tile_side: int,
    staging: StagingScope,
) -> DataFrame:
    """Return the results of the waves, if any, that tiles can compute with at most ``queue_limit`` rows per cell.

    In a longer queue, the last row is an overflow row that aggregates all remaining parties. These are processed last,
    so the waves are exact until an overflow row first admits or is admitted. Its parties are deferred to later passes.
    """
    partitioned = staging.stage("ranged", _with_id_range(parties))
    queued = with_running_total(partitioned, ["cell"], ["id_range"], ["node_id"], "1")
    truncated = queued.groupBy(
        "cell", "is_city", *named_exprs(turn=f"least(before, {queue_limit - 1})")
    )
    truncated = truncated.agg(
        *named_exprs(
            node_id="min(node_id)", people="sum(people)", is_lump="count(*) > 1"
        )
    )
    truncated = staging.stage("fronts", truncated.drop("turn"))
    wave_results, wave_metrics = staging.stage_and_measure(
        "waves",
        _run_tiled_waves(truncated, max_distance, tile_side),
        sure="min(sure_waves)",
    )

    overflow_ids = prepare_lookup(truncated.filter("is_lump").select("node_id"))
    matched_nodes = wave_results.filter("city_id IS NOT NULL").selectExpr(
        "wave", "explode(array(place_id, city_id)) AS node_id"
    )
    (last_wave_before_overflow,) = (
        matched_nodes.join(overflow_ids, "node_id").selectExpr("min(wave) - 1").first()
    )
    for last_wave in {wave_metrics["sure"], last_wave_before_overflow} - {None}:
        wave_results = wave_results.filter(f"wave <= {last_wave}")
    return wave_results.join(overflow_ids.toDF("place_id"), "place_id", "left_anti")


def _run_single_wave(
    parties: DataFrame, max_distance: int, staging: StagingScope
) -> DataFrame:
    """Compute the next wave with joins, selecting one city per cell and summing each city's applicants by id range."""
    places = staging.stage("ranged", _with_id_range(parties.filter("NOT is_city")))
    cities = parties.filter("is_city").groupBy(*named_exprs(to_cell="cell"))
    cities = cities.agg(
        *named_exprs(city_id="min(node_id)", room="min_by(people, node_id)")
    )
    candidates = join_cells_within_distance(
        places.selectExpr("cell AS from_cell").distinct(), cities, max_distance
    )
    nearest_cities = first_per_key(
        candidates, ["from_cell"], ["distance", "city_id"]
    ).withColumnRenamed("from_cell", "cell")
    places = places.join(prepare_lookup(nearest_cities.drop("to_cell")), "cell", "left")

    applicants = places.filter("city_id IS NOT NULL")
    unmatched = places.filter("city_id IS NULL")
    queued = with_running_total(
        applicants, ["city_id"], ["distance", "id_range"], ["node_id"], "people"
    )
    admitted = queued.filter("before < room").selectExpr(
        "node_id", "city_id", "least(people, room - before) AS people"
    )
    allocations = admitted.unionByName(unmatched.select(*admitted.columns))
    return staging.stage("waves", allocations.toDF("place_id", "city_id", "evacuees"))


def _with_id_range(parties: DataFrame) -> DataFrame:
    """Range-partition by id into roughly equal parts and add the partition id, which increases with it, as ``id_range``."""
    partitioned = parties.repartitionByRange(get_shuffle_partitions(parties), "node_id")
    return partitioned.selectExpr("*", "spark_partition_id() AS id_range")


def _subtract_settled(parties: DataFrame, allocations: DataFrame) -> DataFrame:
    """Subtract the allocations and return the parties that still have people or capacity remaining."""
    deltas = allocations.selectExpr(
        "explode(array_compact(array(place_id, city_id))) AS node_id",
        "-evacuees AS people",
    )
    return (
        parties.unionByName(deltas, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            *named_exprs(cell="max(cell)", people="sum(people)", is_city="max(is_city)")
        )
        .filter("people > 0")
    )


def _flag_eligible_parties(parties: DataFrame, max_distance: int) -> DataFrame:
    """Add ``in_play``, which is false for parties too far back in their cell's queue to ever be matched.

    Parties in a cell are processed in id order. A place is ineligible if the places before it would use up
    the basin's capacity, and a city is ineligible if the cities before it could admit all of the basin's evacuees.
    """
    partitioned = stage(_with_id_range(with_basins(parties, max_distance)))
    queued = with_running_total(
        partitioned, ["cell"], ["id_range"], ["node_id"], "people"
    )
    return queued.selectExpr(
        *_PARTY_COLUMNS, "before < IF(is_city, basin_people, basin_room) AS in_play"
    )
