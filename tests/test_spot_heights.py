"""Tests for finding a place's nearest elevation sample with dense inputs and near-tied distances."""

import math

import pytest

from highground.operators.grids import FLAT_GRID
from highground.operators.spot_heights import with_own_elevation
from highground.operators.staging import TASK_ROWS_KEY, tasks_for
from tests.compare import assert_same_rows
from tests.plans import measured_work
from tests.worlds import create_df


def compute_own_elevations(spark, positions, points_df):
    places_df = FLAT_GRID.with_cell(
        create_df(spark, "lat double, lon double", positions)
    )
    return with_own_elevation(places_df, points_df).select("lat", "own_elevation")


@pytest.mark.usefixtures("without_broadcasts")
def test_peak_task_memory_does_not_scale_with_sample_density(spark, tmp_path):
    peak_bytes = []
    for count in (1000, 1_000_000):
        points_df = spark.range(count, numPartitions=1).selectExpr(
            f"id / {count * 200} AS lat",
            "0D AS lon",
            "CAST(7 + id AS INT) AS elevation",
        )
        with measured_work(spark, tmp_path / str(count)) as metrics:
            assert_same_rows(
                compute_own_elevations(spark, [(0.0, 0.0)], points_df), [(0.0, 7)]
            )
        peak_bytes.append(metrics.most_task_bytes)
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_nearest_sample_uses_full_precision_distance_and_breaks_ties_by_elevation(
    spark,
):
    int_min, int_max = -(2**31), 2**31 - 1
    rows = [
        (3.0, 0.004, 5),
        (3.0, -0.004, -5),
        (4.0, 0.0, int_max),
        (4.0, 0.0, int_min),
        (5.0, 0.01, int_max),
    ]
    for lat, lon_offset in ((1.0, 0.009), (2.0, 1e-12)):
        rows += [
            (lat, lon_offset, int_max),
            (lat, math.nextafter(lon_offset, 1), int_min),
        ]
    points_df = create_df(spark, "lat double, lon double, elevation int", rows)
    actual_df = compute_own_elevations(
        spark, [(float(lat), 0.0) for lat in range(6)], points_df
    )
    assert_same_rows(
        actual_df, enumerate([None, int_max, int_max, -5, int_min, int_max])
    )


def test_shuffle_partitions_scale_with_row_count_and_are_restored(spark, settings):
    partitions_key = "spark.sql.shuffle.partitions"
    settings({partitions_key: "8", TASK_ROWS_KEY: "10"})
    for num_rows, expected in ((None, "8"), (20, "8"), (995, "100")):
        with tasks_for(spark, num_rows):
            assert spark.conf.get(partitions_key) == expected
        assert spark.conf.get(partitions_key) == "8"
