"""Tests for the quality report on a tile that is too large for a single task."""

from highground.operators.staging import TASK_ROWS_KEY
from highground.operators.terrain import compute_tile_quality
from tests.compare import assert_same_rows
from tests.plans import measured_work


def test_large_tile_is_split_across_tasks_by_row_count(spark, settings, tmp_path):
    settings({TASK_ROWS_KEY: "1000"})
    # Each row appears twice: non-null longitudes are 0.0 in one copy and -0.0 in the other.
    points_df = spark.range(40_000, numPartitions=2).selectExpr(
        "IF(id % 20000 < 4, 'small', 'large') AS tile",
        "id % 20000 / 20000 AS lat",
        "CASE WHEN id % 100 = 0 THEN NULL WHEN id < 20000 THEN 0D ELSE double('-0.0') END AS lon",
        "get(array(-9999, 1, 2, 9), CAST(id % 4 AS INT)) AS elevation",
        "timestamp(id % 2) AS delivered_at",
    )
    expected = [
        ("large", 39_992, 19_996, 2, 199, 4999, 1, 2.0, 9),
        ("small", 8, 4, 2, 1, 1, 1, 2.0, 9),
    ]
    with measured_work(spark, tmp_path / "log") as metrics:
        assert_same_rows(compute_tile_quality(points_df), expected)
    assert metrics.most_task_rows < 2500
