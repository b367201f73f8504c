"""Report tests on datasets small enough to verify by hand. All names are fictional."""

from datetime import date

import pytest

from highground.operators.versions import AsOfDateError
from highground.queries.evacuation import (
    city_and_harbour_distances,
    evacuation_plan_as_of,
)
from highground.queries.exposure import area_land_loss, flood_exposure_by_month
from highground.queries.mapping import duplicate_place_nodes
from tests.compare import assert_same_rows
from tests.worlds import World


def village(name, population):
    return {"name": name, "place": "village", "population": str(population)}


def test_places_with_same_name_share_min_harbour_distance(spark, tmp_path):
    world = World()
    world.city(1, (0, 0), "Hill")
    world.harbour(2, (30, 0))
    world.place(3, (4, 0), "Ford", 0, population="40")
    world.place(4, (28, 0), "Ford", 0, population="7")
    world.place(5, (5, -9), "Marsh", 0)
    world.city(6, (5000, 0), "Far hill")
    world.place(7, (5000, 3), "Atoll", 0)
    world.place(8, (-5000, 0), "Out of reach", 0)
    expected = [
        ("Ford", 3, 40, 1, 4, 2),
        ("Marsh", 5, 100, 1, 9, 34),
        ("Atoll", 7, 100, 6, 3, -1),
    ]
    assert_same_rows(city_and_harbour_distances(spark, world.write(tmp_path)), expected)


def test_as_of_plan_applies_only_edits_made_before_the_date(spark, tmp_path):
    world = World()
    world.place(1, (0, 0), "Low", 0)
    world.city(2, (2, 0), "Near")
    world.city(3, (5, 0), "Far")
    world.harbour(4, (0, 3))
    world.change(1, 2, (0, 0), village("Low", 200), day=9.999, delay=30)
    world.change(2, 2, None, None, "delete", day=10)
    data_dir = world.write(tmp_path)
    expected_by_day = {
        1: [(100, "Near")],
        11: [(200, "Near")],
        12: [(150, "Far"), (50, "Waterworld")],
    }
    for day, expected in expected_by_day.items():
        assert_same_rows(
            evacuation_plan_as_of(spark, data_dir, day=date(2024, 1, day)).drop(
                "place"
            ),
            expected,
        )
    with pytest.raises(AsOfDateError, match="up to 2023-12-31"):
        evacuation_plan_as_of(spark, data_dir, day=date(2023, 12, 31))


def test_monthly_exposure_tracks_created_updated_moved_and_deleted_places(
    spark, tmp_path
):
    world = World()
    world.place(1, (0, 0), "Low", 0)
    world.place(2, (9, 0), "High", 50, population="30")
    world.change(3, 1, (0, 0), village("New", 5), "create", day=3)
    world.change(1, 3, (0, 0), village("Low", 150), day=30)
    world.change(1, 2, (0, 0), village("Low", 999), day=40)
    world.change(2, 2, (0, 0), village("High", 30), day=100)
    world.change(3, 2, None, None, "delete", day=101)
    expected = [
        (date(2024, 1, 1), 2, 155, 1, 0),
        (date(2024, 2, 1), 2, 155, 0, 0),
        (date(2024, 4, 1), 2, 180, 1, 1),
    ]
    assert_same_rows(flood_exposure_by_month(spark, world.write(tmp_path)), expected)


def test_land_loss_scales_cell_area_by_latitude(spark, tmp_path):
    # A hexagon with 0.011-degree (1.22314 km) sides covers 3.8869 km² at the equator and half that at 60 degrees.
    world = World()
    for elevation, surface in (
        (4, "land"),
        (8, "land"),
        (20, "land"),
        (0, "sea"),
        (-9999, "land"),
    ):
        world.point((1, 0), elevation, surface)
    for _ in range(50):
        world.point((-1817, 3636), 9)
    world.area(1, -1, 1, -1, 1)
    world.area(2, -1, 61, -1, 1)
    world.area(3, 10, 20, -1, 1)
    loss_by_area = {
        row[0]: row[1:]
        for row in area_land_loss(spark, world.write(tmp_path)).collect()
    }
    assert loss_by_area.keys() == {1, 2}
    assert loss_by_area[1] == pytest.approx((0.75 * 3.8869, 0.5 * 3.8869, 4), rel=1e-3)
    assert loss_by_area[2] == pytest.approx((1.25 * 3.8869, 3.8869, 2.5), rel=1e-3)


def test_duplicate_detection_is_independent_of_jvm_locale(spark, tmp_path):
    world = World()
    for node_id, name in enumerate(["IÑIGO", "iñigo", "IRIS", "iris"]):
        world.place(node_id, (0, 0), name, 0)
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_same_rows(
            duplicate_place_nodes(spark, world.write(tmp_path)), [(0, 1, 0), (2, 3, 0)]
        )
    finally:
        locale.setDefault(original_locale)
