"""Test grid, text parsing and argument validation expressions with hand-picked and random values."""

import math
import random
import re
import unicodedata

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from highground.functions import geodesy, hexgrid, population
from highground.functions.rise import (
    InvalidRiseError,
    check_argument,
    parse_rise,
    validate_rise,
)
from highground.functions.sql import quoted
from highground.operators.arguments import validate_arguments
from highground.queries.mapping import population_text_repair
from highground.rules import PlanRules
from tests.worlds import World, create_df, key, neighbours, steps


def evaluate_expr(spark, expression, texts):
    return [
        row[0]
        for row in create_df(spark, "text string", zip(texts))
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("size", [hexgrid.CELL_SIZE, hexgrid.COARSE_CELL_SIZE])
def test_latlon_maps_to_cell_with_nearest_centre(spark, size):
    rng = random.Random(0)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    corners_and_edges = [
        (size * y / 4, size * math.sqrt(3) * x / 4)
        for x in range(-8, 9)
        for y in range(-12, 13)
    ]
    positions += [*corners_and_edges, (90.0, 180.0), (-90.0, -180.0), (90.0, -180.0)]
    cells_df = create_df(spark, "lat double, lon double", positions).selectExpr(
        "*", f"{hexgrid.latlon_to_cell(size=size)} AS cell"
    )
    for lat, lon, *cell in cells_df.selectExpr(
        "lat", "lon", *hexgrid.axial_coordinates("cell")
    ).collect():
        cell_distance, *neighbour_distances = (
            math.hypot(lat - 1.5 * size * r, lon - size * math.sqrt(3) * (q + r / 2))
            for q, r in [cell, *neighbours(cell)]
        )
        assert cell_distance <= min(neighbour_distances) + 1e-12


def test_null_coordinate_yields_null_cell(spark):
    positions_df = create_df(
        spark, "lat double, lon double", [(None, 1.0), (1.0, None)]
    )
    assert positions_df.filter(f"{hexgrid.latlon_to_cell()} IS NULL").count() == 2


def test_grid_distance_between_keys_matches_hex_distance(spark):
    rng = random.Random(1)
    pairs = [
        [(rng.randint(-12200, 12200), rng.randint(-5500, 5500)) for _ in range(2)]
        for _ in range(500)
    ]
    keys_df = create_df(
        spark, "one bigint, other bigint", [tuple(map(key, pair)) for pair in pairs]
    )
    actual = keys_df.selectExpr(hexgrid.grid_distance("one", "other")).collect()
    assert [row[0] for row in actual] == [steps(*pair) for pair in pairs]


@pytest.mark.parametrize("radius", [1, 2, 5])
def test_grid_disk_contains_exactly_the_cells_within_radius(spark, radius):
    origin = (-3, 2)
    candidate_cells = [(q, r) for q in range(-12, 12) for r in range(-12, 12)]
    origin_df = spark.sql(f"SELECT {key(origin)}L AS cell")
    [disk] = origin_df.selectExpr(hexgrid.grid_disk("cell", radius)).first()
    assert sorted(disk) == [
        key(cell) for cell in candidate_cells if steps(cell, origin) <= radius
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    antimeridian_km, antipodal_km = (
        spark.range(1)
        .selectExpr(
            geodesy.great_circle_km("0", "179.5", "0", "-179.5"),
            geodesy.great_circle_km("30", "10", "-30", "-170"),
        )
        .first()
    )
    assert (antimeridian_km, antipodal_km) == pytest.approx(
        (6371 * math.pi / 180, 6371 * math.pi)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_population_parses_plain_decimals_and_truncates_toward_zero(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "12.9": 12,
        " 12\n": 12,
        "5.": 5,
        ".5": 0,
        "-.5": 0,
        "-3.7": -3,
        "+5": 5,
        "0" * 60 + "7": 7,
    }
    valid_cases |= {"2147483647.99999999999": 2**31 - 1, "-2147483648": -(2**31)}
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "1e3",
        "2147483648",
        "12d",
        "1 200",
        "~500",
        "0x10",
        "1.2.3",
    ]
    invalid_inputs += ["５", "5 ", "5\xa0"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expr(spark, population.people("text"), expected) == list(
        expected.values()
    )


def test_parse_decimal_supports_fractions_and_exponents(spark):
    expected = {"12.5": 12.5, " 1e3 ": 1000.0, "-.5E-1": -0.05, "2147483648": 2.0**31}
    expected |= dict.fromkeys(
        [None, "", "12d", "NaN", "Infinity", "0x1p3", "1,200", "e3"]
    )
    assert evaluate_expr(spark, population.parse_decimal("text"), expected) == list(
        expected.values()
    )


def test_repairs_free_text_populations(spark, tmp_path):
    expected = {
        "12.345": 12345,
        "1\xa0200": 1200,
        "1,234.567": 1234567,
        "１４９３": 1493,
        "200-300": 200,
        "12.34": 12,
    }
    expected |= {
        " ca. 1 200 (2020)": 1200,
        "about 70;80": 70,
        "~5.": 5,
        ">9": 9,
        "1234.567": 1234,
    }
    expected[str(2**63 - 1)] = 2**63 - 1
    expected |= dict.fromkeys(
        [
            "-1",
            "",
            "About 5",
            "~~5",
            "+5",
            "1,20",
            "1e3",
            "\t5",
            "5\n",
            ".5",
            str(2**63),
        ]
    )
    world = World()
    for node_id, text in enumerate(expected):
        world.place(node_id, (0, 0), "Any", None, population=text)
    actual = population_text_repair(spark, world.write(tmp_path)).collect()
    assert {row.population_text: row.repaired for row in actual} == expected


def test_population_repair_matches_python_reference_on_sample_data(spark, medium_dir):
    def reference_repair(text):
        number_text = re.split("[;(-]", unicodedata.normalize("NFKC", text))[0].strip(
            " "
        )
        approx_prefix = next(
            (
                prefix
                for prefix in ("~", ">", "ca.", "about")
                if number_text.startswith(prefix)
            ),
            "",
        )
        number_text = number_text.removeprefix(approx_prefix).strip(" ")
        if re.fullmatch("[0-9]{1,3}([ ,.][0-9]{3})+", number_text):
            return int("".join(filter(str.isdigit, number_text)))
        return (
            int(number_text.split(".")[0])
            if re.fullmatch("[0-9]+([.][0-9]*)?", number_text)
            else None
        )

    actual = population_text_repair(spark, medium_dir).collect()
    assert any(row.repaired != row.people for row in actual)
    assert [row.repaired for row in actual] == [
        reference_repair(row.population_text) for row in actual
    ]


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        (None, ("missing", None)),
        ("0", ("valid", 0)),
        ("+0008848", ("valid", 8848)),
        ("0" * 5000 + "1", ("valid", 1)),
        ("8849", ("out_of_range", None)),
        ("-1", ("out_of_range", None)),
        (" 5 ", ("padded", None)),
        ("-1\n", ("padded", None)),
        ("2.5", ("not_integer", 0)),
        ("2147483648", ("not_integer", 0)),
        ("", ("not_integer", 0)),
    ],
    ids=lambda value: repr(value)[:20],
)
def test_check_argument_returns_status_and_rise(text, verdict):
    assert check_argument(text) == verdict


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("0189+- \n\x00\x85.e５", max_size=6)
        | st.integers().map(str)
        | st.none(),
        min_size=40,
    )
)
def test_dataframe_argument_validation_matches_cli_validation(spark, texts):
    actual = validate_arguments(
        create_df(spark, "rise_text string", zip(texts))
    ).collect()
    assert [(row.status, row.rise) for row in actual] == list(
        map(check_argument, texts)
    )


def test_non_integer_rise_defaults_to_zero_unless_strict(caplog):
    assert parse_rise("ten") == 0
    assert "no integer" in caplog.text
    with pytest.raises(InvalidRiseError):
        parse_rise("ten", strict=True)


@pytest.mark.parametrize("rise", [-1, 8849, 2.5, True, None, "5"])
def test_rejects_non_integer_or_out_of_range_rise(rise):
    with pytest.raises(InvalidRiseError):
        validate_rise(rise)


@pytest.mark.parametrize(
    "rule", [{"harbour_share": 1.5}, {"max_steps": 0}, {"place_kinds": ()}]
)
def test_rejects_invalid_plan_rules(rule):
    with pytest.raises(ValueError):
        PlanRules(**rule)


def test_quoted_string_round_trips_through_sql_parser(spark):
    text = "O'Hara \\ \\' \"x\" ${spark.master}"
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
