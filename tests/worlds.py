"""Row-by-row builders for small input tables. All names, tags and malformed strings are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from highground.functions.hexgrid import CELL_SIZE, CELL_KEY_STRIDE

Cell = tuple[int, int]

BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
NEIGHBOR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ELEMENT_FIELDS = {
    "id": pa.int64(),
    "type": pa.string(),
    "tags": pa.map_(pa.string(), pa.string()),
    "lat": pa.decimal128(9, 7),
    "lon": pa.decimal128(10, 7),
    "nds": pa.list_(pa.struct({"ref": pa.int64()})),
    "members": pa.list_(
        pa.struct({"type": pa.string(), "ref": pa.int64(), "role": pa.string()})
    ),
    "changeset": pa.int64(),
    "edited_at": _TIMESTAMP_TYPE,
    "editor_id": pa.int64(),
    "version": pa.int64(),
}
_SCHEMAS = {
    "map_elements": _ELEMENT_FIELDS,
    "element_changes": _ELEMENT_FIELDS
    | {"change_kind": pa.string(), "published_at": _TIMESTAMP_TYPE},
    "elevation_points": {
        "tile": pa.string(),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "elevation": pa.int32(),
        "surface": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
    },
    "rise_requests": {
        "request_id": pa.int64(),
        "area_id": pa.int64(),
        "rise_text": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "map_areas": {
        "area_id": pa.int64(),
        "area_name": pa.string(),
        "extent": pa.string(),
    }
    | dict.fromkeys(("min_lat", "max_lat", "min_lon", "max_lon"), pa.float64()),
}


def centre(q: float, r: float) -> tuple[float, float]:
    """Convert axial grid coordinates to latitude and longitude."""
    return 1.5 * CELL_SIZE * r, CELL_SIZE * math.sqrt(3) * (q + r / 2)


def key(cell: Cell) -> int:
    return cell[0] * CELL_KEY_STRIDE + cell[1]


def steps(one: Cell, other: Cell) -> int:
    dq, dr = one[0] - other[0], one[1] - other[1]
    return (abs(dq) + abs(dr) + abs(dq + dr)) // 2


def neighbours(cell: Cell) -> list[Cell]:
    return [(cell[0] + dq, cell[1] + dr) for dq, dr in NEIGHBOR_OFFSETS]


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    columns = [field.split()[0] for field in schema.split(", ")]
    rows = list(rows)
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)}),
        schema,
    )


class World:
    """Builder for the five input tables. Positions are grid coordinates; times are days since ``BASE_TIME``."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table: [] for table in _SCHEMAS}

    def point(
        self, position, elevation, surface="land", day=0.0, tile="N000E000"
    ) -> None:
        lat, lon = centre(*position) if position else (None, None)
        delivered_at = BASE_TIME + timedelta(day)
        self.rows["elevation_points"].append(
            {
                "tile": tile,
                "lat": lat,
                "lon": lon,
                "elevation": elevation,
                "surface": surface,
                "delivered_at": delivered_at,
            }
        )

    def element(
        self, element_id, position, tags, element_type="node", refs=(), version=1
    ) -> None:
        self.rows["map_elements"].append(
            _make_element(element_id, position, tags, element_type, refs, version, -1)
        )

    def change(
        self,
        element_id,
        version,
        position,
        tags,
        change_kind="modify",
        element_type="node",
        day=0.0,
        delay=0.0,
    ) -> None:
        row = _make_element(element_id, position, tags, element_type, (), version, day)
        row |= {
            "change_kind": change_kind,
            "published_at": BASE_TIME + timedelta(day + delay),
        }
        self.rows["element_changes"].append(row)

    def place(
        self,
        node_id,
        position,
        name,
        elevation,
        place_type="village",
        population="100",
        **tags,
    ) -> None:
        """Add a settlement node and, unless ``elevation`` is None, an elevation point at the same position."""
        tags |= {"name": name, "place": place_type, "population": population}
        self.element(
            node_id,
            position,
            {tag: value for tag, value in tags.items() if value is not None},
        )
        if elevation is not None:
            self.point(position, elevation)

    def city(self, node_id, position, name, elevation=50, population="1000") -> None:
        self.place(node_id, position, name, elevation, "city", population)

    def harbour(self, node_id, position) -> None:
        self.element(node_id, position, {"harbour": "yes"})

    def area(self, area_id, *bbox) -> None:
        bounds = dict(zip(("min_lat", "max_lat", "min_lon", "max_lon"), bbox))
        self.rows["map_areas"].append(
            {"area_id": area_id, "extent": "country"} | bounds
        )

    def request(self, request_id, area_id, rise_text, day=0.0) -> None:
        self.rows["rise_requests"].append(
            {
                "request_id": request_id,
                "area_id": area_id,
                "rise_text": rise_text,
                "requested_at": BASE_TIME + timedelta(day),
            }
        )

    def table(self, name: str) -> pa.Table:
        return pa.Table.from_pylist(self.rows[name], pa.schema(_SCHEMAS[name]))

    def write(self, data_dir: Path) -> str:
        data_dir.mkdir(parents=True, exist_ok=True)
        for name in self.rows:
            pq.write_table(self.table(name), data_dir / f"{name}.parquet")
        return str(data_dir)


def _make_element(element_id, position, tags, element_type, refs, version, day) -> dict:
    lat, lon = (
        (Decimal(f"{degrees:.7f}") for degrees in centre(*position))
        if position
        else (None, None)
    )
    return {
        "id": element_id,
        "type": element_type,
        "tags": None if tags is None else list(tags.items()),
        "lat": lat,
        "lon": lon,
        "nds": None if refs is None else [{"ref": ref} for ref in refs],
        "members": [],
        "changeset": 1,
        "edited_at": BASE_TIME + timedelta(day),
        "version": version,
    }


_NAMES = [
    None,
    "",
    " ",
    "Waterworld",
    "Åby",
    "Åby",
    " åby ",
    "ÅBY",
    "Aby",
    "O'Hara\\",
    "名前",
]
_POPULATIONS = [
    None,
    "",
    "0",
    "-7",
    "12.9",
    ".5",
    "5.",
    ".",
    " 40\t",
    "+3",
    "1e3",
    "1 200",
    "~500",
]
_POPULATIONS += ["2147483647", "2147483648"]
_ELEVATIONS = [None, -9999, -3, 0, 10, 11, 20, 60, 300, 9000]
_PLACE_TYPES = [
    *["city"] * 4,
    *["town", "village"] * 4,
    "halmet",
    "hamlet",
    "City",
    "town;village",
]
_RISES = [
    None,
    "",
    "0",
    "10",
    "+007",
    "-0",
    "-1",
    "129",
    "8848",
    "8849",
    " 5",
    "5\n",
    "2.5",
    "ten",
    "2147483648",
    "５",
]
# Islands are placed at the origin, where tiles meet; inside and outside each other's neighbourhood
# and maximum search distance; and on both sides of the antimeridian.
_ISLAND_CENTERS = [
    (0, 0),
    (250, -10),
    (760, 30),
    (-900, 256),
    (2600, 900),
    (9430, 0),
    (-9430, 0),
]
_ISLANDS_WITHOUT_CITIES = {(760, 30), (2600, 900), (9430, 0)}


def generate_dirty_world(seed: int) -> World:
    """Generate small, dense islands with nulls, duplicates, ties, malformed strings and out-of-order edits."""
    rng, world = random.Random(seed), World()

    def random_position(island: Cell):
        if rng.random() < 0.02:
            return None
        q, r = (
            coord + rng.randint(-6, 6) + rng.choice((-0.21, 0.03, 0.17))
            for coord in island
        )
        # Offset from the diagonal, where a position can fall exactly between two coarse cells and belong to either.
        return q, r + 0.004

    def random_tags(island: Cell):
        place_type = rng.choice(_PLACE_TYPES)
        settlement = {
            "name": (
                rng.choice(_NAMES)
                if rng.random() < 0.3
                else f"Place {rng.randrange(300)}"
            ),
            "place": (
                "town"
                if place_type == "city" and island in _ISLANDS_WITHOUT_CITIES
                else place_type
            ),
            "population": (
                rng.choice(_POPULATIONS)
                if rng.random() < 0.3
                else str(3 ** rng.randint(1, 8))
            ),
            "harbour": rng.choice(("yes", "no")) if rng.random() < 0.04 else None,
        }
        settlement = {
            tag: value for tag, value in settlement.items() if value is not None
        }
        amenity = {"amenity": rng.choice(("school", "police", "bench"))}
        return rng.choices(
            [settlement, amenity, {"harbour": "Yes"}, {}, None], [14, 4, 1, 1, 1]
        )[0]

    def random_day() -> float:
        return rng.choice((0, 91, 91 - 1e-9, 182, 274, 366, rng.uniform(0, 366)))

    island_by_node = {}
    for island in _ISLAND_CENTERS:
        for _ in range(420):
            elevation = rng.choices(_ELEVATIONS, [9, 1, 1, 2, 4, 4, 4, 9, 9, 2])[0]
            surface = rng.choices(["land", "sea", "lake", None], [12, 1, 6, 2])[0]
            world.point(
                random_position(island),
                elevation,
                surface,
                random_day(),
                f"tile {rng.randrange(3)} of {island}",
            )
        node_ids = [rng.randrange(-(10**3), 10**10) for _ in range(90)]
        for node_id in node_ids:
            island_by_node[node_id] = island
            world.element(
                node_id,
                random_position(island),
                random_tags(island),
                version=rng.choice((1, 2, 4095)),
            )
        for way_id in node_ids[:12]:
            refs = (
                rng.choices([*node_ids[:30], 404, None], k=rng.randrange(9))
                if rng.random() < 0.9
                else None
            )
            world.element(
                way_id,
                None,
                rng.choice([{"highway": "path"}] * 3 + [random_tags(island)]),
                "way",
                refs,
            )
        world.element(node_ids[0], None, random_tags(island), "relation")
    world.point(None, None, tile="without readings")

    for node_id in [*rng.sample(sorted(island_by_node), 200), *range(-2000, -1990)]:
        island = island_by_node.get(node_id, _ISLAND_CENTERS[0])
        states = [(random_position(island), random_tags(island)) for _ in range(2)]
        for version in rng.sample(
            [1, 2, 3, 4, 4095, 4096, 4097, 9000, 20000], rng.randint(1, 7)
        ):
            change_kind = rng.choices(["create", "modify", "delete"], [1, 6, 1])[0]
            element_type = "node" if rng.random() < 0.95 else "way"
            world.change(
                node_id,
                version,
                *rng.choice(states),
                change_kind,
                element_type,
                random_day(),
                rng.choice((0, 30)),
            )

    lat, lon = (float(f"{degrees:.7f}") for degrees in centre(0.03, 0.034))
    bboxes = [
        (-90, 90, -180, 180),
        (lat, 9, -30, 30),
        (-9, lat, lon, 30),
        (1, -1, 1, -1),
    ]
    bboxes += [(-math.inf, math.inf, 10, 1e9), (60, 70, 0, 5)]
    for area_id, bbox in enumerate(bboxes, start=1):
        world.area(area_id, *bbox)
    for request_id in range(120):
        world.request(
            request_id,
            rng.choice([None, 99, *range(1, 7)]),
            rng.choice(_RISES),
            random_day(),
        )

    for table, rows in world.rows.items():
        if table != "map_areas":
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return world


_EXTREME_COORDINATES = [(90, 180), (-90, -180), (-90, 180), (89.99, -179.999), (0, 0)]
_EXTREME_ELEVATIONS = [2**31 - 1, -(2**31), 8848, 8849, -10_000]
_EXTREME_VERSIONS = {3: 0, 4: -1, 9000: 2**63 - 2, 20000: 2**63 - 1}
_EXTREME_TAGS = {
    "name": [
        "x" * 50_000,
        "x" * 50_000 + "y",
        "\0",
        "a\0b",
        "\U0001f30a",
        "\uffff",
        "a\n",
    ],
    "population": [
        "1" + " 000" * 20_000,
        "0" * 30_000 + "5",
        "2147483647.9",
        "-2147483648",
        "9" * 30,
        "\x1f7",
    ],
}


def generate_extreme_world(seed: int) -> World:
    """Generate the dirty dataset with boundary values: poles, antimeridian, integer limits and very long strings."""
    world = generate_dirty_world(seed)

    def remap_id(element_id):
        candidate_ids = [
            element_id,
            2**63 - 1 - abs(element_id),
            -(2**63) + abs(element_id),
        ]
        return candidate_ids[element_id % 3]

    # Seed the RNG from each row's values so that duplicate rows stay identical after mutation.
    def mutate_point(row):
        rng = random.Random(repr(row))
        lat, lon = map(float, rng.choice(_EXTREME_COORDINATES))
        overrides = [
            {"elevation": rng.choice(_EXTREME_ELEVATIONS)},
            {"lat": lat, "lon": lon},
            {"lon": None},
        ]
        overrides += [
            {"lat": -0.0, "lon": -0.0},
            {"tile": ""},
            {"delivered_at": BASE_TIME - timedelta(20_000)},
        ]
        return row | rng.choice(overrides) if rng.random() < 0.1 else row

    def mutate_element(row):
        rng = random.Random(repr(row))
        lat, lon = (
            Decimal(f"{degrees:.7f}") for degrees in rng.choice(_EXTREME_COORDINATES)
        )
        overrides = [
            {"lat": lat, "lon": lon},
            {"lat": None},
            {"edited_at": BASE_TIME - timedelta(20_000)},
        ]
        for tag, values in _EXTREME_TAGS.items():
            overrides += [
                {
                    "tags": list(
                        (dict(row["tags"] or []) | {tag: rng.choice(values)}).items()
                    )
                }
            ] * 3
        row = row | {
            "id": remap_id(row["id"]),
            "version": _EXTREME_VERSIONS.get(row["version"], row["version"]),
            "nds": row["nds"]
            and [
                entry["ref"] and {"ref": remap_id(entry["ref"])} for entry in row["nds"]
            ],
        }
        return row | rng.choice(overrides) if rng.random() < 0.3 else row

    for table, mutate in (
        ("elevation_points", mutate_point),
        ("map_elements", mutate_element),
        ("element_changes", mutate_element),
    ):
        world.rows[table] = list(map(mutate, world.rows[table]))
    world.request(5000, 1, "0" * 50_000 + "7")
    world.area(-(2**63), -90, 91, -180, 181)
    return world
