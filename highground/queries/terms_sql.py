"""The library's terms in DuckDB SQL: cells, floors, places, harbours and steps.

They are worked out by other means than in the library, so that a shared mistake is unlikely.
"""


def hex_cell_sql(size: str, prefix: str) -> str:
    """Select items ``<prefix>q`` and ``<prefix>r``: the cell of ``lat`` and ``lon`` on a grid of that size."""
    q = f"((sqrt(3) * lon - lat) / 3 / {size}::DOUBLE)"
    r = f"(2 * lat / 3 / {size}::DOUBLE)"
    exact = (q, r, f"(-{q} - {r})")
    rq, rr, rs = (f"floor({axis} + 0.5)" for axis in exact)
    eq, er, es = (f"abs(floor({axis} + 0.5) - {axis})" for axis in exact)
    return f"""
        (CASE WHEN {eq} > {er} AND {eq} > {es} THEN -{rr} - {rs} ELSE {rq} END)::BIGINT AS {prefix}q,
        (CASE WHEN {er} >= {eq} AND {er} > {es} THEN -{rq} - {rs} ELSE {rr} END)::BIGINT AS {prefix}r"""


def located_rows_sql(table: str) -> str:
    """The table's located rows with their cell ``(q, r)`` and coarse cell ``(cq, cr)``."""
    return f"""
        SELECT *, {hex_cell_sql("0.011", "")}, {hex_cell_sql("3.773", "c")}
        FROM (SELECT * REPLACE (lat::DOUBLE AS lat, lon::DOUBLE AS lon) FROM {table})
        WHERE lat IS NOT NULL AND lon IS NOT NULL"""


def steps(a: str, b: str, prefix: str = "") -> str:
    """The steps between two rows' cells or, with prefix ``c``, their coarse cells."""
    dq = f"({a}.{prefix}q - {b}.{prefix}q)"
    dr = f"({a}.{prefix}r - {b}.{prefix}r)"
    return f"((abs({dq}) + abs({dr}) + abs({dq} + {dr})) // 2)::INT"


def nearby(a: str, b: str) -> str:
    """Whether two rows' coarse cells are equal or adjacent."""
    return f"({steps(a, b, 'c')} <= 1)"


def great_circle_km_sql(a: str, b: str) -> str:
    """The great-circle distance between two rows."""
    return f"""2 * 6371 * asin(sqrt(sin(radians({a}.lat - {b}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({a}.lon - {b}.lon) / 2) ** 2))"""


def inside(row: str, area: str) -> str:
    """Whether a row lies in an area's box."""
    return f"""{row}.lat >= {area}.min_lat AND {row}.lat < {area}.max_lat
        AND {row}.lon >= {area}.min_lon AND {row}.lon < {area}.max_lon"""


_POPULATION_TEXT_EXPR = "trim(tags['population'], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
PEOPLE_EXPR = f"""CASE WHEN regexp_full_match({_POPULATION_TEXT_EXPR}, '{_NUMBER_PATTERN}')
    THEN try_cast(trunc(try_cast(split_part({_POPULATION_TEXT_EXPR}, '.', 1) || '.0' AS DOUBLE)) AS INT) END"""
LAND_CONDITION = "surface = 'land' AND elevation <> -9999"


def places_sql(nodes: str) -> str:
    """The places among located nodes, with their floors."""
    return f"""
        SELECT n.*, tags['name'] AS name, tags['place'] AS kind, {PEOPLE_EXPR} AS people, f.cell_floor,
               CASE WHEN regexp_full_match({_POPULATION_TEXT_EXPR}, '{_NUMBER_PATTERN}([eE][+-]?[0-9]+)?')
                    THEN try_cast({_POPULATION_TEXT_EXPR} AS DOUBLE) END AS population
        FROM {nodes} n LEFT JOIN floors f USING (q, r)
        WHERE tags['place'] IN ('city', 'town', 'village', 'halmet')
          AND tags['population'] IS NOT NULL AND tags['harbour'] IS NULL"""


def closest_cities_sql(places: str = "places", rise: int = 10) -> str:
    """Each flooded place with its closest safe city within 1000 steps, or with nulls."""
    return f"""
        SELECT p.id AS place_id, p.people, p.cq, p.cr, c.id AS city_id, c.people AS residents,
               c.cq AS city_cq, c.cr AS city_cr, {steps("p", "c")} AS distance
        FROM {places} p
        LEFT JOIN (FROM {places} WHERE kind = 'city' AND cell_floor > {rise}) c ON {steps("p", "c")} <= 1000
        WHERE p.cell_floor <= {rise}
        QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance, c.id) = 1"""


BASE_CTES = f"""
WITH RECURSIVE
points AS ({located_rows_sql("elevation_points")}),
floors AS (SELECT q, r, min(elevation) AS cell_floor FROM points GROUP BY q, r),
nodes AS (SELECT DISTINCT ON (id) * FROM ({located_rows_sql("map_elements")}) WHERE type = 'node'),
places AS ({places_sql("nodes")}),
harbours AS (FROM nodes WHERE tags['harbour'] = 'yes'),
flooded AS (FROM places WHERE cell_floor <= 10),
safe AS (FROM places WHERE kind = 'city' AND cell_floor > 10),
adjacency AS (
    SELECT q, r, q + unnest([1, -1, 0, 0, 1, -1]) AS next_q, r + unnest([0, 0, 1, -1, -1, 1]) AS next_r FROM floors)"""


def build_version_ctes(changes: str) -> str:
    """``versions`` of all elements, and the ``edited_map`` that the given changes leave."""
    return f"""
    versions AS (
        SELECT DISTINCT ON (type, id, version) * FROM (
            SELECT *, true AS from_snapshot, false AS deleted FROM map_elements
            UNION ALL BY NAME
            SELECT *, false AS from_snapshot, change_kind = 'delete' AS deleted FROM {changes})
        ORDER BY from_snapshot DESC),
    edited_map AS (FROM (SELECT DISTINCT ON (type, id) * FROM versions ORDER BY version DESC) WHERE NOT deleted)"""


def build_edited_places_ctes(changes: str) -> str:
    """The ``edited_nodes`` and ``edited_places`` that the given changes leave."""
    return f"""{build_version_ctes(changes)},
    edited_nodes AS (FROM ({located_rows_sql("edited_map")}) WHERE type = 'node'),
    edited_places AS ({places_sql("edited_nodes")})"""


VERSION_CTES = build_version_ctes("element_changes")
EDITED_PLACES_CTES = build_edited_places_ctes("element_changes")
