"""DuckDB SQL equivalents of the elevation queries."""

from highground.queries.terms_sql import LAND_CONDITION, BASE_CTES, hex_cell_sql

CELL_LOWEST_ELEVATION = (
    f"{BASE_CTES} SELECT q AS cell_q, r AS cell_r, cell_floor FROM floors"
)

LOWEST_POINT_PER_CELL = f"""{BASE_CTES}
SELECT q AS cell_q, r AS cell_r, elevation, lat, lon, delivered_at FROM points WHERE elevation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q, r ORDER BY elevation, delivered_at, lat, lon) = 1"""

POINT_HEIGHT_ABOVE_FLOOR = f"""{BASE_CTES}
SELECT tile, count(*) AS points, avg(elevation::BIGINT - cell_floor) AS mean_height,
       max(elevation::BIGINT - cell_floor) AS max_height,
       count(*) FILTER (elevation > 10 AND cell_floor <= 10) AS dry_in_flooded_cell
FROM points JOIN floors USING (q, r) WHERE elevation IS NOT NULL GROUP BY tile"""

LOWEST_ELEVATION_BY_PLACE_NAME = f"""{BASE_CTES}
SELECT name, count(DISTINCT id) AS places, min(elevation) AS lowest_elevation
FROM places JOIN points USING (q, r) GROUP BY name"""

BUCKETED_PLACE_ELEVATION = f"""{BASE_CTES}
SELECT id AS place_id, name, kind, q AS cell_q, r AS cell_r, cell_floor FROM places WHERE cell_floor IS NOT NULL"""

TILE_QUALITY_REPORT = """
SELECT tile, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(DISTINCT delivered_at) AS deliveries,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS unlocated, count(*) - count(height) AS voids,
       min(height) AS min_elevation, median(height::DOUBLE) AS median_elevation, max(height) AS max_elevation
FROM (SELECT *, nullif(elevation, -9999) AS height, count(*) AS copies FROM elevation_points GROUP BY ALL)
GROUP BY tile"""

ELEVATION_PITS = f"""{BASE_CTES},
sunken AS (
    SELECT f.q, f.r, f.cell_floor, min(n.cell_floor) AS rim
    FROM floors f JOIN adjacency USING (q, r) JOIN floors n ON n.q = next_q AND n.r = next_r
    GROUP BY ALL HAVING count(n.cell_floor) >= 3 AND rim::BIGINT - f.cell_floor >= 50)
SELECT q AS cell_q, r AS cell_r, s.cell_floor, rim,
       count(id) FILTER (s.cell_floor <= 10 AND rim > 10) AS doubtful_places
FROM sunken s LEFT JOIN places USING (q, r) GROUP BY ALL"""

PLACE_OWN_ELEVATION = f"""{BASE_CTES},
samples AS (
    SELECT p.id, elevation, sqrt((p.lat - s.lat) ** 2 + (p.lon - s.lon) ** 2) AS distance
    FROM (SELECT *, unnest(range(q - 2, q + 3)) AS around FROM places) p
    JOIN points s ON s.q = around AND abs(s.r - p.r) <= 2 WHERE elevation <> -9999),
own AS (
    SELECT id, first(elevation ORDER BY distance, elevation) AS own_elevation
    FROM samples WHERE distance <= 0.01 GROUP BY id)
SELECT id AS place_id, own_elevation, cell_floor, (own_elevation <= 10) <> (cell_floor <= 10) AS verdict_differs
FROM places LEFT JOIN own USING (id)"""

FLOOD_MAP_PYRAMID = f"""
SELECT factor, {hex_cell_sql("(0.011 * factor)", "cell_")},
       count(*) AS points, count(*) FILTER (elevation <= 10) AS flooded_points,
       min(elevation) AS min_elevation, avg(elevation) AS mean_elevation, max(elevation) AS max_elevation
FROM (SELECT *, unnest([1, 7, 49, 343]) AS factor FROM elevation_points)
WHERE {LAND_CONDITION} AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""
