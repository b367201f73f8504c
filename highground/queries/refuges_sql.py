"""DuckDB SQL reference implementations of the nearest-refuge queries, using brute-force pairwise distances."""

from highground.queries.terms_sql import BASE_CTES, great_circle_km_sql, nearby, steps

_PAIRS_CTE = f"""{BASE_CTES},
pairs AS (
    SELECT p.id AS place_id, c.id AS city_id, c.name AS city,
           {steps("p", "c")} AS distance, {steps("p", "c", "c")} AS ring
    FROM flooded p LEFT JOIN safe c ON true)"""

NEAREST_SAFE_CITY = f"""{_PAIRS_CTE},
checked AS (
    SELECT *,
           bool_and(city IS NOT NULL) FILTER (ring <= 1) OVER (PARTITION BY place_id) IS NOT TRUE AS fallback
    FROM pairs)
SELECT place_id,
       first(city_id ORDER BY distance, city_id) FILTER (if(fallback, distance <= 1000, ring <= 1)) AS city_id,
       min(distance) FILTER (if(fallback, distance <= 1000, ring <= 1)) AS city_distance,
       fallback
FROM checked GROUP BY place_id, fallback"""

NEAREST_HARBOUR = f"""{BASE_CTES}
SELECT p.id AS place_id, h.id AS harbour_id, coalesce({steps("p", "h")}, -1) AS harbour_distance
FROM flooded p LEFT JOIN harbours h ON {nearby("p", "h")}
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY harbour_distance, h.id) = 1"""

NEAREST_CITY_ANYWHERE = f"""{_PAIRS_CTE}
SELECT place_id, first(city_id ORDER BY distance, city_id) AS city_id, min(distance) AS city_distance,
       min(distance) FILTER (ring <= 1) - min(distance) AS extra_steps
FROM pairs GROUP BY place_id"""

THREE_NEAREST_SAFE_CITIES = f"""{_PAIRS_CTE}
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance, city_id)::INT AS choice,
       city_id, distance AS city_distance
FROM pairs WHERE distance <= 1000 QUALIFY choice <= 3"""

EXPANDING_RING_SEARCH = f"""{_PAIRS_CTE}
SELECT place_id, if(ring = 0, 1, ring) AS ring, city_id, distance AS city_distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY greatest(pairs.ring, 1), distance, city_id) = 1"""

NEAREST_CITY_GREAT_CIRCLE = f"""{BASE_CTES}
SELECT p.id AS place_id, c.id AS city_id, {great_circle_km_sql("p", "c")} AS distance_km
FROM flooded p LEFT JOIN safe c ON true
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance_km, c.id) = 1"""

NEAREST_HIGH_GROUND = f"""{BASE_CTES},
best AS (
    SELECT p.id, min([{steps("p", "d")}, -d.cell_floor, d.q, d.r]) AS dry
    FROM flooded p JOIN floors d ON d.cell_floor > 10 AND {steps("p", "d")} <= 1000 GROUP BY p.id)
SELECT id AS place_id, dry[3] AS dry_q, dry[4] AS dry_r, -dry[2]::INT AS dry_floor, dry[1]::INT AS distance
FROM flooded LEFT JOIN best USING (id)"""

FLOODED_FACILITIES = f"""{BASE_CTES},
facilities AS (
    SELECT id, q, r, cell_floor, tags['amenity'] AS amenity FROM nodes JOIN floors USING (q, r)
    WHERE amenity IN ('hospital', 'clinic', 'school', 'shelter', 'fire_station', 'police'))
SELECT f.id AS facility_id, f.amenity, f.cell_floor, d.id AS replacement_id, {steps("f", "d")} AS distance
FROM facilities f LEFT JOIN facilities d ON d.amenity = f.amenity AND d.cell_floor > 10 AND {steps("f", "d")} <= 1000
WHERE f.cell_floor <= 10
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY distance, d.id) = 1"""
