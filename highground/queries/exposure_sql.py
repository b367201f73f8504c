"""DuckDB SQL equivalents of the flood exposure and evacuation load reports."""

from highground.queries.terms_sql import (
    LAND_CONDITION,
    BASE_CTES,
    VERSION_CTES,
    closest_cities_sql,
    inside,
    great_circle_km_sql,
    located_rows_sql,
    nearby,
    places_sql,
    steps,
)

FLOODED_PLACES = f"{BASE_CTES} SELECT id AS place_id, name, people AS num_evacuees, cell_floor FROM flooded"

SAFE_CITIES = f"{BASE_CTES} SELECT id AS city_id, name AS destination, population AS safe_population, cell_floor FROM safe"

FLOOD_EXPOSURE_CURVE = f"""{BASE_CTES}
SELECT rise::INT AS rise, count(*) FILTER (cell_floor <= rise) AS flooded_places,
       coalesce(sum(people) FILTER (cell_floor <= rise), 0)::BIGINT AS flooded_people,
       count(*) FILTER (kind = 'city' AND cell_floor > rise) AS safe_cities
FROM range(8849) AS rises(rise) LEFT JOIN places ON true GROUP BY rise"""

FLOOD_EXPOSURE_BY_MONTH = f"""{BASE_CTES}, {VERSION_CTES},
dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(edited_at)))::DATE AS made
    FROM (FROM versions WHERE from_snapshot
          UNION ALL BY NAME SELECT *, change_kind = 'delete' AS deleted FROM element_changes)
    WHERE type = 'node'),
ever AS (
    SELECT id FROM dated WHERE NOT deleted AND tags['place'] IN ('city', 'town', 'village', 'halmet')
      AND tags['population'] IS NOT NULL AND tags['harbour'] IS NULL),
months AS (SELECT DISTINCT made AS month FROM dated WHERE from_snapshot IS NULL AND id IN (FROM ever)),
maps AS (
    SELECT * FROM (SELECT month, unnest([false, true]) AS at_end FROM months)
    JOIN dated ON from_snapshot OR made < month OR (at_end AND made = month)
    QUALIFY row_number() OVER (PARTITION BY month, at_end, id ORDER BY version DESC, from_snapshot NULLS LAST) = 1),
wet AS (
    SELECT month, id, bool_or(at_end) AS at_end, bool_or(NOT at_end) AS at_start, min(people) FILTER (at_end) AS people
    FROM ({places_sql(f"({located_rows_sql('maps')})")}) WHERE NOT deleted AND cell_floor <= 10 GROUP BY month, id)
SELECT month, count(*) FILTER (at_end) AS flooded_places, coalesce(sum(people), 0)::BIGINT AS flooded_people,
       count(*) FILTER (NOT at_start) AS added, count(*) FILTER (NOT at_end) AS removed
FROM months LEFT JOIN wet USING (month) GROUP BY month"""

AREA_LAND_LOSS = f"""{BASE_CTES},
patches AS (
    SELECT *, radians(6371 * 0.0165) * radians(6371 * sqrt(3) * 0.011) * cos(radians(lat))
                  / count(*) OVER (PARTITION BY q, r) AS km2
    FROM (SELECT q, r, surface, elevation, least(greatest(0.0165::DOUBLE * r, -90), 90) AS lat,
                 least(greatest(sqrt(3) * 0.011 * (q + r / 2), -180), 180) AS lon
          FROM points WHERE elevation <> -9999))
SELECT area_id, sum(km2) AS land_km2, coalesce(sum(km2) FILTER (elevation <= 10), 0) AS flooded_km2,
       sum(km2 * (10::DOUBLE - elevation)) FILTER (elevation <= 10) / flooded_km2 AS mean_depth
FROM map_areas a JOIN patches p ON {inside("p", "a")} WHERE surface = 'land' GROUP BY area_id"""

AREA_FLOOD_EXPOSURE = f"""{BASE_CTES}
SELECT area_id, if(grouping(p.kind) = 1, 'all', p.kind) AS kind, count(id) AS places,
       count(*) FILTER (cell_floor <= 10) AS flooded_places,
       coalesce(sum(people) FILTER (cell_floor <= 10), 0)::BIGINT AS flooded_people
FROM map_areas a LEFT JOIN places p ON {inside("p", "a")}
GROUP BY GROUPING SETS ((area_id, p.kind), (area_id)) HAVING grouping(p.kind) = 1 OR count(id) > 0"""

PARTIAL_FLOOD_EXPOSURE = f"""{BASE_CTES}
SELECT id AS place_id, count(elevation) AS land_points, avg((elevation <= 10)::INT) AS flooded_share,
       flooded_share * people AS affected_people
FROM places LEFT JOIN (FROM points WHERE {LAND_CONDITION}) USING (q, r) GROUP BY id, people"""

NEIGHBOURHOOD_SHELTER_BALANCE = f"""{BASE_CTES}
SELECT cq AS coarse_q, cr AS coarse_r, flooded_places, evacuees,
       (SELECT count(*) FROM safe c WHERE {nearby("f", "c")}) AS safe_cities,
       (SELECT coalesce(sum(people), 0)::BIGINT FROM safe c WHERE {nearby("f", "c")}) AS residents,
       (SELECT count(*) FROM harbours h WHERE {nearby("f", "h")}) AS harbours
FROM (SELECT cq, cr, count(*) AS flooded_places, coalesce(sum(people), 0)::BIGINT AS evacuees
      FROM flooded GROUP BY ALL) f"""

MOST_BURDENED_CITIES = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY sum(people) / residents DESC, city_id)::INT AS position,
       city_id, residents, sum(people)::BIGINT AS arrivals, sum(people) / residents AS burden
FROM ({closest_cities_sql()}) WHERE people > 0 AND residents > 0 GROUP BY city_id, residents QUALIFY position <= 100"""

HARBOUR_LOAD = f"""{BASE_CTES},
ports AS (
    SELECT p.q, p.r, p.people, h.id, {steps("p", "h")} AS distance FROM flooded p JOIN harbours h ON {nearby("p", "h")}
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance, h.id) = 1),
embarking AS (FROM ports p WHERE NOT EXISTS (FROM safe c WHERE {steps("p", "c")} < distance))
SELECT id AS harbour_id, count(distance) AS places, coalesce(sum(people), 0)::DOUBLE / 4 AS passengers
FROM harbours LEFT JOIN embarking USING (id) GROUP BY id"""

EVACUATION_FLOWS = f"""{BASE_CTES}
SELECT cq AS from_q, cr AS from_r, city_cq AS to_q, city_cr AS to_r,
       count(*) AS places, sum(people)::BIGINT AS evacuees,
       sum(people::DOUBLE * distance) / sum(people) AS mean_steps, max(distance) AS max_steps
FROM ({closest_cities_sql()}) WHERE people > 0 AND city_id IS NOT NULL GROUP BY ALL"""

DESTINATION_SHIFT_BETWEEN_RISES = f"""{BASE_CTES},
low AS ({closest_cities_sql(rise=10)}),
high AS ({closest_cities_sql(rise=20)})
SELECT place_id, low.city_id AS city_at_10, high.city_id AS city_at_20,
       CASE WHEN low.place_id IS NULL THEN 'newly_flooded'
            WHEN high.city_id IS NULL THEN 'stranded'
            WHEN high.city_id = low.city_id THEN 'same'
            ELSE 'redirected' END AS status
FROM high LEFT JOIN low USING (place_id)"""

FLOODED_ROADS = f"""{BASE_CTES},
roads AS (SELECT DISTINCT id, nds FROM map_elements WHERE type = 'way' AND tags['highway'] IS NOT NULL),
stops AS (
    SELECT way_id, stop, lat, lon, coalesce(cell_floor <= 10, false) AS wet
    FROM (SELECT id AS way_id, unnest(nds).ref AS id, generate_subscripts(nds, 1) AS stop FROM roads)
    JOIN nodes USING (id) LEFT JOIN floors USING (q, r)),
segments AS (
    SELECT a.way_id, a.wet OR b.wet AS wet, {great_circle_km_sql("a", "b")} AS km
    FROM stops a JOIN stops b ON a.way_id = b.way_id AND b.stop = a.stop + 1)
SELECT way_id, count(*)::INT AS segments, (count(*) FILTER (wet))::INT AS flooded_segments,
       sum(km) AS length_km, sum(km) FILTER (wet) AS flooded_km
FROM segments GROUP BY way_id HAVING bool_or(wet)"""

FLOODED_OUTLINES = f"""{BASE_CTES},
outlines AS (
    SELECT DISTINCT id AS way_id, nds FROM map_elements
    WHERE type = 'way' AND tags['place'] IS NOT NULL AND len(nds) >= 4 AND nds[1].ref = nds[-1].ref),
rings AS (
    SELECT way_id, list({{x: lon, y: lat}} ORDER BY stop) AS ring, min(lat) AS south, max(lat) AS north
    FROM (SELECT way_id, unnest(nds).ref AS id, generate_subscripts(nds, 1) AS stop FROM outlines) JOIN nodes USING (id)
    GROUP BY way_id),
edges AS (SELECT way_id, south, north, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings),
land AS MATERIALIZED (SELECT row_number() OVER () AS point, lat, lon, elevation FROM points WHERE {LAND_CONDITION}),
inside AS (
    SELECT way_id, elevation
    FROM edges JOIN land ON lon >= least(a.x, b.x) AND lon < greatest(a.x, b.x) AND lat BETWEEN south AND north
    WHERE lat < a.y + (lon - a.x) / (b.x - a.x) * (b.y - a.y)
    GROUP BY way_id, point, elevation HAVING count(*) % 2 = 1)
SELECT way_id, count(elevation) AS land_points, count(*) FILTER (elevation <= 10) AS flooded_points,
       min(elevation) AS lowest_elevation
FROM outlines LEFT JOIN inside USING (way_id) GROUP BY way_id"""
