"""DuckDB SQL equivalents of the evacuation plan and its variants."""

from highground.queries.terms_sql import (
    PEOPLE_EXPR,
    BASE_CTES,
    inside,
    nearby,
    build_edited_places_ctes,
    steps,
)


def _plan_ctes(
    runs_sql: str,
    base_ctes: str = BASE_CTES,
    places_table: str = "places",
    nodes_table: str = "nodes",
) -> str:
    """Build the standard plan's CTEs for each row of ``runs_sql``: a ``run`` ID, ``rise`` and bounding box."""
    return f"""{base_ctes},
    runs AS ({runs_sql}),
    held AS (SELECT run, rise, p.* FROM runs a JOIN {places_table} p ON {inside("p", "a")}),
    wet AS (FROM held WHERE cell_floor <= rise),
    dry AS (FROM held WHERE cell_floor > rise AND kind = 'city'),
    ports AS (SELECT run, h.* FROM runs a JOIN {nodes_table} h ON {inside("h", "a")} WHERE tags['harbour'] = 'yes'),
    pairs AS (
        SELECT run, p.id AS place_id, p.name AS place, p.people, c.id AS city_id, c.name AS city, c.population,
               {steps("p", "c")} AS city_distance, {nearby("p", "c")} AS near
        FROM wet p JOIN dry c USING (run)),
    candidates AS (
        FROM pairs
        QUALIFY CASE WHEN bool_and(city IS NOT NULL) FILTER (near) OVER (PARTITION BY run, place_id)
                     THEN near ELSE city_distance <= 1000 END),
    survivors AS (
        FROM candidates WHERE place IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run, place ORDER BY city_distance, place_id, city_id) = 1),
    to_sea AS (
        SELECT p.run, p.name AS place, min(coalesce({steps("p", "h")}, -1)) AS harbour_distance
        FROM wet p LEFT JOIN ports h ON p.run = h.run AND {nearby("p", "h")} GROUP BY ALL),
    leaving AS (SELECT *, harbour_distance <= city_distance AS sails FROM survivors JOIN to_sea USING (run, place)),
    moves AS (
        SELECT run, place, people::DOUBLE * if(sails, 0.75, 1) AS num_evacuees, city AS destination, population
        FROM leaving
        UNION ALL
        SELECT run, place, people::DOUBLE * 0.25, 'Waterworld', if(population IS NULL, NULL, 0)
        FROM leaving WHERE sails),
    populations AS (
        SELECT destination, avg(population) AS old_population, avg(population) + sum(num_evacuees) AS new_population
        FROM moves GROUP BY destination)"""


def _global_runs_sql(*rises: int) -> str:
    return f"""SELECT rise AS run, rise, -99 AS min_lat, 99 AS max_lat, -199 AS min_lon, 199 AS max_lon
               FROM unnest({list(rises)}) AS listed(rise)"""


EVACUATION_PLAN = f"{_plan_ctes(_global_runs_sql(10))} SELECT place, num_evacuees, destination FROM moves"

DESTINATION_POPULATION_CHANGE = (
    f"{_plan_ctes(_global_runs_sql(10))} SELECT * FROM populations"
)

TOTAL_EVACUEES = f"{_plan_ctes(_global_runs_sql(10))} SELECT sum(people)::DOUBLE AS total_evacuees FROM survivors"

_MIDYEAR_PLACES_CTES = build_edited_places_ctes(
    "(FROM element_changes WHERE edited_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"
)
EVACUATION_PLAN_AS_OF = f"""{_plan_ctes(_global_runs_sql(10), f"{BASE_CTES}, {_MIDYEAR_PLACES_CTES}", "edited_places", "edited_nodes")}
SELECT place, num_evacuees, destination FROM moves"""

EVACUATION_JOB_RERUN = f"""{_plan_ctes(_global_runs_sql(50))}
SELECT 'plan' AS dataset, place, destination, num_evacuees FROM moves
UNION ALL BY NAME
SELECT 'population' AS dataset, * FROM populations"""

EVACUATION_SCENARIO_SWEEP = f"""{_plan_ctes(_global_runs_sql(0, 1, 2, 5, 10, 20, 50, 96))}
SELECT run AS rise, place, num_evacuees, destination FROM moves"""

REGIONAL_EVACUATION_RUNS = f"""{_plan_ctes("SELECT area_id AS run, 10 AS rise, * FROM map_areas")}
SELECT run AS area_id, place, num_evacuees, destination FROM moves"""

CITY_AND_HARBOUR_DISTANCES = f"""{_plan_ctes(_global_runs_sql(10))}
SELECT place, place_id, people, city_id, city_distance, harbour_distance FROM leaving"""

PLACES_LEFT_OUT_OF_PLAN = f"""{_plan_ctes(_global_runs_sql(10))}
SELECT id AS place_id, name, people,
       CASE WHEN cell_floor IS NULL THEN 'no_elevation'
            WHEN name IS NULL THEN 'unnamed'
            WHEN id NOT IN (SELECT place_id FROM pairs WHERE city_distance <= 1000) THEN 'no_city'
            ELSE 'same_name' END AS reason
FROM places WHERE coalesce(cell_floor <= 10, true) AND id NOT IN (SELECT place_id FROM survivors)"""

EVACUATION_PLAN_INTENDED_RULES = f"""{BASE_CTES},
settlements AS (
    SELECT *, {PEOPLE_EXPR} AS people FROM nodes JOIN floors USING (q, r)
    WHERE tags['place'] IN ('city', 'town', 'village', 'hamlet')
      AND tags['population'] IS NOT NULL AND tags['harbour'] IS NULL),
chosen AS (
    SELECT p.*, c.id AS city_id, {steps("p", "c")} AS distance
    FROM settlements p JOIN settlements c ON {steps("p", "c")} <= 1000
    WHERE p.cell_floor <= 10 AND c.cell_floor > 10 AND c.tags['place'] = 'city'
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {nearby("p", "c")} DESC, distance, c.id) = 1),
leaving AS (
    SELECT id, city_id, people::DOUBLE AS people,
           EXISTS (FROM harbours h WHERE {nearby("p", "h")} AND {steps("p", "h")} <= distance) AS sails
    FROM chosen p)
SELECT id AS place_id, 'city' AS route, city_id, people * if(sails, 0.75, 1) AS num_evacuees FROM leaving
UNION ALL
SELECT id, 'harbour', NULL, people * 0.25 FROM leaving WHERE sails"""

RISE_ARGUMENT_CHECK = r"""
WITH parsed AS (
    SELECT DISTINCT request_id, rise_text,
           regexp_replace(rise_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
           CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN try_cast(trimmed AS INT) END AS number
    FROM rise_requests)
SELECT request_id,
       CASE WHEN rise_text IS NULL THEN 'missing'
            WHEN number IS NULL THEN 'not_integer'
            WHEN trimmed <> rise_text THEN 'padded'
            WHEN number < 0 OR number > 8848 THEN 'out_of_range'
            ELSE 'valid' END AS status,
       CASE status WHEN 'valid' THEN number WHEN 'not_integer' THEN 0 END AS rise
FROM parsed"""
