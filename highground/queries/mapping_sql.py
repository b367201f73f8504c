"""DuckDB SQL reference implementations of the map queries."""

from highground.queries.terms_sql import PEOPLE_EXPR, BASE_CTES, inside, steps

_CELL_COLUMNS = "q AS cell_q, r AS cell_r, cq AS coarse_q, cr AS coarse_r"

NODE_CELLS = f"{BASE_CTES} SELECT id AS node_id, {_CELL_COLUMNS} FROM nodes"

HARBOUR_SITES = f"{BASE_CTES} SELECT id AS harbour_id, {_CELL_COLUMNS} FROM harbours"

POPULATED_PLACES = (
    f"{BASE_CTES} SELECT id AS place_id, name, kind, people, lat, lon FROM places"
)

NODE_TAG_COLUMNS = """
SELECT id AS node_id, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       min(tag.value) FILTER (tag.key = 'name') AS name,
       min(tag.value) FILTER (tag.key = 'place') AS place,
       min(tag.value) FILTER (tag.key = 'population') AS population,
       min(tag.value) FILTER (tag.key = 'harbour') AS harbour
FROM (SELECT id, lat, lon, unnest(map_entries(tags)) AS tag FROM map_elements WHERE type = 'node')
WHERE tag.key IN ('name', 'place', 'population', 'harbour')
GROUP BY ALL"""

TAG_KEY_USAGE = """
WITH uses AS (
    SELECT type AS element_type, tag.key AS tag_key, tag.value AS tag_value, count(DISTINCT id) AS n
    FROM (SELECT type, id, unnest(map_entries(tags)) AS tag FROM map_elements) GROUP BY ALL)
SELECT element_type, tag_key, sum(n)::BIGINT AS elements, count(*) AS distinct_values,
       first(tag_value ORDER BY n DESC, tag_value) AS top_value, max(n) AS top_count
FROM uses GROUP BY ALL"""

DUPLICATE_PLACE_NODES = f"""{BASE_CTES},
spelt AS (SELECT id, q, r, lower(trim(nfc_normalize(name), ' ')) AS spelling FROM places)
SELECT a.id AS place_id, b.id AS twin_id, {steps("a", "b")} AS distance
FROM spelt a JOIN spelt b USING (spelling) WHERE spelling <> '' AND a.id < b.id AND distance <= 2"""

INPUT_QUARANTINE = f"""
SELECT 'elevation_points' AS source_table,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN elevation IS NULL THEN 'no_elevation'
            WHEN elevation = -9999 THEN 'no_data_marker'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM elevation_points GROUP BY ALL
UNION ALL
SELECT 'map_elements',
       CASE WHEN type <> 'node' THEN 'not_node'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN tags['population'] IS NOT NULL AND ({PEOPLE_EXPR}) IS NULL THEN 'bad_population'
            ELSE 'ok' END,
       count(*)
FROM map_elements GROUP BY ALL"""

AREA_EXTRACT_EXPORT = f"""{BASE_CTES},
refs AS (SELECT id AS way_id, unnest(nds).ref AS node_id FROM map_elements WHERE type = 'way')
SELECT area_id, count(DISTINCT n.id) AS nodes, count(DISTINCT way_id) AS ways
FROM map_areas a LEFT JOIN nodes n ON {inside("n", "a")} LEFT JOIN refs ON node_id = n.id
GROUP BY area_id"""
