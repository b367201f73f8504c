"""DuckDB SQL reference queries that compute the results of the incremental updates in a single batch."""

from highground.queries.terms_sql import (
    EDITED_PLACES_CTES,
    BASE_CTES,
    VERSION_CTES,
    closest_cities_sql,
)

MAP_SNAPSHOT_MERGE = f"""WITH {VERSION_CTES}
SELECT type AS element_type, id AS element_id, version, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       tags['name'] AS name, coalesce(cardinality(tags), 0)::INT AS tag_count
FROM edited_map"""

PLACE_HISTORY = f"""WITH {VERSION_CTES},
states AS (
    SELECT id, version, edited_at, deleted, if(deleted, NULL, tags['name']) AS name,
           if(deleted, NULL, tags['place']) AS kind, if(deleted, NULL, tags['population']) AS population
    FROM versions WHERE type = 'node'),
starts AS (
    FROM states WHERE id IN (SELECT id FROM states WHERE kind IS NOT NULL)
    QUALIFY [name, kind, population, deleted::TEXT]
        IS DISTINCT FROM lag([name, kind, population, deleted::TEXT]) OVER (PARTITION BY id ORDER BY version))
SELECT id AS node_id, version AS from_version, name, kind, population, deleted, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM starts"""

CELL_ELEVATION_UPSERT = f"""{BASE_CTES}
SELECT q AS cell_q, r AS cell_r, min(elevation) AS lowest_elevation,
       count(*) AS positions, max(delivered_at) AS updated_at
FROM (SELECT DISTINCT ON (lat, lon) * FROM points WHERE elevation <> -9999 ORDER BY delivered_at DESC, elevation)
GROUP BY q, r"""

PLAN_REFRESH_AFTER_EDITS = f"""{BASE_CTES}, {EDITED_PLACES_CTES},
earlier AS ({closest_cities_sql("places")}),
later AS ({closest_cities_sql("edited_places")})
SELECT place_id,
       CASE WHEN a.place_id IS NULL THEN 'added' WHEN b.place_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       a.people AS old_people, b.people AS new_people, a.city_id AS old_city_id, b.city_id AS new_city_id
FROM earlier a FULL JOIN later b USING (place_id)
WHERE status <> 'changed' OR a.people IS DISTINCT FROM b.people OR a.city_id IS DISTINCT FROM b.city_id"""
