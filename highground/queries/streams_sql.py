"""DuckDB SQL reference queries that compute the final results of the streaming jobs in a single batch."""

from highground.queries.terms_sql import (
    EDITED_PLACES_CTES,
    PEOPLE_EXPR,
    BASE_CTES,
    VERSION_CTES,
    inside,
    located_rows_sql,
)

STREAM_CELL_LOWEST_ELEVATION = f"""{BASE_CTES}
SELECT q AS cell_q, r AS cell_r, min(elevation) AS cell_floor,
       count(*) AS points, max(delivered_at) AS last_delivered_at
FROM points GROUP BY q, r"""

STREAM_FLOOD_ALERTS = f"""{BASE_CTES}
SELECT id AS place_id, people, delivered_at AS first_seen_at, elevation AS first_elevation
FROM places JOIN points USING (q, r) WHERE elevation <= 10
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, elevation) = 1"""

STREAM_CURRENT_PLACES = f"""{BASE_CTES}, {EDITED_PLACES_CTES}
SELECT id AS place_id, version, name, kind, people, lat, lon FROM edited_places"""

STREAM_FLOOD_ZONE_EDITS = f"""{BASE_CTES},
edits AS (
    SELECT DISTINCT ON (id, version) * FROM ({located_rows_sql("element_changes")}) JOIN floors USING (q, r)
    WHERE type = 'node' AND change_kind <> 'delete' AND cell_floor <= 10)
SELECT to_timestamp((floor(epoch(edited_at) / 86400) - days_back) * 86400) AS window_start,
       cq AS coarse_q, cr AS coarse_r, count(*) AS edits, count(tags['place']) AS place_edits
FROM (SELECT *, unnest(range(7)) AS days_back FROM edits) GROUP BY ALL"""

STREAM_RISE_REQUEST_ANSWERS = f"""{BASE_CTES},
requests AS (
    SELECT DISTINCT request_id, area_id, try_cast(rise_text AS INT) AS rise FROM rise_requests
    WHERE regexp_full_match(rise_text, '[+-]?[0-9]+') AND rise BETWEEN 0 AND 8848
      AND area_id IN (SELECT area_id FROM map_areas)),
held AS (SELECT area_id, people, cell_floor FROM map_areas a JOIN places p ON {inside("p", "a")})
SELECT request_id, area_id, rise, count(*) FILTER (cell_floor <= rise) AS flooded_places,
       coalesce(sum(people) FILTER (cell_floor <= rise), 0)::BIGINT AS flooded_people
FROM requests LEFT JOIN held USING (area_id) GROUP BY request_id, area_id, rise"""

STREAM_POPULATION_JUMPS = f"""WITH {VERSION_CTES},
counts AS (
    SELECT id, version, edited_at, from_snapshot, {PEOPLE_EXPR} AS people
    FROM versions WHERE type = 'node' AND NOT deleted)
SELECT b.id AS node_id, b.version, b.edited_at, a.people AS old_people, b.people AS new_people
FROM counts a JOIN counts b ON a.id = b.id AND b.version - 1 = a.version
WHERE NOT b.from_snapshot AND a.people > 0 AND b.people > 0
  AND greatest(a.people, b.people) >= 5 * least(a.people, b.people)::BIGINT"""
