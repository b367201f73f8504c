"""DuckDB reference SQL for the connectivity queries, using recursive CTEs that advance one cell per iteration."""

from highground.queries.terms_sql import BASE_CTES


def _label_propagation_sql(
    cells_sql: str, initial_label: str, candidate_label: str
) -> str:
    """Build the CTEs for minimum label propagation, with the result in ``labels``.

    Cells start with ``initial_label`` and propagate ``candidate_label`` to their neighbours, which keep the minimum.
    """
    return f"""{BASE_CTES},
    ground AS (
        SELECT q, r, min(elevation) AS cell_floor, bool_or(surface = 'sea') AS sea, bool_or(surface = 'land') AS land
        FROM points GROUP BY q, r),
    cells AS MATERIALIZED ({cells_sql}),
    moves AS MATERIALIZED (SELECT a.*, cell_floor FROM adjacency a JOIN cells c ON c.q = next_q AND c.r = next_r),
    labels(q, r, label) USING KEY (q, r) AS (
        SELECT q, r, {initial_label} AS label FROM cells WHERE label IS NOT NULL
        UNION ALL
        SELECT next_q, next_r, min({candidate_label})
        FROM labels here JOIN moves USING (q, r)
        LEFT JOIN recurring.labels there ON there.q = next_q AND there.r = next_r
        WHERE there.label IS NULL OR {candidate_label} < there.label GROUP BY ALL)"""


SEA_CONNECTED_FLOODING = f"""{_label_propagation_sql("FROM ground WHERE cell_floor <= 10", "if(sea, 0, NULL)", "here.label + 1")}
SELECT id AS place_id, label IS NOT NULL AS reached, label AS hops FROM flooded LEFT JOIN labels USING (q, r)"""

FLOOD_ZONES = f"""{_label_propagation_sql("FROM ground WHERE cell_floor <= 10", "[q, r]", "here.label")}
SELECT label[1] AS zone_q, label[2] AS zone_r, count(DISTINCT (q, r)) AS cells, min(cells.cell_floor) AS lowest_floor,
       count(id) AS places, coalesce(sum(people), 0)::BIGINT AS evacuees
FROM cells JOIN labels USING (q, r) LEFT JOIN places USING (q, r) GROUP BY label"""

_ONSET_LABELS_CTE = _label_propagation_sql(
    "FROM ground WHERE cell_floor IS NOT NULL",
    "if(sea, cell_floor, NULL)",
    "greatest(here.label, cell_floor)",
)
FLOOD_ONSET_RISE = f"""{_ONSET_LABELS_CTE}
SELECT id AS place_id, cell_floor, if(label < 0, 0, label) AS onset_rise
FROM places LEFT JOIN labels USING (q, r) WHERE cell_floor IS NOT NULL"""

CUT_OFF_PLACES = f"""{_label_propagation_sql("FROM ground WHERE cell_floor > 10", "[q, r]", "here.label")}
SELECT id AS place_id, people, label[1] AS island_q, label[2] AS island_r, island_cells
FROM places JOIN (SELECT *, count(*) OVER (PARTITION BY label) AS island_cells FROM labels) USING (q, r)
QUALIFY NOT bool_or(kind = 'city') OVER (PARTITION BY label)"""

_PASSABLE_CELLS_SQL = """
    SELECT * FROM ground LEFT JOIN (SELECT q, r, min(id) AS city FROM safe GROUP BY ALL) USING (q, r)
    WHERE land OR city IS NOT NULL OR (q, r) IN (SELECT (q, r) FROM flooded)"""
_ROUTE_LABELS_CTE = _label_propagation_sql(
    _PASSABLE_CELLS_SQL,
    "if(city IS NULL, NULL, [0, city])",
    "[here.label[1] + 1, here.label[2]]",
)
OVERLAND_ROUTE_TO_SAFETY = f"""{_ROUTE_LABELS_CTE}
SELECT id AS place_id, label[2] AS city_id, label[1]::INT AS moves FROM flooded LEFT JOIN labels USING (q, r)"""
