"""Extract places, harbours and other tagged nodes from raw map elements.

Tags are read directly from the map column, so filters run during the scan and only the filtered,
projected rows are shuffled for deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highground.functions import population
from highground.functions.sql import named_exprs, is_in, quoted
from highground.functions.unicode import normalise_unicode
from highground.operators.grids import HAS_COORDINATES
from highground.rules import STANDARD_RULES, PlanRules

# Tags used to build an evacuation plan.
PLAN_TAGS = ("name", "place", "population", "harbour")
# Values of the amenity tag that an evacuation depends on.
FACILITY_TYPES = ("hospital", "clinic", "school", "shelter", "fire_station", "police")
IS_HARBOUR = "tags['harbour'] = 'yes'"
POSITION_COLUMNS = ("CAST(lat AS DOUBLE) AS lat", "CAST(lon AS DOUBLE) AS lon")
POPULATION_EXPR = population.people("tags['population']")
PLACE_SELECT_EXPRS = (
    "tags['name'] AS name",
    "tags['place'] AS kind",
    f"{POPULATION_EXPR} AS people",
)


def is_place(rules: PlanRules = STANDARD_RULES) -> str:
    """Return a SQL predicate for inhabited places. Elements with any harbour tag, even ``no``, are excluded."""
    kind_condition = is_in("tags['place']", rules.place_kinds)
    return f"({kind_condition} AND tags['population'] IS NOT NULL AND tags['harbour'] IS NULL)"


def select_located_nodes(
    elements: DataFrame, condition: str = "true", *columns: str
) -> DataFrame:
    """Select distinct ``node_id``, ``lat``, ``lon`` and ``columns`` for nodes that have coordinates and match ``condition``."""
    nodes = elements.filter(f"type = 'node' AND {HAS_COORDINATES} AND ({condition})")
    return nodes.selectExpr("id AS node_id", *POSITION_COLUMNS, *columns).distinct()


def select_node_positions(elements: DataFrame) -> DataFrame:
    """Select ``node_id``, ``lat`` and ``lon`` for all nodes with coordinates, without deduplicating."""
    return elements.filter(f"type = 'node' AND {HAS_COORDINATES}").selectExpr(
        "id AS node_id", *POSITION_COLUMNS
    )


def places(elements: DataFrame, rules: PlanRules = STANDARD_RULES) -> DataFrame:
    """Return the inhabited places, with ``name``, ``kind`` and ``people``."""
    return select_located_nodes(elements, is_place(rules), *PLACE_SELECT_EXPRS)


def harbours(elements: DataFrame) -> DataFrame:
    """Return the harbour nodes, regardless of their other tags."""
    return select_located_nodes(elements, IS_HARBOUR)


def extract_facilities(
    elements: DataFrame, amenities: Sequence[str] = FACILITY_TYPES
) -> DataFrame:
    """Return the nodes whose ``amenity`` tag is in ``amenities``, with that tag as a column."""
    return select_located_nodes(
        elements, is_in("tags['amenity']", amenities), "tags['amenity'] AS amenity"
    )


def extract_places_and_harbours(
    elements: DataFrame, rules: PlanRules = STANDARD_RULES
) -> DataFrame:
    """Extract places and harbours in one scan. A harbour's ``kind`` is ``harbour``; ``population`` is the tag as a double."""
    return select_located_nodes(
        elements,
        f"{is_place(rules)} OR {IS_HARBOUR}",
        "tags['name'] AS name",
        f"IF({IS_HARBOUR}, 'harbour', tags['place']) AS kind",
        f"{POPULATION_EXPR} AS people",
        population.parse_decimal("tags['population']") + " AS population",
    )


def extract_tag_columns(
    elements: DataFrame, tag_keys: Sequence[str] = PLAN_TAGS
) -> DataFrame:
    """Return the nodes that have any of the given tags, with one column per tag. Coordinates may be null."""
    tag_exprs = {key: f"tags[{quoted(key)}]" for key in tag_keys}
    tagged_nodes = elements.filter(
        f"type = 'node' AND coalesce({', '.join(tag_exprs.values())}) IS NOT NULL"
    )
    columns = (f"{expr} AS `{key}`" for key, expr in tag_exprs.items())
    return tagged_nodes.selectExpr(
        "id AS node_id", *POSITION_COLUMNS, *columns
    ).distinct()


def explode_tags(elements: DataFrame) -> DataFrame:
    """Return one row per element and tag, with ``element_type``, ``id``, ``tag_key`` and ``tag_value``."""
    return elements.selectExpr(
        "type AS element_type", "id", "explode(tags) AS (tag_key, tag_value)"
    ).distinct()


def compute_tag_usage(elements: DataFrame) -> DataFrame:
    """Compute usage counts and the most frequent value for each element type and tag key."""
    return (
        explode_tags(elements)
        .groupBy("element_type", "tag_key", "tag_value")
        .agg(*named_exprs(uses="count(*)"))
        .groupBy("element_type", "tag_key")
        .agg(
            *named_exprs(
                elements="sum(uses)",
                distinct_values="count(*)",
                top_value="min(struct(-uses, tag_value)).tag_value",
                top_count="max(uses)",
            )
        )
    )


def repair_populations(
    elements: DataFrame, rules: PlanRules = STANDARD_RULES
) -> DataFrame:
    """Return each place's population as parsed by the plan (``people``) and after cleaning the text (``repaired``)."""
    raw_populations = select_located_nodes(
        elements, is_place(rules), "tags['population'] AS population_text"
    )
    return (
        raw_populations.withColumn(
            "normal", normalise_unicode("population_text", "NFKC")
        )
        .selectExpr("*", f"{population.extract_leading_number('normal')} AS figure")
        .selectExpr(
            "node_id AS place_id",
            "population_text",
            f"{population.people('population_text')} AS people",
            f"{population.parse_formatted_number('figure')} AS repaired",
        )
    )
