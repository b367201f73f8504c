"""Version history of map elements, built from the snapshot and the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from highground.functions.sql import named_exprs, utc_date, utc_midnight
from highground.operators.ranking import first_per_key
from highground.operators.staging import prepare_lookup

# Sort order that puts an element's current state first: highest version, with ties going to the snapshot.
LATEST_FIRST_ORDER = ("version DESC", "from_snapshot DESC")
# Tags tracked in the settlement history, keyed by output column.
HISTORY_TAGS = {"name": "name", "kind": "place", "population": "population"}
VERSIONS_PER_SPAN = 4096


class AsOfDateError(ValueError):
    """Raised when the map can't be reconstructed as of the requested date."""


def get_snapshot_versions(elements: DataFrame) -> DataFrame:
    """Return the snapshot rows with ``from_snapshot`` and ``deleted`` flags added."""
    return elements.selectExpr("*", "true AS from_snapshot", "false AS deleted")


def get_feed_versions(changes: DataFrame) -> DataFrame:
    """Return the change feed rows in the schema of :func:`get_snapshot_versions`."""
    return changes.selectExpr(
        "* EXCEPT (change_kind, published_at)",
        "false AS from_snapshot",
        "change_kind = 'delete' AS deleted",
    )


def get_node_versions(
    elements: DataFrame, changes: DataFrame, ever: str | None = None
) -> DataFrame:
    """Union the node versions of both tables, optionally only for nodes with a non-deleted version matching ``ever``."""
    versions_df = (
        get_snapshot_versions(elements)
        .unionByName(get_feed_versions(changes))
        .filter("type = 'node'")
    )
    return (
        _filter_to_nodes(versions_df, versions_df.filter(f"NOT deleted AND ({ever})"))
        if ever
        else versions_df
    )


def edited_nodes(elements: DataFrame, changes: DataFrame, ever: str) -> DataFrame:
    """Return the latest version of each non-deleted node that matches, or once matched, the predicate ``ever``."""
    return first_per_key(
        get_node_versions(elements, changes, ever), ["id"], LATEST_FIRST_ORDER
    ).filter("NOT deleted")


def get_nodes_as_of(
    elements: DataFrame, changes: DataFrame, as_of_date: date, ever: str
) -> DataFrame:
    """Return the result of :func:`edited_nodes` as of the start of a UTC day.

    The snapshot doesn't retain superseded versions, so a date that isn't after all of its edits
    raises :class:`AsOfDateError`.
    """
    later_edits_df = elements.filter(f"edited_at >= {utc_midnight(as_of_date)}")
    if (
        last_edit_date := later_edits_df.agg(
            *named_exprs(last=utc_date("max(edited_at)"))
        )
        .first()
        .last
    ):
        raise AsOfDateError(
            f"the snapshot holds edits up to {last_edit_date}, so it can't show the map as of {as_of_date}"
        )
    return edited_nodes(
        elements, changes.filter(f"edited_at < {utc_midnight(as_of_date)}"), ever
    )


def build_settlement_history(elements: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of versions with the same name, kind and population.

    A settlement is a node with a place tag in any version. A feed row doesn't count if the snapshot
    has a row for the same version, which takes precedence.
    """
    tag_exprs = ", ".join(
        f"IF(deleted, NULL, tags['{key}']) AS {column}"
        for column, key in HISTORY_TAGS.items()
    )
    versions_df = get_node_versions(elements, changes).selectExpr(
        "id",
        "version",
        "from_snapshot",
        "edited_at",
        f"struct({tag_exprs}, deleted) AS state",
    )
    kind_flags_df = versions_df.groupBy("id", "version").agg(
        *named_exprs(has_kind="max_by(state.kind IS NOT NULL, from_snapshot)")
    )
    states_df = first_per_key(
        _filter_to_nodes(versions_df, kind_flags_df.filter("has_kind")),
        ["id", "version"],
        ["from_snapshot DESC"],
    )
    return _collapse_unchanged_states(states_df).selectExpr(
        "id AS node_id",
        "start.version AS from_version",
        "state.*",
        "start.edited_at AS valid_from",
        "valid_to",
    )


def _filter_to_nodes(versions: DataFrame, nodes: DataFrame) -> DataFrame:
    return versions.join(
        prepare_lookup(nodes.select("id").distinct()), "id", "left_semi"
    )


def _collapse_unchanged_states(states: DataFrame) -> DataFrame:
    """Collapse each run of equal ``state`` into one row with its ``start`` (version and time) and ``valid_to``.

    ``valid_to`` is the start time of the next run. To avoid skew from heavily edited nodes, runs are first
    detected within spans of version numbers, and only each span's first and last run are merged across spans.
    An interior run is already complete, so it gets its own partition in the second window.
    """
    span_window = "(PARTITION BY id, span ORDER BY version)"
    cross_span_window = "(PARTITION BY id, inner_run ORDER BY version)"
    return (
        states.selectExpr("*", f"version DIV {VERSIONS_PER_SPAN} AS span")
        .selectExpr("*", f"lag(state) OVER {span_window} AS previous")
        .filter("NOT state <=> previous")
        .selectExpr("*", f"lead(edited_at) OVER {span_window} AS ended_at")
        .selectExpr(
            "*", "IF(previous IS NULL OR ended_at IS NULL, NULL, version) AS inner_run"
        )
        .selectExpr(
            "* EXCEPT (ended_at)",
            f"NOT state <=> lag(state) OVER {cross_span_window} OR previous IS NOT NULL AS starts",
            f"NOT state <=> lead(state) OVER {cross_span_window} OR ended_at IS NOT NULL AS ends",
            f"coalesce(ended_at, lead(edited_at) OVER {cross_span_window}) AS valid_to",
        )
        .selectExpr(
            "*",
            f"max(IF(starts, struct(version, edited_at), NULL)) OVER {cross_span_window} AS start",
        )
        .filter("ends")
    )
