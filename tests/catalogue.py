"""Reference SQL for the queries that define it, keyed by query name."""

import importlib
import importlib.util

from highground.queries.catalogue import QUERIES


def _load_reference_sql(query_name: str) -> str | None:
    sql_module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(sql_module), query_name.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _load_reference_sql(name))
}
