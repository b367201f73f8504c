"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import NumericType, StructType

# Columns that the evacuation job requires from its two inputs.
JOB_ELEMENT_SCHEMA = "id bigint, type string, tags map<string,string>, lat decimal(9,7), lon decimal(10,7)"
JOB_POINT_SCHEMA = "lat double, lon double, elevation int"

MAP_ELEMENTS_SCHEMA = (
    f"{JOB_ELEMENT_SCHEMA}, nds array<struct<ref:bigint>>, "
    "members array<struct<type:string,ref:bigint,role:string>>, "
    "changeset bigint, edited_at timestamp_ltz, editor_id bigint, version bigint"
)
ELEMENT_CHANGES_SCHEMA = (
    f"{MAP_ELEMENTS_SCHEMA}, change_kind string, published_at timestamp_ltz"
)
ELEVATION_POINTS_SCHEMA = (
    f"tile string, {JOB_POINT_SCHEMA}, surface string, delivered_at timestamp_ltz"
)
RISE_REQUESTS_SCHEMA = (
    "request_id bigint, area_id bigint, rise_text string, requested_at timestamp_ltz"
)
MAP_AREAS_SCHEMA = (
    "area_id bigint, area_name string, extent string, "
    "min_lat double, max_lat double, min_lon double, max_lon double"
)


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(schema: StructType, required_ddl: str, source_name: str) -> None:
    """Validate that a schema has the required columns, reporting all mismatches in one error.

    All numeric types are treated as compatible.
    """
    actual_types = {field.name: field.dataType for field in schema}
    errors = []
    for field in StructType.fromDDL(required_ddl):
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif isinstance(actual, NumericType) and isinstance(expected, NumericType):
            continue
        elif actual.simpleString() != expected.simpleString():
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(errors)}")
