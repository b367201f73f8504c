"""Validate planner requests with the same rules that the job's entry point applies to its argument."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.rise import argument_rise_expr, argument_status_expr


def validate_arguments(requests: DataFrame) -> DataFrame:
    """Add the validation ``status`` of each ``rise_text`` and the ``rise`` the job would run with, if any."""
    with_status = requests.selectExpr(
        "*", f"{argument_status_expr('rise_text')} AS status"
    )
    return with_status.selectExpr(
        "*", f"{argument_rise_expr('rise_text', 'status')} AS rise"
    )
