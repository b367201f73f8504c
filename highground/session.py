"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few megabytes of compressed points hold a million rows, so allow even small files to be split across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs rerun the same few dozen stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Metrics for staged tables arrive as listener events, which must not be dropped when a job has many tasks.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "highground", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit`` or ``settings``.

    In local mode, the number of shuffle partitions defaults to one per core unless explicitly configured.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONF, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
