"""Base class for streaming jobs that read a file source and write to stored tables exactly once."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from highground.functions.rise import validate_rise
from highground.session import with_defaults
from highground.sources.workspace import count_paths

# Rows may arrive arbitrarily late, so no watermark can evict state. RocksDB keeps it on disk instead of the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_FILES_PER_BATCH = 1000
# Process every new file, regardless of its modification time.
_UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in ``state_dir`` and resumes from them on restart.

    A job that depends on a ``rise`` uses one subdirectory per rise to keep scenarios isolated.
    """

    input_schema: str
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, state_dir: str, rise: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = (
            state_dir if rise is None else f"{state_dir}/rise-{validate_rise(rise)}"
        )

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_name: str, df: DataFrame) -> bool:
        """Write one output micro-batch. Return False if it was already committed and ``df`` was not evaluated."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def run(
        self,
        inbox: str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
        every: str | None = None,
        only: str | None = None,
    ) -> None:
        """Process the new Parquet files under ``inbox``, then return.

        If ``every`` is a trigger interval such as ``"1 minute"``, keep polling until the query is stopped. If
        ``only`` is set, process just the files with that path prefix and leave the rest for a later run.
        """
        writer = (
            self.transform(self._arrivals(inbox, files_per_batch, only))
            .writeStream.foreachBatch(self._sink)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with with_defaults(self.spark, STATE_STORE_CONFIG):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _arrivals(
        self, inbox: str, files_per_batch: int, only: str | None
    ) -> DataFrame:
        # Spark discovers partition directories such as type=node only when recursiveFileLookup is off.
        is_partitioned = count_paths(self.spark, f"{inbox}/*=*/*") > 0
        reader = self.spark.readStream.schema(self.input_schema).options(
            basePath=inbox,
            recursiveFileLookup=not is_partitioned,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        path_glob = (
            inbox if only is None else re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", only) + "*"
        )
        df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path_glob)
        return df.select(StructType.fromDDL(self.input_schema).names)

    def _sink(self, df: DataFrame, batch_id: int) -> None:
        if not self.store(f"stream-{batch_id}", df):
            # The batch was written before a restart, but Spark updates its state store only if it is evaluated.
            df.write.format("noop").mode("overwrite").save()
