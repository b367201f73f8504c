"""Backfill a streaming job by replaying a stored table in several micro-batches."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame

from highground.functions.sql import utc_date
from highground.sources.batches import compute_fingerprint
from highground.sources.stored import StateMismatchError
from highground.sources.workspace import count_paths, qualify_path
from highground.sources.writers import write_parquet
from highground.streaming.job import MAX_FILES_PER_BATCH, StreamJob

NUM_REPLAY_SPLITS = 3


def replay(job: StreamJob, table_path: str, time_column: str) -> DataFrame:
    """Replay the Parquet file or directory at ``table_path`` through a job, unchanged, and return the job's result.

    The job processes the first file and stops, then resumes from its checkpoint for the remaining files, as it
    would between two scheduled runs. Files processed by an earlier call are skipped.
    """
    source_dir = _prepare_source_dir(job, table_path, time_column)
    files = _list_input_files(job, source_dir)
    if files:
        job.run(source_dir, only=min(files))
        job.run(
            source_dir,
            files_per_batch=min(
                max(len(files) // (NUM_REPLAY_SPLITS - 1), 1), MAX_FILES_PER_BATCH
            ),
        )
    return job.result()


def _list_input_files(job: StreamJob, table_path: str) -> list[str]:
    return [
        unquote(file)
        for file in job.spark.read.schema(job.input_schema)
        .parquet(table_path)
        .inputFiles()
    ]


def _prepare_source_dir(job: StreamJob, table_path: str, time_column: str) -> str:
    """Return a source directory for the table.

    A directory is used as is. A stream can't monitor a single file, so one is split on first use into
    partitions based on the month of ``time_column``.
    """
    spark, table_path = job.spark, qualify_path(job.spark, table_path)
    if [
        qualify_path(spark, file) for file in _list_input_files(job, table_path)[:1]
    ] != [table_path]:
        return table_path
    df = spark.read.schema(job.input_schema).parquet(table_path)
    source_dir = f"{job.folder}/deliveries/{hashlib.sha256(table_path.encode()).hexdigest()[:20]}"
    if not count_paths(spark, f"{source_dir}/_SUCCESS"):
        partition_expr = f"(month({utc_date(time_column)}) - 1) * {NUM_REPLAY_SPLITS} DIV 12 AS delivery"
        write_parquet(df.selectExpr("*", partition_expr), source_dir, ["delivery"])
    elif compute_fingerprint(df) != compute_fingerprint(
        spark.read.schema(job.input_schema).parquet(source_dir).drop("delivery")
    ):
        raise StateMismatchError(
            f"{table_path} has changed since {job.folder} took it in; deliver new rows as new files"
        )
    return source_dir
