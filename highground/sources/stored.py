"""Parquet tables with exactly-once writes of named batches.

Each batch is written to its own directory and is committed once Spark writes the ``_SUCCESS`` marker.
Committed data is immutable, so a failure at any point leaves the last committed state intact, and
the cost of a write depends on the size of the batch rather than the size of the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from highground.functions.sql import named_exprs
from highground.operators.ranking import first_per_key
from highground.operators.staging import prepare_lookup
from highground.sources.batches import compute_fingerprint
from highground.sources.workspace import find_paths

MAX_RANGES = 128

_COMPACTED_BATCH = "compacted"
_SNAPSHOT_BATCH = "snapshot"
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/commit=(?P<number>\d+)/batch=(?P<batch>[^/]+))/_SUCCESS"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class StateMismatchError(ValueError):
    """Raised when existing state was built from a different input and is incompatible with the given one."""


class Commit(NamedTuple):
    """Metadata of a committed batch."""

    number: int
    batch: str
    folder: str


class BatchLog:
    """An append-only table. Concurrent writers are not supported.

    If ``clustered_by`` is set, files are sorted by that bigint column. Reads that filter with
    :func:`build_range_predicate` can then skip non-matching files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        clustered_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.clustered_by = clustered_by
        self.columns = StructType.fromDDL(schema).names

    def add(self, batch_name: str, df: DataFrame) -> bool:
        """Append a batch unless one with that name is already committed. Return whether it was written."""
        if batch_name == _COMPACTED_BATCH or not re.fullmatch(
            r"[\w-]+", batch_name, re.ASCII
        ):
            raise ValueError(f"a batch can't be named {batch_name!r}")
        commits = self._commits()
        if any(commit.batch == batch_name for commit in commits):
            return False
        self._write(commits, batch_name, df)
        return True

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot. Passing the same snapshot again is a no-op; a different one is an error."""
        batch_name = f"{_SNAPSHOT_BATCH}-{compute_fingerprint(snapshot_df)}"
        commits = self._commits()
        existing_snapshots = {
            commit.batch
            for commit in commits
            if commit.batch.startswith(_SNAPSHOT_BATCH)
        }
        if existing_snapshots - {batch_name}:
            raise StateMismatchError(
                f"{self.path} was started from another snapshot; use a new folder"
            )
        if not existing_snapshots:
            self._write(commits, batch_name, self._in_ranges(snapshot_df))

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(commit.batch == batch_name for commit in self._commits())

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def batch(self, batch_name: str) -> DataFrame:
        """Read the rows of a single batch."""
        return self._load(
            [commit for commit in self._commits() if commit.batch == batch_name]
        ).drop("commit")

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._load(self._commits()).drop("commit")

    def _commits(self) -> list[Commit]:
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            find_paths(self.spark, f"{self.path}/commit=*/batch=*/_SUCCESS"),
        )
        return sorted(
            Commit(int(marker["number"]), marker["batch"], marker["folder"])
            for marker in markers
        )

    def _write(self, commits: Sequence[Commit], batch_name: str, df: DataFrame) -> None:
        batch_path = f"{self.path}/commit={commits[-1].number + 1 if commits else 0}/batch={batch_name}"
        df = df.selectExpr(*self.columns)
        if self.clustered_by:
            df = df.sortWithinPartitions(self.clustered_by)
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            batch_path, mode="overwrite"
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition a clustered table so its files don't overlap, which is worth a shuffle on full writes."""
        return df.repartitionByRange(self.clustered_by) if self.clustered_by else df

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit int, batch string")
        if commits:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(commit.folder for commit in commits)).drop("batch")


class KeyedTable(BatchLog):
    """A merge-on-read table that applies batches as upserts, with one current row per key. Keys must not be null.

    The current row for a key is the first in ``precedence`` order, with ties going to the latest commit.
    If the schema has a ``deleted`` column, a row with it set is a tombstone that hides its key from readers.
    Tombstones are retained so that a late-arriving row of lower precedence can't restore the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 16,
        clustered_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, clustered_by)
        self.keys = keys
        self.precedence = precedence
        self.compact_after = compact_after

    def upsert(self, batch_name: str, df: DataFrame) -> bool:
        """Like :meth:`add`, but also compact once readers would merge more than ``compact_after`` batches."""
        was_written = self.add(batch_name, df)
        if len(_commits_since_compaction(self._commits())) > self.compact_after:
            self.compact()
        return was_written

    def compact(self) -> None:
        """Rewrite the current rows as a single batch that later reads start from."""
        commits = self._commits()
        if commits and commits[-1].batch != _COMPACTED_BATCH:
            self._write(
                commits,
                _COMPACTED_BATCH,
                self._in_ranges(self._current(commits, lambda df: df)),
            )

    def read(
        self, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows. ``narrow`` is applied before the merge and must keep or drop whole keys."""
        current_df = self._current(self._commits(), narrow)
        return (
            current_df.filter("NOT deleted").drop("deleted")
            if "deleted" in self.columns
            else current_df
        )

    def _current(
        self, commits: Sequence[Commit], narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        active_commits = _commits_since_compaction(commits)
        df = narrow(self._load(active_commits))
        if not active_commits or active_commits[-1].batch == _COMPACTED_BATCH:
            return df.drop("commit")
        if active_commits[0].batch != _COMPACTED_BATCH:
            return self._merged(df)
        # Compacted rows whose keys have no later updates are already current, so they skip the shuffle.
        keys = list(self.keys)
        updated_keys_df = prepare_lookup(
            df.filter(f"commit > {active_commits[0].number}").select(*keys).distinct()
        )
        unchanged_df = df.join(updated_keys_df, keys, "left_anti").select(*self.columns)
        return unchanged_df.unionByName(
            self._merged(df.join(updated_keys_df, keys, "left_semi"))
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [*self.precedence, "commit DESC"]).drop(
            "commit"
        )


def _commits_since_compaction(commits: Sequence[Commit]) -> Sequence[Commit]:
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.batch == _COMPACTED_BATCH),
            default=0,
        ) :
    ]


def build_range_predicate(ranges_df: DataFrame, column: str) -> str:
    """Build a SQL predicate on a bigint column that covers every row's inclusive ``first`` to ``last`` range.

    Unlike a join, the predicate can be pushed down to skip files and pages. It is evaluated for every scanned row,
    so a gap is excluded only if it is wider than its two adjacent ranges combined.
    """
    bound_exprs = named_exprs(first="min(first)", last="max(last)")
    min_value, max_value = ranges_df.agg(*bound_exprs).first()
    if min_value is None:
        return "false"
    ranges = (
        ranges_df.groupBy(
            *named_exprs(
                slice=f"first DIV {(max_value - min_value) // MAX_RANGES + 1}L"
            )
        )
        .agg(*bound_exprs)
        .collect()
    )
    gaps, max_end = [], min_value
    for left, right in pairwise(sorted(ranges)):
        max_end = max(max_end, left.last)
        if right.first - max_end - 1 > (left.last - left.first) + (
            right.last - right.first
        ):
            gaps.append((max_end, right.first))
    return f"{column} >= {min_value}L AND {column} <= {max_value}L AND {_outside_gaps_expr(gaps, column)}"


def _outside_gaps_expr(gaps: Sequence[tuple[int, int]], column: str) -> str:
    """Build a binary-search predicate that excludes values strictly inside any of the sorted gaps."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    (gap_start, gap_end), left_expr, right_expr = (
        gaps[mid],
        _outside_gaps_expr(gaps[:mid], column),
        _outside_gaps_expr(gaps[mid + 1 :], column),
    )
    return f"({column} <= {gap_start}L AND {left_expr} OR {column} >= {gap_end}L AND {right_expr})"


def build_key_filter(
    batch_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table clustered by ``column`` to the keys present in a staged batch."""
    keys_df = prepare_lookup(batch_df.select(column))
    range_predicate = build_range_predicate(
        keys_df.select(*named_exprs(first=column, last=column)), column
    )
    return lambda df: df.filter(range_predicate).join(keys_df, column, "left_semi")
