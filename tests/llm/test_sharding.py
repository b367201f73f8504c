"""Test Hilbert curve indexing, range partitioning and shard assignment."""

import itertools
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from highground.llm.corpus import read_documents
from highground.llm.ordering import compute_range_partitions
from highground.llm.queries import hilbert_shards
from highground.llm.sharding import (
    assign_shards,
    compute_file_stats,
    hilbert_index,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    with_conflicting_columns,
)
from tests.worlds import create_df


def assert_balanced_contiguous_shards(sharded_df, n_shards):
    rows = sorted(sharded_df.select("shard", "slot", "curve_index").collect())
    counts = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(n_shards)]) <= 1
    assert all(
        row.curve_index <= next_row.curve_index for row, next_row in zip(rows, rows[1:])
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_range_partitions_have_exact_offsets_and_colocate_equal_values(spark):
    values = [None] * 2 + [5] * 6 + list(range(10, 22))
    df = create_df(spark, "value bigint", [(value,) for value in values])
    partitions = compute_range_partitions(df.repartition(3), F.col("value"), 5)
    assert (partitions.firsts, partitions.rows_before, partitions.n_rows) == (
        [None, 10, 14, 18],
        [0, 8, 12, 16],
        20,
    )
    assert dict(df.groupBy(partitions.number_of(F.col("value"))).count().collect()) == {
        0: 8,
        1: 4,
        2: 4,
        3: 4,
    }
    partitions = compute_range_partitions(
        df, F.col("value"), 2, weight="IF(value = 21, 19, 1)"
    )
    assert (partitions.firsts, partitions.rows_before, partitions.weight_before) == (
        [None, 21],
        [0, 19],
        [0, 19],
    )


def test_filter_on_any_dimension_skips_most_files(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "16"})
    documents_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "exp(id % 64) AS score",
        "date_add(DATE '2024-01-01', int(id DIV 64)) AS day",
    )
    written_df = write_shards(
        assign_shards(documents_df, ["score", "day"], 16), str(tmp_path / "shards")
    )
    assert_balanced_contiguous_shards(written_df, 16)
    file_stats = compute_file_stats(written_df, ["score", "day"]).collect()
    for column, value in (("score", np.exp(20)), ("day", date(2024, 2, 10))):
        assert (
            sum(
                stats.n_rows
                for stats in file_stats
                if stats[column].min <= value <= stats[column].max
            )
            == 4096 / 4
        )


def test_edge_case_rows_are_all_sharded_regardless_of_partitioning(spark):
    rows = [(n, "same cell", "en", "hot", 9) for n in range(40)] + [
        (1, "same cell", "en", "hot", 9)
    ] * 9
    rows += [
        (None, None, None, None, None),
        (1, "x" * 10**6, "", "é", -1),
        (None, "", "de", None, 2**63 - 1),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "shard",
        "slot",
        "curve_index",
        "value",
        "weight",
    )
    sharded_df = assign_shards(documents_df, ["source", "n_chars"], 7)
    assert_balanced_contiguous_shards(sharded_df, 7)
    assert_same_rows(sharded_df.select(documents_df.columns[:5]), rows)
    assert_same_rows(
        assign_shards(documents_df.repartition(3), ["source", "n_chars"], 7), sharded_df
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    written_df = write_shards(
        assign_shards(create_documents_df(spark, ["x"] * n_rows), ["lang"], 8),
        str(tmp_path / "shards"),
    )
    assert written_df.count() == n_rows
    assert_balanced_contiguous_shards(written_df, 8)


def test_sample_corpus_is_sharded_without_data_loss(spark, small_dir):
    manifest_df = hilbert_shards(spark, small_dir)
    assert_balanced_contiguous_shards(manifest_df, 8)
    expected_df = read_documents(spark, small_dir).selectExpr(
        "doc_id", "octet_length(text) + 1", "crc32(text)"
    )
    assert_same_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected_df)
