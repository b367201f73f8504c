"""Tests that near-duplicate groups match an all-pairs comparison and that the similarity sketch meets its guarantees."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from highground.llm.components import connected_components
from highground.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from highground.llm.queries import near_duplicate_components
from highground.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from highground.llm.shingles import EMPTY_BIN, compute_similarity_sketch
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_in,
)
from tests.worlds import create_df


def compute_expected_groups(texts, shingle_size):
    word_lists = [
        words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def edited(text, rng, n_edits, choices=10**9):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(0, len(words), 7)] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 50, 5000])
def test_sketch_has_no_empty_bins_and_union_is_elementwise_minimum(size):
    left, right = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    assert EMPTY_BIN not in compute_similarity_sketch(left, 240)
    assert np.array_equal(
        compute_similarity_sketch(np.union1d(left, right), 240),
        np.minimum(
            compute_similarity_sketch(left, 240), compute_similarity_sketch(right, 240)
        ),
    )


@pytest.mark.parametrize("size", [10, 2000])
def test_sketch_estimates_jaccard_similarity_at_least_as_accurately_as_minhash(size):
    shingles = np.random.default_rng(size).integers(
        2**64, size=(300, size), dtype=np.uint64
    )
    estimates = [
        np.mean(
            compute_similarity_sketch(row[size // 10 :], 240)
            == compute_similarity_sketch(row[: -size // 10], 240)
        )
        for row in shingles
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) < 1.1 * np.sqrt(0.8 * 0.2 / 240)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((n, 5000) for n in range(100, 1100)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in (*range(101, 1100), 5000)),
        (-1, -2),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "doc_id bigint, other_id bigint", edges)),
        expected,
    )


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    overlapping_texts = [
        " ".join(words[start : start + 91]) for start in (0, 10, 20, 31)
    ]
    long_text = prose(9, 100_000)
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nwords",
        "É x",
        "é x",
        long_text,
        f"{long_text} and a tail",
    ]
    expected = compute_expected_groups(texts, 2)
    assert [row[2] for row in expected[:4]] == [0, 0, 0, 3]
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), NearDuplicateConfig(shingle_words=2)
        ),
        expected,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_large_buckets_into_blocks_preserves_groups(spark):
    rng = random.Random(3)
    original = prose(1, 120)
    shared_prefix = prose(2, 100)
    outliers = [edited(original, rng, 4) for _ in range(25)]
    texts = [original] * 40 + [
        edited(original, rng, rng.randint(1, 4), choices=2) for _ in range(150)
    ]
    texts += outliers + [edited(outlier, rng, 1) for outlier in outliers]
    texts += [
        f"{shared_prefix} {prose(n, rng.choice((10, 40)))}" for n in range(100, 180)
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), NearDuplicateConfig(block_documents=8)
    )
    assert_same_rows(groups_df, compute_expected_groups(texts, 5))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "same"),
        (3, "Same"),
        (3, "Same"),
        (None, "same"),
        (None, "same"),
        (7, None),
        (8, None),
    ]
    rows += [(9, "b"), (9, "a"), (10, "b")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "count", "document", "rank", "leader"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        (3, "Same"),
        (None, "same"),
        (None, "same"),
        (7, None),
        (8, None),
        (9, "a"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_components_match_all_pairs_sql_reference(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(near_duplicate_components(spark, medium_dir), expected)
