"""Tests that source targets match a reference allocation and that cube sampling is balanced and unbiased."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from highground.llm.corpus import read_documents
from highground.llm.mixing import (
    LANDING_PHASE_UNITS,
    run_flight_phase,
    land,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from highground.llm.queries import balanced_source_mix
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    with_conflicting_columns,
    words_in,
)
from tests.worlds import create_df


def compute_expected_allocation(sizes, weights, max_repeats=3):
    capped_targets = {}
    while True:
        remaining_budget, uncapped_sources = (
            sum(sizes.values()) - sum(capped_targets.values()),
            sizes.keys() - capped_targets.keys(),
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        sources_over_cap = {
            source
            for source, target in targets.items()
            if target > max_repeats * sizes[source]
        }
        if not sources_over_cap:
            return targets | capped_targets
        capped_targets |= {
            source: max_repeats * sizes[source] for source in sources_over_cap
        }


def assign_cyclic_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"Z": 1, "a": 30, "b": 900, "é": 90, "😀": 0, "\uffff": 40, None: 7}
    targets_df = compute_source_targets(
        create_df(spark, "source string, source_size bigint", sizes.items()), (5, 2, 1)
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        compute_expected_allocation(sizes, assign_cyclic_weights(sizes))
    )


def test_named_weights_exclude_unlisted_sources_and_respect_caps(spark):
    sizes_df = create_df(
        spark,
        "source string, source_size bigint",
        [("a", 10), (None, 100), ("unnamed", 890)],
    )
    for budget_fraction, expected in ((0.1, (30, 70, 0)), (1, (30, 300, 0))):
        targets = dict(
            compute_source_targets(sizes_df, {"a": 1, None: 1}, budget_fraction)
            .select("source", "target")
            .collect()
        )
        assert (targets["a"], targets[None], targets["unnamed"]) == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "sizes",
    [np.arange(90, 0, -1) ** 2, np.ones(90), np.zeros(90), np.r_[10**6, np.ones(89)]],
)
def test_flight_phase_preserves_count_and_size_totals_and_leaves_few_fractional_units(
    sizes,
):
    inclusion_probs = np.linspace(0, 1, 90)
    balancing_matrix = np.stack([np.ones(90), sizes])
    updated_probs = run_flight_phase(
        inclusion_probs, balancing_matrix, np.random.default_rng(1)
    )
    assert balancing_matrix @ updated_probs == pytest.approx(
        balancing_matrix @ inclusion_probs
    )
    assert (
        np.count_nonzero((updated_probs > 0) & (updated_probs < 1))
        <= LANDING_PHASE_UNITS
    )
    assert set(land(updated_probs, balancing_matrix)) == {0, 1}


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    inclusion_probs = np.linspace(0.1, 0.9, 40)
    balancing_matrix = np.stack([np.ones(40), np.arange(40, 0, -1) ** 2])
    trials = [
        run_flight_phase(inclusion_probs, balancing_matrix, np.random.default_rng(seed))
        for seed in range(600)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(inclusion_probs, abs=0.07)


def test_skewed_source_split_into_blocks_meets_count_and_size_targets(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", "hot" if n % 4 else "cold", 0)
        for n in range(3000)
    ]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_df = plan_mix(documents_df, {"hot": 2, "cold": 3}, block_units=100)
    for source_rows in group_by_source(plan_df).values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=3
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=3
        )
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
    assert_same_rows(
        plan_mix(documents_df.repartition(5), {"hot": 2, "cold": 3}, block_units=100),
        plan_df,
    )
    assert to_sorted_rows(
        plan_mix(documents_df, {"hot": 2, "cold": 3}, seed=1, block_units=100)
    ) != to_sorted_rows(plan_df)


def test_sample_corpus_mix_meets_source_targets(spark, medium_dir):
    doc_sizes = {
        row.doc_id: len(words_in(row.text))
        for row in read_documents(spark, medium_dir).collect()
    }
    rows_by_source = group_by_source(balanced_source_mix(spark, medium_dir))
    assert {
        row.doc_id: row.size
        for source_rows in rows_by_source.values()
        for row in source_rows
    } == doc_sizes
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_allocation(
        source_sizes, assign_cyclic_weights(source_sizes)
    ).items():
        assert (
            rows_by_source[source][0].source_size,
            rows_by_source[source][0].target,
        ) == pytest.approx((source_sizes[source], target))
        assert sum(row.taken for row in rows_by_source[source]) == pytest.approx(
            target, rel=0.02
        )
        assert all(row.taken <= 3 * row.size for row in rows_by_source[source])


@pytest.mark.usefixtures("without_broadcasts")
def test_mix_handles_edge_case_rows_and_preserves_schema(spark):
    rows = [(1, "a b", "en", "x", 3)] * 2 + [
        (1, "c", "en", "x", 1),
        (None, "d e f", None, None, None),
    ]
    rows += [
        (2, None, "en", "silent", 0),
        (3, "", "en", "silent", 0),
        (4, "long " * 200_000, "en", "y", 0),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "size",
        "copies",
        "unit",
        "document",
        "target",
    )
    plan_rows = plan_mix(documents_df, (5, 2, 1)).collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in plan_rows) == Counter(
        [
            (1, 2, 3),
            (1, 2, 3),
            (1, 1, 3),
            (None, 3, 3),
            (2, 0, 0),
            (3, 0, 0),
            (4, 200_000, 1),
        ]
    )
    mixed_df = mix_documents(documents_df, (5, 2, 1))
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 9, None: 3, 4: 1}


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(create_documents_df(spark, []), (1,)).isEmpty()
