"""Mix sources to target weights by balanced sampling (the cube method of Deville and Tillé, 2004).

If a source's target is 1.4 times its size, each document is included once, and a second time with probability 0.4.
Independent draws would miss the target by a few long documents. The cube method instead runs a random walk on the
inclusion probabilities, preserving the expected word and document totals, until all but a few are 0 or 1 (the
flight phase). The remaining few are rounded by exhaustive search (the landing phase).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import double, named_exprs, quoted
from highground.llm.text import word_count
from highground.operators.staging import StagingScope, prepare_lookup, stage_as_table

Weights = Mapping[str | None, float] | Sequence[float]

UNITS_PER_BLOCK = 4096
FLIGHT_PHASE_WINDOW = 64
LANDING_PHASE_UNITS = 12
PROBABILITY_TOLERANCE = 1e-9


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a ``target`` size column, given one row per ``source`` with its ``source_size``.

    A budget of ``share`` times the total size is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources by weight.

    Args:
        weights: A mapping from source to weight, where unlisted sources get zero; or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    # Water-filling: if only the preceding sources are capped, the others get `level` per unit of weight. The true
    # level is the maximum over all rows. The unpartitioned windows hold only one row per source.
    saturation_order = "ORDER BY try_divide(room, weight), source"
    capped_size = f"coalesce(sum(room) OVER ({saturation_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    uncapped_weight = f"sum(weight) OVER ({saturation_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    uncapped_weight = (
        f"greatest(weight, sum(weight) OVER () - coalesce({uncapped_weight}, 0))"
    )
    return (
        source_sizes.withColumn("weight", F.expr(_source_weight_expr(weights)))
        .withColumn("room", F.expr(f"IF(weight > 0, {max_repeats} * source_size, 0)"))
        .withColumn(
            "level",
            F.expr(
                f"try_divide({double(share)} * sum(source_size) OVER () - {capped_size}, {uncapped_weight})"
            ),
        )
        .withColumn("target", F.expr("least(room, weight * max(level) OVER ())"))
        .drop("weight", "room", "level")
    )


def _source_weight_expr(weights: Weights) -> str:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source <=> {'NULL' if source is None else quoted(source)} THEN {double(weight)}"
            for source, weight in weights.items()
        )
        return f"CASE {' '.join(cases)} ELSE 0D END"
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return f"array({', '.join(map(double, weights))})[{weight_index}]"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_units: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Compute how many whole copies of each document to sample. Sizes are in words; see :func:`compute_source_targets`.

    The plan is deterministic for the same rows and seed, regardless of partitioning or row order. Null text has
    size 0, a null source is its own source, and a source with no words contributes nothing. Duplicate rows with
    the same ``doc_id`` (including null), ``source`` and ``text`` all count toward the totals and get the same
    number of copies. Other columns are ignored, and empty input gives an empty plan.

    Returns:
        One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
        ``taken``, the number of words sampled.
    """
    units = _sample_copy_counts(
        documents, weights, share, max_repeats, seed, block_units
    )
    return units.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated according to its copy count from :func:`plan_mix`."""
    units = _sample_copy_counts(
        documents, weights, share, max_repeats, seed, UNITS_PER_BLOCK
    )
    copy_counts = units.filter("copies > 0").selectExpr(
        "struct(doc_id, source, text_hash) AS unit", "copies"
    )
    keyed_df = documents.selectExpr(
        "struct(*) AS document",
        "struct(doc_id, source, xxhash64(text) AS text_hash) AS unit",
    )
    repeated_df = keyed_df.join(prepare_lookup(copy_counts), "unit").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return repeated_df.select("document.*")


def _sample_copy_counts(
    documents: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
    block_units: int,
) -> DataFrame:
    """Sample the number of ``copies`` of each distinct document.

    The flight phase runs per source, in blocks of about ``block_units`` documents. The few documents each block
    leaves undecided are regrouped for the next pass, so a source of any size needs only one landing phase, after a
    few passes over progressively fewer rows.
    """
    if block_units < 2 * LANDING_PHASE_UNITS:
        raise ValueError(
            f"a block needs room for at least {2 * LANDING_PHASE_UNITS} documents"
        )
    doc_sizes = documents.selectExpr(
        "doc_id",
        "source",
        "xxhash64(text) AS text_hash",
        f"{word_count('text')} AS size",
    )
    with StagingScope() as staging:
        units = staging.stage(
            "units",
            doc_sizes.groupBy(*doc_sizes.columns).agg(*named_exprs(n_rows="count(*)")),
        )
        sources = units.groupBy("source").agg(
            *named_exprs(
                source_size="sum(size * n_rows)",
                blocks=f"ceil(count(*) / {block_units})",
            )
        )
        targets = compute_source_targets(
            sources, weights, share, max_repeats
        ).withColumnRenamed("source", "of_source")
        sampling_rate = "coalesce(try_divide(target, source_size), 0D)"
        pending_df = units.join(
            prepare_lookup(targets), F.expr("source <=> of_source")
        ).selectExpr(
            "* EXCEPT (of_source)",
            f"floor({sampling_rate}) AS certain",
            f"{sampling_rate} - floor({sampling_rate}) AS chance",
            f"xxhash64({int(seed)}L, doc_id, text_hash) AS draw",
        )
        pass_results = []
        while True:
            grouped = pending_df.withColumn(
                "block", F.expr("pmod(draw, blocks)")
            ).groupBy("source", "block")
            sampled_df, metrics = staging.stage_and_measure(
                f"flight-{len(pass_results)}",
                grouped.applyInArrow(_sample_block, pending_df.schema),
                undecided="count_if(chance NOT IN (0, 1))",
            )
            pass_results.append(sampled_df.filter("chance IN (0, 1)"))
            if not metrics["undecided"]:
                break
            next_block_count = F.expr(
                f"ceil(blocks * {LANDING_PHASE_UNITS} / {block_units})"
            )
            pending_df = sampled_df.filter("chance NOT IN (0, 1)").withColumn(
                "blocks", next_block_count
            )
        decided_df = reduce(DataFrame.unionByName, pass_results).withColumn(
            "copies", F.expr("CAST(certain + chance AS INT)")
        )
        return stage_as_table(decided_df.drop("certain", "chance", "draw", "blocks"))


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by(
        [("size", "descending"), ("draw", "ascending")]
    )
    row_counts, sizes = (
        block[name].to_numpy().astype(float) for name in ("n_rows", "size")
    )
    balancing_matrix = np.stack([row_counts, row_counts * sizes])
    rng = np.random.default_rng(int(block["draw"].to_numpy().view(np.uint64).sum()))
    probs = run_flight_phase(block["chance"].to_numpy(), balancing_matrix, rng)
    if block["blocks"][0].as_py() == 1:
        probs = land(probs, balancing_matrix)
    return block.set_column(
        block.schema.get_field_index("chance"), block.field("chance"), pa.array(probs)
    )


def run_flight_phase(
    probs: np.ndarray, balancing_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most ``LANDING_PHASE_UNITS`` inclusion probabilities to 0 or 1.

    Preserves ``balancing_matrix @ probs`` and the expected value of each probability. Each step perturbs the first
    undecided unit and compensates with the next few. Ordering units largest first leaves only small ones for the
    landing phase.
    """
    probs = _snap_probabilities(probs)
    pending = np.flatnonzero((probs > 0) & (probs < 1))
    window = pending[:0]
    while len(window) + len(pending) > LANDING_PHASE_UNITS:
        free_slots = FLIGHT_PHASE_WINDOW - len(window)
        window = np.concatenate([window, pending[:free_slots]])
        pending = pending[free_slots:]
        window_probs = probs[window]
        direction = _null_space_direction(balancing_matrix[:, window])
        with np.errstate(divide="ignore"):
            step_to_one, step_to_zero = (
                1 - window_probs
            ) / direction, -window_probs / direction
        max_forward = np.maximum(step_to_one, step_to_zero).min()
        max_backward = -np.minimum(step_to_one, step_to_zero).max()
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[window] = window_probs = _snap_probabilities(
            window_probs + step * direction
        )
        window = window[(window_probs > 0) & (window_probs < 1)]
    return probs


def _null_space_direction(balancing_matrix: np.ndarray) -> np.ndarray:
    """Project the standard basis vector of the first movable unit onto the null space of ``balancing_matrix``."""
    basis = np.linalg.qr(balancing_matrix.T).Q
    unit_index = np.argmax((basis**2).sum(axis=1) < 1 - 1e-6)
    direction = -(basis @ basis[unit_index])
    direction[unit_index] += 1
    return direction


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(
        probs < PROBABILITY_TOLERANCE,
        0.0,
        np.where(probs > 1 - PROBABILITY_TOLERANCE, 1.0, probs),
    )


def land(probs: np.ndarray, balancing_matrix: np.ndarray) -> np.ndarray:
    """Run the landing phase: round the remaining fractional probabilities to 0 or 1 by exhaustive search.

    Minimizes the squared error in the document and word totals, with the word error scaled by a factor of 10.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if not len(undecided):
        return probs
    candidates = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    submatrix = balancing_matrix[:, undecided]
    errors = (
        (candidates - probs[undecided])
        @ submatrix.T
        / np.maximum(submatrix.mean(axis=1), 1)
    )
    rounded = probs.copy()
    rounded[undecided] = candidates[np.argmin(((errors * (1, 10)) ** 2).sum(axis=1))]
    return rounded
