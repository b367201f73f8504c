"""End-to-end tests for the four-stage corpus pipeline. The low-quality and duplicate documents are synthetic."""

from collections import Counter

import corpus_pipeline
from highground.operators.staging import stage_as_table
from tests.compare import assert_same_rows
from tests.llm.test_bpe import compute_expected_digests
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.worlds import create_df


def test_each_stage_processes_previous_stage_output(spark, word_path):
    clean_rows = [(n, prose(n), "en", ("a", "b", None)[n % 3], None) for n in range(90)]
    clean_rows += [
        (90, prose(90, 50_000), None, "c", 0),
        (None, prose(91), "en", "a", 0),
    ]
    duplicate_rows = [
        (100, prose(1), "en", "b", 0),
        (101, prose(2) + " More.", "en", "a", 0),
        clean_rows[3],
    ]
    low_quality_rows = [
        (200, None, None, None, None),
        (201, "", "en", "a", 0),
        (202, prose(202).upper(), "en", "a", 0),
    ]
    documents_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, clean_rows + duplicate_rows + low_quality_rows
        ),
        "kept",
        "size",
        "ids",
        "copies",
    )

    stage_dfs = [documents_df]
    for _, run_stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(stage_as_table(run_stage(spark, stage_dfs[-1], "unused")))
    _, filtered_df, deduplicated_df, mixed_df, encoded_df = stage_dfs
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
        == documents_df.dtypes
    )
    assert_same_rows(
        filtered_df.select(documents_df.columns[:5]), clean_rows + duplicate_rows
    )
    assert_same_rows(deduplicated_df.select(documents_df.columns[:5]), clean_rows)
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 93,
        "b": 90,
        None: 90,
    }
    assert_same_rows(
        encoded_df,
        compute_expected_digests(
            word_path, mixed_df.select("doc_id", "text").collect()
        ),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        and result_df.isEmpty()
    )
