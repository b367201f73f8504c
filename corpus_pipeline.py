"""Build a tokenised training mix from raw documents: quality filtering, near-deduplication, source mixing and BPE.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.llm.bpe import compute_round_trip_digests
from highground.llm.corpus import (
    WORD_TOKENIZER_FILE,
    read_documents,
    resolve_tokenizer_path,
)
from highground.llm.mixing import mix_documents
from highground.llm.near_duplicates import drop_near_duplicates
from highground.llm.quality import filter_by_quality
from highground.llm.queries import SOURCE_WEIGHTS
from highground.operators.staging import StagingScope, stage_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language, preserving all columns.

    Null and empty texts are dropped. Documents with a null language are checked on their characters only.
    Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate rows are kept once. Rows with no words or no id are not clustered and are retained.
    All columns are preserved.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that source weights cycle through 5, 2, 1, preserving all columns.

    The null source sorts last, a null text counts as zero words, and duplicate rows are sampled equally often.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for each row, including duplicates.

    A null text is treated as empty, and other columns are ignored.
    """
    return compute_round_trip_digests(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    with StagingScope() as staging:
        for _, stage in intermediate_stages:
            docs = staging.stage("documents", stage(spark, docs, sf_dir))
        return stage_as_table(final_stage(spark, docs, sf_dir))
