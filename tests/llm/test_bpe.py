"""Tests for join-based BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib

import pytest
from tokenizers import Tokenizer

from highground.llm import bpe
from highground.llm.corpus import read_documents
from highground.llm.queries import bpe_round_trip
from highground.llm.tokenizing import BroadcastTokenizer
from highground.operators.staging import BROADCAST_LIMIT_KEY
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.plans import get_executed_plan
from tests.worlds import create_df


def compute_expected_digests(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        yield doc_id, len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        )


@pytest.mark.parametrize(
    "limit", ["100000000", "2000", "-1"], ids=["all words", "some words", "no words"]
)
def test_round_trip_handles_edge_cases_at_any_broadcast_limit(
    spark, settings, word_path, limit
):
    settings(
        {
            BROADCAST_LIMIT_KEY: limit,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "777",
        }
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (99, prose(1, 250_000)),
    ]
    rows += [(n, prose(n)) for n in range(100, 120)]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "word", "position", "kept"
    ).coalesce(2)
    assert_same_rows(
        bpe.compute_round_trip_digests(documents_df, word_path),
        compute_expected_digests(word_path, rows),
    )


def test_word_lookup_keeps_most_frequent_words_within_broadcast_limit(
    spark, settings, word_path
):
    settings({BROADCAST_LIMIT_KEY: "130"})
    lookup_df = bpe.build_word_lookup(
        create_documents_df(spark, ["a b c once", "a b c", "a b", "a"]),
        BroadcastTokenizer(spark, word_path),
    )
    tokenizer = Tokenizer.from_file(word_path)
    assert_same_rows(
        lookup_df, [(word, [tokenizer.token_to_id(f"{word}</w>")]) for word in "ab"]
    )


def test_decode_uses_configured_decoder_and_skips_unknown_ids(spark, byte_path):
    text = "Grüße,  漢字 😀\n"
    ids = Tokenizer.from_file(byte_path).encode(text).ids
    rows = [(1, ids), (2, [10**6, *ids, None]), (3, []), (4, None)]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id bigint, ids array<int>", rows), byte_path
    )
    assert_same_rows(decoded_df, [(1, text), (2, text), (3, ""), (4, "")])


def test_encode_rejects_tokenizer_that_encodes_whitespace(spark, byte_path):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(create_documents_df(spark, ["x"]), byte_path)


def test_empty_input_returns_no_rows(spark, word_path):
    assert bpe.compute_round_trip_digests(
        create_documents_df(spark, []), word_path
    ).isEmpty()


def test_sample_corpus_round_trip_uses_two_broadcast_joins_and_no_shuffle(
    spark, small_dir, word_path
):
    documents_df = read_documents(spark, small_dir).select("doc_id", "text")
    assert_same_rows(
        bpe_round_trip(spark, small_dir),
        compute_expected_digests(word_path, documents_df.collect()),
    )
    plan = get_executed_plan(bpe.decode(bpe.encode(documents_df, word_path), word_path))
    assert plan.count("BroadcastHashJoin") == 2 and "ShuffleQueryStage" not in plan
