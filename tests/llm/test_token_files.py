"""Test token files against the reference tokenizer and verify their binary format."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highground.llm.corpus import read_documents
from highground.llm.queries import ranked_token_files
from highground.llm.token_files import (
    decode_block,
    pack,
    read_token_files,
    unpack,
    write_token_files,
)
from highground.llm.tokenizing import BroadcastTokenizer
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZéàí×漢7'.,-@[ \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


def compute_expected_encodings(tokenizer_path, pairs, end_id=0):
    """Return (doc ID, start offset, length, checksum, token IDs) rows for (doc ID, text) pairs given in file order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in pairs
    ]
    starts = accumulate(map(len, encodings), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), start, ids in zip(pairs, starts, encodings)
    ]


def test_control_byte_encodes_four_lengths_low_bits_first():
    control, data = pack(np.array([0x01, 0x0302, 0x060504, 0x0A090807, 0, 255, 256, 0]))
    assert control.tolist() == [0b11_10_01_00, 0b00_01_00_00]
    assert data.tolist() == [*range(1, 11), 0, 255, 0, 1, 0]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_pack_unpack_round_trip(quads):
    values = np.array(quads, np.uint32).ravel()
    assert np.array_equal(unpack(*pack(values)), values)


@pytest.fixture(scope="module", params=["byte_path", "word_path"])
def tokenizers(request, spark):
    path = request.getfixturevalue(request.param)
    return BroadcastTokenizer(spark, path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizers, texts):
    broadcast_tokenizer, reference_tokenizer = tokenizers
    ids, offsets = broadcast_tokenizer.encode_texts(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, byte_path, tmp_path):
    pairs = [
        (None, "no id"),
        (-(2**63), "least"),
        (-1, "twice"),
        (-1, "twice"),
        (-1, "a longer tie"),
    ]
    pairs += [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose(1, 150_000)),
        (2**63 - 1, "greatest"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, pairs[::-1]), "ids", "n_tokens", "file", "data"
    )
    output_dir = str(tmp_path / "with space")
    write_token_files(documents_df, output_dir, byte_path, end_id=50256)
    assert_same_rows(
        read_token_files(spark, output_dir),
        compute_expected_encodings(byte_path, pairs, 50256),
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, byte_path)


def test_sample_corpus_is_frequency_ranked_sorted_and_readable_without_spark(
    spark, small_dir, byte_path, tmp_path
):
    expected = compute_expected_encodings(
        byte_path,
        sorted(read_documents(spark, small_dir).select("doc_id", "text").collect()),
    )
    assert_same_rows(
        ranked_token_files(spark, small_dir, str(tmp_path)),
        [row[:4] for row in expected],
    )

    counts = Counter(token for *_, ids in expected for token in ids)
    ranked_ids = np.fromfile(tmp_path / "ranks.u32", "<u4")
    assert ranked_ids.tolist() == sorted(
        range(50257), key=lambda token: (-counts[token], token)
    )
    files = sorted(tmp_path.glob("*.svb"))
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < 1.6 * counts.total()
    )
    decoded_rows = [
        row
        for file in files
        for row in decode_block(file.read_bytes(), ranked_ids).to_pylist()
    ]
    assert [tuple(row.values()) for row in decoded_rows] == expected


def test_reads_multi_block_file_and_detects_corruption(
    spark, settings, byte_path, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    pairs = [(n, prose(n, 20)) for n in range(20)]
    write_token_files(
        create_documents_df(spark, pairs), str(tmp_path), byte_path, files=1
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        compute_expected_encodings(byte_path, pairs),
    )

    # Simulate corruption by overwriting the last two bytes.
    [file] = tmp_path.glob("*.svb")
    file.write_bytes(file.read_bytes()[:-2] + b"\xff\xfe")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_dataframe_round_trip(spark, byte_path, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), byte_path)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
