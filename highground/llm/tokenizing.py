"""Tokenize text in Spark tasks, encoding each distinct piece of text once instead of once per occurrence."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from highground.llm.arrays import to_binary_array, get_bytes_and_offsets

MAX_CACHED_PIECE_LENGTH = 32
PIECES_PER_CALL = 4096


class BroadcastTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file and broadcast to tasks. It never adds, truncates or pads ids.

    A special token's string inside a text is encoded as that token's id, which is the library's default.
    Each worker caches the ids of up to ``remembered`` short pieces, at roughly 150 bytes each.
    """

    def __init__(
        self, spark: SparkSession, path: str, remembered: int = 1_000_000
    ) -> None:
        self.remembered = remembered
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._cuts_at_words = _cuts_at_words(json.loads(tokenizer.to_str()))
        # Workers reuse broadcast values across tasks, so the cache of encoded pieces persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._cuts_at_words:
            return self.encode_pieces(texts)
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, piece_offsets = self.encode_pieces(to_binary_array(data, boundaries))
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode_texts`, but without splitting the strings any further."""
        # A task has only one core, and each extra tokenizer thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = self._shared.value
        dict_encoded = pieces.cast(pa.binary()).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        piece_ids = list(map(cache.get, distinct_pieces))
        cache_misses = [index for index, ids in enumerate(piece_ids) if ids is None]
        if len(cache) + len(cache_misses) > self.remembered:
            cache.clear()
        for start in range(0, len(cache_misses), PIECES_PER_CALL):
            batch_indices = cache_misses[start : start + PIECES_PER_CALL]
            strings = [
                distinct_pieces[index].decode(errors="replace")
                for index in batch_indices
            ]
            for index, encoding in zip(
                batch_indices,
                tokenizer.encode_batch_fast(strings, add_special_tokens=False),
            ):
                piece_ids[index] = np.array(encoding.ids, self.id_type).tobytes()
                if len(distinct_pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                    cache[distinct_pieces[index]] = piece_ids[index]
        data, offsets = get_bytes_and_offsets(
            pa.array(piece_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(self.id_type), offsets // self.id_type.itemsize


def _cuts_at_words(config: dict) -> bool:
    """Check that a tokenizer uses the standard byte-level pre-tokenization :func:`_find_word_boundaries` assumes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_simple_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s,.]", token["content"])
        for token in config["added_tokens"]
    )
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and has_simple_added_tokens and config["normalizer"] is None


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte positions where text can be split without changing byte-level pre-tokenization.

    Boundaries fall before a space or newline that follows a visible character, after such a newline if a
    visible character follows, and between an ASCII letter and a comma or period.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_whitespace = (
        (data == 0xC2)
        | (data == 0x80)
        | (data == 0x81)
        | (data == 0x9A)
        | (data == 0xA0)
    )
    ends_visible = is_visible.copy()
    ends_visible[1:] |= (data[1:] >= 0x80) & ~may_be_whitespace[:-1]

    is_boundary = np.zeros(len(data) + 1, bool)
    next_byte = data[1:]
    before_newline = ends_visible[:-1] & (next_byte == ord("\n"))
    before_space = ends_visible[:-1] & (next_byte == ord(" "))
    before_punctuation = is_letter[:-1] & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    is_boundary[1:-1] = before_newline | before_space | before_punctuation
    is_boundary[2:-1] |= before_newline[:-1] & is_visible[2:]
    return is_boundary
