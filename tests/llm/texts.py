"""Synthetic texts and helpers for building small document DataFrames in tests."""

from __future__ import annotations

import random
import re

from tests.worlds import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
COMMON_WORDS = {
    "en": "the of and to a in is that it for with was".split(),
    "de": "der die und in den von zu das mit sich des für".split(),
}
SYLLABLES = "ba ker lin mo ra ste ul ven wi or an te gä sha pe ly".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  padded, and.dotted ,twice\n\nafter a gap\n indented\nit's 12,345.6 \n",
    "no\u00a0break \u00a0 wide\u3000 gap\u2003\nline\u0085 next\u1680 x\x1c y",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301x ǅ 漢字かな 😀👍🏽",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "nul\x00byte \\ $1 ${x} 'quoted' \"too\" #*%&|<>",
    "x" * 3000,
]


def prose(seed: int, n_words: int = 200, lang: str = "en") -> str:
    """Generate text with up to three sentences per line, drawing about a third of the words from ``COMMON_WORDS``."""
    rng = random.Random(seed)
    words = [
        (
            rng.choices(COMMON_WORDS[lang], range(14, 2, -1))[0]
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from (doc ID, text) pairs or plain texts, which use their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, source, len(text or "")) for doc_id, text in pairs],
    )


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's output or intermediate columns, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )
