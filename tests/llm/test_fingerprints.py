"""Tests for Merkle tree fingerprints, checked against a pure Python reference, and for locating edits."""

import hashlib
import re

import pytest

from highground.llm.fingerprints import compare_texts, locate_edits, with_tree
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_in,
)
from tests.plans import get_executed_plan
from tests.worlds import create_df


def root_by_hand(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        paragraph_hash = hash_node(
            "paragraph",
            "".join(
                hash_node("sentence", sentence)
                for sentence in re.split("(?<=[.!?]) ", line)
            ),
        )
        sections[-1] += paragraph_hash
        if paragraph_hash[0] in "01" or not words_in(line):
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", hashes) for hashes in sections if hashes),
    )


def test_root_hashes_match_reference_on_edge_cases_without_python_udf_or_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na",
        "a. b",
        "a.  b",
        "a.\nb",
        "a. ",
        "a.",
    ]
    texts += ["\n".join(map(str, range(100_000))), "Again. " * 100_000]
    rows = [*enumerate(texts), (None, "a\nb"), (None, "a\nb")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "tree", "lines", "leaves", "ends", "n", "line"
    )
    roots_df = with_tree(documents_df).select("doc_id", "tree.root")
    assert_same_rows(roots_df, [(doc_id, root_by_hand(text)) for doc_id, text in rows])
    assert len(set(map(root_by_hand, texts))) == len({text or "" for text in texts})
    assert not any(
        node in get_executed_plan(roots_df)
        for node in ("Exchange", "Python", "InArrow")
    )


def test_locates_edit_in_document_with_many_sections(spark):
    old_df, new_df = (
        with_tree(create_documents_df(spark, ["\n" * 100_000 + last_line]))
        for last_line in ("old", "new")
    )
    edits_df = locate_edits(old_df, new_df).select("version", "section", "edited")
    assert_same_rows(edits_df, [("old", 100_000, True), ("new", 100_000, True)])


def test_similarity_is_weighted_overlap_of_sentences(spark):
    lines = [f"{n:06d}" for n in range(80_000)]
    cases = [
        ("same\ntext", "same\ntext", 1.0),
        (None, "", 1.0),
        ("one", "other", 0.0),
        ("abc\nde", "abc\nf", 4 / (4 + 3 + 2 + 1)),
        ("Yes! No. Maybe", "Yes! No.", 9 / (9 + 6 + 1)),
        ("abc\nde", "de\nabc\nabc", 7 / 8),
        ("\n".join(lines[:60_000]), "\n".join(lines[20_000:]), 280_000 / 560_001),
    ]
    input_df = create_df(
        spark,
        "n bigint, text string, draft string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    result_df = compare_texts(
        with_conflicting_columns(input_df, "fingerprint", "ours"), "text", draft="draft"
    )
    expected = [
        (n, root_by_hand(text), root_by_hand(draft), similarity)
        for n, (text, draft, similarity) in enumerate(cases)
    ]
    assert_same_rows(
        result_df.select("n", "fingerprint", "draft_fingerprint", "near_draft"),
        expected,
    )


def test_tree_diff_locates_edited_paragraphs(spark):
    lines = prose(1, 9000).split("\n")
    edited_lines = [*lines[:10], "inserted", *lines[10:200], "replaced", *lines[201:]]
    old_rows = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (None, "x\ny"),
    ]
    new_rows = [(1, "\n".join(edited_lines)), (2, "same"), (4, None), (None, "x\ny\ny")]
    edits_df = locate_edits(
        *(with_tree(create_documents_df(spark, rows)) for rows in (old_rows, new_rows))
    )
    expected = [
        (1, "new", 10),
        (1, "new", 201),
        (1, "old", 200),
        (3, "old", 0),
        (4, "new", 0),
        (None, "new", 2),
    ]
    assert_same_rows(
        edits_df.filter("edited").select("doc_id", "version", "paragraph"), expected
    )
    assert (
        edits_df.filter("doc_id = 1 AND version = 'old'")
        .select("section")
        .distinct()
        .count()
        <= 3
    )


@pytest.mark.parametrize(
    "operator", [with_tree, lambda df: locate_edits(with_tree(df), with_tree(df))]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()
