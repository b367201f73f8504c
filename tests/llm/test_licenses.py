"""Tests for license detection on small file trees. The files, projects and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from highground.llm import license_templates as texts
from highground.llm.license_matching import LicenseMatcher
from highground.llm.licenses import scan_licenses, compute_template_similarities
from tests.compare import assert_same_rows
from tests.llm.texts import prose, with_conflicting_columns
from tests.worlds import create_df

FILES_SCHEMA = "repo string, path string, text string"
COPYRIGHT_HEADER = "Copyright (c) 2021 Example Works. All rights reserved.\n\n"
SAMPLE_CODE = "\ndef main():\n    return 1\n"
BARE_NOTICES = {
    "Available under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
    "Published under the AGPL v3.": "AGPL-3.0",
    "Distributed under the GPL v3.": "GPL-3.0",
}


def comment_out(text, prefix="# "):
    return textwrap.indent(text, prefix, lambda line: True)


def test_cosine_similarities_match_tfidf_reference(spark):
    def count_terms(text):
        tokens = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
        return Counter(
            tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])]
        )

    templates = texts.LICENSE_TEMPLATES[::9]
    doc_freq = Counter(
        term
        for _, term in {
            (template.license, term)
            for template in templates
            for term in count_terms(template.text)
        }
    )
    n_licenses = len({template.license for template in templates})

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + n_licenses) / (1 + (doc_freq[term] or n_licenses))))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    passages = {
        "long": COPYRIGHT_HEADER + texts.MIT,
        "short": "Under the GNU license, 2.1.",
        "other": "zebra",
    }
    expected = [
        (key, template.license, template.is_grant, round(cosine, 9))
        for key, passage in passages.items()
        for template in templates
        if (
            cosine := sum(
                weight * compute_tfidf(passage).get(term, 0)
                for term, weight in compute_tfidf(template.text).items()
            )
        )
    ]
    passages_df = create_df(
        spark, "passage_key string, passage string", passages.items()
    )
    assert_same_rows(compute_template_similarities(passages_df, templates), expected)


def test_detects_notices_in_any_format_and_ignores_incidental_mentions(spark):
    lgpl_header = texts.GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    )
    gpl_header = texts.GNU_HEADER.format(name="GNU General Public License", version="2")
    cases = [
        (
            "Apache-2.0",
            comment_out(COPYRIGHT_HEADER + texts.APACHE_HEADER) + SAMPLE_CODE,
        ),
        (
            "MIT",
            "/*\n"
            + comment_out(COPYRIGHT_HEADER + textwrap.fill(texts.MIT, 60), " * ")
            + "\n */"
            + SAMPLE_CODE,
        ),
        (
            "BSD-2-Clause",
            comment_out(COPYRIGHT_HEADER + texts.BSD_2_CLAUSE, "// ") + SAMPLE_CODE,
        ),
        (
            "BSD-3-Clause",
            COPYRIGHT_HEADER
            + texts.BSD_3_CLAUSE.replace(
                "the copyright holder nor", "Example Works nor"
            ),
        ),
        (
            "LGPL-2.1",
            comment_out(lgpl_header.replace("program", "library")).replace("\n", "\r\n")
            + SAMPLE_CODE,
        ),
        ("GPL-2.0", comment_out(gpl_header, "-- ") + SAMPLE_CODE),
        ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later" + SAMPLE_CODE),
        (
            "CC-BY-NC-4.0",
            f"{prose(1, 100_000)} Licensed under CC BY-NC 4.0. {prose(2)}",
        ),
        ("CC-BY-4.0", f"{prose(3)}\nThe photos are licensed under CC BY 4.0."),
        ("LicenseRef-All-Rights-Reserved", COPYRIGHT_HEADER + SAMPLE_CODE),
        (
            None,
            "They lost a driving license, and the copyright of their memoirs, in the same week.",
        ),
        (None, "# a comment\n" * 50_000 + "# on a license plate"),
        (None, ""),
        (None, None),
    ]
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [("r", f"{n}.txt", text) for n, (_, text) in enumerate(cases)],
    )
    expected = [
        (f"{n}.txt", license_id, license_id and "header")
        for n, (license_id, _) in enumerate(cases)
    ]
    assert_same_rows(
        scan_licenses(files_df).select("path", "license", "origin"), expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_file_inherits_from_nearest_license_file_in_same_repo(spark):
    mit = ("MIT", "LICENSE")
    isc = ("ISC", "lib/COPYING.txt")
    unknown = (None, "own/LICENCE.md")
    cases = [
        ("a", "LICENSE", texts.MIT, *mit, "license_file"),
        ("a", "main.py", SAMPLE_CODE, *mit, "inherited"),
        ("a", "main.py", SAMPLE_CODE, *mit, "inherited"),
        ("a", None, None, *mit, "inherited"),
        ("a", "library/license.py", SAMPLE_CODE, *mit, "inherited"),
        ("a", "lib/COPYING.txt", texts.ISC, *isc, "license_file"),
        ("a", "lib/LICENSE-MIT", texts.MIT, "MIT", "lib/LICENSE-MIT", "license_file"),
        ("a", "./lib//deep/er/x.py", SAMPLE_CODE, *isc, "inherited"),
        (
            "a",
            "lib/y.py",
            comment_out(texts.MOZILLA_HEADER) + SAMPLE_CODE,
            "MPL-2.0",
            "lib/y.py",
            "header",
        ),
        ("a", "own/LICENCE.md", "Ask us first.", *unknown, "license_file"),
        ("a", "own/z.py", SAMPLE_CODE, *unknown, "inherited"),
        ("b", "lib/x.py", SAMPLE_CODE, None, None, None),
        (None, "LICENSE", texts.ISC, "ISC", "LICENSE", "license_file"),
        (None, "x/y.py", "", "ISC", "LICENSE", "inherited"),
    ]
    files_df = with_conflicting_columns(
        create_df(spark, FILES_SCHEMA, [case[:3] for case in cases]),
        "License",
        "directory",
        "file",
    )
    result_df = scan_licenses(files_df).select(
        "repo", "path", "license", "license_path", "origin", "directory"
    )
    assert_same_rows(result_df, [(*case[:2], *case[3:], "extra") for case in cases])


def test_notices_without_legal_keywords_override_permissive_parent_license(spark):
    cc0_text = Path(__file__).with_name("CC0-1.0.txt").read_text(encoding="utf-8")
    cases = [
        ("LICENSE", texts.MIT, "MIT", "license_file"),
        ("data/LICENSE", cc0_text, "CC0-1.0", "license_file"),
        ("data/x.py", SAMPLE_CODE, "CC0-1.0", "inherited"),
        ("art/COPYING", "CC BY-SA 4.0", "CC-BY-SA-4.0", "license_file"),
    ]
    for n, (notice, license_id) in enumerate(BARE_NOTICES.items()):
        cases.append(
            (f"{n}.py", comment_out(notice) + SAMPLE_CODE, license_id, "header")
        )
        cases.append((f"{n}.txt", f"{prose(n)}\n{notice}", license_id, "header"))
    result_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, [("r", *case[:2]) for case in cases])
    )
    assert_same_rows(
        result_df.select("path", "license", "origin"),
        [(case[0], *case[2:]) for case in cases],
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.6, 0.9, 1.0])
def test_template_pruning_matches_exhaustive_search(min_cosine):
    pruning_matcher = LicenseMatcher(texts.LICENSE_TEMPLATES, min_cosine)
    exhaustive_matcher = LicenseMatcher(texts.LICENSE_TEMPLATES, 0)
    for text in [
        *BARE_NOTICES,
        prose(1),
        *(template.text for template in texts.LICENSE_TEMPLATES),
    ]:
        for passage in pruning_matcher.passages(text) | {
            text[: len(text) // 2],
            text[len(text) // 2 :],
        }:
            expected = [
                match
                for match in exhaustive_matcher.cosines(passage)
                if match[1] >= min_cosine
            ]
            assert list(pruning_matcher.cosines(passage)) == expected


def test_ordinary_words_do_not_match_license_abbreviations():
    matcher = LicenseMatcher(texts.LICENSE_TEMPLATES, 0.6)
    for text in ("Mit oder ohne Milch? Mit.", "MIT ODER OHNE MILCH? MIT!", "By nd."):
        assert matcher.best_match(text) is None
    for text in (
        "MIT",
        comment_out("MIT") + SAMPLE_CODE,
        "the mit license",
        "EXAMPLE WORKS\nMIT LICENSE",
    ):
        assert matcher.best_match(text)[0].license == "MIT"
    assert matcher.best_match("cc-by-nd")[0].license == "CC-BY-ND-4.0"


def test_fully_matches_multi_paragraph_license_embedded_in_prose():
    text = "\n\n".join([prose(1, 5000), texts.BSD_3_CLAUSE, prose(2, 5000)])
    template, cosine = LicenseMatcher(texts.LICENSE_TEMPLATES, 0.6).best_match(text)
    assert (template.license, cosine) == ("BSD-3-Clause", 1)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).isEmpty()
