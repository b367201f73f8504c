"""Test quality metrics against pure Python and filter results against labels. Low-quality texts are synthetic."""

import math
import random
import unicodedata
from collections import Counter
from functools import reduce
from statistics import fmean

import pytest
from pyspark.sql import DataFrame

from highground.llm.corpus import read_documents
from highground.llm.quality import (
    assess_quality,
    fit_reference_profiles,
    filter_by_quality,
)
from highground.llm.queries import document_quality
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    COMMON_WORDS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_in,
)
from tests.plans import get_executed_plan, measured_work

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CORPUS = {
    "en": [*map(prose, range(40)), "spam " * 50_000, "$$$ ###"],
    "de": [prose(n, lang="de") for n in range(20)],
}


def compute_expected_base_metrics(doc_id, text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def class_of(character):
    category = unicodedata.category(character)
    class_matches = (
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        not words_in(character),
        category in ("Lu", "Lt"),
        category[0] == "N",
        category in ("Pd", "Pi", "Pf") or character in ".,;:'\"()",
        character in "!?",
        True,
    )
    return class_matches.index(True)


def compute_js_distance(counts, shares):
    def entropy(probabilities):
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    p, q = ([value / sum(values) for value in values] for values in (counts, shares))
    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    english_df, german_df = (
        create_documents_df(spark, [*texts, None, " "], lang)
        for lang, texts in CORPUS.items()
    )
    return fit_reference_profiles(
        english_df.union(german_df).union(create_documents_df(spark, ["too few"], "fr"))
    )


def test_reference_profiles_contain_common_words_per_language_despite_spam(references):
    profiles = references.languages.collect()
    assert {
        row.lang for row in profiles
    } == COMMON_WORDS.keys() and references.class_shares[-1] == 0
    for row in profiles:
        assert len(row.common_words) == 12
        assert {word.lower().rstrip(".") for word in row.common_words} <= set(
            COMMON_WORDS[row.lang]
        )
        word_lists = list(map(words_in, CORPUS[row.lang]))
        shares = [
            fmean(words.count(word) / len(words) for words in word_lists)
            for word in row.common_words
        ]
        assert row.word_shares == pytest.approx([*shares, 1 - sum(shares)], abs=1e-5)


def test_fitting_profiles_avoids_shuffling_rare_words_and_extra_scans(spark, tmp_path):
    n_texts, n_rare = 200, 50
    texts = [
        " ".join([*COMMON_WORDS["en"], *(f"rare{n}-{m}" for m in range(n_rare))])
        for n in range(n_texts)
    ]
    create_documents_df(spark, texts).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with measured_work(spark, tmp_path / "log") as metrics:
        profiles = fit_reference_profiles(read_documents(spark, str(tmp_path)))
    assert profiles.languages.first().common_words == sorted(COMMON_WORDS["en"])
    assert (
        metrics.rows_shuffled < n_texts * n_rare / 5 and metrics.rows_read < 3 * n_texts
    )


@pytest.mark.parametrize("k", [1, 3, 12])
def test_common_words_are_exact_for_long_words_ties_and_edge_cases(spark, k):
    corpus = {
        "tied": ["z y x aardvark zebras"] * 10,
        "long only": [
            f"kuitenkin esimerkiksi sana{n % 3} harvinainen{n}" for n in range(12)
        ],
        "one word": ["a"] * 10,
        "mixed": [prose(n, 60) + " Überschrift" * (n % 7) for n in range(30)],
        "": EDGE_CASE_TEXTS * 2,
    }
    ignored = {None: [prose(1)] * 10, "few": ["too few"] * 9}
    dfs = [
        create_documents_df(spark, [(1, text) for text in [*texts, None]], lang)
        for lang, texts in (corpus | ignored).items()
    ]
    profiles = fit_reference_profiles(
        reduce(DataFrame.union, dfs).coalesce(4), common_words=k
    ).languages.collect()
    assert sorted(row.lang for row in profiles) == sorted(corpus)
    for row in profiles:
        word_lists = list(filter(None, map(words_in, corpus[row.lang])))
        doc_freq = Counter(word for words in word_lists for word in set(words))
        assert (
            row.common_words
            == sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:k]
        )
        shares = [
            fmean(words.count(word) / len(words) for words in word_lists)
            for word in row.common_words
        ]
        assert row.word_shares == pytest.approx([*shares, 1 - sum(shares)], abs=1e-5)


def test_metrics_and_distances_match_python_on_edge_cases(spark, references):
    unique_words = [f"w{n}" for n in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "a\n \n \na\na \r\na",
        prose(1, 200_000),
        prose(2) + "\n" + prose(2),
    ]
    texts += [" ".join(["a b c d e", *unique_words[:n], "a b c d e"]) for n in (39, 40)]
    pairs = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, pairs),
        "kept",
        "N_WORDS",
        "words",
        "document",
        "word_shares",
    )
    assessed_df = assess_quality(documents_df, references)
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS),
        [compute_expected_base_metrics(*pair) for pair in pairs],
    )

    en_profile = references.languages.filter("lang = 'en'").first()
    for row in assessed_df.filter("n_words > 0").collect():
        class_counts, word_counts = Counter(map(class_of, row.text)), Counter(
            words_in(row.text)
        )
        common_counts = [word_counts[word] for word in en_profile.common_words]
        class_distance = compute_js_distance(
            [class_counts[class_id] for class_id in range(7)], en_profile.class_shares
        )
        word_distance = compute_js_distance(
            [*common_counts, word_counts.total() - sum(common_counts)],
            en_profile.word_shares,
        )
        assert (row.class_distance, row.word_distance) == pytest.approx(
            (class_distance, word_distance)
        )


def test_filter_drops_low_quality_text_and_keeps_prose_of_any_length(spark, references):
    rng = random.Random(1)
    words = words_in(prose(100, 400))
    rare_words = [word for word in words if word not in COMMON_WORDS["en"]]
    numeric_text = " ".join(str(rng.random()) for _ in words)
    bad_texts = [
        " ".join(rare_words),
        "!! ".join(words).upper(),
        "### ".join(words),
        numeric_text,
    ]
    good_texts = [prose(n, 10 + n) for n in range(200)] + [" ".join(rare_words[:30])]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*bad_texts, *good_texts, None]), "kept", "original"
    )
    filtered_df = filter_by_quality(documents_df, references)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(
        filtered_df.select("text", "kept"), [(text, "extra") for text in good_texts]
    )


@pytest.mark.parametrize("lang", [None, "fr"])
def test_language_without_profile_falls_back_to_character_classes(
    spark, references, lang
):
    assessed_df = assess_quality(
        create_documents_df(spark, [prose(1), prose(1).upper()], lang), references
    )
    assert_same_rows(
        assessed_df.select("doc_id", "word_distance", "kept"),
        [(0, None, True), (1, None, False)],
    )


@pytest.mark.parametrize("texts", [[], [prose(1)]], ids=["empty", "one document"])
def test_corpus_too_small_for_profiles_uses_only_base_rules(spark, texts):
    assert filter_by_quality(create_documents_df(spark, texts)).count() == len(texts)


def test_sample_corpus_quality_matches_labels_without_python_udfs(spark, medium_dir):
    result_df = document_quality(spark, medium_dir)
    pairs = read_documents(spark, medium_dir).select("doc_id", "text").collect()
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [compute_expected_base_metrics(*pair) for pair in pairs],
    )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "InArrow")
    )

    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
