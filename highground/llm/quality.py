"""Document quality filtering based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words. Lists, all-caps text, symbol
noise and repetitive generated text don't. Each document's two histograms are compared with its language's reference
by Jensen-Shannon distance. Short texts are noisier, so they get a higher limit, and very short ones skip the check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import double, named_exprs, quoted
from highground.llm.text import WORD_PATTERN, let, total, split_words
from highground.operators.ranking import top_k_per_key
from highground.operators.staging import prepare_lookup, stage

# The first two character classes, lowercase or caseless letters and whitespace, cover nearly all of a text. The rare
# classes are uppercase letters, digits, sentence punctuation and emphasis marks. A final class holds everything else.
LETTER_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
OTHER_WHITESPACE_CHARS = r"\x09-\x0D"
RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，：；،।""",
    "!?¡¿！？",
)
SYMBOL_CHARS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
# Most common words are at most this long, while most of the vocabulary is longer. Affects performance only.
SHORT_WORD_LENGTH = 4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated 5-grams to pass the base rules.
        max_class_distance, max_word_distance: Maximum distances, from 0 to 1, for a very long text.
        class_slack, word_slack: Tolerance added to the squared limit, after dividing by the character or word count.
        max_joint: Maximum sum of both squared distance-to-limit ratios, to reject texts that barely pass both checks.
        min_class_chars, min_common_words: Character and word counts below which the respective check is skipped.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.17
    max_word_distance: float = 0.2
    class_slack: float = 12.0
    word_slack: float = 3.5
    max_joint: float = 1.5
    min_class_chars: int = 60
    min_common_words: int = 50


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class ReferenceProfiles:
    """Reference character class and word distributions for typical prose.

    Attributes:
        languages: One row per ``lang``, with its ``class_shares``, ``common_words`` and ``word_shares`` (one share
            per common word, plus one for all other words combined).
        class_shares: Corpus-wide character class shares, used as a fallback for languages without a profile.
    """

    languages: DataFrame
    class_shares: list[float]


def fit_reference_profiles(
    documents: DataFrame, common_words: int = 12, min_documents: int = 10
) -> ReferenceProfiles:
    """Fit per-language reference histograms from the ``lang`` and full ``text`` of all documents.

    The estimates are robust to junk documents of any length. Each class share is the median across documents. Common
    words have the highest document frequency, with ties broken by word, and each word share is the mean across
    documents. A language needs at least ``min_documents`` texts containing words to get a profile.
    """
    texts = documents.selectExpr("CAST(lang AS STRING)", "CAST(text AS STRING)").filter(
        f"text RLIKE {WORD_PATTERN}"
    )
    # Rounding leaves at most 1001 distinct values, which bounds the aggregation state of the exact median.
    shares = let(
        "transform(counts, n -> round(n / chars, 3))",
        residue=_extract_rare_chars("text"),
        counts=_count_char_classes("text", "residue"),
        chars=total("counts"),
    )
    medians = ", ".join(
        f"median(shares[{index}])" for index in range(len(RARE_CHAR_CLASSES) + 3)
    )
    class_profiles = prepare_lookup(
        texts.selectExpr(
            "lang", "octet_length(text) AS bytes", f"explode(array({shares})) AS shares"
        )
        .rollup("lang")
        .agg(
            *named_exprs(
                class_shares=f"array({medians})",
                n_documents="count(*)",
                mean_bytes="ceil(avg(bytes))",
                is_corpus="grouping(lang) = 1",
            )
        )
        .filter(f"n_documents >= {min_documents}")
    )

    word_counts = _top_word_candidates(
        texts.join(class_profiles.select("lang", "mean_bytes"), "lang"), common_words
    )
    language_profiles = (
        top_k_per_key(word_counts, ["lang"], ["documents DESC", "word"], common_words)
        .join(class_profiles, "lang")
        .groupBy("lang", "class_shares")
        .agg(
            *named_exprs(
                common="sort_array(collect_list(struct(rank, word, round(share / n_documents, 6) AS share)))"
            )
        )
        .selectExpr(
            "lang",
            "class_shares",
            "common.word AS common_words",
            f"array_append(common.share, greatest(1 - {total('common.share', '0D')}, 0)) AS word_shares",
        )
    )
    corpus_profile = class_profiles.filter("is_corpus").first()
    return ReferenceProfiles(
        prepare_lookup(language_profiles),
        corpus_profile.class_shares if corpus_profile else [],
    )


def assess_quality(
    documents: DataFrame,
    references: ReferenceProfiles | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each full ``text``. Reference profiles are fitted if not provided.

    A null text is treated as empty and fails the base rules. A document whose ``lang`` is null or has no profile is
    only compared with the corpus-wide character class shares. A distance is null when there is nothing to compare,
    and never causes a rejection. Limits are inclusive. Each input row produces one output row, including duplicates,
    so empty input returns no rows. Other columns pass through, unless their names collide with those below.

    Returns:
        The input rows with ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (count of ``#*$%&|<>``);
        ``n_dup_lines`` (non-blank lines that repeat an earlier line); ``n_repeat_words`` (words covered by a repeated
        5-gram); ``base_failed``; ``class_distance``; ``word_distance``; and ``kept``.
    """
    references = references or fit_reference_profiles(documents)
    corpus_shares = f"CAST(array({', '.join(map(double, references.class_shares))}) AS ARRAY<DOUBLE>)"
    rows = documents.selectExpr("struct(*) AS document", "CAST(lang AS STRING)")
    metrics_expr = let(
        f"""named_struct(
            'n_chars', length(body),
            'n_words', CAST(size(words) AS BIGINT),
            'word_chars', CAST(length(body) - classes[1] AS BIGINT),
            'n_symbols', {_count_chars("residue", SYMBOL_CHARS)},
            'n_dup_lines', CAST(size(lines) - size(array_distinct(lines)) AS BIGINT),
            'n_repeat_words', {_count_repeated_ngram_words("words")},
            'class_distance', {distance("classes", f"coalesce(class_shares, {corpus_shares})")},
            'word_distance', {distance(_count_common_words("words", "common_words"), "word_shares")})""",
        body="coalesce(CAST(document.text AS STRING), '')",
        words=split_words("body"),
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {WORD_PATTERN})",
        residue=_extract_rare_chars("body"),
        classes=_count_char_classes("body", "residue"),
    )
    # Emit the metrics from a generator so they are evaluated once, however many expressions and filters read them.
    with_metrics = rows.join(references.languages, "lang", "left").selectExpr(
        "document", f"inline(array({metrics_expr}))"
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    limits = (
        (
            "class_distance",
            rules.max_class_distance,
            rules.class_slack,
            "n_chars",
            rules.min_class_chars,
        ),
        (
            "word_distance",
            rules.max_word_distance,
            rules.word_slack,
            "n_words",
            rules.min_common_words,
        ),
    )
    class_ratio, word_ratio = (_distance_to_limit_ratio(*limit) for limit in limits)
    rejected = f"{base_failed} OR {class_ratio} > 1 OR {word_ratio} > 1 OR {class_ratio} + {word_ratio} > {double(rules.max_joint)}"
    assessed = with_metrics.selectExpr(
        "* EXCEPT (n_chars)",
        f"{base_failed} AS base_failed",
        f"NOT ({rejected}) AS kept",
    )
    added_columns = assessed.columns[1:]
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    return assessed.select(
        *(F.col("document")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def filter_by_quality(
    documents: DataFrame,
    references: ReferenceProfiles | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns unchanged."""
    wrapped = documents.selectExpr("struct(*) AS original", "lang", "text")
    return (
        assess_quality(wrapped, references, rules).filter("kept").select("original.*")
    )


def distance(histogram: str, reference: str) -> str:
    """Build SQL for the Jensen-Shannon distance between two arrays of counts or shares; null if either is empty."""
    terms = "IF(p > 0, p * log2(2 * p / (p + q)), 0) + IF(q > 0, q * log2(2 * q / (p + q)), 0)"
    kl_sum = total(
        f"zip_with(transform(ps, p -> p / p_sum), transform(qs, q -> q / q_sum), (p, q) -> {terms})",
        "0D",
    )
    return let(
        f"IF(p_sum > 0 AND q_sum > 0, sqrt(greatest({kl_sum} / 2, 0)), NULL)",
        ps=histogram,
        qs=reference,
        p_sum=total("ps", "0D"),
        q_sum=total("qs", "0D"),
    )


def _top_word_candidates(texts: DataFrame, k: int) -> DataFrame:
    """Return the exact ``documents`` count and ``share`` of every word that could be in its language's top ``k``.

    Long words are first aggregated by hash bucket to avoid shuffling the vocabulary. A bucket's count is an upper bound
    for each of its words, so only buckets that reach the count of the ``k``-th short word are recounted per word.
    """
    is_short = f"length(word) <= {SHORT_WORD_LENGTH}"
    agg_exprs = named_exprs(
        documents="count_if(is_distinct)", share="sum(IF(is_distinct, 0, 1 / n_words))"
    )
    bucketed_counts = stage(
        _explode_word_occurrences(texts)
        .filter(f"is_distinct OR {is_short}")
        .groupBy("lang", "bucket", *named_exprs(word=f"IF({is_short}, word, '')"))
        .agg(*agg_exprs)
    )
    short_words = bucketed_counts.filter("word != ''")
    long_word_buckets = bucketed_counts.filter("word = ''")
    kth_short_word = top_k_per_key(short_words, ["lang"], ["documents DESC"], k).filter(
        f"rank = {k}"
    )
    candidate_buckets = prepare_lookup(
        long_word_buckets.join(
            kth_short_word.selectExpr("lang", "documents AS needed"), "lang", "left"
        )
        .filter("documents >= coalesce(needed, 0)")
        .select("lang", "bucket")
    )
    if candidate_buckets.isEmpty():
        return short_words
    return short_words.unionByName(
        _explode_word_occurrences(texts.join(candidate_buckets, "lang", "left_semi"))
        .filter(f"NOT {is_short}")
        .join(candidate_buckets, ["lang", "bucket"], "left_semi")
        .groupBy("lang", "bucket", "word")
        .agg(*agg_exprs)
    )


def _explode_word_occurrences(texts: DataFrame) -> DataFrame:
    """Emit a row per distinct ``word`` in a text and per occurrence, to get document and term frequency in one pass.

    Each language has ``mean_bytes`` hash buckets, so a typical text fills few of them, whatever the average length.
    """
    words_struct = let(
        "struct(size(once) AS n_distinct, size(words) AS n_words, concat(once, words) AS words)",
        words=split_words("text"),
        once="array_distinct(words)",
    )
    return (
        texts.selectExpr("lang", "mean_bytes", f"inline(array({words_struct}))")
        .selectExpr("* EXCEPT (words)", "posexplode(words) AS (place, word)")
        .selectExpr(
            "*",
            "place < n_distinct AS is_distinct",
            "pmod(hash(word), mean_bytes) AS bucket",
        )
    )


def _distance_to_limit_ratio(
    distance_col: str, limit: float, slack: float, length_col: str, min_length: int
) -> str:
    """Build SQL for the ratio of a squared distance to its length-adjusted limit; 0 if the check is skipped."""
    adjusted_limit = f"({double(limit**2)} + try_divide({double(slack)}, {length_col}))"
    return f"coalesce(IF({length_col} >= {min_length}, try_divide({distance_col} * {distance_col}, {adjusted_limit}), NULL), 0)"


def _extract_rare_chars(text: str) -> str:
    """Build SQL that strips lowercase and caseless letters and spaces, so later regexes only scan the remainder."""
    return f"regexp_replace({text}, {quoted(f'[a-z {LETTER_CHARS}]+')}, '')"


def _count_chars(rare_chars: str, char_class: str) -> str:
    return f"CAST(length(regexp_replace({rare_chars}, {quoted(f'[^{char_class}]+')}, '')) AS BIGINT)"


def _count_char_classes(text: str, rare_chars: str) -> str:
    """Build SQL for an array of character counts: letters, whitespace, each rare class and all other characters."""
    letter_count = f"length({text}) - spaces - length({rare_chars})"
    other_count = f"length({rare_chars}) - breaks - {total('rarer')}"
    return let(
        f"concat(array({letter_count}, spaces + breaks), rarer, array({other_count}))",
        spaces=f"octet_length({text}) - octet_length(replace({text}, ' '))",
        breaks=_count_chars(rare_chars, OTHER_WHITESPACE_CHARS),
        rarer=f"array({', '.join(_count_chars(rare_chars, char_class) for char_class in RARE_CHAR_CLASSES)})",
    )


def _count_common_words(words: str, common_words: str) -> str:
    """Build SQL for an array of occurrence counts: one per common word, then one for all other words combined."""
    return let(
        f"array_append(uses, size({words}) - {total('uses')})",
        longest=f"array_max(transform({common_words}, word -> octet_length(word)))",
        brief=f"filter({words}, word -> octet_length(word) <= longest)",
        uses=f"transform({common_words}, word -> CAST(size(brief) - size(array_remove(brief, word)) AS BIGINT))",
    )


def _count_repeated_ngram_words(words: str) -> str:
    """Build SQL counting words in repeated n-grams. N-grams are compared by 64-bit hash, and sorted only if any repeat."""
    next_words = ", ".join(
        f"{words}[i + {offset}]" for offset in range(1, REPEAT_NGRAM_SIZE)
    )
    covered_word_count = let(
        total(
            f"transform(starts, (start, k) -> least({REPEAT_NGRAM_SIZE}, start - get(starts, k - 1)))"
        ),
        by_hash="sort_array(transform(windows, (hash, start) -> struct(hash AS hash, start AS start)))",
        starts="""sort_array(filter(by_hash,
            (one, k) -> one.hash = get(by_hash, k - 1).hash OR one.hash = get(by_hash, k + 1).hash).start)""",
    )
    start_words = (
        f"slice({words}, 1, greatest(size({words}) - {REPEAT_NGRAM_SIZE - 1}, 0))"
    )
    return let(
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {covered_word_count})",
        windows=f"transform({start_words}, (word, i) -> xxhash64(word, {next_words}))",
    )
