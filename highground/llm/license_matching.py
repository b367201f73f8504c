"""Match the passages of a text against license templates by TF-IDF cosine similarity."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from highground.llm.license_templates import LicenseTemplate

Term = str | tuple[str, str]
ROUNDING_DIGITS = 9

# Uppercase letters occur only in the first two Unicode planes. ``\w`` would treat superscripts and fractions as letters.
_UPPERCASE_CHARS = "".join(
    char for char in map(chr, range(0x20000)) if unicodedata.category(char) == "Lu"
)
_NUMERAL_CHARS = "".join(
    char
    for char in map(chr, range(0x10000))
    if unicodedata.category(char) in ("Nl", "No")
)

LINE_END_PATTERN = re.compile(r"\r\n?|[\x85\u2028\u2029]")
COMMENT_PATTERN = re.compile(r"(?m)(?:^[ \t]*(?:#|//|/\*|\*|--|;|%).*\n?)+")
PARAGRAPH_BREAK_PATTERN = re.compile(r"\n[ \t#/*;%-]*\n")
SENTENCE_BREAK_PATTERN = re.compile(rf"\n|[.!?][ \t]+(?=[{_UPPERCASE_CHARS}])")
TOKEN_PATTERN = re.compile(rf"[^\W\d_{_NUMERAL_CHARS}]+|[0-9]+(?:\.[0-9]+)?")


class LicenseMatcher:
    """Find the templates that match a passage with a cosine similarity of at least ``min_cosine``.

    Terms are lowercase unigrams and bigrams. A term's weight is ``1 + ln(count)`` times
    ``1 + ln((1 + licenses) / (1 + licenses containing the term))``. An out-of-vocabulary term is no more
    discriminative than one found in every license, so it gets the same minimum IDF. The IDF is fitted on the
    templates only, so a file's result doesn't depend on the other files in the scan.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_cosine: float) -> None:
        self.templates = templates
        self.min_cosine = min_cosine
        counts = [_count_terms(_tokenize(template.text)) for template in templates]
        license_terms = dict.fromkeys(
            (template.license, term)
            for template, terms in zip(templates, counts)
            for term in terms
        )
        n_licenses = len({template.license for template in templates})
        doc_freq = Counter(term for _, term in license_terms)
        self._rarity = {
            term: 1 + math.log((1 + n_licenses) / (1 + n))
            for term, n in doc_freq.items()
        }
        self._vectors = [self._unit_vector(terms) for terms in counts]
        self._vocabulary = frozenset(term for term in doc_freq if isinstance(term, str))

        self._numbers = {term: index for index, term in enumerate(doc_freq)}
        token_pairs = [
            (term, term) if isinstance(term, str) else term for term in doc_freq
        ]
        self._first, self._last = (
            np.array([self._numbers[pair[pos]] for pair in token_pairs], int)
            for pos in (0, 1)
        )
        self._squares = np.zeros((len(doc_freq), len(templates)))
        for index, vector in enumerate(self._vectors):
            self._squares[[self._numbers[term] for term in vector], index] = np.square(
                list(vector.values())
            )
        self._in_reach = lru_cache(maxsize=4096)(self._templates_in_reach)

    def best_match(self, text: str) -> tuple[LicenseTemplate, float] | None:
        """Return the template most similar to any passage and its similarity, or None if nothing matches.

        Grants take precedence, and ties are broken by license name.
        """
        if not self._in_reach(self._vocabulary.intersection(_tokenize(text))):
            return None
        candidates = [
            (passage, match)
            for passage in self.passages(text)
            for match in self.cosines(passage)
        ]
        is_mostly_uppercase = bool(candidates) and self._is_shouted(text)
        matches = (
            match
            for passage, match in candidates
            if not _is_acronym_false_positive(passage, match[0], is_mostly_uppercase)
        )
        return min(
            matches,
            key=lambda match: (not match[0].is_grant, -match[1], match[0].license),
            default=None,
        )

    def passages(self, text: str) -> set[str]:
        """Return the full text and each of its comment blocks, paragraphs and sentences.

        An extra passage concatenates the paragraphs that mostly use template wording, to detect a long license
        embedded in other prose.
        """
        text = LINE_END_PATTERN.sub("\n", text)
        paragraphs = PARAGRAPH_BREAK_PATTERN.split(text)
        notice = (
            "\n".join(filter(self._is_mostly_known, paragraphs))
            if len(paragraphs) > 1
            else text
        )
        return {
            text,
            notice,
            *COMMENT_PATTERN.findall(text),
            *paragraphs,
            *SENTENCE_BREAK_PATTERN.split(text),
        }

    def cosines(self, passage: str) -> Iterator[tuple[LicenseTemplate, float]]:
        """Yield each template that shares a term with the passage and meets ``min_cosine``, with its similarity."""
        tokens = _tokenize(passage)
        candidate_indices = self._in_reach(self._vocabulary.intersection(tokens))
        vector = self._unit_vector(_count_terms(tokens)) if candidate_indices else {}
        for index in candidate_indices:
            weights = self._vectors[index]
            cosine = round(
                sum(weight * weights.get(term, 0) for term, weight in vector.items()),
                ROUNDING_DIGITS,
            )
            if cosine > 0 and cosine >= self.min_cosine:
                yield self.templates[index], cosine

    def _templates_in_reach(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the candidate templates for a passage whose in-vocabulary tokens are ``tokens``.

        By the Cauchy-Schwarz inequality, the similarity is at most the norm of the template's unit vector restricted
        to the shared terms. Shared terms consist only of the given tokens, so pruning on this bound loses no matches.
        """
        present = np.zeros(len(self._numbers), bool)
        present[[self._numbers[token] for token in tokens]] = True
        upper_bounds = np.sqrt(
            self._squares[present[self._first] & present[self._last]].sum(axis=0)
        )
        return np.flatnonzero(
            upper_bounds >= self.min_cosine - 10**-ROUNDING_DIGITS
        ).tolist()

    def _unit_vector(self, counts: Counter[Term]) -> dict[Term, float]:
        """Return L2-normalized TF-IDF weights. Out-of-vocabulary (OOV) terms contribute only to the norm."""
        known_terms = counts.keys() & self._rarity.keys()
        weights = {
            term: (1 + math.log(counts[term])) * self._rarity[term]
            for term in known_terms
        }
        oov_histogram = Counter(counts.values()) - Counter(
            counts[term] for term in known_terms
        )
        norm = math.hypot(
            *weights.values(),
            *(
                math.sqrt(n) * (1 + math.log(count))
                for count, n in oov_histogram.items()
            ),
        )
        return {term: weight / norm for term, weight in weights.items()}

    def _is_mostly_known(self, paragraph: str) -> bool:
        tokens = _tokenize(paragraph)
        return 2 * sum(bigram in self._rarity for bigram in pairwise(tokens)) >= len(
            tokens
        )

    def _is_shouted(self, text: str) -> bool:
        """Return whether most out-of-vocabulary words are uppercase."""
        oov_words = [
            word
            for word in TOKEN_PATTERN.findall(text)
            if word.isalpha() and word.lower() not in self._vocabulary
        ]
        return 2 * sum(map(str.isupper, oov_words)) > len(oov_words)


def _tokenize(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(text.lower())


def _count_terms(tokens: list[str]) -> Counter[Term]:
    counts = Counter(tokens)
    counts.update(pairwise(tokens))
    return counts


def _is_acronym_false_positive(
    passage: str, template: LicenseTemplate, is_mostly_uppercase: bool
) -> bool:
    """Return whether the match relies only on one or two acronyms that the passage cases like ordinary words.

    Terms are case-insensitive, so the German sentence "Mit." would otherwise match MIT, as would "MIT!" in mostly
    uppercase text.
    """
    shared_tokens = set(_tokenize(passage)).intersection(_tokenize(template.text))
    cased_tokens = {
        token
        for token in TOKEN_PATTERN.findall(template.text)
        if token.lower() in shared_tokens
    }
    has_distinctive_case = not is_mostly_uppercase and not cased_tokens.isdisjoint(
        TOKEN_PATTERN.findall(passage)
    )
    return (
        len(shared_tokens) <= 2
        and all(map(str.isupper, cased_tokens))
        and not has_distinctive_case
    )
