"""Detect license notices in documents by aligning them to templates with patience diff.

Words that occur exactly once in both the text and the template serve as anchors. The longest
subsequence of anchors in matching order is kept, and the gaps between them are aligned
recursively. Coverage is the fraction of template words that are aligned, so rewrapped and lightly
edited notices still match.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from foresift.llm.license_templates import TEMPLATES, LicenseTemplate
from foresift.llm.texts import Texts, add_text_metrics

WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
MAX_MATCH_LENGTH_RATIO = 1.5
NOTICES_FIELD = (
    "notices array<struct<license string, coverage double, start bigint, end bigint>>"
)

Pair = tuple[int, int]


class LicenseNotice(NamedTuple):
    """A license match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    license: str
    coverage: float
    start: int
    end: int


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[pos] for pos in span)
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def align_words(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) positions of aligned words, increasing on both sides."""
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        template_positions = _unique_word_positions(template, template_span)
        text_positions = _unique_word_positions(text, text_span).items()
        common = [
            (pos, template_positions[word])
            for word, pos in text_positions
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(common) or _match_prefix_or_suffix(
            text, template, text_span, template_span
        ):
            pairs += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(pairs)


def _match_prefix_or_suffix(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> list[Pair]:
    """Align the common prefix of a gap that has no anchors, falling back to the common suffix."""

    def is_match(pair: Pair) -> bool:
        return text[pair[0]] == template[pair[1]]

    prefix = list(takewhile(is_match, zip(text_span, template_span)))
    return (
        prefix
        or list(takewhile(is_match, zip(text_span[::-1], template_span[::-1])))[::-1]
    )


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


class _TemplateMatcher:
    """Finds matches of a single license template in tokenized text."""

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.license = template.license
        self.words = _tokenize(template.text)
        self._key_words, self._counts = set(_tokenize(template.key_words)), Counter(
            self.words
        )
        self._phrases = [
            _tokenize(phrase) for phrase in template.key_words.split(",") if phrase
        ]
        self._needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)

    def may_match(self, vocabulary: set[str]) -> bool:
        """Return whether ``vocabulary`` has all keywords and could reach the minimum coverage."""
        return self._key_words <= vocabulary and (
            sum(n for word, n in self._counts.items() if word in vocabulary)
            >= self._needed
        )

    def matches(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Yield the positions of the aligned words of each match. Matches may overlap.

        The text is aligned in sliding windows, so an anchor only needs to be locally unique. A
        window starts at every word that could begin a match. A template-sized window is tried
        first, then a larger one that allows for inserted words.
        """
        start_words = set(self.words[: len(self.words) - self._needed + 1])
        for start in (pos for pos, word in enumerate(words) if word in start_words):
            for window_size in (
                len(self.words),
                math.ceil(MAX_MATCH_LENGTH_RATIO * len(self.words)),
            ):
                window = words[start : start + window_size]
                if not self.may_match(set(window)):
                    continue
                positions = [pos for pos, _ in align_words(window, self.words)]
                if len(positions) >= self._needed and self._has_phrases(
                    window, set(positions)
                ):
                    yield [start + pos for pos in positions]
                if len(positions) == len(self.words):
                    break

    def _has_phrases(self, window: Sequence[str], positions: set[int]) -> bool:
        aligned_text = " ".join(
            word if pos in positions else "-" for pos, word in enumerate(window)
        )
        return all(
            f" {' '.join(phrase)} " in f" {aligned_text} " for phrase in self._phrases
        )


def _find_notices(
    text: str, matchers: Sequence[_TemplateMatcher]
) -> list[LicenseNotice]:
    vocabulary = set(map(str.lower, set(WORD.findall(text))))
    if not (
        candidate_matchers := [
            matcher for matcher in matchers if matcher.may_match(vocabulary)
        ]
    ):
        return []
    words = _tokenize(text)
    spans = [match.span() for match in WORD.finditer(text)]
    scored_matches = []
    for matcher in candidate_matchers:
        for positions in matcher.matches(words):
            first = positions[0]
            last = positions[-1]
            template_size = len(matcher.words)
            n_unaligned = (template_size - len(positions)) + (
                last + 1 - first - len(positions)
            )
            coverage = len(positions) / template_size
            scored_matches.append(
                (n_unaligned - len(positions), first, matcher.license, last, coverage)
            )
    covered_mask, notices = bytearray(len(words)), []
    for _, first, spdx_id, last, coverage in sorted(scored_matches):
        if not any(covered_mask[first : last + 1]):
            covered_mask[first : last + 1] = b"\1" * (last + 1 - first)
            notices.append(
                LicenseNotice(spdx_id, coverage, spans[first][0], spans[last][1])
            )
    return notices


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``notices`` column with the license notices found anywhere in each text, best first.

    Matching ignores case, punctuation and line breaks. Notices are ranked by the number of aligned
    words minus the unaligned words in the template and the matched span; ties are broken by start
    position, then by license. Where notices overlap, only the highest-ranked one is kept.

    Null and empty texts have no notices. Rows are scanned independently, so duplicate rows get the
    same result and empty input gives empty output. Each text is held in memory as a list of words,
    however long it is. An existing ``notices`` column is replaced; other columns are preserved.
    """
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]

    def scan_batch(texts: Texts) -> list[list]:
        return [[_find_notices(doc_text, matchers) for doc_text in texts.decoded()]]

    return add_text_metrics(docs, text, NOTICES_FIELD, scan_batch)
