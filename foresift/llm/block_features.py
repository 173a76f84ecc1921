"""Text, markup and position features for classifying the blocks of an HTML page."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from foresift.llm.html_blocks import Block, Element

SENTENCE_ENDS = tuple('.!?…。！？"”»')
BOILERPLATE_MARKS = frozenset({"furniture", "named"})
NON_ARTICLE_MARKS = BOILERPLATE_MARKS | {"form", "header"}
# Decay factor of the "named" feature per nesting level below the named element.
WRAPPER_PROSE_SHARE = 0.96
# Weights of a block's prose length in the scores of its container and the next two ancestors.
ANCESTOR_WEIGHTS = (1.0, 0.6, 0.3)
# Score multiplier for containers that also hold a headline.
TITLE_BONUS = 10.0
MAX_CARD_BLOCKS = 5
MAX_LABEL_LENGTH = 60


def find_sibling_groups(blocks: Sequence[Block]) -> list[Element]:
    """Return each block's nearest container that also holds other blocks, if the page has any."""
    min_blocks = min(len(blocks), 2)
    return [
        next(
            node
            for node in block.element.containers()
            if node.end - node.first >= min_blocks
        )
        for block in blocks
    ]


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_label(block: Block) -> bool:
    is_fragment = len(block.text) <= MAX_LABEL_LENGTH and not block.text.endswith(
        SENTENCE_ENDS
    )
    return is_fragment and "headline" not in block.element.marks


def _effective_marks(blocks: Sequence[Block]) -> list[frozenset[str]]:
    """Return each block's marks, dropping "named" if it comes from the article's wrapper.

    A named element is the wrapper if it has the most prose and contains either a headline or the
    page's first article element.
    """
    content = [block for block in blocks if "furniture" not in block.element.marks]
    prose = Counter()
    for block in content:
        prose[block.element.named] += _prose_length(block)
    largest = max(prose, key=prose.get, default=None)
    article_signals = [block for block in content if "headline" in block.element.marks]
    article_signals += [block for block in content if block.element.article][:1]
    is_wrapper = any(block.element.named is largest for block in article_signals)
    return [
        (
            element.marks - {"named"}
            if is_wrapper and element.named is largest
            else element.marks
        )
        for element in (block.element for block in blocks)
    ]


def _find_comment_cards(
    blocks: Sequence[Block], marks: Sequence[frozenset[str]], groups: Sequence[Element]
) -> set[Element]:
    """Find comment-like cards: small sibling containers that each start with a byline.

    Their parent container is included if its other blocks are all labels. Cards that are siblings
    of a headline, or follow one with no prose in between, are excluded because they are the article
    itself, such as an interview.
    """
    content_indices = [
        i for i, block_marks in enumerate(marks) if not block_marks & BOILERPLATE_MARKS
    ]
    headline_indices = [i for i in content_indices if "headline" in marks[i]]
    non_label_indices = [i for i in content_indices if not _is_label(blocks[i])]

    def is_article_body(parent: Element, first_index: int) -> bool:
        preceding = non_label_indices[: bisect_left(non_label_indices, first_index)][
            -1:
        ]
        return any(groups[i] is parent or [i] == preceding for i in headline_indices)

    def starts_with_byline(group: Element) -> bool:
        first_block = blocks[group.first]
        is_heading = (
            "heading" in first_block.element.marks and first_block.link_share < 0.5
        )
        is_small = group.end - group.first <= MAX_CARD_BLOCKS and group.tag not in (
            "",
            "tr",
        )
        return is_small and _is_label(first_block) and not is_heading

    candidates = set(filter(starts_with_byline, set(groups)))
    candidates_by_parent = defaultdict(list)
    cards = set()
    for group in candidates:
        candidates_by_parent[group.outer.container].append(group)
    for parent, siblings in candidates_by_parent.items():
        if len(siblings) > 1 and not is_article_body(
            parent, min(card.first for card in siblings)
        ):
            cards.update(siblings)
    prose_groups = {
        group for block, group in zip(blocks, groups) if not _is_label(block)
    }
    return cards | ({card.outer.container for card in cards} - prose_groups)


def extract_block_features(blocks: Sequence[Block]) -> Iterator[dict[str, float]]:
    """Yield each block's features, treating the container with the densest prose as the article."""
    if not blocks:
        return
    marks = _effective_marks(blocks)
    groups = find_sibling_groups(blocks)
    cards = _find_comment_cards(blocks, marks, groups)
    non_card_indices = [i for i, group in enumerate(groups) if group not in cards]
    body_indices = [i for i in non_card_indices if not marks[i] & NON_ARTICLE_MARKS]
    headline_indices = [
        i
        for i in non_card_indices
        if "headline" in marks[i] and not marks[i] & BOILERPLATE_MARKS
    ]

    density = Counter({groups[0]: 0})
    titled_groups = {groups[i] for i in headline_indices}
    for i in body_indices:
        prose_length = 0 if "headline" in marks[i] else _prose_length(blocks[i])
        for container, weight in zip(groups[i].containers(), ANCESTOR_WEIGHTS):
            density[container] += (
                weight
                * prose_length
                * (TITLE_BONUS**weight if container in titled_groups else 1)
            )
    densest = max(density, key=density.get)
    longest_index = max(
        filter(densest.holds, body_indices),
        key=lambda i: _prose_length(blocks[i]),
        default=0,
    )
    title_index = max((i for i in headline_indices if i <= longest_index), default=None)
    article_root = next(
        node
        for node in densest.containers()
        if title_index is None or node.holds(title_index)
    )
    content_mark = next(
        (mark for mark in ("article", "main") if mark in marks[longest_index]), None
    )

    for i, block in enumerate(blocks):
        element = block.element
        yield dict.fromkeys(marks[i], 1.0) | {
            "named": "named" in marks[i]
            and WRAPPER_PROSE_SHARE ** (element.depth - element.named.depth),
            "bias": 1.0,
            "log_length": math.log(len(block.text)),
            "mostly_links": block.link_share**2,
            "ends_sentence": block.text.endswith(SENTENCE_ENDS),
            "title": i == title_index,
            "in_densest_part": densest.holds(i),
            "under_title": article_root.holds(i) and i >= (title_index or 0),
            "in_repeated_card": groups[i] in cards,
            "beside_article": content_mark is not None and content_mark not in marks[i],
            "in_other_article": element.article
            not in (None, blocks[longest_index].element.article),
        }
