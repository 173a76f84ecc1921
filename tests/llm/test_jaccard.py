"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foresift.llm import divide_skip, lone_shingles
from foresift.llm.divide_skip import merge_skip, find_similar_sets
from foresift.llm.jaccard import JaccardJoin, drop_near_duplicates
from foresift.llm.lone_shingles import count_singleton_shingles
from foresift.llm.texts import sizes_to_offsets
from foresift.operators import joins
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def make_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, percent):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= percent * len(sets[a] | sets[b])
    ]


def label_connected_components(n_sets, links):
    labels = list(range(n_sets))
    for a, b, _ in links:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    return [labels.index(label) for label in labels]


def smallest(keys):
    return min((key for key in keys if key is not None), default=None)


def brute_force_groups_and_links(rows, size, percent):
    """Return the expected rows of ``JaccardJoin.groups`` and ``JaccardJoin.links``."""
    keys = [row[0] for row in rows]
    sets = [make_shingles(row[1], size) for row in rows]
    pairs = find_similar_pairs(sets, percent)
    labels = label_connected_components(len(sets), pairs)
    class_ids = [
        (
            smallest(k for k, other in zip(keys, sets) if other == shingles)
            if shingles
            else key
        )
        for key, shingles in zip(keys, sets)
    ]
    component_ids = [
        smallest(k for k, other in zip(keys, labels) if other == label)
        for label in labels
    ]
    links = {
        (*sorted([class_ids[a], class_ids[b]]), n, len(sets[a] | sets[b]))
        for a, b, n in pairs
        if sets[a] != sets[b]
    }
    return list(zip(keys, map(len, sets), class_ids, component_ids)), links


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng.randrange(40), 1
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with many pairs near the similarity threshold.

    Includes near-duplicate clusters, a chain of edits, truncated copies and shared passages.
    """
    rng, texts = random.Random(5), [generate_text(1, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for seed, n_words in [(2, 120), (3, 60), (4, 300)]:
        base_text = generate_text(seed, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, n_words // 30 + 1))
            for _ in range(60)
        ]
        texts += [
            " ".join(base_text.split()[: n_words * percent // 100])
            for percent in range(60, 100, 3)
        ]
    texts += [f"{generate_text(5, 80)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [generate_text(200 + n, 50) for n in range(30)]
    texts += [
        "a b",
        "A \t B",
        "b a",
        "a b c",
        "a b c a",
        "é x",
        "É x",
        "x " * 4,
        "X " * 9,
    ]
    doc_ids = rng.sample(range(10_000), len(texts))
    return make_edge_case_documents() + [
        make_document(*pair) for pair in zip(doc_ids, texts)
    ]


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25
)


def flatten_with_offsets(sets):
    return np.array(list(chain.from_iterable(map(sorted, sets)))), sizes_to_offsets(
        list(map(len, sets))
    )


@given(SETS_STRATEGY, st.integers(1, 9), st.sets(st.integers(0, 11)))
def test_merge_skip_matches_naive_counting(posting_lists, threshold, excluded_ids):
    postings, offsets = flatten_with_offsets(posting_lists)
    candidate_mask = bytearray(i not in excluded_ids for i in range(12))
    actual = merge_skip(
        postings.tolist(), zip(offsets, offsets[1:]), threshold, candidate_mask
    )
    counts = sorted(Counter(postings.tolist()).items())
    assert list(actual) == [
        (set_id, n) for set_id, n in counts if n >= threshold and candidate_mask[set_id]
    ]


@given(SETS_STRATEGY, st.integers(1, 100))
def test_find_similar_sets_returns_all_pairs_or_spanning_forest(sets, percent):
    expected = find_similar_pairs(sets, percent)
    assert sorted(find_similar_sets(*flatten_with_offsets(sets), percent)) == expected
    spanning_edges = list(
        find_similar_sets(*flatten_with_offsets(sets), percent, np.arange(len(sets)))
    )
    labels = label_connected_components(len(sets), expected)
    assert (
        set(spanning_edges) <= set(expected)
        and label_connected_components(len(sets), spanning_edges) == labels
    )
    assert len(spanning_edges) == len(sets) - len(set(labels))


def test_near_duplicate_cluster_scales_linearly(monkeypatch):
    pop_counts = Counter()
    original_heappop = divide_skip.heappop
    monkeypatch.setattr(
        divide_skip,
        "heappop",
        lambda heap: pop_counts.update("n") or original_heappop(heap),
    )
    sets = [set(range(200)) - {i % 200} | {1_000 + i} for i in range(1_500)]
    assert (
        len(
            list(
                find_similar_sets(*flatten_with_offsets(sets), 85, np.arange(len(sets)))
            )
        )
        == len(sets) - 1
    )
    assert pop_counts["n"] < 40 * len(sets)


@pytest.mark.parametrize(
    "size, percent, tile", [(4, 85, 1_500), (5, 80, 1 << 17), (1, 50, 4_000)]
)
def test_groups_and_links_match_brute_force(
    spark, corpus, monkeypatch, size, percent, tile
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50 if size == 4 else 10_000)
    monkeypatch.setattr(lone_shingles, "POSTINGS_PER_BUCKET", 10_000)
    docs_df = add_conflicting_columns(make_dataframe(spark, corpus))
    join = JaccardJoin(docs_df, shingle_words=size, percent=percent, tile_shingles=tile)
    expected_groups, expected_links = brute_force_groups_and_links(
        corpus, size, percent
    )
    assert len(expected_links) > 500
    assert_rows_equal(join.groups(), expected_groups)
    assert_rows_equal(join.links(), expected_links)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(103)]
    other_words = [word.upper() + "x" for word in words]
    texts = [words, words[:88], other_words, other_words[:87]]
    docs_df = make_dataframe(
        spark, [make_document(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    groups_df = JaccardJoin(docs_df, shingle_words=4, percent=85).groups()
    assert_rows_equal(
        groups_df, [(0, 100, 0, 0), (1, 85, 1, 0), (2, 100, 2, 2), (3, 84, 3, 3)]
    )


def test_drop_near_duplicates_keeps_first_full_row_per_component(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    originals = [
        (2, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (8, ""),
        (None, None),
    ]
    duplicates = [
        (2, text_a),
        (5, f"{text_a} more"),
        (None, text_a.upper()),
        (9, f"more {text_b}"),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, [make_document(*row) for row in duplicates + originals])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), originals)


def test_singleton_shingle_counts_ignore_duplicate_sets(spark):
    docs_df = make_dataframe(
        spark,
        [make_document(i, text) for i, text in enumerate(["a b c", "c a b", "c d"])],
    )
    counts_df = count_singleton_shingles(
        docs_df, shingle_words=1, share=1, n_shingles=5
    )
    assert_rows_equal(counts_df.select("n_lone"), [(1,), (2,)])


@pytest.mark.parametrize("rows", [[], [make_document(1, None), make_document(2, " ")]])
def test_handles_input_without_shingles(spark, rows):
    join = JaccardJoin(make_dataframe(spark, rows))
    assert_rows_equal(join.groups(), [(row[0], 0, row[0], row[0]) for row in rows])
    assert join.links().collect() == []
