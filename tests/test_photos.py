"""Image fingerprints and duplicate search, checked against brute-force pairwise comparison."""

import hashlib
import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from foresift.operators import components, duplicates, images, near_search
from tests.support import assert_rows_equal, get_partition_sizes

N_BITS = 1_798


def brute_force_nearest_matches(queries, candidates, max_distance):
    for key, bits in queries.items():
        distances = (
            (int((bits != other_bits).sum()), other_key)
            for other_key, other_bits in candidates.items()
        )
        matches = [match for match in distances if match[0] <= max_distance]
        yield key, *min(matches, default=(None, None))[::-1], len(matches)


def test_covering_masks_clear_every_bit_pair_in_word():
    masks = near_search.build_covering_masks(radius=2, n_words=1)
    for a, b in combinations(range(images.WORD_BITS), 2):
        assert any(mask & (1 << a | 1 << b) == 0 for [mask] in masks)


def build_duplicate_groups(spark, fingerprints):
    packed = images.pack_bits(np.array(fingerprints)).tolist()
    rows = [(key, str(words), words) for key, words in enumerate(packed)]
    hashes_df = spark.createDataFrame(
        rows, "id bigint, digest string, fingerprint array<bigint>"
    )
    return duplicates.CopyGroups.of(hashes_df, "id")


def test_finds_near_duplicate_when_unrelated_image_is_first_in_all_shared_buckets(
    spark,
):
    packed = images.pack_bits(np.eye(N_BITS, dtype=bool))
    word_indices = packed.argmax(axis=1)
    bit_values = packed.max(axis=1)
    original = np.zeros(N_BITS, bool)
    # No mask clears all three bits, so the images share buckets only through the first word.
    near_duplicate = np.isin(bit_values, [1, 2, 8]) & (word_indices > 0)
    unrelated = word_indices > 0
    clusters_df = build_duplicate_groups(
        spark, [unrelated, original, near_duplicate]
    ).clusters()
    assert_rows_equal(clusters_df, [(0, 0, 1), (1, 1, 2), (2, 1, 2)])


@pytest.mark.parametrize("key_words", [1, 2])
def test_recall_at_max_hamming_distance(spark, key_words):
    rng = np.random.default_rng(1)
    originals = rng.random((600, N_BITS)) < 0.5
    bit_flips = rng.permuted(np.tile(np.arange(N_BITS) < 89, (600, 1)), axis=1)
    fingerprints_df = build_duplicate_groups(
        spark, [*originals, *(originals ^ bit_flips)]
    ).prints
    search = near_search.NearDuplicateSearch(key_words=key_words)
    assert search.links(fingerprints_df).count() == 600
    assert replace(search, complete=False).links(fingerprints_df).count() >= 0.97 * 600


@pytest.mark.usefixtures("without_automatic_help")
def test_hot_key_candidate_pairs_are_verified_across_partitions(spark):
    zero_fingerprint = "array_repeat(0L, 30) as fingerprint"
    fingerprints_df = spark.range(12_001).selectExpr(
        "id as group", "1L as size", zero_fingerprint
    )
    pairs_df = spark.range(12_000).selectExpr("id as member_a", "12000L as member_b")
    sizes = get_partition_sizes(
        near_search.NearDuplicateSearch().verify(
            pairs_df, fingerprints_df, fingerprints_df
        )
    )
    assert sum(sizes) == 12_000 and max(sizes) < 4_000


def test_connected_components_of_chain_and_star_without_local_contraction(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_contract_locally", lambda batches: batches)
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((500, node) for node in range(100, 140))]
    df = spark.createDataFrame(edges, "a long, b long")
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 140), 500]),
    ]
    assert_rows_equal(components.connected_components(df, "a", "b"), expected)
