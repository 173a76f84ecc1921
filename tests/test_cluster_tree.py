"""Test the distributed linkage tree against sequential agglomerative clustering."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foresift.models import cluster_tree
from foresift.models.cluster_tree import Cluster, build_linkage_tree, merge_safe_pairs
from foresift.plans.campaign_reports import lifespan_cluster_tree
from tests.support import assert_rows_equal, read_table_rows

LINKAGE_COLUMNS = (
    "merge_no",
    "left_merge",
    "right_merge",
    "low",
    "high",
    "height",
    "n_rows",
)
# Epoch seconds for the years 1 to 9999.
VALID_EPOCH_SECONDS = range(-62_135_596_800, 253_402_300_800)


def is_valid_timestamp(seconds):
    return seconds is not None and seconds in VALID_EPOCH_SECONDS


def reference_linkage(values):
    clusters = [(value, value, n, None) for value, n in sorted(Counter(values).items())]
    merges = []
    while len(clusters) > 1:
        index = min(
            range(len(clusters) - 1), key=lambda i: clusters[i + 1][1] - clusters[i][0]
        )
        (low, _, n_left, left), (_, high, n_right, right) = clusters[index : index + 2]
        merges.append(
            (len(merges) + 1, left, right, low, high, high - low, n_left + n_right)
        )
        clusters[index : index + 2] = [(low, high, n_left + n_right, len(merges))]
    return merges


def tree_of(spark, values, **options):
    df = spark.createDataFrame(
        [(value, "other") for value in values], "v bigint, low string"
    )
    return build_linkage_tree(df, "v", **options).select(*LINKAGE_COLUMNS)


def test_tie_merges_leftmost_pair_first(spark):
    expected = [(1, None, None, 0, 1, 1, 2), (2, 1, None, 0, 2, 2, 4)]
    assert_rows_equal(tree_of(spark, [0, 1, 2, 2, None]), expected)


@pytest.mark.parametrize("values", [[], [None], [7, 7]])
def test_fewer_than_two_distinct_values_give_no_merges(spark, values):
    assert tree_of(spark, values).collect() == []


@given(st.lists(st.integers(1, 6), min_size=1, max_size=40), st.data())
def test_block_merges_are_subset_of_global_merges(gaps, data):
    values = list(accumulate(gaps))
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    block = [Cluster(value, value, 1) for value in values[start:end]]
    active, merged = merge_safe_pairs(block, start == 0, end == len(values))
    actual = {cluster[:2] for cluster in active + merged if cluster.n_rows > 1}
    expected = {merge[3:5] for merge in reference_linkage(values)}
    assert actual == expected if len(block) == len(values) else actual <= expected


@pytest.mark.parametrize(
    "gaps",
    [
        Random(1).choices(range(1, 1_000), k=600),
        Random(2).choices([1, 2, 5], [60, 1, 1], k=300),
        sorted(Random(3).choices([1, 2, 3, 9], k=150)),
        range(90, 0, -1),
    ],
    ids=["irregular", "dense with holes", "widening", "narrowing"],
)
def test_small_blocks_match_reference_linkage(spark, gaps):
    values = list(accumulate(gaps, initial=-200))
    values += values[::7]
    assert_rows_equal(
        tree_of(spark, values, block_clusters=41), reference_linkage(values)
    )


def test_evenly_spaced_values_converge_in_logarithmic_rounds(spark, monkeypatch):
    cluster_counts = []
    merge_along_runs = cluster_tree._merge_along_runs

    def spy_merge_along_runs(clusters_df, size):
        cluster_counts.append(clusters_df.count())
        return merge_along_runs(clusters_df, size)

    monkeypatch.setattr(cluster_tree, "_merge_along_runs", spy_merge_along_runs)
    assert_rows_equal(
        tree_of(spark, range(1_000), block_clusters=75), reference_linkage(range(1_000))
    )
    assert 0 < len(cluster_counts) <= 4


def test_lifespan_cluster_tree_matches_reference_linkage(spark, data_dir):
    lifespans = [
        row["deadline"] - row["created_at"]
        for row in read_table_rows(data_dir, "campaigns")
        if row["split"] == "train"
        and is_valid_timestamp(row["created_at"])
        and is_valid_timestamp(row["deadline"])
    ]
    expected = [
        (*merge[:3], *(seconds / 86_400 for seconds in merge[3:6]), merge[6])
        for merge in reference_linkage(lifespans)
    ]
    assert_rows_equal(lifespan_cluster_tree(spark, data_dir), expected)
