"""Tests for collision-counting LSH, validated against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from foresift.llm import neighbours
from foresift.llm.neighbours import (
    WINDOW_RADII,
    CollisionIndex,
    SortedProjections,
    QueryWindows,
    collision_threshold,
    find_nearest_neighbours,
    random_directions,
)
from foresift.llm.reports import nearest_embeddings
from tests.llm.corpus import make_dataframe, add_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        matches = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in matches] == [1, 2, 3, 4, 5]
        scores = sorted(cosines[[row.vec_id for row in matches]], reverse=True)
        assert [row.score for row in matches] == pytest.approx(scores, abs=1e-14)
        hits += len({row.vec_id for row in matches} & set(np.argsort(-cosines)[:5]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = nearest_embeddings(spark, sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.95


@pytest.mark.parametrize(
    ("dimension", "shard_rows"), [(3, 500), (64, 500), (300, 5_000)]
)
def test_recall_across_dimensions_and_shard_sizes(spark, dimension, shard_rows):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((2_000, dimension)) * rng.uniform(0.1, 9, (2_000, 1))
    items = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    results = find_nearest_neighbours(
        items, items.filter("vec_id < 100"), shard_rows=shard_rows
    ).collect()
    assert compute_recall(results, vectors, range(100)) >= 0.95


@pytest.mark.parametrize("n_clusters", [2_000, 40])
def test_recall_with_multiple_query_blocks_and_multi_shard_bundles(
    spark, monkeypatch, n_clusters
):
    monkeypatch.setattr(neighbours, "MIN_BUNDLES", 1)
    monkeypatch.setattr(neighbours, "VALUES_PER_SIDE", 500 * 32)
    rng = np.random.default_rng(n_clusters)
    centres = rng.standard_normal((n_clusters, 32)).repeat(2_000 // n_clusters, axis=0)
    vectors = centres + rng.normal(0, 0.2, centres.shape)
    items = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    results = find_nearest_neighbours(
        items, items.filter("vec_id < 600"), shard_rows=50
    ).collect()
    assert compute_recall(results, vectors, range(600)) >= 0.95


def test_rows_are_deduplicated_before_search(spark, monkeypatch):
    original_search_bundle = neighbours.search_bundle

    def search_with_size_limit(bundle, block, *args):
        if max(len(bundle), len(block)) > 2:
            raise MemoryError("The repeats reached one task.")
        return original_search_bundle(bundle, block, *args)

    monkeypatch.setattr(neighbours, "search_bundle", search_with_size_limit)
    items = make_dataframe(
        spark, [(0, [1.0, 0.0])] * 900 + [(1, [3.0, 4.0])], VECTOR_SCHEMA
    )
    assert_rows_equal(
        find_nearest_neighbours(items, items), [(0, 1, 1, 0.6), (1, 1, 0, 0.6)]
    )


def test_collision_threshold_prunes_most_candidates():
    vectors = np.random.default_rng(0).standard_normal((4_000, 64))
    index = CollisionIndex(
        np.arange(4_000), vectors, random_directions(64, 192, seed=1)
    )
    counts = index.windows(vectors[:20]).widen(np.full(20, 1.1))
    assert (counts.diagonal() == 192).all()
    assert (counts >= collision_threshold(192, 0.05)).mean() < 0.1


@pytest.mark.parametrize("walked_share", [0, 1 / 8, 1])
def test_widen_counts_projections_within_windows(monkeypatch, walked_share):
    monkeypatch.setattr(neighbours, "MAX_WALKED_SHARE", walked_share)
    values = np.random.default_rng(2).standard_normal((16, 256)).round(2)
    centres = values[:, :6]
    scales = np.linspace(0.5, 2, 6)
    windows = QueryWindows(SortedProjections(values), centres)
    for radius in (0.001, 0.1, 0.1, 0.9, 5):
        half_width = WINDOW_RADII * (radius * scales)
        lower = (centres - half_width)[:, :, None]
        upper = (centres + half_width)[:, :, None]
        in_window = (lower <= values[:, None]) & (values[:, None] < upper)
        assert np.array_equal(windows.widen(radius * scales), in_window.sum(axis=0))
        windows.keep(np.arange(len(scales)) > 0)
        centres, scales = centres[:, 1:], scales[1:]


def test_narrow_windows_scan_only_matching_entries_once(monkeypatch):
    scanned_counts = []
    original_walk = SortedProjections.walk

    def walk_spy(*args):
        scanned_counts.append((counts := original_walk(*args)).sum())
        return counts

    monkeypatch.setattr(SortedProjections, "walk", walk_spy)
    monkeypatch.delattr(SortedProjections, "sweep")
    vectors = np.random.default_rng(3).standard_normal((4_000, 64))
    index = CollisionIndex(
        np.arange(4_000), vectors, random_directions(64, 128, seed=1)
    )
    windows = index.windows(vectors[:10])
    for radius in (0.02, 0.04, 0.08):
        counts = windows.widen(np.full(10, radius))
    assert sum(scanned_counts) == counts.sum() < 0.07 * 10 * 128 * 4_000


def test_search_skips_small_radii_and_is_independent_of_query_order(monkeypatch):
    searched_radii = []
    original_widen = QueryWindows.widen

    def widen_spy(windows, radii):
        searched_radii.extend(radii)
        return original_widen(windows, radii)

    monkeypatch.setattr(QueryWindows, "widen", widen_spy)
    vectors = np.random.default_rng(4).standard_normal((2_000, 64))
    items = pa.table(
        {"id": range(2_000), "vector": list(vectors), "shard": [0] * 2_000}
    )
    search_args = random_directions(64, 128, seed=1), 5, collision_threshold(128, 0.05)
    results = neighbours.search_bundle(items, items[:640], *search_args)
    assert len(searched_radii) < 2 * 640
    assert results == neighbours.search_bundle(items, items[:640][::-1], *search_args)


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_edge_case_rows_and_ties(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "MIN_BUNDLES", 1)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("inf")],
        [float("nan"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [3e200, 4e200]),
        (2, [0.0, 1e-200]),
        (1, [0.0, 2.0]),
        (1, [-1.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    items = add_conflicting_columns(make_dataframe(spark, rows, VECTOR_SCHEMA))
    queries = items.filter("vec_id = 0 or vec_id >= 5")
    result_df = find_nearest_neighbours(items, queries, shard_rows=shard_rows)
    assert_rows_equal(
        result_df, [(0, 1, 3, 0.6), (0, 2, 1, 0.0), (0, 3, 2, 0.0), (0, 4, 4, -1.0)]
    )


@pytest.mark.parametrize("shard_rows", [5, 200])
def test_identical_vectors_break_ties_by_smallest_id(spark, shard_rows):
    items = make_dataframe(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)], VECTOR_SCHEMA
    )
    result_df = find_nearest_neighbours(
        items, items.filter("vec_id = 2"), k=3, shard_rows=shard_rows
    )
    assert_rows_equal(result_df, [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)])


def test_empty_table(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
