"""Test boosted trees against exhaustive search and for invariance to partitioning."""

import pickle
from contextlib import closing
from dataclasses import replace
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from foresift.boosting import (
    booster,
    forest,
    growth,
    histograms,
    merging,
    shards,
    stage,
    subtrees,
)
from foresift.boosting.binning import Block
from foresift.boosting.ensemble import BoostedModel
from foresift.boosting.histograms import FIXED_POINT_UNIT
from foresift.boosting.settings import BoostSettings, ModelSpec
from foresift.boosting.training import (
    EarlyStopping,
    EarlyStoppingResult,
    assign_folds,
    train,
)
from foresift.models.matrix import assemble_features
from foresift.session import materialize
from foresift.sources.outputs import write_outputs
from tests.support import assert_rows_equal

N_DENSE_FEATURES = 3
TERM_SCHEMA = "indices array<int>, counts array<int>"
SUBSAMPLED_SETTINGS = BoostSettings(
    rounds=3, max_depth=3, row_share=0.7, feature_share=0.8
)


@pytest.fixture(scope="module")
def examples():
    """Generate labelled rows of three numeric features with missing values and two term counts.

    Feature 2 is noise; a missing value in feature 1 is predictive of the label.
    """
    rng = np.random.default_rng(1)
    x = np.hstack([rng.integers(20, size=(900, 3)), rng.poisson(0.4, (900, 2))]) * 1.0
    x[:, :N_DENSE_FEATURES][rng.random((900, N_DENSE_FEATURES)) < 0.15] = nan
    log_odds = 3 * (x[:, 0] > 12) + 2 * np.isnan(x[:, 1]) - 2 * x[:, 3] + x[:, 4] - 1
    return x, (rng.logistic(size=900) < log_odds).astype(int)


@pytest.fixture(scope="module")
def matrix(spark, examples):
    rows = [
        (
            key,
            int(y),
            *x[:N_DENSE_FEATURES].tolist(),
            terms.tolist(),
            list(map(int, x[N_DENSE_FEATURES + terms])),
        )
        for key, (x, y) in enumerate(zip(*examples))
        for terms in [np.flatnonzero(x[N_DENSE_FEATURES:])]
    ]
    schema = f"id int, y int, a double, b double, noise double, {TERM_SCHEMA}"
    terms_df = spark.createDataFrame(
        [(0, "bad"), (1, "good")], "term_index int, term string"
    )
    df = materialize(spark.createDataFrame(rows, schema))
    return assemble_features(df, "id", F.col("y"), ["a", "b", "noise"], terms=terms_df)


def brute_force_tree(x, g, h, settings, depth=0):
    """Return each row's leaf value, trying every threshold with missing values on either side."""

    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + settings.l2)

    splits = [
        (column < threshold) | (np.isnan(column) & missing_left)
        for column in x.T
        for threshold in np.unique(column[~np.isnan(column)])
        for missing_left in (True, False)
    ]
    valid_splits = [
        split
        for split in splits
        if min(h[split].sum(), h[~split].sum()) >= settings.min_child_weight
    ]
    values = np.full(len(x), -settings.rate * g.sum() / (h.sum() + settings.l2))
    if valid_splits and depth < settings.max_depth:
        best = max(valid_splits, key=lambda split: score(split) + score(~split))
        if score(best) + score(~best) - score(best | ~best) > settings.min_gain:
            for mask in (best, ~best):
                values[mask] = brute_force_tree(
                    x[mask], g[mask], h[mask], settings, depth + 1
                )
    return values


@pytest.mark.parametrize(
    "settings",
    [
        BoostSettings(
            rounds=3, max_depth=3, min_child_weight=5, l2=2, positive_weight=1.5
        ),
        BoostSettings("exponential", rounds=12, rate=0.1, max_depth=2, min_gain=4),
    ],
)
def test_margins_match_exhaustive_search(matrix, examples, settings):
    x, y = examples
    model = train(matrix, settings).model
    margins = np.full(len(y), model.base_margin)
    weights = np.where(y, settings.positive_weight, 1)
    for _ in range(settings.rounds):
        if settings.loss == "logistic":
            probabilities = 1 / (1 + np.exp(-margins))
            g = probabilities - y
            h = probabilities * (1 - probabilities)
        else:
            h = np.exp(np.where(y, -margins, margins))
            g = np.where(y, -h, h)
        margins += brute_force_tree(x, g * weights, h * weights, settings)
    assert_rows_equal(
        model.score(matrix.rows).select("id", "margin"),
        enumerate(margins),
        tolerance=1e-4,
    )


def force_large_data_path(monkeypatch):
    """Cache every level, train models separately, and merge histograms in two reducer tiers."""
    monkeypatch.setattr(shards, "CACHE_PRICE", 0)
    monkeypatch.setattr(booster, "TEAM_MARGINS", 1)
    monkeypatch.setattr(merging, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(merging, "FAN_IN", 2)


@pytest.mark.parametrize("large", [False, True])
def test_trees_are_invariant_to_partitioning_and_stage_size(matrix, monkeypatch, large):
    baseline = train(
        matrix, SUBSAMPLED_SETTINGS, n_folds=2, metrics=["error_rate", "auc"]
    )
    monkeypatch.setattr(shards, "MAX_TASK_ROWS", 250)
    monkeypatch.setattr(booster, "CELLS_PER_PART", 1_000)
    monkeypatch.setattr(booster, "ROUNDS_PER_STAGE", 2)
    monkeypatch.setattr(stage, "ROWS_PER_RANGE", 100)
    monkeypatch.setattr(merging, "MAX_COLLECTED_CELLS", 1_000)
    if large:
        force_large_data_path(monkeypatch)
    table = shards.TrainingTable.of(assign_folds(matrix, n_folds=0, seed=1), n_bins=64)
    assert table.batches.select(F.spark_partition_id()).distinct().count() == 4
    partitioned = train(
        matrix, SUBSAMPLED_SETTINGS, n_folds=2, metrics=["error_rate", "auc"]
    )
    assert np.array_equal(baseline.model.nodes, partitioned.model.nodes)
    for expected, actual in zip(
        baseline.fold_models, partitioned.fold_models, strict=True
    ):
        assert np.array_equal(expected.nodes, actual.nodes)
    pd.testing.assert_frame_equal(baseline.history, partitioned.history)


def test_concurrent_boosters_share_driver_collect_limit(matrix, monkeypatch):
    shuffles = []
    original_merge = merging.HistogramMerger._added_up

    def spy_merge(merger, partial_histograms):
        shuffles.append(partial_histograms)
        return original_merge(merger, partial_histograms)

    def train_first_tree(n_concurrent):
        with closing(
            booster.Booster(table, [ModelSpec(SUBSAMPLED_SETTINGS)], n_concurrent)
        ) as trainer:
            return trainer.advance(1).trees[1]

    monkeypatch.setattr(merging.HistogramMerger, "_added_up", spy_merge)
    table = shards.TrainingTable.of(assign_folds(matrix, n_folds=0, seed=1), n_bins=64)
    baseline_tree = train_first_tree(1)
    assert not shuffles
    assert np.array_equal(train_first_tree(merging.MAX_COLLECTED_CELLS), baseline_tree)
    assert len(shuffles) == SUBSAMPLED_SETTINGS.max_depth


def test_training_recovers_from_eviction_of_all_cached_shards(
    spark, matrix, monkeypatch
):
    baseline = train(matrix, SUBSAMPLED_SETTINGS).model
    find_splits = booster.Booster._find_splits

    def evict_then_find_splits(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted.append(cached_rdd.unpersist(True))
        return find_splits(*args)

    evicted = []
    force_large_data_path(monkeypatch)
    monkeypatch.setattr(booster, "ROUNDS_PER_STAGE", 2)
    monkeypatch.setattr(shards, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(booster.Booster, "_find_splits", evict_then_find_splits)
    assert np.array_equal(
        train(matrix, SUBSAMPLED_SETTINGS).model.nodes, baseline.nodes
    )
    assert len(evicted) > 10


def test_row_state_is_cached_and_histograms_are_built_only_for_smaller_siblings(
    spark, matrix, monkeypatch
):
    counters = {
        name: spark.sparkContext.accumulator(0)
        for name in ("_draw", "_descend", "weight")
    }

    def count_calls(func, counter):
        return lambda *args: counter.add(1) or func(*args)

    def record_weight(
        levels, samples, build_histograms=booster._tally, weight=counters["weight"]
    ):
        partial_histograms = list(build_histograms(levels, samples))
        weight.add(int(partial_histograms[0][1].sums[:, 1, 0].sum()))
        return partial_histograms

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(booster, "_tally", record_weight)
    for name in ("_draw", "_descend"):
        monkeypatch.setattr(
            booster, name, count_calls(getattr(booster, name), counters[name])
        )
    nodes = train(matrix, BoostSettings(rounds=1, max_depth=4)).model.nodes
    assert (counters["_draw"].value, counters["_descend"].value) == (1, 3)
    assert (
        1 < counters["weight"].value * FIXED_POINT_UNIT / nodes["cover"][0] <= 1 + 3 / 2
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_short_run_matches_first_trees_of_long_run(matrix):
    settings = replace(SUBSAMPLED_SETTINGS, rounds=60, rate=0.025, max_depth=1)
    short_model, long_model = (
        train(matrix, settings.limited_to(rounds)).model for rounds in (3, None)
    )
    assert (
        short_model.base_margin == long_model.base_margin and long_model.n_trees == 60
    )
    assert np.array_equal(short_model.nodes, long_model.first_trees(3).nodes)


def test_large_term_counts_get_distinct_bins(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id",
        "0 as flat",
        "array(0) as indices",
        "array(int(1000 * (1 + id % 4))) as counts",
    )
    terms_df = spark.createDataFrame([(0, "term")], "term_index int, term string")
    matrix = assemble_features(df, "id", F.expr("id % 4 = 3"), ["flat"], terms=terms_df)
    write_outputs(
        spark, str(tmp_path), train(matrix, BoostSettings(rounds=1)).model.tables()
    )
    splits_df = (
        BoostedModel.load(spark, str(tmp_path)).tree_table().where("not is_leaf")
    )
    assert_rows_equal(splits_df["feature", "threshold"], [("term", 3_999.5)])


def test_task_count_caps_rows_per_task_and_parallelizes_small_tables():
    assert (
        10**11 / shards.choose_task_count(10**11, cores=4_000) <= shards.MAX_TASK_ROWS
    )
    assert shards.choose_task_count(12_000, cores=8) == 3


def test_splits_on_rare_flag_in_large_table(spark):
    df = spark.range(400_000).selectExpr(
        "id", "int(id % 50000 = 7) as flag", "id % 97 as noise"
    )
    matrix = assemble_features(df, "id", F.col("flag"), ["noise", "flag"])
    model = train(
        matrix, BoostSettings(rounds=1, max_depth=1, base_score=0.5, n_bins=8)
    ).model
    assert_rows_equal(
        model.tree_table().where("not is_leaf")["feature", "threshold"], [("flag", 1.0)]
    )
    assert len(model.edges.numbers[0]) == 7


def test_holdout_labels_do_not_leak_into_model(matrix):
    holdout = F.col("id") >= 600
    flipped_df = matrix.rows.withColumn(
        "label", F.expr("if(id >= 600, 1 - label, label)")
    )
    baseline = train(matrix, SUBSAMPLED_SETTINGS, holdout=holdout)
    flipped = train(matrix.with_rows(flipped_df), SUBSAMPLED_SETTINGS, holdout=holdout)
    assert np.array_equal(baseline.model.nodes, flipped.model.nodes)


def test_early_stopping_triggers_after_patience_rounds(matrix):
    overfit_settings = BoostSettings(rounds=500, rate=0.8, min_child_weight=0.1)
    stopping = EarlyStopping("log_loss", patience=12)
    result = train(matrix, overfit_settings, n_folds=2, stopping=stopping)
    best_round = result.verdict.best_round
    assert result.model.n_trees == result.history["round_no"].max() == best_round + 12
    refitted = train(matrix, replace(overfit_settings, rounds=best_round)).model
    assert np.array_equal(result.best_model().nodes, refitted.nodes)


def test_early_stopping_selects_earliest_best_round():
    assert EarlyStopping("auc", 2).judge(
        [0.5, 0.7, 0.7, 0.6, 0.9]
    ) == EarlyStoppingResult(2, 0.7, 4)
    assert EarlyStopping("log_loss", 3).judge([nan, 0.7, 0.6]) == EarlyStoppingResult(
        3, 0.6, None
    )
    assert EarlyStopping("auc", 1).judge([nan, nan]) == EarlyStoppingResult(1, None, 2)


def test_tree_table_reproduces_margins(matrix, examples):
    model = train(matrix, replace(SUBSAMPLED_SETTINGS, max_splits=5)).model
    nodes = {
        (node.tree_no, node.node_id): node for node in model.tree_table().collect()
    }
    assert len(nodes) == 3 * (5 + 6)

    def get_leaf_value(row, tree_no, node_id=1):
        node = nodes[tree_no, node_id]
        if node.is_leaf:
            return node.leaf_value
        assert node.cover == sum(
            nodes[tree_no, 2 * node_id + side].cover for side in (0, 1)
        )
        value = row[["a", "b", "noise", "bad", "good"].index(node.feature)]
        go_right = node.missing_right if np.isnan(value) else value >= node.threshold
        return get_leaf_value(row, tree_no, 2 * node_id + go_right)

    leaf_values = np.array(
        [[get_leaf_value(row, tree_no) for tree_no in range(3)] for row in examples[0]]
    )
    expected = enumerate((model.base_margin + leaf_values.cumsum(axis=1)).tolist())
    assert_rows_equal(
        matrix.rows.select("id", model.staged_margins([1, 2, 3])), expected
    )


def test_loaded_model_scores_identically_and_ranks_informative_features_first(
    spark, matrix, tmp_path
):
    model = train(matrix, BoostSettings(rounds=4, max_depth=3)).model
    write_outputs(spark, str(tmp_path), model.tables())
    loaded = BoostedModel.load(spark, str(tmp_path))
    assert_rows_equal(loaded.score(matrix.rows), model.score(matrix.rows), tolerance=0)
    importance = loaded.importance().toPandas().sort_values("importance_rank")
    assert importance["feature"].tolist()[:2] == ["a", "bad"]
    assert importance[["gain", "cover", "frequency"]].sum().tolist() == pytest.approx(
        [1, 1, 1]
    )


def test_handles_single_class_and_fewer_rows_than_folds(matrix):
    small_matrix = matrix.with_rows(
        materialize(matrix.rows.where("label = 1").limit(2))
    )
    result = train(
        small_matrix,
        SUBSAMPLED_SETTINGS,
        n_folds=5,
        stopping=EarlyStopping("auc", patience=5),
    )
    assert result.verdict == EarlyStoppingResult(1, None, None)
    assert all(
        0.5 < row.probability < 1
        for row in result.model.score(small_matrix.rows).collect()
    )
    assert result.model.importance().isEmpty()


def test_empty_training_set_gives_constant_model_and_logs_warning(matrix, caplog):
    model = train(matrix.with_rows(matrix.rows.limit(0)), SUBSAMPLED_SETTINGS).model
    assert_rows_equal(
        model.score(matrix.rows).select("probability").distinct(), [(0.5,)]
    )
    assert "no labelled rows" in caplog.text


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="Shares"):
        BoostSettings(row_share=0)


def test_features_with_few_bins_are_aggregated_in_one_pass(monkeypatch):
    rng = np.random.default_rng(1)
    n_rows = 5_000
    passes = []
    sum_by = histograms._sum_by
    bin_counts = np.array([3, 4, 5])
    dense = rng.integers(bin_counts[:, None], size=(3, n_rows)).astype(np.uint8)
    block = Block(
        dense, np.zeros(n_rows + 1, int), np.empty(0, int), np.empty(0, np.uint8)
    )
    nodes = rng.integers(2, size=n_rows)
    gradients = rng.integers(-9, 9, n_rows)
    builder = histograms.HistogramBuilder(
        block, np.arange(n_rows), nodes, gradients + 1j, 2
    )
    monkeypatch.setattr(
        histograms, "_sum_by", lambda *args: passes.append(1) or sum_by(*args)
    )
    [histogram] = builder.tallies(
        histograms.split_into_bands(np.arange(3), bin_counts, 3, 100)
    )
    bin_masks = [
        column == value
        for column, n_bins in zip(dense, bin_counts)
        for value in range(n_bins)
    ]
    for node, sums in enumerate(histogram.sums):
        row_masks = np.array(
            [nodes == node, *(mask & (nodes == node) for mask in bin_masks)]
        )
        assert np.array_equal(sums, [row_masks @ gradients, row_masks.sum(axis=1)])
    assert len(passes) == 1


def test_term_histograms_of_large_blocks_are_built_without_hashing(monkeypatch):
    rng, n_rows = np.random.default_rng(1), 2_000
    counts = rng.poisson(0.5, (n_rows, 6)).clip(max=2).astype(np.uint8)
    row_indices, terms = counts.nonzero()
    offsets = row_indices.searchsorted(np.arange(n_rows + 1))
    block = Block(
        np.zeros((1, n_rows), np.uint8), offsets, terms + 1, counts[row_indices, terms]
    )
    nodes = rng.integers(2, size=n_rows)
    gradients = rng.integers(-9, 9, n_rows)
    builder = histograms.HistogramBuilder(
        block, np.arange(n_rows), nodes, gradients + 1j, 2
    )
    [band] = histograms.split_into_bands(np.array([1, 2, 4]), np.full(7, 3), 1, 100)
    monkeypatch.delattr(pd, "factorize")
    [histogram] = builder.tallies([band])
    bin_masks = [
        (column == count) & (column > 0)
        for column in counts.T[[0, 1, 3]]
        for count in range(3)
    ]
    for node, sums in enumerate(histogram.table(2, band)):
        row_masks = np.array(
            [nodes == node, *(mask & (nodes == node) for mask in bin_masks)]
        )
        assert np.array_equal(sums, [row_masks @ gradients, row_masks.sum(axis=1)])


@pytest.mark.parametrize("max_rows", [900, 200])
def test_local_subtrees_need_fewer_jobs_and_match_level_wise_growth(
    matrix, monkeypatch, max_rows
):
    deep_settings = replace(
        SUBSAMPLED_SETTINGS, rounds=2, max_depth=15, min_child_weight=0.3
    )
    calls = []
    find_splits = booster.Booster._find_splits

    def spy_find_splits(*args):
        calls.append(1)
        return find_splits(*args)

    monkeypatch.setattr(shards, "MAX_TASK_ROWS", 300)
    monkeypatch.setattr(booster.Booster, "_find_splits", spy_find_splits)
    monkeypatch.setattr(subtrees, "MAX_SUBTREE_ROWS", max_rows)
    with_subtrees = train(matrix, deep_settings, n_folds=2)
    n_calls_with_subtrees = len(calls)
    monkeypatch.setattr(subtrees, "MAX_SUBTREE_ROWS", 0)
    level_wise = train(matrix, deep_settings, n_folds=2)
    assert n_calls_with_subtrees <= 2 * 7 < len(calls) - n_calls_with_subtrees
    assert np.array_equal(with_subtrees.model.nodes, level_wise.model.nodes)
    for actual, expected in zip(
        with_subtrees.fold_models, level_wise.fold_models, strict=True
    ):
        assert np.array_equal(actual.nodes, expected.nodes)


def test_columnar_prediction_matches_tree_traversal(matrix, monkeypatch):
    model = train(
        matrix, BoostSettings(rounds=2, max_depth=14, min_child_weight=0, l2=0)
    ).model
    features = matrix.rows.select("numbers", "indices", "counts").toArrow()
    block = Block.of(
        *(column.combine_chunks() for column in features.columns), model.edges
    )
    trees = forest.Forest(model.nodes)
    expected = trees._walk([0, 1], block)
    monkeypatch.setattr(forest, "STEP_COST", 10**6)
    monkeypatch.delattr(forest.Forest, "_walk")
    assert np.array_equal(trees.predict([0, 1], block), expected)
    assert (
        model.nodes["missing_right"].any()
        and model.nodes["feature_index"].max() >= N_DENSE_FEATURES
    )


def test_score_compression_is_lossless_and_under_eight_bytes_per_score():
    samples = np.random.default_rng(1).uniform(0.25, 0.75, 100_000)
    scores = np.sort(np.append(samples, samples[:100]))
    _, deltas, repeats = compressed = stage._compress_scores(scores)
    assert deltas.nbytes + repeats.nbytes <= 7 * len(scores)
    decompressed = stage._decompress_scores(
        [stage._compress_scores(scores[:0]), compressed]
    )
    assert np.array_equal(decompressed, np.unique(scores, return_counts=True))


def test_reducer_count_scales_with_scores_without_changing_auc(matrix, monkeypatch):
    baseline = train(matrix, SUBSAMPLED_SETTINGS, metrics=["auc"])
    partition_counts = []
    partition_by = RDD.partitionBy

    def spy_partition_by(rdd, n_partitions, *args):
        partition_counts.append(n_partitions)
        return partition_by(rdd, n_partitions, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    monkeypatch.setattr(stage, "SCORES_PER_REDUCER", 300)
    monkeypatch.setattr(stage, "ROWS_PER_RANGE", 100)
    partitioned = train(matrix, SUBSAMPLED_SETTINGS, metrics=["auc"])
    pd.testing.assert_frame_equal(
        baseline.history, partitioned.history, check_exact=True
    )
    assert max(partition_counts) == SUBSAMPLED_SETTINGS.rounds * 900 // 300


def test_large_state_is_cached_only_when_reuse_outweighs_cost(spark):
    with closing(
        shards.IterativeRDD(spark.sparkContext.range(3), task_margins=10**7)
    ) as state:
        state.apply(abs, booster.SAMPLING_COST)
        assert not state.read_before(0).is_cached
        assert state.read_before(5).is_cached
        state.apply(abs)
        assert not state.read_before(4).is_cached


def test_shallow_trees_use_smaller_shards():
    assert 4 * shards.choose_rows_per_shard(
        n_fits=4, depth=3
    ) < shards.choose_rows_per_shard(n_fits=4, depth=10)


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_columnar_row_routing_gives_identical_trees(matrix, monkeypatch, depth):
    settings = replace(
        SUBSAMPLED_SETTINGS, rounds=2, max_depth=depth, min_child_weight=0.3
    )
    assert booster._sample_type(depth, n_rows=100) is growth.Sample
    assert booster._sample_type(6, n_rows=100_000) is growth.LineSample

    def train_trees(sample_type):
        monkeypatch.setattr(booster, "_sample_type", lambda *args: sample_type)
        result = train(matrix, settings, n_folds=2)
        return np.concatenate(
            [model.nodes for model in (result.model, *result.fold_models)]
        )

    assert np.array_equal(train_trees(growth.LineSample), train_trees(growth.Sample))


def test_one_hot_groups_are_aggregated_in_one_pass(monkeypatch):
    rng = np.random.default_rng(1)
    n_rows = 5_000
    passes = []
    sum_by = histograms._sum_by
    terms = rng.integers(3, size=(n_rows, 4)) + [1, 4, 7, 10]
    offsets = 4 * np.arange(n_rows + 1)
    bins = np.ones(terms.size, np.uint8)
    block = Block(np.zeros((1, n_rows), np.uint8), offsets, terms.ravel(), bins)
    nodes = rng.integers(2, size=n_rows)
    gradients = rng.integers(-9, 9, n_rows)
    builder = histograms.HistogramBuilder(
        block, np.arange(n_rows), nodes, gradients + 1j, 2
    )
    [band] = histograms.split_into_bands(
        np.array([1, 2, 5, 9, 10]), np.full(13, 2), 1, 100
    )
    monkeypatch.setattr(
        histograms, "_sum_by", lambda *args: passes.append(1) or sum_by(*args)
    )
    [histogram] = builder.tallies([band])
    for node, sums in enumerate(histogram.table(2, band)):
        row_masks = np.array(
            [(terms == term).any(axis=1) & (nodes == node) for term in band.features]
        )
        assert np.array_equal(
            sums[:, 2::2], [row_masks @ gradients, row_masks.sum(axis=1)]
        )
    assert len(passes) == 1


def test_dense_term_column_is_correct_for_any_position_in_sparse_row():
    counts = np.random.default_rng(1).poisson(0.02, (2_000, 300)).astype(np.uint8)
    row_indices, terms = counts.nonzero()
    offsets = row_indices.searchsorted(np.arange(len(counts) + 1))
    block = Block(
        np.zeros((1, len(counts)), np.uint8),
        offsets,
        terms + 1,
        counts[row_indices, terms],
    )
    compact_block = block.for_many_passes()
    assert np.array_equal(
        [compact_block.line(term) for term in range(1, 301)], counts.T
    )
    assert 0 < len(compact_block.term_lines) < np.diff(offsets).max()


def test_level_cell_estimate_matches_full_histogram_size():
    n_rows, rows = 1_000, np.arange(1_000)
    dense = (rows[None] % 4).astype(np.uint8)
    bins = np.ones(n_rows, np.uint8)
    block = Block(dense, np.arange(n_rows + 1), 1 + rows % 50, bins)
    bands = histograms.split_into_bands(
        np.arange(51), np.array([4] + [2] * 50), 1, 1_000
    )
    level = growth.TreeGrower([SUBSAMPLED_SETTINGS], bands).level
    level_histograms = growth.Sample(
        block, rows, 0 * rows, np.full(n_rows, 1 + 1j)
    ).tallies(level)
    assert level.n_cells == sum(
        histogram.sums.size // 2 for histogram in level_histograms
    )


def test_scoring_densifies_each_term_once_across_trees(matrix, monkeypatch):
    model = train(matrix, BoostSettings(rounds=4, max_depth=3)).model
    features = matrix.rows.select("numbers", "indices", "counts").toArrow()
    block = Block.of(
        *(column.combine_chunks() for column in features.columns), model.edges
    )
    trees = forest.Forest(model.nodes)
    densified_terms = []
    densify_term = Block._line_of_term

    def spy_densify_term(block, term):
        densified_terms.append(term)
        return densify_term(block, term)

    monkeypatch.setattr(forest, "STEP_COST", 10**6)
    monkeypatch.setattr(Block, "_line_of_term", spy_densify_term)
    predictions = np.concatenate([trees.predict([tree], block) for tree in range(4)])
    assert np.array_equal(predictions, trees._walk(range(4), block))
    split_terms = [
        term for term in model.nodes["feature_index"] if term >= N_DENSE_FEATURES
    ]
    assert sorted(densified_terms) == sorted(set(split_terms)) and len(
        densified_terms
    ) < len(split_terms)
    assert not pickle.loads(pickle.dumps(block))._known_lines
