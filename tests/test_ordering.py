"""Ranking, sampling, fold assignment and skew-safe joins on data dominated by one hot key."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foresift.operators import joins, pairs, ranking, sampling
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_RANGE_ROWS", 16)
    group_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 50) END AS group"
    return spark.range(3_000).selectExpr(
        "id", group_expr, "double(pmod(hash(id), 400)) AS value"
    )


def test_row_numbers_match_window_function(skewed):
    expected_col = F.row_number().over(
        Window.partitionBy("group").orderBy("value", "id")
    )
    assert_rows_equal(
        ranking.with_row_number(skewed, ["value", "id"], ["group"]),
        skewed.select("*", expected_col),
    )


def test_range_buckets_split_hot_group(skewed):
    bucket_sizes_df = (
        ranking.with_range_buckets(skewed, ["group", "id"])
        .groupBy(ranking.RANGE_COLUMN)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 300


def test_kth_largest_counts_tied_values_separately(skewed):
    values = sorted((row.value for row in skewed.collect()), reverse=True)
    for k in (1, 1_234, 3_000):
        assert ranking.kth_largest(skewed, "value", k) == values[k - 1]
    assert ranking.kth_largest(skewed, "value", 3_001) is None


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_value(spark):
    rows = [("a", 1, "x", 9), ("a", 2, None, 1), ("b", 1, "x", 1), ("b", 1, "y", 0)]
    for input_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(
            input_rows, "key string, time int, text string, n int"
        )
        assert_rows_equal(
            ranking.latest_per_key(df, ["key"], ["time"]), [rows[1], rows[3]]
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_regular_join(skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    group_sizes_df = skewed.groupBy("group").count().filter("group != '7'")
    joined_df = joins.join_skewed(skewed, group_sizes_df, ["group"], "count", how)
    assert_rows_equal(joined_df, skewed.join(group_sizes_df, "group", how))


def test_hot_group_pairs_are_complete_despite_estimated_size(spark):
    df = spark.range(1_200).selectExpr(
        "if(id < 800, -1, id % 300) AS group", "id AS member"
    )
    pairs_df = pairs.pairs_within(df).select(
        F.sort_array(F.array("member_a", "member_b"))
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 800 * 799 // 2 + 100


@pytest.mark.parametrize("max_sorted", [0, 100_000])
def test_sample_selects_rows_with_lowest_hashes(skewed, monkeypatch, max_sorted):
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", max_sorted)
    sorted_rows = skewed.orderBy(sampling.sampling_hash("id", seed=7)).collect()
    for n in (0, 1_111, 5_000):
        assert_rows_equal(
            sampling.sample_rows(skewed.repartition(5), "id", n, seed=7),
            sorted_rows[:n],
        )


def test_sample_size_rounds_half_to_even(spark):
    assert [
        sampling.sample_fraction(spark.range(n), "id", 0.1).count() for n in (25, 35)
    ] == [2, 4]


def test_folds_are_balanced_and_independent_of_partitioning(skewed):
    fold_rows = sampling.assign_stratified_folds(skewed, "id", "group").collect()
    counts = Counter((row.group, row.fold) for row in fold_rows)
    for group in {row.group for row in fold_rows}:
        fold_sizes = [counts[group, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert_rows_equal(
        sampling.assign_stratified_folds(skewed.repartition(3), "id", "group"),
        fold_rows,
    )
    assert set(
        sampling.assign_stratified_folds(skewed, "id", "group", seed=2).collect()
    ) != set(fold_rows)
