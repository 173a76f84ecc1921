"""Descriptive statistics, correlations, score metrics and basket mining on known cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresift.models.segments import with_linkage_segments
from foresift.operators import baskets, columns, metrics, statistics
from tests.support import assert_rows_equal, get_partition_sizes


def test_column_selection(spark):
    df = spark.createDataFrame(
        [(1, 0.5, 0.1)], "id int, `mean.auc` double, std_auc double"
    )
    assert columns.select_by_pattern(df, "^std", invert=True).columns == [
        "id",
        "mean.auc",
    ]
    assert columns.select_by_pattern(df, "std", keep=["id"]).columns == [
        "id",
        "std_auc",
    ]
    projected_df = columns.project_columns(
        df, rename={"mean.auc": "m"}, drop=["std_auc"]
    )
    assert_rows_equal(
        columns.unpivot_metrics(projected_df, ["id"], ["m"]), [(1, "m", 0.5)]
    )


def test_histogram_bins_are_right_closed(spark):
    df = spark.createDataFrame(
        [("a", x) for x in (0, 5, 6, 16, None)], "label string, x int"
    )
    bins_df = statistics.histogram_by_label(
        df, F.col("x"), "label", low=0, width=5, n_bins=3
    )
    assert_rows_equal(bins_df, [("a", 0, 5, 2), ("a", 5, 10, 1), ("a", 10, 15, 0)])


def test_box_stats_use_tukey_hinges_and_strict_fences(spark):
    groups = {
        "even": [1, 2, 3, 4],
        "fence": [1, 2, 3, 4, 7],
        "past": [1, 2, 3, 4, 8],
        "one": [5],
    }
    df = spark.createDataFrame(
        [(g, x) for g, xs in groups.items() for x in xs], "g string, x int"
    )
    expected = [
        ("even", 4, 1.5, 2.5, 3.5, 1, 4, 0),
        ("fence", 5, 2.0, 3.0, 4.0, 1, 7, 0),
        ("past", 5, 2.0, 3.0, 4.0, 1, 4, 1),
        ("one", 1, 5.0, 5.0, 5.0, 5, 5, 0),
    ]
    assert_rows_equal(statistics.box_stats(df, "x", "g"), expected)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9), ("b", 1, 0.3)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    auc_df = metrics.roc_auc(
        metrics.to_score_counts(df, "label", "score", ["g"]), ["g"]
    )
    assert_rows_equal(auc_df, [("a", 2, 2, 0.875), ("b", 1, 0, None)])


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END AS item"
    )
    df = spark.range(200_000).selectExpr(item_expr)
    [result] = statistics.approx_frequent_items(
        df, "item", share=0.01, error=0.002
    ).collect()
    assert (result.item, result.total) == (-1, 200_000)
    assert abs(result.estimate - 2_000) <= 400
    empty_df = df.filter("item = -3")
    assert not statistics.approx_frequent_items(empty_df, "item", 0.01, 0.002).collect()


@pytest.mark.parametrize("max_inline", [0, 1_000])
def test_itemsets_rules_and_recommendations(spark, monkeypatch, max_inline):
    monkeypatch.setattr(baskets, "MAX_INLINE_RULES", max_inline)
    transactions = [[7, 8, 8], [8, 7, None], [7, 8, 9], [7], [7], [], None]
    df = spark.createDataFrame(
        list(enumerate(transactions)), "id int, items array<bigint>"
    )
    itemsets = baskets.mine_itemsets(df, "items", min_support=0.5)
    assert_rows_equal(itemsets.counts, [([7], 5), ([8], 3), ([7, 8], 3)])
    rules_df = itemsets.rules(min_confidence=0.6)
    assert_rows_equal(
        rules_df, [([7], 8, 3, 0.5, 0.6, 1.2), ([8], 7, 3, 0.5, 1.0, 1.2)]
    )
    expected = enumerate([[], [], [], [8], [8], [], []])
    assert_rows_equal(baskets.recommend_items(df, "id", "items", rules_df), expected)


@pytest.mark.usefixtures("without_automatic_help")
def test_rule_join_salts_hot_item_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SALT_BASKETS", 100)
    baskets_df = spark.range(12_000).selectExpr("id", "array(7L, id + 100) as items")
    rules_df = spark.sql(
        "select named_struct('antecedent', array(7L), 'consequent', 8L) as rule"
    )
    sizes = get_partition_sizes(
        baskets.join_candidate_rules(baskets_df, "id", rules_df)
    )
    assert sum(sizes) == 12_000 and max(sizes) < 4_000


@pytest.mark.parametrize(
    ("values", "segments"),
    [
        ([1, 2, 10, 11, 30, 30], [1, 1, 2, 2, 3, 3]),
        ([1, 2, 9, 10**11], [1, 1, 2, 3]),
        ([5, 5, -5, None], [2, 2, 1, None]),
        ([], []),
    ],
)
def test_segments_are_compact_intervals(spark, values, segments):
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert_rows_equal(with_linkage_segments(df, "value", k=3), zip(values, segments))
