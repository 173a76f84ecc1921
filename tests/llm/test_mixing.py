"""Test source mixing against exact target sizes and the expected sampling distribution."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foresift.llm import mixing
from foresift.llm.mixing import (
    assign_cyclic_weights,
    add_size_and_quality,
    mix_sources,
    repeat_rows,
)
from foresift.llm.reports import source_mix
from tests.llm.corpus import (
    make_edge_case_documents,
    make_dataframe,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

WEIGHT_SCHEMA = "source string, weight double"


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if size_per_weight * weights[name] > 3 * sizes[name]
            ]
        ):
            return targets | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }
        size_by_doc_id = Counter()
        for row in source_rows:
            size_by_doc_id[row.doc_id] += row.size
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(size_by_doc_id.values()) / 2
        )


def test_source_mix_report_on_sample_data(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    documents = read_table_rows(sample_dir, "documents")
    expected_sizes = [
        (row["doc_id"], len(split_words(row["text"]))) for row in documents
    ]
    assert_rows_equal([(row.doc_id, row.size) for row in rows], expected_sizes)
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_valid_mix(rows)


def test_handles_edge_case_rows_and_redistributes_excess(spark):
    docs_df = add_size_and_quality(
        add_conflicting_columns(make_dataframe(spark, make_edge_case_documents()))
    )
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1.0, 2.0, 3.0]))
    rows = mixed_df.collect()
    assert len(rows) == len(make_edge_case_documents()) and 3 in {
        row.copies for row in rows
    }
    assert all(
        row.size == len(split_words(row.text)) and row.draw == "clash" for row in rows
    )
    assert_valid_mix(rows)
    assert repeat_rows(mixed_df).count() == sum(row.copies for row in rows)


def test_sampling_is_quality_weighted_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs_df = spark.range(20_000).selectExpr(
        "id as doc_id",
        "'web' as source",
        "1 as size",
        "if(id % 2 = 0, 1.0, 0.5) as quality",
    )
    weights_df = make_dataframe(spark, [("web", 1.0)], WEIGHT_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, share=0.625)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    # The cutoff key that excludes half of the low-quality documents excludes a quarter of the rest.
    sampling_rates_df = mixed_df.groupBy(F.col("quality") == 1).avg("copies")
    assert_rows_equal(sampling_rates_df, [(True, 0.75), (False, 0.5)], 0.01)
    assert mixed_df.filter("copies = 1").count() == 12_500
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), weights_df, share=0.625), mixed_df
    )


def test_sources_without_weight_get_zero_copies(spark):
    docs_df = add_size_and_quality(
        make_dataframe(spark, make_edge_case_documents()[:5])
    )
    assert {
        row.copies
        for row in mix_sources(
            docs_df, make_dataframe(spark, [], WEIGHT_SCHEMA)
        ).collect()
    } == {0}


def test_selection_matches_cumulative_sum_in_sampling_key_order(spark):
    metric_exprs = "1 + id % 37 as size", "(1 + id % 5) / 5 as quality"
    docs_df = spark.range(600).selectExpr(
        "id as doc_id", "string(id % 3) as source", *metric_exprs
    )
    sampling_key = mixing._draw(
        F.col("doc_id"), F.col("size"), F.col("quality"), seed=0
    )
    weights_df = assign_cyclic_weights(docs_df, [1.0, 2.0, 4.0])
    rows = mix_sources(docs_df.withColumn("draw", sampling_key), weights_df).collect()
    for source in "012":
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.draw
        )
        epochs, remaining_budget = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in source_rows:
            assert row.copies == epochs + (remaining_budget >= row.size / 2)
            remaining_budget -= row.size


def test_empty_input_returns_no_rows(spark):
    docs_df = add_size_and_quality(make_dataframe(spark, []))
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1.0])).collect() == []
