"""Test reports and the side output tables of jobs against hand-computed values."""

from math import nan
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from foresift.plans import (
    baskets,
    campaign_models,
    campaign_reports,
    campaign_text,
    catalog,
    news,
)
from foresift.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal

SECONDS_PER_DAY = 86_400


def make_campaign(key, description, days, days_early=0, status=1, split="train"):
    timestamps = dict(
        launched_at=0,
        deadline=days * SECONDS_PER_DAY,
        state_changed_at=(days - days_early) * SECONDS_PER_DAY,
    )
    text_fields = {"description": description, "name": "Plan", "keywords": "plan"}
    return {
        "project_id": key,
        "split": split,
        "final_status": status,
        **text_fields,
        **timestamps,
    }


def make_application(key, split, defaulted, sign, risk_rate):
    return dict(
        ids=key, split=split, defaulted=defaulted, sign=sign, risk_rate=risk_rate
    )


TABLES = {
    "campaigns": [
        make_campaign("a", "The good, good film", 10),
        make_campaign("b", "bad film", 11, days_early=2),
        make_campaign("c", "film", 12),
        make_campaign("d", None, 13),
        make_campaign("e", "the", 60),
        make_campaign("f", "good", 30, days_early=1, status=0)
        | {"name": "Bad!", "keywords": "so-bad"},
        make_campaign("g", "film film", 30, status=None, split="test"),
    ],
    "word_lists": [
        {"list_name": name, "entry": word}
        for name, word in {
            "positive": "good",
            "negative": "bad",
            "stop_en": "the",
        }.items()
    ],
    "credit_applications": [
        make_application("a", "train", "True", "leo", 0.5),
        make_application("b", "train", "False", "ari", 0.2),
        make_application("c", "test", None, "leo", nan),
        make_application("d", "test", None, "new", 0.3),
    ],
    "baskets": [
        {"basket_id": n, "item_ids": items}
        for n, items in enumerate([[1, 2], [2, 1], [1], []])
    ],
    "feature_vectors": [
        {"vector_id": n, "vals": values, "label": n % 2}
        for n, values in enumerate([[0.0, 1.0], [4.0, 1.0], [nan, 1.0], [1.0], None])
    ],
    "news_articles": [
        {"article_id": n, "body": text} for n, text in enumerate(["x y y", "y x z"])
    ],
    "catalog_products": [{"name": name} for name in ["mesa azul", "mesa", "copo copo"]],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture
def delivered(spark, tables, tmp_path):
    """Provide a function that runs a job and returns a reader for its output tables."""

    def run_job(job, **options):
        job(spark, tables, str(tmp_path), **options)
        return lambda name: spark.read.parquet(f"{tmp_path}/{name}")

    return run_job


def test_word_reports(spark, tables, delivered, tmp_path):
    expected_sentiment = zip("abcdefg", [2, -1, 0, 0, 0, -1, 0])
    assert_rows_equal(
        campaign_text.full_text_opinion(spark, tables), expected_sentiment
    )
    top_words = campaign_text.top_description_words(spark, tables, k=2).collect()
    assert [tuple(row) for row in top_words] == [("film", 3), ("good", 3)]
    delivered(campaign_text.word_frequency_job, frequent_above=1)
    frequent_words = pd.concat(
        map(pd.read_csv, sorted(Path(tmp_path).glob("frequent_words.csv/*.csv")))
    )
    assert frequent_words.to_dict("list") == {"word": ["film", "good"], "n": [3, 3]}


def test_time_reports(spark, tables, delivered):
    expected_outliers = [("e", 1, 60.0)]
    assert_rows_equal(
        campaign_reports.duration_outliers(spark, tables), expected_outliers
    )
    assert_rows_equal(
        delivered(campaign_reports.duration_box_stats)("outliers"), expected_outliers
    )
    expected_gaps = [
        (1, 5, 0.8, 2 * SECONDS_PER_DAY / 5),
        (0, 1, 0.0, float(SECONDS_PER_DAY)),
    ]
    assert_rows_equal(campaign_reports.deadline_gap_stats(spark, tables), expected_gaps)


def test_table_shapes(spark, tables, delivered):
    profile_df = campaign_reports.table_profile(spark, tables).where(
        "column_name = 'description'"
    )
    expected_shapes = [("train", 6, 14), ("test", 1, 14)]
    assert_rows_equal(
        profile_df.select("split", "row_count", "column_count"), expected_shapes
    )
    expected_column_stats = [(4, "string", 1), (4, "string", 0)]
    assert_rows_equal(
        profile_df.select("position", "data_type", "null_count"), expected_column_stats
    )
    assert_rows_equal(
        delivered(campaign_models.campaign_naive_bayes_job)("inputs"), expected_shapes
    )


def test_itemsets_and_rules(delivered):
    read_output = delivered(baskets.basket_recommendation_job, min_confidence=0.7)
    assert_rows_equal(
        read_output("itemsets"),
        [([1], 1, 3, 0.75), ([2], 1, 2, 0.5), ([1, 2], 2, 2, 0.5)],
    )
    assert_rows_equal(read_output("rules"), [([2], 1, 2, 0.5, 1.0, 4 / 3)])


def test_news_vectors(delivered):
    read_output = delivered(news.news_count_vectors)
    assert_rows_equal(read_output("vocabulary"), [(0, "y"), (1, "x")])
    counts = [
        (key, vector.toArray().tolist())
        for key, vector in read_output("vectors").collect()
    ]
    assert_rows_equal(counts, [(0, [2, 1]), (1, [1, 1])])


def test_topic_matrix_with_limited_vocabulary(spark, tables):
    matrix = catalog.catalog_topic_matrix(
        spark, tables, n_topics=2, max_terms=2
    ).toPandas()
    weights = matrix.pivot(index="topic", columns="term", values="weight")
    assert list(weights.columns) == ["copo", "mesa"]
    assert weights.sum(axis=1).tolist() == pytest.approx([1, 1])
