"""Test jobs that have an SQL equivalent against hand-computed values."""

import math
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foresift.plans import (
    baskets,
    campaign_features,
    campaign_reports,
    campaign_text,
    prices,
    risk_scores,
)
from foresift.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal

# A Friday, a Saturday, a Sunday night and a Monday morning.
NEW_YEAR = datetime(2016, 1, 1)
LAUNCH = datetime(2016, 1, 2, 12)
END = datetime(2016, 1, 31, 23)
LATER = datetime(2016, 2, 8, 1)


def make_campaign(key, split, status, goal_values, *timestamps, **text_fields):
    time_columns = ("created_at", "launched_at", "deadline", "state_changed_at")
    epochs = {
        name: int(time.replace(tzinfo=UTC).timestamp())
        for name, time in zip(time_columns, timestamps)
    }
    goal_fields = dict(zip(("goal", "currency", "country"), goal_values))
    return (
        {"project_id": key, "split": split, "final_status": status}
        | goal_fields
        | epochs
        | text_fields
    )


def make_quote(quote_id, day, hour, price, symbol="A"):
    return dict(
        quote_id=quote_id,
        symbol=symbol,
        quoted_at=datetime(2017, 6, day, hour),
        price=price,
    )


CAMPAIGN_TEXTS = {
    "description": 'Good, "good"  the bad',
    "name": "Café x_1",
    "keywords": "a--b",
}
TABLES = {
    "campaigns": [
        make_campaign(
            "a",
            "train",
            1,
            (100, "GBP", "GB"),
            NEW_YEAR,
            LAUNCH,
            END,
            END,
            **CAMPAIGN_TEXTS,
        ),
        make_campaign("b", "train", 0, (300, "GBP", "GB"), LAUNCH, END, LATER, END),
        make_campaign("c", "train", 1, (50, "USD", "NA"), LATER, LATER, END, LATER),
        make_campaign("d", "test", None, (70, "usd", "GB")),
        make_campaign("e", "test", None, (10, "EUR", "gb")),
    ],
    "country_regions": [
        {"country": "GB", "region_name": "Northern Europe"},
        {"country": "NA", "region_name": "Southern Africa"},
    ],
    "word_lists": [
        dict(zip(("list_name", "entry", "score"), entry))
        for entry in [
            ("graded", "good", 3),
            ("graded", "the", 5),
            ("stop_en", "the", None),
        ]
    ],
    "credit_applications": [
        {"ids": key, "split": "train", "defaulted": label, "risk_rate": rate}
        for key, label, rate in zip("abcd", ["True", "False"] * 2, [0.8, 0.6, 0.2, 0.2])
    ],
    "baskets": [
        {"basket_id": n, "item_ids": items}
        for n, items in enumerate([[1, 2], [2, 1, 1], [1], [8, 9]])
    ],
    "feature_vectors": [
        {"vector_id": n, "vals": values}
        for n, values in enumerate([[1, 0], [2, 0], [6, 3]])
    ],
    "price_bars": [
        dict(
            symbol="S", bar_date=date(2017, 6, day), close_price=close, received_at=time
        )
        for day, close, time in [
            (1, 10, END),
            (2, 11, END),
            (5, 12, LATER),
            (5, 99, END),
        ]
    ],
    "fx_quotes": [
        *[make_quote(2, 1, 0, 8)] * 2,
        *[
            make_quote(1, 1, 0, 5),
            make_quote(3, 1, 23, 4),
            make_quote(4, 2, 1, 0),
            make_quote(5, 4, 0, 5),
        ],
        *(
            make_quote(10 + hour, 1, hour, 1 + 2 * (hour % 2), "a")
            for hour in range(20)
        ),
    ],
}


def write_tables(directory, rows_by_table):
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


def test_unknown_currency_gives_null_or_is_dropped(spark, tables):
    goals_df = campaign_features.campaign_dollar_goals(spark, tables)[
        "project_id", "dollar_goal"
    ]
    assert_rows_equal(goals_df, zip("abcde", [158.83, 476.49, 50.0, None, 13.291]))
    expected_totals = [
        ("Northern Europe", "GBP", 2, 635.32, 317.66),
        ("Southern Africa", "USD", 1, 50.0, 50.0),
        ("unknown", "EUR", 1, 13.291, 13.291),
    ]
    assert_rows_equal(
        campaign_reports.regional_goal_totals(spark, tables), expected_totals
    )


def test_text_features(spark, tables):
    expected_words = [("a", "good", 2, 6), ("a", "bad", 1, 0)]
    assert_rows_equal(campaign_text.word_sentiment(spark, tables), expected_words)
    sizes_df = campaign_features.campaign_text_sizes(spark, tables).where(
        "project_id <= 'b'"
    )
    assert_rows_equal(sizes_df, [("a", 8, 21, 4, 2, 4, 2, 2, 5, 3), ("b", *[None] * 9)])
    cleaned_df = campaign_features.campaign_clean_text(spark, tables).where(
        "project_id = 'a'"
    )
    assert_rows_equal(cleaned_df, [("a", "Good good the bad Café x 1 a b", "a/a--b")])


def test_calendar_fields_use_utc(spark, tables):
    columns = [
        "ended_early",
        "launch_hour",
        "deadline_month",
        "deadline_weekend",
        "created_week",
    ]
    features_df = campaign_features.campaign_time_features(spark, tables).where(
        "project_id < 'e'"
    )
    expected = [
        ("a", 1.5, 0, 12, 201601, 1, 1),
        ("b", 29 + 11 / 24, 1, 23, 201602, 0, 1),
        ("c", 0.0, 0, 1, 201601, 1, 6),
        ("d", *[None] * 6),
    ]
    assert_rows_equal(features_df.select("project_id", "prep_days", *columns), expected)


def test_campaign_summaries(spark, tables):
    expected_splits = [
        ("train", 3, 3, 2, 2 / 3, NEW_YEAR, LATER, LATER),
        ("test", 2, 0, 0, *[None] * 4),
    ]
    assert_rows_equal(
        campaign_reports.campaign_split_summary(spark, tables), expected_splits
    )
    expected_months = [(201601, 1, 2), (201602, 0, 1)]
    assert_rows_equal(
        campaign_reports.monthly_outcome_counts(spark, tables), expected_months
    )
    nonempty_bins = {(1, 0), (1, 5), (0, 0)}
    expected_bins = [
        (y, low, low + 5, int((y, low) in nonempty_bins))
        for y in (0, 1)
        for low in range(0, 55, 5)
    ]
    assert_rows_equal(
        campaign_reports.creation_week_histogram(spark, tables), expected_bins
    )


def test_risk_score_metrics(spark, tables):
    log_loss = -math.log(0.8 * 0.4 * 0.2 * 0.8) / 4
    expected_metrics = [(4, 0.5, 0.45, 0.5, log_loss, 2 * log_loss)]
    assert_rows_equal(risk_scores.risk_score_metrics(spark, tables), expected_metrics)
    # Of the four positive-negative pairs, two are concordant and one is tied.
    assert_rows_equal(risk_scores.risk_score_auc(spark, tables), [(2, 2, 0.625)])
    assert_rows_equal(
        risk_scores.approx_risk_auc(spark, tables), [("", 2, 2, 0.625)], tolerance=0.005
    )
    expected_labels = [(key, 2, 0.6, int(key == "a")) for key in "abcd"]
    assert_rows_equal(risk_scores.target_rate_cutoff(spark, tables), expected_labels)


def test_itemsets_and_rules(spark, tables):
    expected_itemsets = [([1], 1, 3, 0.75), ([2], 1, 2, 0.5), ([1, 2], 2, 2, 0.5)]
    assert_rows_equal(baskets.frequent_itemsets(spark, tables), expected_itemsets)
    expected_rules = [([2], 1, 2, 0.5, 1.0, 4 / 3), ([1], 2, 2, 0.5, 2 / 3, 4 / 3)]
    assert_rows_equal(baskets.association_rules(spark, tables), expected_rules)
    rare_rules = [([8], 9, 1, 0.25, 1.0, 4.0), ([9], 8, 1, 0.25, 1.0, 4.0)]
    assert_rows_equal(
        baskets.long_tail_rules(spark, tables), expected_rules + rare_rules
    )


def test_last_closes_use_latest_correction(spark, tables):
    expected = [("S", date(2017, 6, 5), 1, 12.0), ("S", date(2017, 6, 2), 2, 11.0)]
    assert_rows_equal(prices.last_closes(spark, tables, n_days=2), expected)


def test_bollinger_bands_start_at_twentieth_quote(spark, tables):
    bands_df = prices.quote_bollinger_bands(spark, tables).dropna()
    actual_df = bands_df.select("quote_id", "middle", "upper", "lower", "percent_b")
    assert_rows_equal(actual_df, [(29, 2.0, 4.0, 0.0, 0.75)])


def test_daily_bars_deduplicate_quotes_and_lag_across_missing_days(spark, tables):
    first_day = date(2017, 6, 1)
    expected = [
        ("A", first_day, 5.0, 8.0, 4.0, 4.0, 3, None, None),
        ("A", first_day + timedelta(3), 5.0, 5.0, 5.0, 5.0, 1, 1.0, 25.0),
        ("a", first_day, 1.0, 3.0, 1.0, 3.0, 20, None, None),
    ]
    assert_rows_equal(prices.fx_daily_bars_job(spark, tables), expected)
