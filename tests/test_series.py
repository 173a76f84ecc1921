"""Price indicators checked against row-by-row recursion, including partitioned series."""

import math
from datetime import date
from itertools import groupby

import numpy as np
import pytest

from foresift.operators import ranking, series
from foresift.plans import prices
from tests.support import assert_rows_equal, read_table_rows


@pytest.fixture
def walks(monkeypatch):
    monkeypatch.setattr(ranking, "MIN_RANGE_ROWS", 16)
    log_returns = np.random.default_rng(1).normal(0, 0.01, 40_000)
    lengths = {"a": 5, "hot": 40_000, "y": 34, "z": 3_000}
    return {
        symbol: np.exp(log_returns[:n].cumsum()).tolist()
        for symbol, n in lengths.items()
    }


def test_macd_in_price_units(spark):
    df = spark.range(1, 6).selectExpr("'s' AS key", "id", "double(id) AS p")
    settings = series.MacdSettings(fast=1, slow=3, signal=2, percent=False)
    result_df = series.macd(df, "key", ["id"], "p", settings).select(
        "id", "macd", "signal"
    )
    expected = [
        (1, None, None),
        (2, None, None),
        (3, 1.0, None),
        (4, 1.0, 1.0),
        (5, 1.0, 1.0),
    ]
    assert_rows_equal(result_df, expected)


def load_valid_histories(data_dir, *required_cols):
    raw_bars = sorted(
        read_table_rows(data_dir, "price_bars"), key=lambda bar: bar["received_at"]
    )
    latest_by_key = {(bar["symbol"], bar["bar_date"]): bar for bar in raw_bars}
    bars = (latest_by_key[key] for key in sorted(latest_by_key))
    valid_bars = (
        bar
        for bar in bars
        if all(0 < (bar[name] or 0) < math.inf for name in required_cols)
    )
    return [
        list(history) for _, history in groupby(valid_bars, lambda bar: bar["symbol"])
    ]


def test_date_slice_filters_by_day_and_symbols(spark, awkward_dir):
    day = date(2017, 6, 11)
    bars_df = prices.price_date_slice(
        spark, awkward_dir, [day], symbols=["FIXED", "FLAT", "ONCE"]
    )
    expected = [("FIXED", day, None), ("FLAT", day, 0.1)]
    assert_rows_equal(bars_df.select("symbol", "bar_date", "close_price"), expected)


def test_currency_pair_without_quotes_is_retained(spark, awkward_dir):
    quotes_df = prices.latest_fx_quotes(spark, awkward_dir, ["fl/at", "at/fl"])
    assert_rows_equal(
        quotes_df.select("symbol", "quote_id"), [("flat=X", -1), ("atfl=X", None)]
    )
