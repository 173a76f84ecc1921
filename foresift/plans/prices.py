"""Stock prices and FX quotes: latest values, date ranges and technical indicators.

Bars can be delivered more than once; the *latest* bar for a symbol and date is the one received
last. Quotes can also be duplicated, and are *valid* if their price is finite and positive.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.functions.times import nullify_invalid_time
from foresift.operators.bounded import local_table
from foresift.operators.columns import map_columns
from foresift.operators.ranking import last_n_per_group, latest_per_key
from foresift.operators.series import (
    MACD_COLUMNS,
    bollinger_bands,
    macd,
    filter_date_range,
)
from foresift.session import materialize_as_parquet
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import resolve_output_dir
from foresift.sources.store import TableStore

BAR_KEY = ["symbol", "bar_date"]
BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
QUOTE_ORDER = ["quoted_at", "quote_id"]
CURRENCY_PAIRS = ("CAD/USD", "JPY/USD", "USD/EUR")


def is_valid_price(price_col: str) -> Column:
    """Check that a price is finite and positive."""
    return (finite(F.col(price_col)) > 0).eqNullSafe(True)


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a valid price, including duplicates, and drop the delivery timestamp."""
    return quotes.filter(is_valid_price("price")).select(
        "quote_id", "symbol", "quoted_at", "price"
    )


def _load_quote_history(spark: SparkSession, source: Source) -> DataFrame:
    return materialize_as_parquet(
        filter_valid_quotes(load_table(spark, source, "fx_quotes")).distinct()
    )


def _load_latest_bars(
    spark: SparkSession, source: Source, symbols: Sequence[str] | None
) -> DataFrame:
    bars = load_table(spark, source, "price_bars")
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(list(symbols)))
    latest_bars = latest_per_key(bars, BAR_KEY, ["received_at"]).drop("received_at")
    return map_columns(latest_bars, {name: name for name in BAR_VALUES}, finite)


def merge_bars(bars: DataFrame, folder: str) -> DataFrame:
    """Upsert a batch of bars into the table in ``folder``, and return the updated table."""
    store = TableStore(bars.sparkSession, f"{folder}/price_bars")
    store.create(bars.schema, BAR_KEY, ["received_at"])
    store.upsert(bars)
    return store.read()


def price_bar_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected bars into the table in ``output``."""
    return merge_bars(
        load_table(spark, source, "price_bars"), resolve_output_dir(spark, output)
    )


def last_closes(
    spark: SparkSession,
    source: Source,
    n_days: int = 10,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the most recent closing prices for each symbol."""
    closes = _load_latest_bars(spark, source, symbols).select(*BAR_KEY, "close_price")
    recent_closes = last_n_per_group(closes, ["symbol"], ["bar_date"], n_days)
    return recent_closes.select(*BAR_KEY, "recency", "close_price")


def price_date_slice(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = (date(2017, 6, 1), date(2017, 6, 20)),
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest bars for one date, or for the inclusive range between two ``days``."""
    return filter_date_range(
        _load_latest_bars(spark, source, symbols), "bar_date", *days
    )


def price_indicator_job(
    spark: SparkSession, source: Source, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compute MACD of the close and Bollinger bands of the typical price for each symbol."""
    has_valid_prices = (
        is_valid_price("high_price")
        & is_valid_price("low_price")
        & is_valid_price("close_price")
    )
    typical_price = (
        F.col("high_price") + F.col("low_price") + F.col("close_price")
    ) / 3
    latest_bars = _load_latest_bars(spark, source, symbols)
    bars = latest_bars.filter(has_valid_prices).select(
        *BAR_KEY, "close_price", typical_price.alias("typical")
    )
    with_bands = bollinger_bands(
        bars, "symbol", ["bar_date"], "typical", long_series=False
    )
    indicators = macd(
        with_bands, "symbol", ["bar_date"], "close_price", long_series=False
    )
    band_columns = ("middle", "upper", "lower", "percent_b")
    return indicators.select(*BAR_KEY, "close_price", *MACD_COLUMNS, *band_columns)


def latest_fx_quotes(
    spark: SparkSession, source: Source, pairs: Sequence[str] = CURRENCY_PAIRS
) -> DataFrame:
    """Return the latest valid quote for each currency pair, formatted like "CAD/USD"."""
    currencies = (pair.split("/") for pair in dict.fromkeys(pairs))
    request_rows = [
        (base, counter, f"{base}{counter}=X") for base, counter in currencies
    ]
    quotes = filter_valid_quotes(load_table(spark, source, "fx_quotes"))
    matching_quotes = quotes.filter(
        F.col("symbol").isin([symbol for _, _, symbol in request_rows])
    )
    requests = local_table(
        spark, request_rows, "from_currency string, to_currency string, symbol string"
    )
    # Safe to broadcast: there is at most one latest quote per requested pair.
    latest_quotes = F.broadcast(
        latest_per_key(matching_quotes, ["symbol"], QUOTE_ORDER)
    )
    joined = requests.join(latest_quotes, "symbol", "left")
    return joined.select(*requests.columns, "quote_id", "quoted_at", "price")


def fx_daily_bars_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Aggregate quotes into daily OHLC bars and write them, with the change from the prior close.

    Late-arriving quotes count toward the day they were quoted. Days with no valid quote get no bar.
    """
    quotes = filter_valid_quotes(load_table(spark, source, "fx_quotes")).distinct()
    dated_quotes = quotes.withColumn(
        "bar_date", nullify_invalid_time(F.col("quoted_at")).cast("date")
    ).dropna()
    bars = dated_quotes.groupBy(BAR_KEY).agg(
        F.min_by("price", F.struct(*QUOTE_ORDER)).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", F.struct(*QUOTE_ORDER)).alias("close_price"),
        F.count("*").alias("n_quotes"),
    )
    # Each window partition holds one row per day, regardless of the pair's quote volume.
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("bar_date")
    )
    change = F.col("close_price") - previous_close
    change_columns = {
        "price_change": change,
        "percent_change": 100 * (change / previous_close),
    }
    store = TableStore(spark, f"{resolve_output_dir(spark, output)}/fx_daily_bars")
    store.replace(bars.withColumns(change_columns))
    return store.read()


def quote_macd(spark: SparkSession, source: Source) -> DataFrame:
    """Compute MACD over each currency pair's full history, regardless of its length."""
    return macd(_load_quote_history(spark, source), "symbol", QUOTE_ORDER, "price")


def quote_bollinger_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Bollinger bands over each currency pair's full history, regardless of its length."""
    return bollinger_bands(
        _load_quote_history(spark, source), "symbol", QUOTE_ORDER, "price"
    )
