"""Streaming jobs for quotes and indicators that handle late, duplicate and corrected records."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresift.operators.bounded import broadcast_if_small
from foresift.operators.series import MACD_STATE_SCHEMA, resume_macd
from foresift.plans.prices import (
    BAR_KEY,
    QUOTE_ORDER,
    is_valid_price,
    filter_valid_quotes,
)
from foresift.session import materialize
from foresift.sources.inputs import Source
from foresift.sources.store import TableStore
from foresift.streaming.feed import StreamingJob

CLOSE_COLUMNS = (*BAR_KEY, "close_price", "received_at")
INDICATOR_SCHEMA = f"""
    symbol string, bar_date date, close_price double, received_at timestamp_ntz,
    state {MACD_STATE_SCHEMA}, macd double, signal double, revision bigint"""


def stream_latest_quotes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the latest valid quote per currency pair; late quotes never overwrite newer ones."""
    job = StreamingJob(spark, output)
    valid_df = filter_valid_quotes(job.arrivals("fx_quotes", inbox, source))
    quotes_df = valid_df.select("symbol", "quote_id", "quoted_at", "price")
    store = job.store("latest_quotes")
    store.create(quotes_df.schema, ["symbol"], QUOTE_ORDER)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.upsert(batch_df)

    job.drain(quotes_df.writeStream.foreachBatch(upsert_batch))
    return store.read()


def _read_rows_to_recompute(store: TableStore, changed_df: DataFrame) -> DataFrame:
    """Read each changed symbol's rows dated on or after ``since``, plus its final-state row."""
    n_symbols, min_epoch_day = changed_df.agg(
        F.count("*"), F.unix_date(F.min("since"))
    ).first()

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        def is_null_or_since(start_date: Column) -> Column:
            return df.bar_date.isNull() | (df.bar_date >= start_date)

        recent_df = df.filter(
            is_null_or_since(F.date_from_unix_date(F.lit(min_epoch_day)))
        )
        join_condition = (df.symbol == changed_df.symbol) & is_null_or_since(
            changed_df.since
        )
        return recent_df.join(
            broadcast_if_small(changed_df, n_symbols), join_condition, "left_semi"
        )

    return store.read(filter_affected_rows)


def _recompute_indicators(store: TableStore, batch_df: DataFrame) -> DataFrame:
    """Recompute and return each symbol's rows from its earliest date in the batch onward.

    Each stored row holds the MACD state before that bar. Each symbol also has a *final-state row*,
    with a null date, that holds the state after its last bar, so an in-order bar needs only that
    row. Bars without a valid close are kept as tombstones, without indicators, so that a late
    duplicate cannot restore the value they corrected.
    """
    changed_df = materialize(
        batch_df.groupBy("symbol").agg(F.min("bar_date").alias("since"))
    )
    input_dfs = [
        _read_rows_to_recompute(store, changed_df),
        batch_df,
        changed_df.select("symbol"),
    ]
    latest = F.max(F.struct("received_at", "close_price")).alias("latest")
    latest_bars_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs)
        .groupBy(BAR_KEY)
        .agg(latest, F.max("state").alias("state"))
        .select(*BAR_KEY, "latest.close_price", "latest.received_at", "state")
    )
    valid_close = F.when(is_valid_price("close_price"), F.col("close_price"))
    return resume_macd(latest_bars_df, "symbol", "bar_date", valid_close)


def stream_price_macd(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update each symbol's MACD, reading and writing only the affected rows."""
    job = StreamingJob(spark, output)
    bars_df = (
        job.arrivals("price_bars", inbox, source)
        .select(*CLOSE_COLUMNS)
        .dropna(subset=BAR_KEY)
    )
    store = job.store("macd")
    schema = StructType.fromDDL(INDICATOR_SCHEMA)
    store.create(schema, BAR_KEY, ["revision"], sorted_by=["bar_date"])

    def upsert_indicators(batch_df: DataFrame, batch_id: int) -> None:
        recomputed_df = _recompute_indicators(store, batch_df)
        store.upsert(
            recomputed_df.withColumn("revision", F.lit(batch_id).cast("bigint"))
        )

    job.drain(bars_df.writeStream.foreachBatch(upsert_indicators))
    return (
        store.read()
        .filter(is_valid_price("close_price"))
        .drop("received_at", "state", "revision")
    )
