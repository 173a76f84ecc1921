"""MACD, Bollinger bands and date range filters for price series.

A tick series can be too large for one task, so it is split into overlapping chunks. Each chunk
includes the preceding rows in the indicator's lookback window and is computed independently.
Series with a naturally bounded length, such as daily bars, can skip chunking.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from foresift.operators.ranking import RANGE_COLUMN, with_range_buckets

RANGES_PER_CHUNK = 16
MACD_COLUMNS = ("macd", "signal", "histogram")
# State needed to resume MACD for a series: the price count and the current value of each EMA.
MACD_STATE_SCHEMA = "struct<n bigint, fast double, slow double, signal double>"


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. ``end`` defaults to ``start``."""
    dtype = df.schema[time_col].dataType
    lower = start
    upper = (end or start) + timedelta(days=1)
    return df.where(
        (F.col(time_col) >= F.lit(lower).cast(dtype))
        & (F.col(time_col) < F.lit(upper).cast(dtype))
    )


def _split_into_overlapping_chunks(
    df: DataFrame, key: str, order_by: Sequence[str], lookback: int, long_series: bool
) -> DataFrame:
    """Assign each row a chunk (``_home``) and replicate it to each chunk (``_piece``) using it."""
    if not long_series:
        return df.withColumns({"_home": F.lit(0), "_piece": F.lit(0)})
    chunk_id = (F.col(RANGE_COLUMN) / RANGES_PER_CHUNK).cast("int")
    # Filter null join keys up front so that both sides can reuse any shuffle that ``df`` needs.
    bucketed = with_range_buckets(df.where(F.col(key).isNotNull()), [key, *order_by])
    range_window = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    overlap_window = Window.partitionBy(key).orderBy("start").rangeBetween(0, lookback)
    # Only the last series in a range continues into later ones, so this has at most one row per
    # range and is safe to broadcast.
    overlaps = (
        bucketed.groupBy(key, RANGE_COLUMN)
        .count()
        .withColumn("start", F.sum("count").over(range_window) - F.col("count"))
        .withColumn("last_near", F.max(chunk_id).over(overlap_window))
        .select(
            key, RANGE_COLUMN, F.lead("last_near").over(range_window).alias("_reach")
        )
        .where(F.col("_reach") > chunk_id)
    )
    return (
        bucketed.join(F.broadcast(overlaps), [key, RANGE_COLUMN], "left")
        .withColumn(
            "_piece", F.explode(F.sequence(chunk_id, F.coalesce("_reach", chunk_id)))
        )
        .select(*df.columns, chunk_id.alias("_home"), "_piece")
    )


def _drop_overlap_rows(chunks: DataFrame) -> DataFrame:
    return chunks.where(F.col("_piece") == F.col("_home")).drop("_piece", "_home")


class RunningEma:
    """An exponential moving average (EMA) that is updated one batch at a time.

    It is seeded with the mean of the first ``span`` values and is NaN until then.
    """

    def __init__(self, span: int) -> None:
        self.span = span
        self.head = np.empty(0)
        self.level = np.nan

    def extend(self, values: np.ndarray) -> np.ndarray:
        """Update the EMA and return its value at each position, skipping leading NaNs."""
        inputs = values.copy()
        warmup_indices = np.flatnonzero(~np.isnan(values))[: self.span - len(self.head)]
        if len(warmup_indices):
            self.head = np.append(self.head, values[warmup_indices])
            inputs[warmup_indices] = np.nan
            if len(self.head) == self.span:
                # Average offsets from the first value to avoid rounding error on a constant series.
                inputs[warmup_indices[-1]] = (
                    self.head[0] + (self.head - self.head[0]).mean()
                )
        ewm = pd.Series(np.append(self.level, inputs)).ewm(span=self.span, adjust=False)
        ema = ewm.mean().to_numpy()
        self.level = ema[-1]
        return ema[1:]


@dataclass(frozen=True)
class MacdSettings:
    """The three EMA spans, and whether the MACD line is a percentage or a difference."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    percent: bool = True

    def line(self, fast_ema: np.ndarray, slow_ema: np.ndarray) -> np.ndarray:
        """Compute the MACD line from the fast and slow EMAs."""
        return 100 * (fast_ema / slow_ema - 1) if self.percent else fast_ema - slow_ema

    @property
    def memory(self) -> int:
        """The lookback in rows, after which a price's weight underflows in double precision."""
        spans = [span for span in (max(self.fast, self.slow), self.signal) if span > 1]
        log_min_weight = math.log(math.ulp(0.0))
        return sum(
            n + math.ceil(log_min_weight / math.log((n - 1) / (n + 1))) for n in spans
        )


class _RunningMacd:
    def __init__(self, settings: MacdSettings) -> None:
        self.line = settings.line
        self.fast = RunningEma(settings.fast)
        self.slow = RunningEma(settings.slow)
        self.signal = RunningEma(settings.signal)

    def extend(self, prices: np.ndarray) -> np.ndarray:
        line = self.line(self.fast.extend(prices), self.slow.extend(prices))
        signal = self.signal.extend(line)
        return np.stack([line, signal, line - signal])


def macd(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    price_col: str,
    settings: MacdSettings = MacdSettings(),
    long_series: bool = True,
) -> DataFrame:
    """Add ``macd``, ``signal`` and ``histogram`` per series; each is null during its warm-up.

    Keys must not be null, prices must be finite, and ``order_by`` must be unique within a series.
    """

    def add_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_macd = _RunningMacd(settings)
        for batch in batches:
            starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
            continuation, *new_chunks = np.split(
                batch[price_col].to_numpy().astype(float), starts
            )
            results = [running_macd.extend(continuation)]
            for prices in new_chunks:
                running_macd = _RunningMacd(settings)
                results.append(running_macd.extend(prices))
            for name, values in zip(MACD_COLUMNS, np.hstack(results)):
                batch = batch.append_column(name, pa.array(values, from_pandas=True))
            yield batch

    window = Window.partitionBy(key, "_piece").orderBy(*order_by)
    chunks = (
        _split_into_overlapping_chunks(df, key, order_by, settings.memory, long_series)
        .withColumn("_first", F.row_number().over(window) == 1)
        .sortWithinPartitions(key, "_piece", *order_by)
    )
    new_fields = [StructField(name, DoubleType()) for name in MACD_COLUMNS]
    result = chunks.mapInArrow(
        add_indicators, StructType(chunks.schema.fields + new_fields)
    )
    return _drop_overlap_rows(result).drop("_first")


def _continue_ema(
    values: np.ndarray, span: int, n_seen: int, last_ema: float
) -> np.ndarray:
    """Return ``last_ema``, then the EMA at each value (a running mean for the first ``span``)."""
    warmup, rest = np.split(values, [max(span - n_seen, 0)])
    baseline = last_ema if n_seen or not len(warmup) else warmup[0]
    counts = n_seen + 1 + np.arange(len(warmup))
    means = np.append(last_ema, baseline + (warmup - baseline).cumsum() / counts)
    ema = pd.Series(np.append(means[-1], rest)).ewm(span=span, adjust=False).mean()
    return np.append(means, ema[1:])


def resume_macd(
    df: DataFrame,
    key: str,
    order_by: str,
    price: Column,
    settings: MacdSettings = MacdSettings(),
) -> DataFrame:
    """Incrementally add ``macd`` and ``signal`` to the latest rows of short series.

    The ``state`` column (``MACD_STATE_SCHEMA``) holds the state before each row, so earlier rows
    are not needed. Each series resumes from its first non-null state, or starts from scratch if it
    has none, and ``state`` is recomputed for all its rows. Rows with a null ``price`` leave the
    state unchanged, and rows with a null ``order_by`` value sort last.
    """
    n_warmup = max(settings.fast, settings.slow) - 1

    def resume_series(table: pa.Table) -> pa.Table:
        table = table.sort_by(order_by)
        states = table["state"].drop_null()
        n, fast, slow, signal = (
            states[0].as_py().values() if len(states) else (0, 0.0, 0.0, 0.0)
        )
        prices = table["_price"].drop_null().to_numpy()
        counts = n + np.arange(len(prices) + 1)
        fast = _continue_ema(prices, settings.fast, n, fast)
        slow = _continue_ema(prices, settings.slow, n, slow)
        start = min(max(n_warmup - n, 0), len(prices)) + 1
        line = np.append(
            np.full(start, np.nan), settings.line(fast[start:], slow[start:])
        )
        signal = _continue_ema(
            line[start:], settings.signal, max(n - n_warmup, 0), signal
        )
        signal = np.pad(signal, (start - 1, 0), "edge")

        has_price = table["_price"].is_valid().to_numpy()
        indices = has_price.cumsum()
        prior_state = [
            values[indices - has_price] for values in (counts, fast, slow, signal)
        ]
        has_signal = has_price & (counts[indices] >= n_warmup + settings.signal)
        results = {
            "state": pa.StructArray.from_arrays(prior_state, fields=list(states.type)),
            "macd": pa.array(
                np.where(has_price, line[indices], np.nan), from_pandas=True
            ),
            "signal": pa.array(
                np.where(has_signal, signal[indices], np.nan), from_pandas=True
            ),
        }
        return pa.table({name: table[name] for name in columns} | results)

    columns = df.columns
    new_fields = [StructField(name, DoubleType()) for name in MACD_COLUMNS[:2]]
    series = df.withColumn("_price", price).groupBy(key)
    return series.applyInArrow(
        resume_series, StructType(df.schema.toNullable().fields + new_fields)
    )


def bollinger_bands(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    price_col: str,
    n: int = 20,
    k: float = 2.0,
    long_series: bool = True,
) -> DataFrame:
    """Add ``middle``, ``upper``, ``lower`` and ``percent_b`` over a rolling window of ``n`` prices.

    The bands are ``k`` population standard deviations from the mean. All four columns are null for
    the first n - 1 rows of a series. ``percent_b`` is also null if the window's prices are equal.
    """
    window = Window.partitionBy(key, "_piece").orderBy(*order_by).rowsBetween(1 - n, 0)
    is_full_window = F.count(price_col).over(window) == n
    stats = _split_into_overlapping_chunks(
        df, key, order_by, n - 1, long_series
    ).withColumns(
        {
            "middle": F.when(is_full_window, F.avg(price_col).over(window)),
            "_width": F.when(is_full_window, k * F.stddev_pop(price_col).over(window)),
        }
    )
    middle, width = F.col("middle"), F.col("_width")
    bands = {
        "upper": middle + width,
        "lower": middle - width,
        "percent_b": 0.5 + F.try_divide(F.col(price_col) - middle, 2 * width),
    }
    return _drop_overlap_rows(stats).withColumns(bands).drop("_width")
