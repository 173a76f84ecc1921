"""Mix sources to target weights using the weighted sampling of Efraimidis and Spirakis (2006).

Each source's target is filled with full epochs first. For the remainder, each document gets an
exponential sampling key scaled by its quality, and documents are selected in ascending key order
until their cumulative size reaches the remainder. Only the cutoff key is needed, so the documents
themselves are never sorted or shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.llm.texts import (
    LETTER_MASK,
    WHITESPACE_MASK,
    Texts,
    add_text_metrics,
    find_nonzero_runs,
    temp_column_name,
)
from foresift.operators.bounded import MAX_BROADCAST_ROWS
from foresift.operators.columns import named
from foresift.operators.joins import join_skewed
from foresift.operators.ranking import with_row_number
from foresift.session import materialize_as_parquet, materialize

MIN_QUALITY = 0.01


def add_size_and_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (word count) and ``quality`` (fraction of letters and whitespace) columns.

    Words are split on ASCII whitespace. Null and empty texts have size and quality 0. Each text is
    processed in full, however long it is, and uses about ten times its size in memory.
    """

    def compute_metrics(texts: Texts) -> list[np.ndarray]:
        word_starts, _ = find_nonzero_runs(
            ~WHITESPACE_MASK.take(texts.data), texts.offsets
        )
        letter_space_counts = texts.count(LETTER_MASK | WHITESPACE_MASK)
        return [
            np.diff(np.searchsorted(word_starts, texts.offsets)),
            letter_space_counts / texts.sizes.clip(min=1),
        ]

    return add_text_metrics(docs, text, "size bigint, quality double", compute_metrics)


def assign_cyclic_weights(
    docs: DataFrame, cycle: list[float], source: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = docs.select(named(source).alias("name")).distinct()
    sources = materialize(sources.withColumn("unnamed", F.isnull("name")))
    weight = F.lit(cycle)[((F.col("row_no") - 1) % len(cycle)).cast("int")]
    numbered = with_row_number(sources, ["unnamed", "name"])
    return numbered.select(F.col("name").alias(source), weight.alias("weight"))


def _allocate_budget(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling)."""
    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = (cap <= level * F.col("weight")).cast("int")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(is_capped * cap),
            F.sum((1 - is_capped) * F.col("weight")),
        ).first()
        next_level = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = next_level


def _draw(key: Column, size: Column, quality: Column, seed: int) -> Column:
    """Return a deterministic, hash-based exponential variate with rate ``quality``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, size, quality), 12) + 0.5
    ) / 2**52
    return -F.log(uniform) / quality


def _find_cutoff(rows: DataFrame, order: str) -> DataFrame:
    """Find the ``order`` value at which each source's cumulative size first exceeds ``rest``.

    In the result, ``rest`` is the budget remaining just before that value.
    """
    sizes_df = rows.groupBy("origin", "rest", order).agg(F.sum("size").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy("origin").orderBy(order))
    remaining_df = sizes_df.withColumn(
        "rest", F.col("rest") - (cumulative_size - F.col("size"))
    )
    return remaining_df.filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: str = "quality",
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``source_size``, source ``target`` and number of ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight`` columns; a source without a weight is not sampled.
    The total budget is ``share`` times the sum of all sizes, and each source is capped at
    ``max_epochs`` times its own size. Documents are never split, so a source can miss its target
    by up to half a document.

    A null source is treated like any other source. Documents with a null or zero size get no
    copies. A null, non-finite or very small quality is replaced with ``MIN_QUALITY``. Rows with the
    same key, size and quality get the same sampling key and are selected or dropped together, like
    a single document. Existing columns are preserved unless an output column has the same name.
    Empty input gives empty output, and the document text is never read.
    """
    source_key = F.struct(named(source).alias("name"))
    doc_size = F.greatest(named(size).cast("bigint"), F.lit(0))
    rate = F.greatest(finite(named(quality).cast("double")), F.lit(MIN_QUALITY))
    sampling_key = _draw(named(key), doc_size, rate, seed)
    rows = docs.select(source_key, doc_size, rate, sampling_key).toDF(
        "origin", "size", "rate", "draw"
    )
    rows = materialize_as_parquet(rows)

    source_stats = rows.groupBy("origin").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("source_size"),
        F.avg("rate").alias("mean_rate"),
    )
    source_weights = weights.groupBy(source_key.alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(finite(F.col("weight").cast("double")), F.lit(0.0))
    sources = materialize(
        source_stats.join(source_weights, "origin", "left").withColumn("weight", weight)
    )
    can_broadcast = sources.count() <= MAX_BROADCAST_ROWS

    def join_sources(
        df: DataFrame, sources_df: DataFrame, join_key: str, count_col: str
    ) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(sources_df), join_key)
        return join_skewed(df, sources_df, [join_key], count_col)

    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    remainder = F.col("target") - epochs * F.col("source_size")
    sources = _allocate_budget(sources, share, max_epochs)
    sources = sources.withColumns({"epochs": epochs, "rest": remainder})

    # Compute prefix sums in two passes: over about sqrt(n) key ranges, then within the cutoff range.
    quantile = -F.expm1(-F.col("draw") * F.col("mean_rate"))
    binned = join_sources(rows, sources, "origin", "n_rows")
    binned = binned.withColumn("range", F.floor(quantile * F.sqrt("n_rows")))
    cutoff_ranges = _find_cutoff(binned, "range").drop("size")
    cutoff_ranges = F.broadcast(cutoff_ranges) if can_broadcast else cutoff_ranges
    cutoff_keys = _find_cutoff(
        binned.drop("rest").join(cutoff_ranges, ["origin", "range"]), "draw"
    )
    cutoffs = cutoff_keys.select(
        "origin", "draw", (2 * F.col("rest") >= F.col("size")).alias("fits")
    )

    join_key = temp_column_name()
    plan_col = temp_column_name()
    source_plans = (
        sources.join(cutoffs, "origin", "left")
        .select("origin", F.struct("*"))
        .toDF(join_key, plan_col)
    )
    plan = F.col(plan_col)
    extra_copy = F.when(
        (sampling_key < plan.draw) | ((sampling_key == plan.draw) & plan.fits), 1
    ).otherwise(0)
    output_columns = {
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": F.when(doc_size > 0, plan.epochs + extra_copy)
        .otherwise(0)
        .cast("int"),
    }
    docs_with_plan = join_sources(
        docs.withColumn(join_key, source_key),
        materialize(source_plans),
        join_key,
        f"{plan_col}.n_rows",
    )
    return docs_with_plan.withColumns(output_columns).drop(join_key, plan_col)


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where it is 0 or null."""
    temp_col = temp_column_name()
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), named(copies)))
    ).drop(temp_col)
