"""Filter overlap analysis: rows removed at each step of every filter order, and Shapley values.

Rows are aggregated once, grouped by the set of filters they fail. This gives the removal count of
every *coalition* (subset) of filters, and all other metrics are derived from that small table. A
step's removal count is the difference between two coalitions, and the Shapley values come from the
least-squares fit in ``shapley.py``.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.llm.shapley import shapley_weights
from foresift.llm.texts import Texts, add_text_metrics, build_byte_mask, to_utf8_bytes
from foresift.operators.columns import named
from foresift.operators.joins import join_skewed
from foresift.session import materialize_as_parquet

# The report has one row per filter order and step: 35,280 rows per group with seven filters.
MAX_FILTERS = 7
STEP_FIELDS = (
    "filter_order string, step int, filter string, player int, own int, before int"
)

IS_UPPERCASE = build_byte_mask(ascii_uppercase.encode())
IS_SYMBOL = build_byte_mask(b"#$%&*|")
IS_CHARACTER_START = ~build_byte_mask(bytes(range(0x80, 0xC0)))
METRIC_FIELDS = """
    n_words bigint, n_distinct bigint, n_capitals bigint, n_chars bigint, n_symbols bigint"""


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _build_filter_steps(names: Sequence[str]) -> Column:
    """Return an array of the steps of every filter order.

    ``own`` is the bitmask of the step's filter, and ``before`` that of the preceding filters.
    """
    steps = [
        {
            "filter_order": "".join(names[filter_id] for filter_id in order),
            "step": position + 1,
            "filter": names[filter_id],
            "player": filter_id,
            "own": 1 << filter_id,
            "before": sum(1 << previous_id for previous_id in order[:position]),
        }
        for order in permutations(range(len(names)))
        for position, filter_id in enumerate(order)
    ]
    return _typed_literal(steps, f"array<struct<{STEP_FIELDS}>>")


def _coalition_tables(
    df: DataFrame,
    failures: Sequence[Column],
    part: Column,
    conditions: Sequence[Column],
) -> DataFrame:
    """Compute ``n_rows`` and ``removals``, indexed by condition and coalition, per ``part``."""
    failure_mask = sum(
        F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)
    )
    counts = F.array(*map(F.count_if, conditions)).alias("counts")
    patterns_df = df.groupBy(part.alias("part"), failure_mask.alias("failed")).agg(
        counts
    )
    grouped_df = patterns_df.groupBy("part").agg(
        F.collect_list(F.struct("failed", "counts")).alias("seen")
    )

    def count_removals(condition_index: int) -> Column:
        def count_removed_by(coalition: Column) -> Column:
            matches = F.filter(
                "seen", lambda pattern: pattern.failed.bitwiseAND(coalition) != 0
            )
            return _array_sum(
                F.transform(matches, lambda pattern: pattern.counts[condition_index])
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit((1 << len(failures)) - 1)), count_removed_by
        )

    return grouped_df.select(
        "part",
        _array_sum(F.transform("seen", lambda pattern: pattern.counts[0])).alias(
            "n_rows"
        ),
        F.array(*map(count_removals, range(len(conditions)))).alias("removals"),
    )


def _shapley_sums(removals: Column, n_filters: int) -> Column:
    """Return each filter's Shapley value scaled by the number of orders, making it an integer."""
    n_orders = math.factorial(n_filters)
    weights = [
        [int(weight * n_orders) for weight in row] for row in shapley_weights(n_filters)
    ]
    return F.transform(
        _typed_literal(weights, "array<array<bigint>>"),
        lambda row: _array_sum(
            F.zip_with(row, removals, lambda weight, removed: weight * removed)
        ),
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: str = "source",
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Report row counts for every ``step`` of every ``filter_order``, grouped by column ``part``.

    ``filters`` maps short names to failure conditions. The counts are ``kept`` (rows left after the
    step), ``removed`` (rows dropped by it), ``redundant`` (rows that fail its ``filter`` but were
    removed earlier), ``unique_fails`` (rows that fail only this filter), one column per entry of
    ``losses`` (removed rows that match its condition), and ``shapley`` (rows the filter removes,
    summed over all orders).

    Null conditions are treated as false, and a null ``part`` as the empty string. Duplicate rows
    are counted separately, and columns that no condition references are ignored. Empty input gives
    empty output. Each task shuffles at most one row per group and coalition, regardless of skew.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    losses, full_mask = losses or {}, (1 << len(filters)) - 1
    group_key = F.coalesce(named(part).cast("string"), F.lit(""))
    conditions = [F.lit(True), *losses.values()]
    coalitions_df = _coalition_tables(df, list(filters.values()), group_key, conditions)
    removals = F.col("removals")[0]
    step_mask = F.col("own")
    prior_mask = F.col("before")

    def count_step_removals(index: int) -> Column:
        return (
            F.col("removals")[index][prior_mask + step_mask]
            - F.col("removals")[index][prior_mask]
        )

    shapley_df = coalitions_df.withColumn(
        "shares", _shapley_sums(removals, len(filters))
    )
    return shapley_df.select("*", F.inline(_build_filter_steps(list(filters)))).select(
        "part",
        "filter_order",
        "step",
        (F.col("n_rows") - removals[prior_mask + step_mask]).alias("kept"),
        count_step_removals(0).alias("removed"),
        (removals[step_mask] - count_step_removals(0)).alias("redundant"),
        (removals[full_mask] - removals[full_mask - step_mask]).alias("unique_fails"),
        *(
            count_step_removals(index).alias(name)
            for index, name in enumerate(losses, start=1)
        ),
        F.col("shares")[F.col("player")].alias("shapley"),
        "filter",
    )


def select_cheapest_orders(
    report_df: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    """Select the cheapest ``filter_order`` for each ``part`` from an ``audit_filters`` report.

    All orders keep the same rows, but a filter only incurs a cost for the rows that reach it.
    ``costs`` maps each filter to its cost per row, which defaults to 1. The result includes the
    order's total ``cost`` and the ``highest_cost`` of any order. Ties are broken by order name.
    """
    cost_map = F.from_json(F.lit(json.dumps(dict(costs))), "map<string, double>")
    cost_per_row = F.coalesce(cost_map[F.col("filter")], F.lit(1.0))
    total_cost = F.sum(cost_per_row * (F.col("kept") + F.col("removed"))).alias("cost")
    order_costs_df = report_df.groupBy("part", "filter_order").agg(total_cost)
    cheapest_df = order_costs_df.groupBy("part").agg(
        F.min(F.struct("cost", "filter_order")).alias("best"),
        F.max("cost").alias("highest_cost"),
    )
    return cheapest_df.select("part", "best.filter_order", "best.cost", "highest_cost")


def _compute_text_metrics(texts: Texts) -> list[Sequence[int]]:
    word_lists = map(bytes.split, texts.to_arrow().to_pylist())
    word_counts = zip(*((len(words), len(set(words))) for words in word_lists))
    return [
        *word_counts,
        *map(texts.count, (IS_UPPERCASE, IS_CHARACTER_START, IS_SYMBOL)),
    ]


def compute_filter_metrics(
    docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and the metrics used by ``common_filters``.

    ``is_copy`` is true if a row with a smaller key has the same text, compared by SHA-256. Rows
    that tie for the smallest key or have a null key are not flagged. Null text is treated as empty,
    so it duplicates any other empty text. Each text is held in memory in full and takes about
    twenty times its size. Other columns are ignored, and the text is never shuffled.
    """
    hashed_df = docs.select(
        named(key).alias("doc_id"),
        named(part).alias("part"),
        named(text).alias("text"),
        F.unhex(F.sha2(to_utf8_bytes(text), 256)).alias("digest"),
    )
    metrics_df = materialize_as_parquet(
        add_text_metrics(hashed_df, "text", METRIC_FIELDS, _compute_text_metrics).drop(
            "text"
        )
    )
    digests_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    joined_df = join_skewed(
        metrics_df, digests_df.filter(F.col("n") > 1), ["digest"], "n", "left"
    )
    is_duplicate = (F.col("doc_id") > F.col("first")).eqNullSafe(True)
    return joined_df.withColumn("is_copy", is_duplicate).drop("digest", "first", "n")


def common_filters() -> dict[str, Column]:
    """Return five common failure conditions: short, repetitive, uppercase, symbols, duplicate."""
    return {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
