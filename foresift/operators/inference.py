"""Schema inference for string columns, based on a full scan of their values.

Each value maps to a bitmask of its compatible types. Masks are merged with a bitwise AND, so rows
can be aggregated in any order and a single incompatible value rules a type out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.operators.bounded import local_table
from foresift.operators.columns import named

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
# Types in order of preference. The last is the fallback, compatible with every value.
CANDIDATE_TYPES = ("bigint", "double", "boolean", "string")
NUMERIC_TYPES = CANDIDATE_TYPES[:2]
REPORT_SCHEMA = """
    position int, column_name string, data_type string, row_count bigint, null_count bigint,
    min_value double, max_value double"""


def _bits(*types: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(name) for name in (*types, "string"))


def _compatible_type_mask(text: Column) -> Column:
    def is_number(pattern: str, parsed: Column) -> Column:
        return text.rlike(rf"\A(?>{pattern})\z") & parsed.isNotNull()

    return (
        F.when(
            is_number(INTEGER_PATTERN, text.try_cast("bigint")),
            _bits("bigint", "double"),
        )
        .when(
            is_number(DECIMAL_PATTERN, finite(text.try_cast("double"))), _bits("double")
        )
        .when(text.rlike(r"(?i)\A(true|false)\z"), _bits("boolean"))
        .when(text.isNotNull(), _bits())
    )


def infer_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast each string column to its first compatible type, and return the result and a report.

    Values are not trimmed, and all-null columns remain strings. The report has one row per column.
    """
    names = df.columns
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    values_df = indexed_df.select(
        F.posexplode(F.array(*indexed_df.columns).cast("array<string>"))
    )
    # Wrap the mask in a generator so the regexes run once for the three aggregates that use it.
    masks_df = values_df.withColumn(
        "fits", F.explode(F.array(_compatible_type_mask(F.col("col"))))
    )
    number = F.when(
        F.getbit("fits", F.lit(CANDIDATE_TYPES.index("double"))) == 1,
        masks_df.col.cast("double"),
    )
    aggs = F.bit_and("fits"), F.count("*"), F.count("col"), F.min(number), F.max(number)
    stats_by_pos = {
        pos: stats for pos, *stats in masks_df.groupBy("pos").agg(*aggs).collect()
    }

    report_rows, typed_cols = [], []
    for pos, name in enumerate(names):
        type_mask, n_rows, n_non_null, *min_max = stats_by_pos.get(pos, (None, 0, 0))
        dtype = next(
            dtype
            for bit, dtype in enumerate(CANDIDATE_TYPES)
            if (type_mask or _bits()) >> bit & 1
        )
        min_max = min_max if dtype in NUMERIC_TYPES else (None, None)
        report_rows.append(
            (pos + 1, name, dtype, n_rows, n_rows - n_non_null, *min_max)
        )
        typed_cols.append(named(str(pos)).cast(dtype).alias(name))
    return indexed_df.select(typed_cols), local_table(
        df.sparkSession, report_rows, REPORT_SCHEMA
    )
