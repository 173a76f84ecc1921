"""Helpers to select, flag, union and reshape DataFrame columns."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresift.functions.numbers import flag


def named(name: str) -> Column:
    """Return a quoted column reference, for data-derived names that may have dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns in order (all by default), then apply ``drop`` and ``rename``."""
    names = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(
        *(named(name).alias((rename or {}).get(name, name)) for name in names)
    )


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast a schema's columns by name; missing columns and failed casts become null."""
    existing_cols = {name: named(name) for name in df.columns}
    cast_cols = (
        existing_cols.get(field.name, F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return df.select(*cast_cols)


def map_columns(
    df: DataFrame, outputs: Mapping[str, str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to multiple columns; ``outputs`` maps each output name to its input column."""
    return df.withColumns(
        {name: func(named(source)) for name, source in outputs.items()}
    )


def filter_column_names(
    names: Iterable[str], pattern: str, invert: bool = False
) -> Iterator[str]:
    """Yield the names that match ``pattern`` (or don't, if inverted)."""
    return (name for name in names if bool(re.search(pattern, name)) != invert)


def select_by_pattern(
    df: DataFrame, pattern: str, keep: Sequence[str] = (), invert: bool = False
) -> DataFrame:
    """Select ``keep``, then the columns whose names match ``pattern`` (or don't, if inverted)."""
    matching_cols = filter_column_names(df.columns, pattern, invert)
    return project_columns(df, list(dict.fromkeys([*keep, *matching_cols])))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    return df.dropna(subset=list(columns))


def add_indicator_flags(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add one 0/1 column per named condition; a condition that evaluates to null gives 0."""
    return df.withColumns(
        {name: flag(condition) for name, condition in conditions.items()}
    )


def union_splits(
    splits: Mapping[str, DataFrame], split_col: str = "split"
) -> DataFrame:
    """Union DataFrames by column name, recording each row's split name in ``split_col``.

    Duplicate rows are kept, and missing columns are filled with null.
    """
    tagged_dfs = (df.withColumn(split_col, F.lit(name)) for name, df in splits.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into long format (``metric``, ``value``) for plotting."""
    return df.unpivot(list(id_cols), list(metric_cols), "metric", "value")
