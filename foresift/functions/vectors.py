"""Feature vectors stored as plain arrays, and their conversion to MLlib vectors.

A vector is a pair of arrays. It is dense if ``indices`` is null. Otherwise it is sparse:
``values`` holds the features at ``indices``, and all other features are zero.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from foresift.functions.numbers import finite


def is_valid_vector(indices: Column, values: Column, size: int) -> Column:
    """Check that a vector is well formed and contains only finite values.

    A dense vector must have ``size`` values. A sparse vector must have one value per index,
    and its indices must be strictly increasing and in range.
    """
    in_range = F.filter(indices, lambda index: index.between(0, size - 1))
    valid_sparse = (indices == F.sort_array(F.array_distinct(in_range))) & (
        F.array_size(indices) == F.array_size(values)
    )
    valid_shape = F.when(indices.isNull(), F.array_size(values) == size).otherwise(
        valid_sparse
    )
    all_finite = F.forall(values, lambda value: finite(value).isNotNull())
    return F.coalesce(valid_shape & all_finite, F.lit(False))


def dense_values(indices: Column, values: Column, size: int) -> Column:
    """Convert a valid vector to a dense array of ``size`` values."""

    def value_at(index: Column) -> Column:
        position = F.array_position(indices, index).cast("int") - 1
        return F.coalesce(F.get(values, position), F.lit(0.0))

    densified = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), value_at)
    return F.when(indices.isNull(), values).otherwise(densified)


def _identity(structs: pa.Array) -> pa.Array:
    return structs


def to_ml_vector(indices: Column, values: Column, size: int) -> Column:
    """Build an MLlib vector, preserving the dense or sparse representation and the exact values.

    Spark cannot cast a struct to a vector, but both have the same Arrow layout, so an identity
    Arrow UDF performs the conversion.
    """
    # Import lazily, or every gradient boosting worker would spend seconds loading MLlib.
    from pyspark.ml.linalg import VectorUDT

    vector = F.struct(
        indices.isNull().cast("tinyint").alias("type"),
        F.when(indices.isNotNull(), size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.arrow_udf(_identity, VectorUDT())(vector)
