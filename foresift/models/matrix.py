"""Feature matrices: one row per key, with the same named features across all splits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.functions.vectors import to_ml_vector
from foresift.operators.bounded import broadcast_if_small, local_table

FEATURE_COLUMNS = ("numbers", "indices", "counts")


@dataclass(frozen=True)
class FeatureMatrix:
    """Nullable dense numeric features followed by sparse count features.

    ``rows`` contains the unique ``key``, a ``label`` (0, 1 or null), the dense array ``numbers``,
    and the parallel arrays ``indices`` (ascending) and ``counts`` for the non-zero sparse
    features. ``names`` maps each ``feature_index`` to its ``feature`` name.
    """

    rows: DataFrame
    key: str
    names: DataFrame
    n_dense: int
    n_features: int

    def with_rows(self, df: DataFrame) -> "FeatureMatrix":
        """Return a copy with the same features and ``df`` as its rows."""
        return replace(self, rows=df)

    def cells(self) -> DataFrame:
        """Return non-zero entries with feature names; missing values have a null ``cell_value``."""
        entries = F.inline(F.arrays_zip(self._indices(), self._values()))
        cells_df = self.rows.select(
            self.key, entries.alias("feature_index", "cell_value")
        )
        names_df = broadcast_if_small(self.names, self.n_features)
        joined_df = cells_df.filter(~F.col("cell_value").eqNullSafe(0)).join(
            names_df, "feature_index"
        )
        return joined_df.select(self.key, "feature_index", "feature", "cell_value")

    def vectors(self) -> DataFrame:
        """Return each key's ``label`` and MLlib ``features`` vector; missing values become NaN."""
        values = F.transform(
            self._values(), lambda value: F.coalesce(value, F.lit(math.nan))
        )
        features = to_ml_vector(self._indices(), values, self.n_features)
        return self.rows.select(self.key, "label", features.alias("features"))

    def _indices(self) -> Column:
        return F.concat(F.sequence(F.lit(0), F.lit(self.n_dense - 1)), "indices")

    def _values(self) -> Column:
        return F.concat("numbers", F.col("counts").cast("array<double>"))


def assemble_features(
    df: DataFrame,
    key: str,
    label: Column,
    dense_cols: Sequence[str],
    keep: Sequence[str] = (),
    terms: DataFrame | None = None,
) -> FeatureMatrix:
    """Assemble one or more numeric columns, and optionally term counts, into a feature matrix.

    If the vocabulary ``terms`` (zero-based ``term_index`` and ``term``) is given, ``df`` must have
    the ``indices`` and ``counts`` from ``document_term_matrix``. Missing values are not imputed.
    """
    indexed_names = list(enumerate(dense_cols))
    names_df = local_table(
        df.sparkSession, indexed_names, "feature_index int, feature string"
    )
    indices = counts = F.array().cast("array<int>")
    n_features = len(dense_cols)
    if terms is not None:
        names_df = names_df.union(
            terms.select(F.col("term_index") + len(dense_cols), "term")
        )
        indices = F.transform("indices", lambda i: i + len(dense_cols))
        counts = F.col("counts")
        n_features += terms.count()
    features_df = df.select(
        key,
        *keep,
        label.cast("int").alias("label"),
        F.transform(F.array(*dense_cols).cast("array<double>"), finite).alias(
            "numbers"
        ),
        indices.alias("indices"),
        counts.alias("counts"),
    )
    return FeatureMatrix(features_df, key, names_df, len(dense_cols), n_features)
