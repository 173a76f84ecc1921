"""Binary Gaussian naive Bayes, fitted in one aggregation and scored with a column expression."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numbers import sigmoid
from foresift.operators.bounded import local_table

logger = logging.getLogger(__name__)

VARIANCE_SMOOTHING = 1e-9
MOMENTS_SCHEMA = (
    "label int, n_rows bigint, feature string, mean double, variance double"
)


@dataclass(frozen=True)
class NaiveBayesModel:
    """The class count ``n_rows``, ``mean`` and smoothed ``variance`` per class and feature."""

    moments: pd.DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> "NaiveBayesModel":
        """Fit on the rows labelled 0 or 1, whose features must not be null.

        A small fraction of the largest overall variance is added to every variance, so a feature
        that is constant within a class stays usable.
        """
        feature_stats = (
            F.struct(
                F.lit(name).alias("feature"),
                F.avg(name).alias("mean"),
                F.var_pop(name).alias("variance"),
            )
            for name in feature_cols
        )
        moments = (
            df.select(F.col(label_col).alias("label"), *feature_cols)
            .where(F.col("label").isin(0, 1))
            .rollup("label")
            .agg(
                F.count("*").alias("n_rows"), F.array(*feature_stats).alias("features")
            )
            .select("label", "n_rows", F.inline("features"))
            .toArrow()
            .to_pandas()
        )
        overall = moments[moments["label"].isna()]
        per_class = moments.dropna(subset="label")
        if per_class.empty:
            logger.warning(
                "There are no labelled rows to learn from; all scores will be equal."
            )
        epsilon = VARIANCE_SMOOTHING * overall["variance"].max()
        return cls(per_class.assign(variance=per_class["variance"] + epsilon))

    @classmethod
    def from_table(cls, df: DataFrame) -> "NaiveBayesModel":
        """Rebuild a model from the DataFrame returned by ``table``."""
        return cls(df.toArrow().to_pandas())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all model parameters as a DataFrame."""
        return local_table(spark, self.moments, MOMENTS_SCHEMA)

    def probability(self) -> Column:
        """Return the posterior of class 1, computed from log-odds for numerical stability."""
        by_label = dict(list(self.moments.sort_values("feature").groupby("label")))
        if len(by_label) < 2:
            return F.lit(float(next(iter(by_label), 0.5)))
        return sigmoid(
            _joint_log_likelihood(by_label[1]) - _joint_log_likelihood(by_label[0])
        )


def _joint_log_likelihood(moments: pd.DataFrame) -> Column:
    """Return a class's log prior plus log likelihood, omitting terms shared by both classes."""
    log_joint = F.lit(math.log(moments["n_rows"].max()))
    for row in moments[moments["variance"] > 0].itertuples():
        deviation = F.col(row.feature) - row.mean
        log_joint -= (deviation * deviation / row.variance + math.log(row.variance)) / 2
    return log_joint
