"""Regularized logistic regression on MLlib vectors."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.numbers import sigmoid, threshold_label
from foresift.operators.bounded import local_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, saved in MLlib's native format so any Spark job can load it."""

    fitted: LogisticRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, size: int, max_iterations: int = 10, l2: float = 0.01
    ) -> "LogisticModel":
        """Fit a model with an intercept on the ``features`` of rows whose ``label`` is 0 or 1.

        The L2 penalty applies to standardized coefficients, so features need no scaling. If either
        class is missing, fit an intercept-only model, with a pseudocount of 0.5 per class to keep
        the intercept finite.
        """
        labelled_df = df.filter(F.col("label").isin(0, 1))
        estimator = LogisticRegression(
            maxIter=max_iterations, regParam=l2, family="binomial"
        )
        class_counts = dict(labelled_df.groupBy("label").count().collect())
        if len(class_counts) == 2:
            return cls(estimator.fit(labelled_df))
        logger.warning(
            "There are no labelled rows of some class; all scores will be equal."
        )
        weights = [(label, class_counts.get(label, 0) + 0.5) for label in (0.0, 1.0)]
        weights_df = local_table(
            df.sparkSession, weights, "label double, weight double"
        )
        dummy_df = weights_df.withColumn(
            "features", array_to_vector(F.array_repeat(F.lit(0.0), size))
        )
        return cls(estimator.setWeightCol("weight").fit(dummy_df))

    @classmethod
    def load(cls, output_dir: str) -> "LogisticModel":
        """Load the model saved under a job's ``output_dir``."""
        return cls(LogisticRegressionModel.load(f"{output_dir}/model"))

    def save(self, output_dir: str) -> None:
        """Save the model under a job's ``output_dir``. An existing model is never overwritten."""
        self.fitted.save(f"{output_dir}/model")

    def parameters(self) -> list[Column]:
        """Return the ``intercept`` and ``coefficients`` as literal columns."""
        coefficients = F.lit(self.fitted.coefficients.toArray().tolist())
        return [
            F.lit(self.fitted.intercept).alias("intercept"),
            coefficients.alias("coefficients"),
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margin``, class 1 ``probability`` and 0/1 ``prediction``."""
        margin = vector_to_array(F.col("rawPrediction"))[1].alias("margin")
        scored_df = (
            self.fitted.transform(df).select(*df.columns, margin).drop("features")
        )
        probability = sigmoid(F.col("margin"))
        prediction = threshold_label(probability, 0.5)
        return scored_df.withColumns(
            {"probability": probability, "prediction": prediction}
        )
