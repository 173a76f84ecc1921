"""Scoring with saved models and model comparison on a shared holdout set."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from foresift.models.logistic import LogisticModel
from foresift.operators.metrics import SCORE_COUNTS_SCHEMA, confusion_counts
from foresift.plans import campaign_models
from foresift.plans.campaign_comparison import campaign_model_comparison_job
from foresift.sources.delimited import write_csv
from foresift.sources.inputs import Inputs, load_table
from tests.support import assert_rows_equal


def test_scores_new_campaigns_from_unlabeled_csv(spark, sample_dir, tmp_path):
    model_dir, output_dir, csv_dir = (
        f"{tmp_path}/{name}" for name in ("trained", "output", "new")
    )
    predictions_df = campaign_models.campaign_success_job(
        spark, sample_dir, model_dir, rounds=45
    )
    expected_df = predictions_df.where("split = 'test'").drop("split")
    new_df = load_table(spark, sample_dir, "campaigns").where("split = 'test'")
    # CSV cannot distinguish an empty string from null.
    new_df = new_df.where("name != '' and description != '' and keywords != ''")
    write_csv(new_df.drop("split", "final_status"), csv_dir)
    source = Inputs(tables=sample_dir, test=csv_dir)
    scores_df = campaign_models.campaign_scoring_job(
        spark, source, model_dir, output_dir
    )
    assert scores_df.dtypes == expected_df.dtypes
    assert_rows_equal(
        scores_df, expected_df.join(new_df, "project_id", "left_semi"), tolerance=0
    )
    predicted = scores_df.toPandas().predicted
    expected_rate = [(new_df.count(), predicted.mean(), predicted.sum())]
    assert_rows_equal(spark.read.parquet(f"{output_dir}/success_rate"), expected_rate)
    assert 0 < predicted.mean() < 1


@pytest.mark.parametrize("label, probability", [(1.0, 0.75), (None, 0.5)])
def test_logistic_model_is_intercept_only_without_both_classes(
    spark, label, probability
):
    df = spark.createDataFrame([(Vectors.dense(1, 2),)], ["features"])
    model = LogisticModel.fit(
        df.withColumn("label", F.lit(label).cast("double")), size=2
    )
    assert_rows_equal(
        model.score(df).select("probability"), [(probability,)], tolerance=1e-6
    )


def test_score_equal_to_threshold_is_predicted_negative(spark):
    score_counts_df = spark.createDataFrame(
        [(0.2, 1, 4), (0.4, 2, 1), (0.9, 1, 1)], SCORE_COUNTS_SCHEMA
    )
    expected = [
        (0.1, 10, 4, 10, 4, 0.4),
        (0.3, 10, 4, 5, 3, 0.7),
        (0.4, 10, 4, 2, 1, 0.6),
    ]
    assert_rows_equal(confusion_counts(score_counts_df, [0.4, 0.1, 0.3]), expected)


def reference_size_model_scores(train_rows, holdout_rows):
    def extract_features(rows):
        text_columns = ("name", "description", "keywords")
        texts = [[row[name] or "nan" for name in text_columns] for row in rows]
        token_counts = [
            [len(text.split(sep)) for text, sep in zip(row, "  -")] for row in texts
        ]
        return np.hstack([[list(map(len, row)) for row in texts], token_counts])

    x = extract_features(train_rows)
    y = np.array([row["final_status"] for row in train_rows])
    log_joint = []
    for x_class in (x[y == 0], x[y == 1]):
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        distances = (
            extract_features(holdout_rows) - x_class.mean(axis=0)
        ) ** 2 / variance + np.log(variance)
        log_joint.append(np.log(len(x_class)) - distances.sum(axis=1) / 2)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(log_joint[0] - log_joint[1]))
