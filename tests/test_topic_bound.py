"""Test the topic model's log-likelihood bound against MLlib's implementation."""

import random

import pytest
from pyspark.ml.clustering import LDAModel

from foresift.models.topics import fit_topics


def test_bound_matches_mllib_without_full_vocabulary_scan_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    theme_terms = [[f"{theme}{n}" for n in range(20)] for theme in "abc"]
    rows = [(rng.choices(theme_terms[n % 3], k=30),) for n in range(60)] + [([],)]
    model = fit_topics(
        spark.createDataFrame(rows, "tokens array<string>"), "tokens", n_topics=3
    )
    expected = model.lda.logLikelihood(model.corpus.documents)
    monkeypatch.delattr(LDAModel, "logLikelihood")
    metrics = model.quality().first()
    assert metrics.log_likelihood == pytest.approx(expected, rel=1e-7)
    assert metrics.log_perplexity == pytest.approx(-expected / 1_800, rel=1e-7)
