"""The variational lower bound (ELBO) on a corpus's log likelihood under LDA (Hoffman et al., 2010).

MLlib's ``logLikelihood`` exponentiates the full topic matrix for every document, so its cost is
O(documents * vocabulary size). Here the cost per document depends only on the terms it contains.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Asymptotic series for digamma, as a polynomial in 1/x^2. Accurate for x >= ``SERIES_START``.
SERIES = [-691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0]
SERIES_START = 10


def _log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + SERIES_START
    correction = sum(1 / (x + i) for i in range(SERIES_START))
    return (
        np.log(shifted) - 0.5 / shifted - np.polyval(SERIES, shifted**-2.0) - correction
    )


def _dirichlet_expectation(posteriors: np.ndarray) -> np.ndarray:
    """Return E[log theta] for theta ~ Dirichlet(row), for each row of ``posteriors``."""
    return _digamma(posteriors) - _digamma(posteriors.sum(axis=1, keepdims=True))


def _kl_divergences(
    posteriors: np.ndarray, elog: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return each posterior's KL divergence from the prior, given its E[log theta] in ``elog``."""

    def log_beta(alpha: np.ndarray) -> np.ndarray:
        return _log_gamma(alpha).sum(axis=-1) - _log_gamma(alpha.sum(axis=-1))

    return (
        ((posteriors - prior) * elog).sum(axis=1)
        - log_beta(posteriors)
        + log_beta(prior)
    )


def log_likelihood_bound(lda: LDAModel, documents: DataFrame) -> float:
    """Return the ELBO of the sparse ``counts`` vectors at their inferred topic distributions."""
    topics = lda.topicsMatrix().toArray().T
    prior = lda.estimatedDocConcentration().toArray()
    elog_beta = _dirichlet_expectation(topics)
    elog_beta_bc = documents.sparkSession.sparkContext.broadcast(elog_beta)

    @F.arrow_udf("double")
    def document_bound(
        indices: pa.Array, values: pa.Array, mixtures: pa.Array
    ) -> pa.Array:
        term_ids, counts, theta = (
            arr.flatten().to_numpy() for arr in (indices, values, mixtures)
        )
        doc_ids = np.arange(len(indices)).repeat(indices.value_lengths().to_numpy())
        # A document's posterior parameters sum to the prior's total plus its token count.
        concentrations = prior.sum() + np.bincount(doc_ids, counts, len(indices))
        posteriors = theta.reshape(-1, len(prior)) * concentrations[:, None]
        elog_theta = _dirichlet_expectation(posteriors)
        log_joint = (
            t[doc_ids] + b[term_ids] for t, b in zip(elog_theta.T, elog_beta_bc.value)
        )
        likelihood = np.bincount(
            doc_ids, counts * reduce(np.logaddexp, log_joint), len(indices)
        )
        return pa.array(likelihood - _kl_divergences(posteriors, elog_theta, prior))

    vector = F.unwrap_udt("counts")
    mixture = vector_to_array(F.col("topicDistribution"))
    bounds = document_bound(vector["indices"], vector["values"], mixture).alias("bound")
    inferred_df = lda.transform(documents.filter(F.size(vector["indices"]) > 0))
    [total] = inferred_df.select(bounds).agg(F.zeroifnull(F.sum("bound"))).first()
    eta = (
        lda.getTopicConcentration()
        if lda.isSet("topicConcentration")
        else 1 / len(topics)
    )
    return total - float(
        _kl_divergences(topics, elog_beta, np.full(topics.shape[1], eta)).sum()
    )
