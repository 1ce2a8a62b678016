"""Size-limited sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``text``, ``label`` and ``doc_id``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null id or any other label are
    ignored, and multiple labels for an id are averaged. If several texts share an id, the minimum
    is used. Sampling is done on the ids, so only the sampled texts are shuffled.
    """
    valid_labels = labels.selectExpr("doc_id", "CAST(label AS double)").filter(
        "label IN (0, 1)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        *alias_expressions(label="avg(label)")
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = texts.groupBy("doc_id", "label").agg(*alias_expressions(text="min(text)"))
    return sample.select("text", "label", "doc_id")


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
