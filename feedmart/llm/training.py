"""Shared training utilities: holdout folds, bounded sampling and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import text_or_empty, deterministic_uniform
from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold`` out of ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows with columns ``doc_id``, ``label`` and ``text``.

    Sampling uses a hash of the id and roughly balances the classes, as far as their sizes allow.
    Only the sampled ids are broadcast, so documents are filtered without a shuffle. Rows with a
    null id or label are dropped, and the result is deduplicated.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    class_sizes = checkpoint_eagerly(
        valid_labels.groupBy("label").agg(F.count("*").alias("class_size"))
    )
    approx_rank = deterministic_uniform("doc_id") * F.col("class_size")
    sampled_labels = (
        lookup_join(valid_labels, class_sizes, "label")
        .filter(approx_rank < max_examples)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place to minimise a loss with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` to zero.
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
