"""Model predictions and their holdout evaluation metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's predictions and evaluation metrics. A metric is None if the test data is insufficient to compute it."""

    predictions: DataFrame
    quality: dict[str, float | None]


def report_metrics(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> ModelResult:
    """Log a model's evaluation metrics and return them with the predictions."""
    log.info("Held-out quality of the %s: %s", model_name, metrics)
    return ModelResult(predictions, metrics)
