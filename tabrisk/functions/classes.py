"""Conversions between probabilities, class labels and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, when

# The names of labels 0 and 1; Yes is the positive class.
CLASS_NAMES = ("No", "Yes")

DEFAULT_THRESHOLD = 0.5


def class_name(label: Column) -> Column:
    """Map 0 to 'No', 1 to 'Yes' and anything else to null."""
    return when(label == 0, CLASS_NAMES[0]).when(label == 1, CLASS_NAMES[1])


def class_indicator(name: Column) -> Column:
    """Map 'No' to 0 and 'Yes' to 1; the inverse of ``class_name``."""
    return when(name == CLASS_NAMES[0], 0).when(name == CLASS_NAMES[1], 1)


def valid_probability(prob: Column) -> Column:
    """Return ``prob`` if it is in [0, 1], otherwise null (including for NaN)."""
    return when(prob.between(0.0, 1.0), prob)


def predicted_class(prob: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 'Yes' at or above the threshold, 'No' below it, and null for a null probability."""
    return class_name((prob >= threshold).cast("int"))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def adjust_for_prevalence(prob: Column, prevalence: float) -> Column:
    """Recalibrate a probability from a model trained on balanced classes to the given population prevalence."""
    return prevalence * prob / (prevalence * prob + (1.0 - prevalence) * (1.0 - prob))


def positive_vote_share(majority_class: Column, vote_share: Column) -> Column:
    """Compute P(Yes) from the majority class and its share of the votes."""
    return when(majority_class == CLASS_NAMES[1], vote_share).when(
        majority_class == CLASS_NAMES[0], 1.0 - vote_share
    )
