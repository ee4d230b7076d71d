"""Data preparation, profiling, training and evaluation for tabular binary classification on Apache Spark."""

from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.session import get_session

__all__ = ["HEALTH_SURVEY", "Roles", "get_session"]
