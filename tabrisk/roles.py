"""Column role definitions: the label, binary predictors (flags) and numeric predictors (measures)."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class Roles:
    """Column roles. The label and the flags are coded 0 (No) or 1 (Yes); measures are numeric."""

    label: str
    flags: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def predictors(self) -> tuple[str, ...]:
        return (*self.flags, *self.measures)

    @property
    def answers(self) -> tuple[str, ...]:
        return (self.label, *self.predictors)

    @property
    def coded(self) -> tuple[str, ...]:
        """The binary columns, whose only valid values are 0 and 1."""
        return (self.label, *self.flags)

    def present_in(self, columns: Collection[str]) -> Roles:
        """Return a copy with only the predictors found in ``columns``. Matching is case-insensitive, as in Spark."""
        available_columns = {name.lower() for name in columns}
        return Roles(
            self.label,
            tuple(name for name in self.flags if name.lower() in available_columns),
            tuple(name for name in self.measures if name.lower() in available_columns),
        )


# The 22 answer columns of the health survey, in schema order.
HEALTH_SURVEY = Roles(
    label="diabetes_binary",
    flags=(
        "highbp",
        "highchol",
        "cholcheck",
        "smoker",
        "stroke",
        "heartdiseaseorattack",
        "physactivity",
        "fruits",
        "veggies",
        "hvyalcoholconsump",
        "anyhealthcare",
        "nodocbccost",
        "diffwalk",
        "sex",
    ),
    measures=("bmi", "genhlth", "menthlth", "physhlth", "age", "education", "income"),
)

# The flags whose prevalence is compared between the classes.
RISK_FACTORS = (
    "highbp",
    "highchol",
    "smoker",
    "stroke",
    "heartdiseaseorattack",
    "physactivity",
    "diffwalk",
)

# Prevalence of the outcome in the general population; the survey oversamples positive cases.
POPULATION_PREVALENCE = 0.14

# Seed for all random sampling, unless a job overrides it.
DEFAULT_SEED = 571
