"""What all classifiers share: the training set they learn from, and how they are fitted and applied."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import cached_property, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod

from tabrisk.models.blocks import Blocks
from tabrisk.operators.sampling import ticket
from tabrisk.roles import DEFAULT_SEED, Roles
from tabrisk.runtime import distribute_package, staged

log = logging.getLogger(__name__)

N_FOLDS = 5


class TrainingSet:
    """Complete rows with a 0/1 ``label``, a ``fold``, a random ``ticket`` and the predictors of ``roles``.

    Folds, bootstrap samples and row subsamples all follow from the rows' ids and the seed, so they are the
    same in any row order and on any cluster.
    """

    def __init__(self, rows: DataFrame, roles: Roles, seed: int, n_folds: int):
        self.rows = rows.select("label", "fold", "ticket", *roles.predictors)
        self.roles = roles
        self.seed = seed
        self.folds = range(n_folds)
        self._shared: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        roles: Roles,
        ids: Sequence[str],
        seed: int = DEFAULT_SEED,
        n_folds: int = N_FOLDS,
    ) -> TrainingSet:
        """Deal complete rows with a 0/1 ``label`` and unique ``ids`` into random folds."""
        draws = {
            "fold": pmod(ticket(ids, seed, "fold"), n_folds),
            "ticket": ticket(ids, seed, "training"),
        }
        return cls(rows.withColumns(draws), roles, seed, n_folds)

    def derived(self, rows: DataFrame, roles: Roles) -> TrainingSet:
        """A training set of other predictors for the same rows."""
        return TrainingSet(rows, roles, self.seed, len(self.folds))

    def without(self, fold: int | None) -> TrainingSet:
        """The rows outside one fold; all of them for ``None``."""
        return (
            self
            if fold is None
            else self.derived(self.rows.filter(col("fold") != fold), self.roles)
        )

    @cached_property
    def class_sizes(self) -> dict[int, int]:
        return dict(self.rows.groupBy("label").count().collect())

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_both_classes(self) -> bool:
        return len(self.class_sizes) == 2

    def shared(self, key: Hashable, make: Callable[[], Any]) -> Any:
        """What ``make`` derives from the rows, made once however many learners ask for it at the same time."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = make()
        return self._shared[key]

    @property
    def blocks(self) -> Blocks:
        """The rows in the form that long fits pass over."""
        return self.shared("blocks", self._deal_blocks)

    def _deal_blocks(self) -> Blocks:
        if not self.has_both_classes:
            log.warning(
                "Training without both classes; rows per label: %s", self.class_sizes
            )
        return Blocks.dealt(self.rows, self.size)


class Model(ABC):
    """A fitted classifier. It expects predictors on the scale it was trained on."""

    @abstractmethod
    def score(self, rows: DataFrame, output: str = "prob") -> DataFrame:
        """Add P(Yes) to scorable rows. Equal predictors get exactly equal probabilities."""


class ArrayModel(Model):
    """A model that scores Arrow batches with NumPy, because an expression would be too large to compile."""

    predictors: tuple[str, ...]

    @abstractmethod
    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """P(Yes) from a matrix with one row per predictor."""

    def score(self, rows: DataFrame, output: str = "prob") -> DataFrame:
        distribute_package(rows.sparkSession)

        def probability(*columns: pa.Array) -> pa.Array:
            inputs = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns],
                dtype=float,
            )
            return pa.array(self.predict(inputs))

        return rows.withColumn(
            output, arrow_udf(probability, "double")(*self.predictors)
        )


class Learner(ABC):
    """The settings of a classifier, as a frozen dataclass, and the way to fit it."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model: ...

    def fit_each(
        self, training: TrainingSet, held_out: Sequence[int | None]
    ) -> list[Model]:
        """One model per entry: fitted without that fold, or on all rows for ``None``."""
        return [self.fit(training.without(fold)) for fold in held_out]


class SharedPassLearner(Learner):
    """A learner whose fits for several folds share their passes over the data."""

    @abstractmethod
    def fit_each(
        self, training: TrainingSet, held_out: Sequence[int | None]
    ) -> list[Model]: ...

    def fit(self, training: TrainingSet) -> Model:
        return self.fit_each(training, [None])[0]


def score_all(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one probability column per model, under its name."""
    for name, model in models.items():
        rows = model.score(rows, name)
    return rows


def score_out_of_fold(
    training: TrainingSet, fold_models: Mapping[str, Sequence[Model]]
) -> DataFrame:
    """The training rows with one column per name, each row scored by the model that did not see its fold.

    The source is scanned once, into a table in which each fold's models read only that fold's files.
    """
    by_fold = training.shared(
        "by fold", lambda: staged(training.rows, partition_by="fold")
    )
    parts = [
        score_all(
            by_fold.filter(col("fold") == fold),
            {name: of[fold] for name, of in fold_models.items()},
        )
        for fold in training.folds
    ]
    return reduce(DataFrame.unionByName, parts)
