"""Unpenalised logistic regression fitted with Newton's method.

With a few dozen predictors the Hessian is cheap to compute, and the fit reaches full precision in about seven passes
shared by all folds. The Hessian also reveals class separation, where no maximum-likelihood estimate exists. For
thousands of predictors, wrap MLlib's first-order solver with ``mllib.Mllib`` instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.functions.answers import quote_identifier
from tabrisk.functions.classes import sigmoid
from tabrisk.models.base import Model, SharedPassLearner, TrainingSet
from tabrisk.models.blocks import Block, Blocks, HeldOut, Solver

log = logging.getLogger(__name__)

_MAX_PASSES = 40
_TOLERANCE = 1e-7


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, target: np.ndarray) -> np.ndarray:
    return (
        np.maximum(log_odds, 0)
        + np.log1p(np.exp(-np.abs(log_odds)))
        - target * log_odds
    )


def linear_predictor(predictors: Sequence[str], coefficients: np.ndarray) -> Column:
    """Return the intercept, ``coefficients[0]``, plus the weighted sum of the predictors."""
    intercept, *weights = coefficients.tolist()
    terms = [
        f"{weight!r}D * {quote_identifier(name)}"
        for name, weight in zip(predictors, weights)
        if weight
    ]
    return expr(" + ".join([f"{intercept!r}D", *terms]))


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted logistic regression model. The first element of ``coefficients`` is the intercept."""

    predictors: tuple[str, ...]
    coefficients: np.ndarray
    converged: bool
    constant: tuple[str, ...] = ()

    def score(self, df: DataFrame, output: str = "prob") -> DataFrame:
        return df.withColumn(
            output, sigmoid(linear_predictor(self.predictors, self.coefficients))
        )


class Standardisation(NamedTuple):
    """Training row counts and the ``basis`` matrix that maps standardised coefficients to the original scale."""

    n: int
    n_yes: int
    basis: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.basis)[1:] != 0

    @property
    def intercept_only(self) -> np.ndarray:
        """Coefficients of the intercept-only model, which are finite even if only one class is present."""
        coefficients = np.zeros(len(self.basis))
        coefficients[0] = np.log(max(self.n_yes, 0.5) / max(self.n - self.n_yes, 0.5))
        return coefficients


def _block_moments(held_out: HeldOut, centre: np.ndarray | float, block: Block) -> list:
    is_train = block.outside(held_out)
    deviations = block.design[1:] - centre
    return [
        is_train.sum(),
        block.label[is_train].sum(dtype=int),
        deviations @ is_train,
        deviations**2 @ is_train,
    ]


def standardise(held_out: HeldOut) -> Solver[Standardisation]:
    """Compute the mean and population standard deviation in two passes. Constant predictors get zero weight."""
    n, n_yes, sums, _ = yield partial(_block_moments, held_out, 0.0)
    mean = sums / max(n, 1)
    _, _, sums, sum_squares = yield partial(_block_moments, held_out, mean[:, None])
    # A constant predictor differs from its computed mean by the same rounding error in every row, which cancels here.
    centred_squares = sum_squares - sums**2 / max(n, 1)
    has_variance = centred_squares > 1e-6 * sum_squares
    scale = np.sqrt(
        np.divide(n, centred_squares, out=np.zeros_like(mean), where=has_variance)
    )
    basis = np.diag(np.append(1.0, scale))
    basis[0, 1:] = -mean * scale
    return Standardisation(int(n), int(n_yes), basis)


def likelihood_terms(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray, at: np.ndarray
) -> list:
    """Return the weighted log-loss, its gradient and its Hessian, evaluated at the coefficients ``at``."""
    log_odds = at @ design
    prob = expit(log_odds)
    hessian = (design * (weight * prob * (1 - prob))) @ design.T
    return [
        weight @ log_loss(log_odds, target),
        design @ (weight * (prob - target)),
        hessian,
    ]


def maximise_likelihood(
    terms_fn: Callable[[np.ndarray, Block], list], basis: np.ndarray
) -> Solver[tuple[np.ndarray, bool]]:
    """Fit the coefficients ``basis @ x`` by Newton's method with step halving; return them and a convergence flag."""
    best = candidate = np.zeros(len(basis))
    best_loss = np.inf
    ranks = []
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = yield partial(terms_fn, basis @ candidate)
        if loss > best_loss * (1 + 1e-12):
            candidate = (best + candidate) / 2
            continue
        # Least squares gives the minimum-norm step when collinear predictors make the Hessian singular.
        step, _, rank, _ = np.linalg.lstsq(
            basis.T @ hessian @ basis, basis.T @ gradient, rcond=1e-12
        )
        best = candidate
        best_loss = loss
        candidate = candidate - step
        ranks.append(rank)
        # Class separation drives the loss to zero or reduces the rank of the Hessian.
        if loss < 1e-6:
            break
        if np.abs(step).max() < _TOLERANCE:
            return basis @ candidate, bool(ranks[-1] >= ranks[0])
    return basis @ best, False


def _block_likelihood_terms(
    held_out: HeldOut, class_weights: np.ndarray, at: np.ndarray, block: Block
) -> list:
    return likelihood_terms(
        block.design,
        block.label,
        class_weights[block.label] * block.outside(held_out),
        at,
    )


@dataclass(frozen=True)
class LogisticRegression(SharedPassLearner):
    """Maximum-likelihood logistic regression. If ``balanced`` is set, both classes get the same total weight."""

    balanced: bool = False

    def fit_each(
        self, training: TrainingSet, held_out: Sequence[int | None]
    ) -> list[LogisticModel]:
        with Blocks.in_place(training.rows) as blocks:
            return blocks.solve(
                [self._solve(training.roles.predictors, fold) for fold in held_out]
            )

    def _solve(
        self, predictors: tuple[str, ...], held_out: HeldOut
    ) -> Solver[LogisticModel]:
        stats = yield from standardise(held_out)
        class_counts = np.maximum([stats.n - stats.n_yes, stats.n_yes], 1)
        weights = class_counts.mean() / class_counts if self.balanced else np.ones(2)
        coefficients, converged = yield from maximise_likelihood(
            partial(_block_likelihood_terms, held_out, weights), stats.basis
        )
        if converged:
            log.info("The logistic fit on %d rows converged", stats.n)
        else:
            log.warning(
                "The logistic fit on %d rows did not converge; are the classes separable?",
                stats.n,
            )
        constant_predictors = tuple(
            name
            for name, has_variance in zip(predictors, stats.varies)
            if not has_variance
        )
        return LogisticModel(predictors, coefficients, converged, constant_predictors)
