"""Build train and test tables from raw survey responses: deduplicate, balance, split and standardise."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, lit, when, xxhash64

from tabrisk.functions.answers import holds, is_complete
from tabrisk.functions.classes import class_name
from tabrisk.models.base import TrainingSet
from tabrisk.operators.cleaning import deduplicate, filter_labelled
from tabrisk.operators.sampling import split_sizes, stratified_split
from tabrisk.operators.scaling import Scaling
from tabrisk.roles import DEFAULT_SEED, Roles
from tabrisk.runtime import create_small_df, staged
from tabrisk.sources.results import write_results

log = logging.getLogger(__name__)

Part = Literal["train", "test", "subsample"]

# Maps each preparation stage, in order, to its upstream stage.
_STAGE_SOURCES = {
    "raw": "raw",
    "dedup": "raw",
    "complete": "dedup",
    "balance": "complete",
    "train": "balance",
    "test": "balance",
    "subsample": "train",
}


class MissingClassError(ValueError):
    """Raised when the usable rows do not contain both classes."""


class Stage(NamedTuple):
    """Row counts for one preparation stage, including the number of upstream rows it removed."""

    stage: str
    n_rows: int
    n_no: int
    n_yes: int
    n_removed: int


def deduplicate_rows(df: DataFrame, roles: Roles, ids: Sequence[str]) -> DataFrame:
    """Deduplicate the rows and add an ``is_complete`` flag."""
    return deduplicate(df, roles, ids).withColumn(
        "is_complete", holds(is_complete(roles))
    )


def count_stages(deduped_df: DataFrame, roles: Roles) -> list[Stage]:
    """Count the rows in every stage with one aggregation over the output of ``deduplicate_rows``.

    The counts do not depend on which rows are sampled.
    """
    weights = {
        "raw": col("n_copies"),
        "dedup": lit(1),
        "complete": col("is_complete").cast("int"),
    }
    conditions = (lit(True), col(roles.label) == 0, col(roles.label) == 1)
    sums = [
        array(*[F.sum(when(condition, weight)) for condition in conditions])
        for weight in weights.values()
    ]
    sizes = {
        stage: [n or 0 for n in counts]
        for stage, counts in zip(weights, deduped_df.agg(*sums).first())
    }

    class_sizes = {label: n for label, n in enumerate(sizes["complete"][1:]) if n}
    balanced, train, subsample = split_sizes(class_sizes, balance=True)
    test = {label: balanced[label] - train[label] for label in class_sizes}
    for stage, label_counts in {
        "balance": balanced,
        "train": train,
        "test": test,
        "subsample": subsample,
    }.items():
        sizes[stage] = [
            sum(label_counts.values()),
            label_counts.get(0, 0),
            label_counts.get(1, 0),
        ]
    return [
        Stage(name, *sizes[name], sizes[source][0] - sizes[name][0])
        for name, source in _STAGE_SOURCES.items()
    ]


def stages_to_df(spark: SparkSession, stages: Sequence[Stage]) -> DataFrame:
    return create_small_df(
        spark,
        stages,
        "stage string, n_rows bigint, n_no bigint, n_yes bigint, n_removed bigint",
    )


@dataclass(frozen=True)
class PreparedData:
    """Deduplicated, complete, unscaled rows with ``label``, ``split`` and ``in_subsample``, and the fitted scaling."""

    rows: DataFrame
    roles: Roles
    ids: Sequence[str]
    seed: int
    scaling: Scaling
    stages: Sequence[Stage]

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def stage(self, name: str) -> Stage:
        return next(stage for stage in self.stages if stage.stage == name)

    def raw(self, split: Part) -> DataFrame:
        """Return a split in its original units."""
        return self.rows.filter(
            col("in_subsample") if split == "subsample" else col("split") == split
        )

    def model_inputs(self, split: Part) -> DataFrame:
        """Return a split with standardised measures, ready for model input."""
        return self.scaling.model_inputs(self.raw(split))

    @cached_property
    def _training_sets(self) -> dict[Part, TrainingSet]:
        return {}

    def training_set(self, split: Part) -> TrainingSet:
        """Return the memoised ``TrainingSet`` for a split, so that later steps reuse its partitioning into blocks."""
        if split not in self._training_sets:
            self._training_sets[split] = TrainingSet.of(
                self.model_inputs(split), self.roles, self.ids, self.seed
            )
        return self._training_sets[split]

    def table(self, split: Part | None = None) -> DataFrame:
        """Return a split, or all rows, in the output schema: class name as label, integer flags and z-scores."""
        return self.scaling.apply(self.raw(split) if split else self.rows).select(
            *self.ids,
            class_name(col("label")).alias("label"),
            "split",
            "in_subsample",
            *[col(name).cast("int") for name in self.roles.flags],
            *self.roles.measures,
        )

    def fingerprint(self) -> str:
        """Return a digest of the rows and split assignments, so a restarted job can identify its saved models."""
        digest = bit_xor(
            xxhash64(*self.ids, *self.roles.answers, "split", "in_subsample")
        )
        return f"seed {self.seed}, rows {self.rows.agg(F.hex(digest)).first()[0]}"

    def require_both_classes(self) -> None:
        counts = self.stage("complete")
        if not (counts.n_no and counts.n_yes):
            raise MissingClassError(
                f"Both classes are needed, but the complete rows hold {counts.n_no} No and {counts.n_yes} Yes."
            )


def prepare(
    df: DataFrame,
    roles: Roles,
    ids: Sequence[str],
    seed: int = DEFAULT_SEED,
    scale_on_train_only: bool = False,
    unscaled: Collection[str] = (),
) -> PreparedData:
    """Keep the first occurrence of each complete row, balance the classes, and make a 70/30 train/test split.

    Deduplication runs first to prevent leakage between train and test. It is the only shuffle; sampling is done
    with filters on its result. The scaling is fitted on the train and test rows together, unless
    ``scale_on_train_only`` is set. Predictors missing from ``df`` are skipped, and the measures in ``unscaled``
    keep their original units.
    """
    roles = roles.present_in(df.columns)
    deduped_df = staged(deduplicate_rows(df, roles, ids))
    stages = count_stages(deduped_df, roles)
    for stage in stages:
        log.info("%-9s %d rows (No %d, Yes %d; %d removed)", *stage)
    complete_df = filter_labelled(deduped_df.filter("is_complete"), roles).drop(
        "n_copies", "is_complete"
    )
    split_df = stratified_split(complete_df, ids, seed, balance=True).drop(
        "n_train", "n_subsample"
    )
    fit_splits = ["train"] if scale_on_train_only else ["train", "test"]
    scaled_cols = [name for name in roles.measures if name not in unscaled]
    scaling = Scaling.fit(split_df.filter(col("split").isin(fit_splits)), scaled_cols)
    return PreparedData(split_df, roles, ids, seed, scaling, stages)


def prepare_survey(
    df: DataFrame,
    roles: Roles,
    ids: Sequence[str],
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> PreparedData:
    """Prepare the data and write the three splits, the incomplete rows, the scaling and the stage counts."""
    prepared = prepare(df, roles, ids, seed)
    tables = {
        **{split: prepared.table(split) for split in ("train", "test", "subsample")},
        "incomplete": df.filter(~holds(is_complete(prepared.roles))).select(
            *ids, *prepared.roles.answers
        ),
        "scaling": prepared.scaling.to_table(prepared.spark),
        "stage_audit": stages_to_df(prepared.spark, prepared.stages),
    }
    write_results(tables, output_dir)
    return prepared
