"""Command-line interface. Run it with ``python -m tabrisk <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabrisk.plans import (
    exploration,
    ingestion,
    monitoring,
    preparation,
    screening,
    study,
    training,
    tuning,
)
from tabrisk.queries.catalogue import all_queries
from tabrisk.queries.inputs import RESPONSE_ID, prepared_responses, responses
from tabrisk.roles import DEFAULT_SEED, HEALTH_SURVEY, Roles
from tabrisk.runtime import OUTPUT_CONF_KEY, session_settings
from tabrisk.session import get_session
from tabrisk.sources.labelled_csv import ColumnError
from tabrisk.sources.results import write_result
from tabrisk.sources.tables import read_table
from tabrisk.streaming.survey import ingest_csv

# Each command's options are looked up here by the parameter names of its handler.
_OPTIONS = {
    "csv_folder": {
        "required": True,
        "help": "folder of delivered CSV files, or one such file",
    },
    "csv": {
        "required": True,
        "help": "a CSV file, or a folder of files that share one header",
    },
    "label": {
        "default": HEALTH_SURVEY.label,
        "help": "the 0/1 outcome column (default: %(default)s)",
    },
    "flags": {
        "nargs": "*",
        "default": HEALTH_SURVEY.flags,
        "help": "0/1 predictors (default: the survey's)",
    },
    "measures": {
        "nargs": "*",
        "default": HEALTH_SURVEY.measures,
        "help": "numeric predictors (default: the survey's)",
    },
    "id_column": {"help": "a column that identifies the rows and is no predictor"},
    "skip_absent": {
        "action": "store_true",
        "help": "leave out predictors that no record answers",
    },
    "tables": {
        "required": True,
        "help": "folder that holds responses.parquet and the other tables",
    },
    "output": {"required": True, "help": "folder that results are written under"},
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random draws (default: %(default)s)",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of those below",
    },
    "every": {
        "help": "keep watching at this interval, like '1 minute', instead of stopping when caught up"
    },
}


def _run_study(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    seed: int,
    label: str,
    flags: Sequence[str],
    measures: Sequence[str],
    skip_absent: bool,
) -> DataFrame:
    """Run the full study, from ingesting CSV files to ranking the nine classifiers."""
    roles = Roles(label, tuple(flags), tuple(measures))
    leaderboard_df = study.compare_classifiers(
        spark, csv_folder, output, seed, roles=roles, skip_absent=skip_absent
    )
    return leaderboard_df.orderBy("rank")


def _run_study_csv(
    spark: SparkSession,
    csv: str,
    output: str,
    seed: int,
    label: str,
    flags: Sequence[str],
    measures: Sequence[str],
    id_column: str | None,
) -> DataFrame:
    """Run the full study on any labelled CSV table, using all remaining columns as predictors."""
    roles = Roles(label, tuple(flags), tuple(measures))
    return (
        study.study_any_csv(spark, csv, roles, output, seed, id_column)
        .drop("predictors")
        .orderBy("rank")
    )


def _ingest(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Load CSV files into a typed table and quarantine bad records."""
    return ingestion.ingest_csv_folder(spark, csv_folder, output)


def _watch(
    spark: SparkSession, csv_folder: str, output: str, every: str | None
) -> DataFrame:
    """Incrementally load the CSV files added since the last run, each exactly once."""
    job = ingest_csv(spark, csv_folder, output)
    job.start(
        **({"processingTime": every} if every else {"availableNow": True})
    ).awaitTermination()
    return job.result()


def _merge(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Merge new files from the survey_files table into the deduplicated survey."""
    archive = ingestion.SurveyArchive(spark, output)
    archive.start_with(responses(spark, tables))
    archive.merge(read_table(spark, tables, "survey_files"))
    return archive.read()


def _prepare(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Write the train, test and subsample tables."""
    prepared = preparation.prepare_survey(
        responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID, output, seed
    )
    return preparation.stages_to_df(spark, prepared.stages)


def _explore(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Write exploratory summaries of the training set."""
    return exploration.explore_survey(
        responses(spark, tables), RESPONSE_ID, output, seed
    )


def _train(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Fit and save the nine classifiers, skipping any that are already saved."""
    return training.training_report(
        prepared_responses(spark, tables, seed), f"{output}/models"
    ).orderBy("model_order")


def _score(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Score the held-out responses with all nine classifiers."""
    return training.score_models(prepared_responses(spark, tables, seed), output)


def _screen(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Score the screening questionnaires with the recommended classifier."""
    screenings_df = read_table(spark, tables, "screenings")
    return screening.score_screenings(
        prepared_responses(spark, tables, seed), screenings_df, output
    )


def _tune_grid(spark: SparkSession, tables: str, output: str, seed: int) -> DataFrame:
    """Tune regularized boosting by grid search, and save the best model."""
    return tuning.tune_boosting_grid(
        responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID, output, seed
    )


def _tune_bayesian(
    spark: SparkSession, tables: str, output: str, seed: int
) -> DataFrame:
    """Tune seven classifiers by Bayesian search, and save the best model of each."""
    return tuning.tune_bayesian_search(
        responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID, output, seed
    )


def _leaderboard(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Publish a leaderboard of the models in the score log."""
    scores_df = read_table(spark, tables, "model_scores")
    models_df = read_table(spark, tables, "models")
    return monitoring.publish_leaderboard(
        scores_df, responses(spark, tables), models_df, output
    ).orderBy("rank")


def _query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a predefined query and write its result and any intermediate tables."""
    with session_settings(spark, {OUTPUT_CONF_KEY: output}):
        return write_result(all_queries()[name](spark, tables), f"{output}/{name}")


_COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "study": _run_study,
    "study-csv": _run_study_csv,
    "ingest": _ingest,
    "watch": _watch,
    "merge": _merge,
    "prepare": _prepare,
    "explore": _explore,
    "train": _train,
    "score": _score,
    "screen": _screen,
    "tune-grid": _tune_grid,
    "tune-bayesian": _tune_bayesian,
    "leaderboard": _leaderboard,
    "query": _query,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabrisk", description="Risk models for tables with a yes/no outcome."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in list(inspect.signature(handler).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    query_help_lines = [
        f"  {name:27} {query.__doc__}" for name, query in all_queries().items()
    ]
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help_lines])
    return parser


def run(spark: SparkSession | None, argv: Sequence[str] | None = None) -> DataFrame:
    """Run a command, creating a session if none is given. Exit with a one-line message if input is missing."""
    options = vars(_build_parser().parse_args(argv))
    try:
        return _COMMANDS[options.pop("command")](spark or get_session(), **options)
    except (FileNotFoundError, ColumnError, preparation.MissingClassError) as exc:
        raise SystemExit(f"tabrisk: {exc}") from exc


def main() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabrisk").setLevel(logging.INFO)
    run(None).show(30, truncate=False)
