"""End-to-end job tests, with the nine classifiers configured to train quickly."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from tabrisk import cli
from tabrisk.models.base import Learner
from tabrisk.plans import exploration, preparation, screening, training
from tabrisk.plans.monitoring import publish_leaderboard
from tabrisk.queries import classifiers, streams
from tabrisk.queries.inputs import RESPONSE_ID, responses
from tabrisk.queries.inputs_sql import COMPLETE, SCORABLE
from tabrisk.queries.preparation_sql import DEDUPLICATED_RESPONSES
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.sources.results import read_result
from tabrisk.sources.tables import read_table
from tests.checks import (
    auc,
    logistic_fit,
    logistic_probability,
    collect_pandas,
    run_sql,
)
from tests.made_up import SMALL_ROLES, make_synthetic_rows, make_survey_answers

LABEL = HEALTH_SURVEY.label
PREDICTORS = list(HEALTH_SURVEY.predictors)
MEASURES = list(HEALTH_SURVEY.measures)

SCORABLE_SCREENINGS = f"(SELECT DISTINCT ON (screening_id) * FROM screenings WHERE {SCORABLE} ORDER BY screening_id)"

FAST_PARAM_OVERRIDES = {
    "lasso_cv": {"n_penalties": 8},
    "decision_tree": {"max_depth": 2},
    "random_forest": {"n_trees": 20, "max_depth": 4},
    "gradient_boosting": {"n_trees": 8},
    "regularized_boosting": {"n_trees": 8},
    "linear_svm": {"tolerance": 0.05},
    "neural_network": {"max_iterations": 8},
}
FAST_MODEL_SPECS = {
    name: spec._replace(
        learner=replace(spec.learner, **FAST_PARAM_OVERRIDES.get(name, {}))
    )
    for name, spec in training.DEFAULT_CLASSIFIERS.items()
}


@pytest.fixture
def shorter_fits(monkeypatch):
    """Patch the default classifiers so that built-in queries and CLI commands use ``FAST_MODEL_SPECS``."""
    for name, spec in FAST_MODEL_SPECS.items():
        monkeypatch.setitem(training.DEFAULT_CLASSIFIERS, name, spec)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("prepared")


@pytest.fixture(scope="module")
def prepared(spark, awkward_tables, output):
    return preparation.prepare_survey(
        responses(spark, awkward_tables), HEALTH_SURVEY, RESPONSE_ID, str(output)
    )


def test_prepared_rows_are_deduplicated_balanced_and_standardised(
    spark, awkward_tables, prepared, output
):
    table = collect_pandas(prepared.table(), "response_id")
    raw = run_sql(
        f"FROM ({DEDUPLICATED_RESPONSES}) WHERE {COMPLETE} ORDER BY response_id",
        awkward_tables,
    ).to_pandas()
    sampled = raw[table.split != "unused"][MEASURES]
    assert table.response_id.tolist() == raw.response_id.tolist()
    np.testing.assert_allclose(
        table[MEASURES], (raw[MEASURES] - sampled.mean()) / sampled.std(), atol=1e-12
    )

    stages = {
        row.stage: row for row in read_result(spark, f"{output}/stage_audit").collect()
    }
    split_masks = {
        "train": table.split == "train",
        "test": table.split == "test",
        "subsample": table.in_subsample,
    }
    for split, mask in split_masks.items():
        written = collect_pandas(read_result(spark, f"{output}/{split}"), "response_id")
        assert written.response_id.tolist() == table[mask].response_id.tolist()
        assert (
            (written.label == "Yes").sum()
            == stages[split].n_yes
            == stages[split].n_no
            == len(written) / 2
        )
    n_complete = len(run_sql(f"FROM responses WHERE {COMPLETE}", awkward_tables))
    assert (
        read_result(spark, f"{output}/incomplete").count()
        == stages["raw"].n_rows - n_complete
    )


def test_exploration_profiles_prepared_train_split(
    spark, awkward_tables, prepared, tmp_path
):
    top_features = collect_pandas(
        exploration.explore_survey(
            responses(spark, awkward_tables), RESPONSE_ID, str(tmp_path)
        ),
        "rank",
    )
    train = collect_pandas(prepared.table("train"))
    expected = (
        train[PREDICTORS]
        .drop(columns="cholcheck")
        .corrwith(train.label == "Yes")
        .nlargest(6)
        .round(3)
    )
    assert dict(
        zip(top_features.feature, top_features.r)
    ) == expected.to_dict() and set(top_features.n_train) == {len(train)}
    assert len(list(tmp_path.iterdir())) == 13

    by_age = collect_pandas(read_result(spark, f"{tmp_path}/rate_by_age_bin"), "bin")
    age_range = np.ptp(train.age)
    bins = np.ceil(8 * (train.age - train.age.min()) / age_range - 1e-9).clip(1)
    assert by_age.n.tolist() == bins.value_counts().sort_index().tolist()
    assert by_age.lo[0] == pytest.approx(train.age.min() - age_range / 1000)
    boxplot_stats = collect_pandas(read_result(spark, f"{tmp_path}/boxplot_stats"))
    medians = boxplot_stats.pivot(index="label", columns="feature", values="median")
    np.testing.assert_allclose(
        medians[MEASURES], train.groupby("label")[MEASURES].median()
    )


@pytest.mark.parametrize(
    ("command", "undeclared"),
    [
        (["study-csv", "--csv"], {"odd_name": "unscaled", "fold_": "unscaled"}),
        (["study", "--skip-absent", "--csv-folder"], {}),
    ],
)
def test_cli_accepts_column_roles(spark, tmp_path, monkeypatch, command, undeclared):
    for name in list(training.DEFAULT_CLASSIFIERS)[:0:-1]:
        monkeypatch.delitem(training.DEFAULT_CLASSIFIERS, name)
    df = make_synthetic_rows(3000).rename(
        columns={"grade": "Odd.name", "noise": "fold", "outcome": "Sick"}
    )
    df["dose"] = (10 + df.dose + df.index / 1e6).round(6)
    df[["Sick", "strong_flag", "dose", "Odd.name", "fold"]].to_csv(
        tmp_path / "any.csv", index=False
    )
    role_args = [
        "--label",
        "sick",
        "--flags",
        "strong_flag",
        "absent",
        "--measures",
        "dose",
    ]
    assert (
        cli.run(
            spark,
            [
                *command,
                f"{tmp_path}/any.csv",
                *role_args,
                "--output",
                f"{tmp_path}/out",
            ],
        )
        .first()
        .auc
        > 0.7
    )
    predictor_roles = dict(read_result(spark, f"{tmp_path}/out/predictors").collect())
    assert predictor_roles == {
        "strong_flag": "flag",
        "absent": "skipped",
        "dose": "measure",
        **undeclared,
    }
    assert set(
        collect_pandas(
            read_result(spark, f"{tmp_path}/out/exploration/boxplot_stats")
        ).feature
    ) == {"dose"}
    with pytest.raises(SystemExit, match="label column diabetes_binary is not among"):
        cli.run(
            spark,
            [
                "study-csv",
                "--csv",
                f"{tmp_path}/any.csv",
                "--output",
                f"{tmp_path}/out",
            ],
        )


def test_cli_exits_with_clear_error_on_invalid_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="folder of CSV deliveries does not exist"):
        cli.run(
            spark,
            [
                "study",
                "--csv-folder",
                f"{tmp_path}/absent",
                "--output",
                f"{tmp_path}/out",
            ],
        )
    make_survey_answers(50).assign(**{LABEL: 1}).to_csv(tmp_path / "1.csv", index=False)
    with pytest.raises(SystemExit, match="0 No and 50 Yes"):
        cli.run(
            spark,
            [
                "study",
                "--csv-folder",
                f"{tmp_path}/1.csv",
                "--output",
                f"{tmp_path}/out",
                "--seed",
                "1",
            ],
        )


def test_cli_runs_query_by_name(spark, sample_tables, tmp_path):
    cli.run(
        spark,
        [
            "query",
            "--name",
            "class_balance",
            "--tables",
            sample_tables,
            "--output",
            str(tmp_path),
        ],
    )
    assert read_result(spark, f"{tmp_path}/class_balance").count() == 2


@dataclass(frozen=True)
class InterruptingLearner(Learner):
    def fit(self, training):
        raise InterruptedError


def test_screenings_are_scored_with_saved_model_and_scaling(
    spark, awkward_tables, prepared, tmp_path
):
    screenings = read_table(spark, awkward_tables, "screenings")
    scored = screening.score_screenings(
        prepared, screenings, str(tmp_path), "logistic_regression"
    )
    scored = collect_pandas(scored, "screening_id")
    scorable = run_sql(SCORABLE_SCREENINGS, awkward_tables).to_pandas()
    train = collect_pandas(prepared.raw("train")).assign(cholcheck=0)
    expected = logistic_probability(
        scorable[PREDICTORS], logistic_fit(train[PREDICTORS], train.label)
    )
    assert scored.screening_id.tolist() == list(range(90))
    assert scored[~scored.scorable][["prob", "predicted", "risk"]].isna().all(axis=None)
    np.testing.assert_allclose(scored[scored.scorable].prob, expected, atol=1e-9)
    np.testing.assert_allclose(
        scored[scored.scorable].risk,
        0.14 * expected / (0.86 - 0.72 * expected),
        atol=1e-9,
    )


@pytest.fixture(scope="module")
def rows(awkward_tables):
    """Return the complete responses, with the constant flag zeroed so that a local fit gives it no weight."""
    return (
        run_sql(f"FROM responses WHERE {COMPLETE}", awkward_tables)
        .to_pandas()
        .assign(cholcheck=0)
    )


def test_streaming_scores_match_local_logistic_fit(spark, awkward_tables, rows):
    streamed = collect_pandas(
        streams.stream_score_screenings(spark, awkward_tables), "screening_id"
    )
    scorable = run_sql(SCORABLE_SCREENINGS, awkward_tables).to_pandas()
    expected = logistic_probability(
        scorable[PREDICTORS], logistic_fit(rows[PREDICTORS], rows[LABEL])
    )
    assert streamed.screening_id.tolist() == list(range(90))
    np.testing.assert_allclose(streamed[streamed.scorable].prob, expected, atol=1e-9)


def test_publish_leaderboard_writes_csv_and_score_audit(
    spark, awkward_tables, tmp_path
):
    scores, models = (
        read_table(spark, awkward_tables, name) for name in ("model_scores", "models")
    )
    leaderboard = collect_pandas(
        publish_leaderboard(
            scores, responses(spark, awkward_tables), models, str(tmp_path)
        ),
        "rank",
    )
    (csv_file,) = tmp_path.glob("leaderboard_csv/*/*.csv")
    assert (
        pd.read_csv(csv_file).model_name.fillna("").tolist()
        == leaderboard.model_name.fillna("").tolist()
    )
    status_counts = dict(read_result(spark, f"{tmp_path}/score_audit").collect())
    assert status_counts.pop("ok") == leaderboard.n.sum() and set(status_counts) == {
        "no_response",
        "no_label",
        "bad_prob",
    }


def test_prepare_supports_custom_schema_with_train_only_scaling(spark):
    df = spark.createDataFrame(
        make_synthetic_rows(200)
        .drop(columns=["label", "noise"])
        .rename(columns=str.title)
    )
    prepared = preparation.prepare(df, SMALL_ROLES, ["id"], scale_on_train_only=True)
    train = collect_pandas(prepared.table("train"))
    assert prepared.roles.measures == ("dose", "grade")
    assert (train.dose.mean(), train.dose.std()) == pytest.approx((0, 1))


def test_training_set_blocks_are_reused_across_calls(prepared):
    assert (
        prepared.training_set("train").blocks is prepared.training_set("train").blocks
    )
    assert prepared.training_set("subsample").size == prepared.stage("subsample").n_rows
