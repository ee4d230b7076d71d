"""Synthetic test data. It contains no real personal data, and invalid values are injected on purpose."""

from csv import QUOTE_ALL
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.sources.tables import SCHEMAS

SMALL_ROLES = Roles(
    "outcome",
    ("strong_flag", "noise_flag", "constant_flag"),
    ("dose", "grade", "noise"),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_START = pd.Timestamp("2023-01-01")


def make_synthetic_rows(n: int, seed: int = 0) -> pd.DataFrame:
    """Generate complete ``SMALL_ROLES`` rows whose label depends on a flag, two measures and their interaction."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            "id": np.arange(n) * 3 + 10**10,
            "strong_flag": rng.integers(0, 2, n),
            "noise_flag": rng.integers(0, 2, n),
            "constant_flag": 1,
            "dose": rng.normal(size=n).round(2),
            "grade": rng.integers(-2, 3, n).astype(float),
            "noise": rng.normal(size=n).round(1),
        }
    )
    log_odds = (
        1.5 * df.strong_flag + df.dose - 0.5 * df.grade + 0.8 * df.dose * df.grade - 1
    )
    df["label"] = df["outcome"] = (rng.logistic(size=n) < log_odds).astype("int32")
    return df


def make_survey_answers(n: int, seed: int = 0) -> pd.DataFrame:
    """Generate complete health survey answers; ``cholcheck`` is constant."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {name: rng.integers(0, 2, n) for name in HEALTH_SURVEY.flags}
    ).assign(cholcheck=1)
    df["bmi"] = (18 + rng.gamma(4, 2.5, n)).round(1)
    for name, max_value in {
        "genhlth": 5,
        "physhlth": 30,
        "age": 13,
        "education": 6,
        "income": 8,
    }.items():
        df[name] = rng.integers(1, max_value + 1, n)
    df["menthlth"] = rng.integers(0, 31, n) * (rng.random(n) < 0.15)
    log_odds = 1.2 * df.highbp + 0.7 * df.genhlth + 0.1 * df.bmi + 0.2 * df.age - 7.2
    df[HEALTH_SURVEY.label] = (rng.logistic(size=n) < log_odds).astype(int)
    return df[list(HEALTH_SURVEY.answers)]


def _inject_invalid_values(
    df: pd.DataFrame, rng: np.random.Generator, invalid_values: dict[str, list]
) -> pd.DataFrame:
    df = df.astype(object)
    for name, values in invalid_values.items():
        for value in values:
            df.loc[rng.choice(df.index, 1 + len(df) // 400), name] = value
    return df


def _random_timestamps(rng: np.random.Generator, n: int) -> pd.DatetimeIndex:
    """Sample midnight timestamps, so that some can fall exactly on a month boundary."""
    return _START + pd.to_timedelta(rng.integers(0, 100, n), "D")


def _with_late_duplicates(df: pd.DataFrame, rng: np.random.Generator) -> pd.DataFrame:
    """Append duplicate rows, including a hot key that makes up about a third of the table."""
    duplicated_df = pd.concat(
        [df, df.iloc[::9], df.iloc[[3] * (len(df) // 2)]], ignore_index=True
    )
    return duplicated_df.assign(received_at=_random_timestamps(rng, len(duplicated_df)))


def _make_responses(rng: np.random.Generator, n: int = 1200) -> pd.DataFrame:
    df = make_survey_answers(n)
    df.iloc[::3] = df.iloc[0]
    df.iloc[4] = df.iloc[5]
    df.loc[4, HEALTH_SURVEY.label] = 1 - df.loc[5, HEALTH_SURVEY.label]
    df = df.assign(
        response_id=rng.permutation(n) * 2 - 10,
        site_id=rng.choice([1, 1, 1, 2, 3, 4, 99], n),
        survey_year=rng.integers(2018, 2023, n),
        interviewed_at=_random_timestamps(rng, n),
        received_at=_random_timestamps(rng, n),
    )
    invalid = {name: [None, 7] for name in HEALTH_SURVEY.answers}
    invalid |= {
        "bmi": [None, np.nan, np.inf, -np.inf, 0.0, -0.0, 96.5],
        HEALTH_SURVEY.label: [None, 2, -1],
    }
    df = _inject_invalid_values(
        df,
        rng,
        invalid | dict.fromkeys(["site_id", "survey_year", "interviewed_at"], [None]),
    )
    df.loc[[7, 8], list(HEALTH_SURVEY.answers)] = None
    df.loc[8, "bmi"] = np.nan
    return df


def _make_model_scores(
    responses: pd.DataFrame, rng: np.random.Generator
) -> pd.DataFrame:
    scored = responses.iloc[:160]
    is_positive = (scored[HEALTH_SURVEY.label] == 1).to_numpy()
    ids = scored.response_id.to_numpy()
    probs = 1 / (1 + np.exp(1 - 2 * is_positive - 1.5 * rng.normal(size=len(ids))))
    by_model = {
        1: (ids, probs),
        2: (ids, probs.round(1)),
        3: (ids, 1 - probs),
        4: (ids, 0.25 + probs * 1e-6),
        5: (ids[is_positive], probs[is_positive]),
        6: (ids[~is_positive], probs[~is_positive]),
        7: (ids, np.full(len(ids), 0.5)),
        8: (ids + 1, probs),
        9: (ids[:40], is_positive[:40] * 1.0),
        10: (ids[:40], is_positive[:40] * 0.5 + 0.25),
    }
    df = pd.concat(
        [
            pd.DataFrame({"model_id": m, "response_id": keys, "prob": p})
            for m, (keys, p) in by_model.items()
        ]
    )
    df = pd.concat(
        [df.iloc[::7].assign(prob=0.9), df, df.iloc[:300:50].assign(prob=np.nan)],
        ignore_index=True,
    )
    df = df.assign(
        score_id=np.arange(len(df)), scored_at=_random_timestamps(rng, len(df))
    )
    df = _inject_invalid_values(
        df, rng, {"prob": [None, -0.1, 1.5, np.inf], "scored_at": [None]}
    )
    df.loc[df.index[(df.model_id == 2) & (df.prob == 0)][::2], "prob"] = -0.0
    return _with_late_duplicates(df, rng)


def _make_screenings(rng: np.random.Generator, n: int = 90) -> pd.DataFrame:
    df = pd.concat(
        [make_survey_answers(1200).iloc[:10], make_survey_answers(n - 10, seed=1)],
        ignore_index=True,
    )
    df = df.assign(
        screening_id=np.arange(n),
        site_id=rng.integers(1, 4, n),
        screened_at=_random_timestamps(rng, n),
    )
    invalid = {
        "bmi": [None, np.nan, np.inf, 2.74, 2740.0],
        "highbp": [None, 9],
        "cholcheck": [0],
        "income": [None],
    }
    return _with_late_duplicates(
        _inject_invalid_values(
            df, rng, invalid | {"site_id": [None], "screened_at": [None]}
        ),
        rng,
    )


def _make_followups(
    screenings: pd.DataFrame, rng: np.random.Generator, n: int = 150
) -> pd.DataFrame:
    sampled = screenings.iloc[rng.integers(0, len(screenings), n)]
    epsilon = pd.Timedelta(1, "us")
    window = pd.Timedelta(90, "D")
    delays = pd.TimedeltaIndex(
        rng.choice(
            [
                -epsilon,
                0 * epsilon,
                window / 90 - epsilon,
                window / 2,
                window,
                window + epsilon,
            ],
            n,
        )
    )
    df = pd.DataFrame(
        {
            "followup_id": np.arange(n),
            "screening_id": sampled.screening_id.to_numpy(),
            HEALTH_SURVEY.label: rng.integers(0, 2, n),
            "confirmed_at": pd.DatetimeIndex(sampled.screened_at).fillna(_START)
            + delays,
        }
    )
    invalid = {
        HEALTH_SURVEY.label: [None, 9, 9],
        "confirmed_at": [None],
        "screening_id": [-5],
    }
    return _with_late_duplicates(_inject_invalid_values(df, rng, invalid), rng)


def _make_survey_files(rng: np.random.Generator) -> pd.DataFrame:
    valid_csv = make_survey_answers(1200).iloc[:60].to_csv(index=False)
    reversed_and_quoted = (
        make_survey_answers(20, seed=2)
        .iloc[:, ::-1]
        .astype(float)
        .to_csv(index=False, quoting=QUOTE_ALL)
    )
    csv_texts = [
        valid_csv,
        valid_csv,
        "\N{BYTE ORDER MARK}" + reversed_and_quoted.upper(),
        make_survey_answers(20, seed=3)
        .to_csv(index=False, lineterminator="\r\n")
        .replace(",", ", ")
        .rstrip(),
        None,
        "",
        "bmi,age",
        "\nbmi,age\n1\n",
        'bmi,"age\n1,2\n',
        'BMI,remark,bmi,stroKe, Age \n1.5,"a, ""b""",x,x,2\n\n   \nNA,,,,\n"",ñ,,, "3" \n-0,,,,007\n'
        'BMI,remark,bmi,x,Age\n1,"open,,,2\n1,,,2\n1,,,,2,\n1.,,,,2\n.5,,,,2\n+1,,,,2\n1e3,,,,2\n１,,,,2\n'
        f'na,,,,2\n"27,5",,,,2\n1 2,,,,2\n\t1,,,,2\n1,a\rb,,,2\n1,,,,2\r\r\n{"9" * 400},,,,2\n'
        + '1,"'
        + '"", ' * 20_000
        + '",,,2\n'
        + "junk, " * 20_000,
    ]
    ids = np.arange(len(csv_texts)) * 5 - 5
    files = pd.DataFrame(
        {"file_id": ids, "file_name": "../x.csv", "csv_text": csv_texts}
    )
    return files.assign(received_at=_random_timestamps(rng, len(ids)))


def awkward_tables() -> dict[str, pd.DataFrame]:
    """Build small versions of all seven tables with missing values, invalid codes, ties, duplicates and hot keys."""
    rng = np.random.default_rng(7)
    responses = _make_responses(rng)
    screenings = _make_screenings(rng)
    model_names = [f'model {model_id}, "é"' for model_id in range(2, 13)]
    site_names = ["a", "A", "a ", '"b",\nc', "d"]
    return {
        "responses": responses,
        "survey_files": _make_survey_files(rng),
        "model_scores": _make_model_scores(responses, rng),
        "screenings": screenings,
        "followups": _make_followups(screenings, rng),
        "models": pd.DataFrame(
            {
                "model_id": range(2, 13),
                "model_name": model_names,
                "model_family": [None] + ["f"] * 10,
            }
        ),
        "sites": pd.DataFrame(
            {
                "site_id": range(1, 6),
                "site_name": site_names,
                "district": ["n", "n", "n ", None, "s"],
            }
        ),
    }


def write_tables(tables: dict[str, pd.DataFrame], output_dir: Path) -> str:
    """Write each table to Parquet with its declared schema, filling missing columns with nulls."""
    for name, df in tables.items():
        columns = {}
        for column, dtype in map(str.split, SCHEMAS[name].split(",")):
            values = df[column].tolist() if column in df else [None] * len(df)
            columns[column] = pa.array(values, from_pandas=False).cast(
                _ARROW_TYPES[dtype]
            )
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
