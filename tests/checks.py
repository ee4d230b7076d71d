"""Independent reference implementations and assertion helpers."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, tables_folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(tables_folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(df: DataFrame, query: str, tables_folder: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, tables_folder))


def collect_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores, float)
    neg_scores = scores[labels == 0]
    return (
        np.mean(
            [
                np.sign(pos_score - neg_scores).mean()
                for pos_score in scores[labels == 1]
            ]
        )
        + 1
    ) / 2


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def logistic_probability(features, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-with_intercept(features) @ coefficients))


def logistic_fit(features, targets, weights=1.0) -> np.ndarray:
    """Fit a logistic regression locally by Newton's method and return the MLE coefficients, intercept first."""
    design = with_intercept(features)
    coefficients = np.zeros(with_intercept(features).shape[1])
    for _ in range(25):
        prob = logistic_probability(features, coefficients)
        hessian = design.T @ (design * (weights * prob * (1 - prob))[:, None])
        coefficients += (
            np.linalg.pinv(hessian, 1e-13)
            @ design.T
            @ (weights * (np.asarray(targets, float) - prob))
        )
    return coefficients
