"""Row numbering and list lookups for small report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import array_position, col, lit, row_number


def report_row_number(*order_by: Column | str) -> Column:
    """Number rows from 1 over an unpartitioned window.

    Use only on aggregated tables, with one row per model, predictor or pair of them.
    """
    return row_number().over(Window.orderBy(*order_by))


def position_in_list(column: str, names: Sequence[str]) -> Column:
    """Return the one-based position of the column's value in ``names``."""
    return array_position(lit(list(names)), col(column)).cast("int")


def name_at(index_col: str, names: Sequence[str]) -> Column:
    """Return the element of ``names`` at the zero-based index in ``index_col``."""
    return lit(list(names))[col(index_col)]
