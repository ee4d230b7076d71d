"""Codegen-friendly expressions for large sorted arrays, such as cut points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tabrisk.functions.answers import quote_identifier


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles in a single call to Spark rather than one per value."""
    return expr("array(" + ", ".join(f"{value!r}D" for value in values) + ")")


def with_insertion_index(
    df: DataFrame,
    output_col: str,
    array_col: str,
    max_size: int,
    value_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``, the number of elements of the sorted ``array_col`` that strictly precede ``value_col``.

    Uses a binary search unrolled into one projection per step, because ``filter`` would scan every element.
    """
    result_df = df.withColumn(output_col, lit(0))
    index_sql = quote_identifier(output_col)
    for stride in (1 << bit for bit in reversed(range(max_size.bit_length()))):
        is_before = f"try_element_at({quote_identifier(array_col)}, {index_sql} + {stride}) {'>' if descending else '<'} {quote_identifier(value_col)}"
        result_df = result_df.withColumn(
            output_col, expr(f"if({is_before}, {index_sql} + {stride}, {index_sql})")
        )
    return result_df
