"""Validation expressions for answer columns. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tabrisk.roles import Roles


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _is_finite_sql(name: str) -> str:
    # Spark sorts NaN above infinity, so this one comparison rules out both.
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def _is_binary_sql(name: str) -> str:
    # Avoid IN: it generates so much code that a filter on all flags would exceed the JVM's JIT method size limit.
    return f"({quote_identifier(name)} = 0 OR {quote_identifier(name)} = 1)"


def is_finite(name: str) -> Column:
    return expr(_is_finite_sql(name))


def is_binary(name: str) -> Column:
    """Check whether a label or flag is 0 or 1."""
    return expr(_is_binary_sql(name))


def finite_or_null(name: str) -> Column:
    """Replace missing values with null and negative zero with zero."""
    return expr(f"if({_is_finite_sql(name)}, {quote_identifier(name)} + 0, NULL)")


def level(name: str) -> Column:
    """Cast a label or flag to the integer 0 or 1; any other value becomes null."""
    return expr(f"if({_is_binary_sql(name)}, int({quote_identifier(name)}), NULL)")


def valid_answer_or_null(name: str, roles: Roles) -> Column:
    """Return the answer as a double if it is valid for its role, otherwise null."""
    return (level(name) if name in roles.coded else finite_or_null(name)).cast("double")


def normalised_answers(roles: Roles) -> list[Column]:
    """Normalise all answer columns so that duplicate rows compare equal, preserving column names."""
    return [finite_or_null(name).alias(name) for name in roles.answers]


def _all_valid(binary_cols: tuple[str, ...], numeric_cols: tuple[str, ...]) -> Column:
    return expr(
        " AND ".join(
            [*map(_is_binary_sql, binary_cols), *map(_is_finite_sql, numeric_cols)]
        )
    )


def is_scorable(roles: Roles) -> Column:
    """Return true if all flags are 0 or 1 and all measures are finite; otherwise false or null."""
    return _all_valid(roles.flags, roles.measures)


def is_complete(roles: Roles) -> Column:
    """Return true if a row is scorable and its label is 0 or 1; otherwise false or null."""
    return _all_valid(roles.coded, roles.measures)


def holds(test: Column) -> Column:
    """Coalesce the predicate ``test`` to false when null, so it can be safely negated or stored."""
    return coalesce(test, lit(False))
