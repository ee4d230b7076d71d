"""Deduplication, encoding and reshaping of survey answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, struct, when

from tabrisk.functions.answers import is_complete, is_binary, level, normalised_answers
from tabrisk.functions.classes import class_indicator, class_name
from tabrisk.roles import Roles


def select_columns(
    df: DataFrame, columns: Sequence[str], skip_absent: bool = False
) -> DataFrame:
    """Select ``columns`` case-insensitively. Missing columns raise ``ValueError`` unless ``skip_absent`` is set."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in columns if name.lower() not in existing_cols]
    if missing_cols and not skip_absent:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_cols)}")
    return df.select(*[name for name in columns if name not in missing_cols])


def filter_labelled(df: DataFrame, roles: Roles) -> DataFrame:
    """Keep the rows whose label is 0 or 1, and add that value as the integer column ``label``."""
    return df.filter(is_binary(roles.label)).withColumn(
        "label", col(roles.label).cast("int")
    )


def filter_complete(df: DataFrame, roles: Roles) -> DataFrame:
    """Keep the labelled rows that are valid for training: all flags are 0 or 1 and all measures are finite."""
    return filter_labelled(df.filter(is_complete(roles)), roles)


def deduplicate(df: DataFrame, roles: Roles, id_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of answers, with its lowest id and its row count, ``n_copies``.

    All missing values compare equal and are returned as null. Duplicates are partially aggregated before the
    shuffle, so a very frequent combination does not cause skew.
    """
    grouped = df.select(*id_cols, *normalised_answers(roles)).groupBy(*roles.answers)
    n_copies = count("*").alias("n_copies")
    if len(id_cols) == 1:
        # Taking the minimum of a plain column allows hash aggregation; a struct forces sort-based aggregation.
        return grouped.agg(F.min(id_cols[0]).alias(id_cols[0]), n_copies).select(
            *id_cols, *roles.answers, "n_copies"
        )
    deduplicated_df = grouped.agg(F.min(struct(*id_cols)).alias("first"), n_copies)
    return deduplicated_df.select("first.*", *roles.answers, "n_copies")


def encode_factors(df: DataFrame, roles: Roles, id_cols: Sequence[str]) -> DataFrame:
    """Encode the label and flags with the fixed levels 0 and 1. ``n_recoded`` counts invalid codes set to null."""
    invalid_indicators = [
        when(~is_binary(name), 1).otherwise(0) for name in roles.coded
    ]
    return df.select(
        *id_cols,
        class_name(col(roles.label)).alias("label"),
        level(roles.label).alias("y"),
        *[level(name).alias(name) for name in roles.flags],
        sum(invalid_indicators).alias("n_recoded"),
    )


def factors_to_numbers(
    encoded_df: DataFrame, roles: Roles, id_cols: Sequence[str]
) -> DataFrame:
    """Convert the output of ``encode_factors`` back to doubles under the original column names."""
    return encoded_df.select(
        *id_cols,
        class_indicator(col("label")).cast("double").alias(roles.label),
        *[col(name).cast("double") for name in roles.flags],
    )


def design_columns(roles: Roles) -> list[Column]:
    """Return the design matrix columns for a model without an intercept.

    The first flag is one-hot encoded with both levels, which together replace the intercept. The other flags
    get an indicator for level 1 only, and the measures are cast to double.
    """
    first_flag_levels = [
        (name, value, f"{name}{value}") for name in roles.flags[:1] for value in (0, 1)
    ]
    indicators = [*first_flag_levels, *[(name, 1, name) for name in roles.flags[1:]]]
    return [
        *[
            (col(name) == value).cast("double").alias(alias)
            for name, value, alias in indicators
        ],
        *[col(name).cast("double") for name in roles.measures],
    ]


def unpivot(
    df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``values`` to long format, with the columns ``id_cols``, ``feature`` and ``value``."""
    value_cols = [value.cast("double").alias(name) for name, value in values.items()]
    return df.select(*id_cols, *value_cols).unpivot(
        list(id_cols), list(values), "feature", "value"
    )


def unpivot_by_position(
    df: DataFrame, id_cols: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    """Like ``unpivot``, but identify features by zero-based ``position``, a much cheaper grouping key than a name."""
    return df.select(
        *id_cols,
        posexplode(array(*values).cast("array<double>")).alias("position", "value"),
    )
