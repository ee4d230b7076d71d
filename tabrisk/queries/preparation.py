"""Queries that clean, encode, standardise and split the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabrisk.functions.answers import finite_or_null, is_finite
from tabrisk.functions.classes import class_name
from tabrisk.operators import cleaning, sampling
from tabrisk.operators.binning import fit_bins
from tabrisk.operators.scaling import Scaling
from tabrisk.plans import preparation
from tabrisk.plans.exploration import CHART_BINS, SCATTER_ROWS
from tabrisk.plans.screening import deduplicate_screenings
from tabrisk.queries.inputs import (
    RESPONSE_ID,
    complete_responses,
    labelled_responses,
    responses,
)
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.runtime import output_folder
from tabrisk.sources.results import write_result
from tabrisk.sources.tables import read_table

_MEASURES = HEALTH_SURVEY.measures


def prepare_survey(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate, balance, split and standardise the complete responses for training and testing."""
    output_path = output_folder(spark, "prepared")
    return preparation.prepare_survey(
        responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID, output_path
    ).table()


def stage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows retained and dropped at each of the seven preparation stages."""
    deduplicated = preparation.deduplicate_rows(
        responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID
    )
    return preparation.stages_to_df(
        spark, preparation.count_stages(deduplicated, HEALTH_SURVEY)
    )


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate responses on their answers, keeping the first of each group along with the group's row count."""
    return cleaning.deduplicate(responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID)


def select_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the survey columns present in the screenings table. The label is missing there, so it is skipped."""
    columns = ["screening_id", *HEALTH_SURVEY.answers]
    return cleaning.select_columns(
        read_table(spark, tables, "screenings"), columns, skip_absent=True
    )


def encode_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the label and flags with fixed levels. Invalid codes are set to null and counted."""
    return cleaning.encode_factors(responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID)


def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each response's label as 'No', 'Yes' or null."""
    return encode_factors(spark, tables).select(*RESPONSE_ID, "label")


def factor_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each response's flags as 0, 1 or null."""
    return encode_factors(spark, tables).select(*RESPONSE_ID, *HEALTH_SURVEY.flags)


def factor_to_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the encoded label and flags back to numeric columns."""
    return cleaning.factors_to_numbers(
        encode_factors(spark, tables), HEALTH_SURVEY, RESPONSE_ID
    )


def zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise the measures of every response to mean 0 and standard deviation 1."""
    measures_df = responses(spark, tables).select(*RESPONSE_ID, *_MEASURES)
    return Scaling.fit(measures_df, _MEASURES).apply(measures_df)


def scale_screenings(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise screenings with the survey's saved scaling parameters and count values outside the fitted range."""
    fitted_scaling = Scaling.fit(responses(spark, tables), _MEASURES)
    scaling = Scaling.from_table(
        write_result(fitted_scaling.to_table(spark), output_folder(spark, "scaling"))
    )
    screenings_df = deduplicate_screenings(
        read_table(spark, tables, "screenings"), _MEASURES
    )
    return scaling.apply(screenings_df.withColumn("n_outside", scaling.count_outside()))


def equal_width_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each response to equal-width, right-closed bins of age, education and income."""
    df = responses(spark, tables)
    bin_columns = [
        bins.number().alias(f"{name}_bin")
        for name, bins in fit_bins(df, CHART_BINS).items()
    ]
    return df.select(*RESPONSE_ID, *bin_columns)


def design_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build the design matrix for the complete responses: 22 numeric features and no intercept."""
    df = complete_responses(spark, tables)
    standardised_df = Scaling.fit(df, _MEASURES).apply(df)
    return standardised_df.select(
        *RESPONSE_ID, col("label").alias("y"), *cleaning.design_columns(HEALTH_SURVEY)
    )


def unpivot_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot to one row per response and measure, keeping the label."""
    df = responses(spark, tables).withColumn(
        "label", class_name(col(HEALTH_SURVEY.label))
    )
    long_df = cleaning.unpivot(
        df, [*RESPONSE_ID, "label"], {name: finite_or_null(name) for name in _MEASURES}
    )
    return long_df.select(*RESPONSE_ID, "feature", "label", "value")


def balance_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Balance the labelled responses by downsampling the majority class to the size of the minority class."""
    return sampling.balance_classes(
        labelled_responses(spark, tables).select(*RESPONSE_ID, "label"), RESPONSE_ID
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split each class exactly 70/30 into train and test sets, and flag a 10% subsample of its training rows."""
    return sampling.stratified_split(
        labelled_responses(spark, tables).select(*RESPONSE_ID, "label"), RESPONSE_ID
    )


def stratified_subsample(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10% stratified subsample of the training set, used to fit computationally expensive models."""
    return (
        stratified_split(spark, tables)
        .filter("in_subsample")
        .select(*RESPONSE_ID, "label")
    )


def holdout_complement(spark: SparkSession, tables: str) -> DataFrame:
    """Return the holdout set: labelled responses that are not in the saved table of training IDs."""
    train_ids = (
        stratified_split(spark, tables)
        .filter(col("split") == "train")
        .select(*RESPONSE_ID)
    )
    saved_ids = write_result(train_ids, output_folder(spark, "train-ids"))
    return sampling.exclude_rows(
        labelled_responses(spark, tables), saved_ids, RESPONSE_ID
    ).select(*RESPONSE_ID, "label")


def sample_n(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly sample exactly 3,000 responses for a scatter plot of BMI against general health."""
    eligible_df = labelled_responses(spark, tables).filter(
        is_finite("bmi") & is_finite("genhlth")
    )
    sample_df = sampling.sample_n(eligible_df, RESPONSE_ID, SCATTER_ROWS)
    return sample_df.select(
        "draw_no", "n_eligible", *RESPONSE_ID, "label", "bmi", "genhlth"
    )
