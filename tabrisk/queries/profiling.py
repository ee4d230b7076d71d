"""Queries that profile the responses: data quality, outcome rates, correlations and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tabrisk.functions.ratios import (
    format_count,
    format_percent,
    format_ratio,
    rounded_ratio,
)
from tabrisk.operators import (
    correlation,
    density,
    prevalence,
    quality,
    quantiles,
    trends,
)
from tabrisk.operators.scaling import Scaling
from tabrisk.plans import exploration
from tabrisk.plans.exploration import CHART_BINS
from tabrisk.queries.inputs import RESPONSE_ID, labelled_responses, responses
from tabrisk.roles import HEALTH_SURVEY, RISK_FACTORS
from tabrisk.runtime import output_folder
from tabrisk.sources.results import write_result
from tabrisk.sources.tables import read_table

_MEASURES = HEALTH_SURVEY.measures


def explore_survey(spark: SparkSession, tables: str) -> DataFrame:
    """Write ten summaries of the training set and return the top six correlations with the outcome."""
    return exploration.explore_survey(
        responses(spark, tables), RESPONSE_ID, output_folder(spark, "exploration")
    )


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each answer column: missing values, invalid codes, range and spread."""
    return quality.column_profile(responses(spark, tables), HEALTH_SURVEY)


def predictor_drift_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each predictor's drift relative to the earliest survey year."""
    return quality.predictor_drift(
        responses(spark, tables), HEALTH_SURVEY, "survey_year"
    )


def approx_distinct_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the row count after deduplication, per survey year and overall."""
    return quality.approx_distinct_answers(
        responses(spark, tables), HEALTH_SURVEY, "survey_year", scope="year"
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each class's count and share, with formatted chart labels."""
    return prevalence.class_balance(responses(spark, tables), HEALTH_SURVEY.label)


def rate_by_age_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive rate in each of eight age bins."""
    return prevalence.rate_by_bin(
        labelled_responses(spark, tables), "age", CHART_BINS["age"]
    )


def rate_by_education_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive rate in each of five education bins."""
    df = labelled_responses(spark, tables)
    return prevalence.rate_by_bin(
        df, "education", CHART_BINS["education"], percent_places=1
    )


def rate_by_rounded_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive rate per rounded z-score of general health, for groups of at least 50 rows."""
    df = labelled_responses(spark, tables)
    return prevalence.rate_by_rounded_value(
        df, Scaling.fit(df, ["genhlth"]).z("genhlth")
    )


def share_within_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each class's share within each of six income bins."""
    return prevalence.share_within_bin(
        labelled_responses(spark, tables), "income", CHART_BINS["income"]
    )


def binary_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the prevalence of the seven risk factors in each class."""
    return prevalence.flag_prevalence(labelled_responses(spark, tables), RISK_FACTORS)


def prevalence_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the risk factors by the absolute difference in prevalence between the classes."""
    return prevalence.prevalence_gap(labelled_responses(spark, tables), RISK_FACTORS)


def prevalence_by_site(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the positive rate by site, by district and overall."""
    return prevalence.prevalence_by_site(
        labelled_responses(spark, tables), read_table(spark, tables, "sites")
    )


def min_support_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive rate for each site with at least 50 labelled responses."""
    return prevalence.rate_by(
        labelled_responses(spark, tables), "site_id", prevalence.MIN_SUPPORT
    )


def round_half_even(spark: SparkSession, tables: str) -> DataFrame:
    """Round each site's positive rate half-to-even at the precisions used in reports: 1, 3 and 4 decimal places."""
    rate_columns = [
        rounded_ratio(col("n_yes"), col("n"), places).alias(f"rate_{places}")
        for places in (1, 3, 4)
    ]
    return prevalence.rate_by(labelled_responses(spark, tables), "site_id").select(
        "site_id", "n", *rate_columns
    )


def format_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Format chart labels for each survey year: row count, positive rate and legend entry."""
    n, n_yes = col("n"), col("n_yes")
    return prevalence.rate_by(labelled_responses(spark, tables), "survey_year").select(
        "survey_year",
        format_count(n).alias("n_text"),
        format_percent(n_yes, n, 1).alias("rate_text"),
        concat("survey_year", lit(" ("), format_ratio(n_yes, n, 3), lit(")")).alias(
            "legend"
        ),
    )


def result_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Join per-site rates with site names, write them as CSV for downstream tools and read them back."""
    rates_df = prevalence.rate_by(labelled_responses(spark, tables), "site_id")
    enriched_df = rates_df.join(read_table(spark, tables, "sites"), "site_id", "left")
    return write_result(enriched_df, output_folder(spark, "site-rates"), "csv")


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the pairwise correlations between all answer columns."""
    return correlation.correlation_matrix(responses(spark, tables), HEALTH_SURVEY)


def top_target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the six predictors most positively correlated with the outcome."""
    label_correlations = correlation.correlations_with_label(
        responses(spark, tables), HEALTH_SURVEY
    )
    return correlation.top_label_correlations(label_correlations, HEALTH_SURVEY)


def collinearity_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Rank predictor pairs by absolute correlation and flag those above 0.5."""
    return correlation.collinearity_screen(
        correlation_matrix(spark, tables), HEALTH_SURVEY
    )


def boxplot_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact box-plot statistics for each measure and class."""
    return quantiles.boxplot_stats(
        quantiles.fenced_values(labelled_responses(spark, tables), _MEASURES)
    )


def boxplot_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the outliers beyond the box-plot fences for each measure and class."""
    return quantiles.boxplot_outliers(
        quantiles.fenced_values(labelled_responses(spark, tables), _MEASURES)
    )


def approx_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each measure's quartiles per class and survey year, within a rank error of 0.1%."""
    return quantiles.approx_quartiles(
        labelled_responses(spark, tables), _MEASURES, ["survey_year"]
    )


def density_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a kernel density estimate of BMI for each class."""
    return density.density_by_class(labelled_responses(spark, tables), "bmi")


def linear_trend_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression of general health on BMI for each class."""
    return trends.linear_trend_by_class(
        labelled_responses(spark, tables), "bmi", "genhlth"
    )


def loess_smooth(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a LOESS curve of the positive rate against standardised BMI, with a 95% confidence band."""
    df = labelled_responses(spark, tables)
    return trends.smooth_rate(df, Scaling.fit(df, ["bmi"]).z("bmi"))


def general_health_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a LOESS curve of the positive rate against standardised general health, despite its few distinct values."""
    df = labelled_responses(spark, tables)
    return trends.smooth_rate(
        df, Scaling.fit(df, ["genhlth"]).z("genhlth"), min_points=trends.FEWEST_POINTS
    )
