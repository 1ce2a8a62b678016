"""Predefined profiling queries for the hospital tables in a folder. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.hospital.tables import (
    CATEGORICAL_COLUMNS,
    DATE_STRING_COLUMNS,
    open_raw_tables,
    open_hospital_tables,
)
from lakeward.profiling import distributions, numbers, rows, text, values
from lakeward.profiling.jobs import generate_alerts, save_profiles
from lakeward.sources.scratch import new_scratch_path

DRIFT_COLUMNS = {
    "patients": ("gender", "department_id"),
    "admissions": ("diagnosis",),
    "appointments": ("status", "no_show", "doctor_id"),
}


def profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each column's null and distinct counts, most frequent value and statistics."""
    return save_profiles(
        open_raw_tables(spark, folder).load(), new_scratch_path(spark, "profiles")
    )


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's shape and its number of complete columns and rows."""
    return rows.summarize_tables(open_hospital_tables(spark, folder).load())


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type and report how well string columns parse as numbers or dates."""
    return text.infer_column_types(open_hospital_tables(spark, folder).load())


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute descriptive statistics for every numeric column."""
    stats_df = numbers.describe_numeric_columns(
        open_hospital_tables(spark, folder).load()
    )
    return stats_df.drop("min_value", "max_value")


def profile_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles and the interquartile range for every numeric column."""
    percentiles_df = distributions.compute_exact_percentiles(
        open_hospital_tables(spark, folder).load()
    )
    return percentiles_df.selectExpr("*", "p75 - p25 AS iqr")


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for every numeric and date column."""
    return distributions.compute_histograms(
        open_hospital_tables(spark, folder).load(), DATE_STRING_COLUMNS
    )


def profile_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values in every column."""
    return values.get_most_frequent_values(open_hospital_tables(spark, folder).load())


def profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lengths, word counts and anomalies for every string column."""
    return text.describe_text_columns(open_hospital_tables(spark, folder).load())


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and number of invalid dates for every date column."""
    return text.describe_date_columns(
        open_hospital_tables(spark, folder).load(), DATE_STRING_COLUMNS
    )


def profile_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns within each table."""
    return numbers.compute_correlations(open_hospital_tables(spark, folder).load())


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find full-row duplicates in each table."""
    return rows.find_duplicates(open_hospital_tables(spark, folder).load())


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly drift in the null rates and value distributions of `DRIFT_COLUMNS`."""
    return values.compute_monthly_drift(
        open_hospital_tables(spark, folder), DRIFT_COLUMNS
    )


def profile_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for each combination of null columns in each table."""
    return rows.count_missing_patterns(open_hospital_tables(spark, folder).load())


def profile_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often columns change between record versions, to decide which need history."""
    return rows.compute_change_rates(open_hospital_tables(spark, folder).load())


def profile_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Cramer's V for every pair of categorical columns within each table."""
    return values.compute_cramers_v(
        open_hospital_tables(spark, folder), CATEGORICAL_COLUMNS
    )


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outliers in each numeric column using the 1.5 * IQR rule."""
    return distributions.count_outliers(open_hospital_tables(spark, folder).load())


def profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns that are constant, unique, often null or dominated by a catch-all value."""
    return generate_alerts(
        values.summarize_values(open_hospital_tables(spark, folder).load())
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every column's distinct count, for tables too large to count exactly."""
    return values.estimate_distinct(open_hospital_tables(spark, folder).load())


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles for every numeric column in one pass, with rank error within 0.5%."""
    return distributions.estimate_percentiles(
        open_hospital_tables(spark, folder).load()
    )
