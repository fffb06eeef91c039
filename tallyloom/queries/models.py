"""Queries that fit a statistical model."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models import clusters, columns, forecast, formula, imputation
from tallyloom.sinks.parquet import save_table
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import create_scratch_folder


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing state-months from each state's typical share and each month's total."""
    return imputation.impute_missing_cells(
        read_table(spark, data_dir, "monthly_income")
    )


def forecast_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six held-out months per state, and save and register ``forecast_errors``."""
    forecasts_df = forecast.forecast_allocations(
        read_table(spark, data_dir, "monthly_income")
    )
    errors_df = save_table(
        forecast.forecast_errors(forecasts_df), create_scratch_folder(spark, "errors")
    )
    errors_df.createOrReplaceTempView("forecast_errors")
    return forecasts_df


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median relative error of the forecast and the baseline on held-out months."""
    income_df = read_table(spark, data_dir, "monthly_income")
    return forecast.forecast_errors(forecast.forecast_allocations(income_df))


def revenue_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into four peer groups by revenue mix."""
    return clusters.revenue_mix_clusters(read_table(spark, data_dir, "monthly_income"))


def fit_sharing_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the equal share and the weights of population, land area and local governments."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return formula.fit_sharing_formula(*tables)


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest canonical names for columns with no exact header match, based on their values."""
    return columns.suggest_column_mapping(read_table(spark, data_dir, "sheet_rows"))
