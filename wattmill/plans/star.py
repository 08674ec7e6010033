"""Queries that build, publish and slice the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs import publish
from wattmill.jobs.load import overwrite_readings
from wattmill.operators import dimensions
from wattmill.operators.quality import count_rows
from wattmill.operators.summaries import summarize
from wattmill.sources.archive import restore_exports
from wattmill.sources.tables import read_readings, read_table
from wattmill.workspace import generate_unique_path


def dim_load_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct load types in the readings with their Portuguese display names."""
    return dimensions.build_label_dimension(read_readings(spark, data_dir), "load_type")


def dim_week_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct week statuses in the readings with their Portuguese display names."""
    return dimensions.build_label_dimension(
        read_readings(spark, data_dir), "week_status"
    )


def dim_time_and_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute of the day with its shift and reading count."""
    return dimensions.count_readings_by_minute(read_readings(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar date with its display names, ISO week and reading count."""
    return dimensions.days_with_readings(read_readings(spark, data_dir))


def fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings, with time key, shift and shift period, as the temp view ``vw_fact_consumo``."""
    dimensions.build_fact_view(read_readings(spark, data_dir)).createOrReplaceTempView(
        publish.FACT_VIEW
    )
    return spark.table(publish.FACT_VIEW)


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and CO2 by month, shift period, load regime and week status, using dashboard display names."""
    fact = dimensions.with_dimension_attributes(
        dimensions.build_fact_view(read_readings(spark, data_dir))
    )
    group_cols = ["month_name", "shift_period", "regime_carga", "status_da_semana"]
    return summarize(
        fact, ["readings", "total_kwh", "avg_kwh", "co2_tonnes"], group_cols
    )


def publish_star_schema(
    spark: SparkSession, data_dir: str, database: str = "wattmill_star"
) -> DataFrame:
    """Publish the readings, five dimensions and the fact view, and return the row count of each relation."""
    location = generate_unique_path(spark, database)
    readings = overwrite_readings(
        read_readings(spark, data_dir), f"{location}/{publish.FACT_TABLE}"
    )
    publish.publish_star(readings, database, location)
    return count_rows(
        {name: spark.table(f"{database}.{name}") for name in publish.RELATIONS}
    )


def csv_to_dashboard(
    spark: SparkSession, data_dir: str, database: str = "wattmill_dashboard"
) -> DataFrame:
    """Load CSV exports into a table, publish the star schema, and return measures by plant, day and shift."""
    landing_dir = restore_exports(
        read_table(spark, data_dir, "csv_exports"), generate_unique_path(spark, "inbox")
    )
    return publish.exports_to_dashboard(
        spark, landing_dir, generate_unique_path(spark, database), database
    )
