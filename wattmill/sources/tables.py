"""Schemas and readers for the input tables. Timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NUMBER_COLUMNS = ("usage_kwh", "lagging_current_power_factor", "co2tco2")
LABEL_COLUMNS = ("week_status", "day_of_week", "load_type")

# Columns reported by the meter, excluding the IDs and arrival timestamps added during ingestion.
SOURCE_COLUMNS = ("reading_ts", *NUMBER_COLUMNS, *LABEL_COLUMNS)

SCHEMAS = {
    "energy_readings": """
        reading_id bigint, meter_id bigint, plant_id bigint, reading_ts timestamp_ntz,
        usage_kwh double, lagging_current_power_factor double, co2tco2 double,
        week_status string, day_of_week string, load_type string, received_at timestamp_ntz""",
    "csv_exports": """
        file_id bigint, meter_id bigint, plant_id bigint, file_name string,
        delivered_at timestamp_ntz, csv_text string""",
    "meter_feed": """
        record_id bigint, meter_id bigint, plant_id bigint, arrived_at timestamp_ntz,
        date_text string, usage_text string, power_factor_text string, co2_text string,
        week_status string, day_of_week string, load_type string""",
    "meters": """
        meter_id bigint, plant_id bigint, center_id bigint, process_area string,
        installed_on date, notes string""",
    "plants": """
        plant_id bigint, plant_name string, grid_region string, tariff_per_kwh double, peak_limit_kwh double""",
    "cost_centers": "center_id bigint, parent_center_id bigint, center_name string",
    "shift_targets": """
        revision_id bigint, meter_id bigint, shift_name string, valid_from date,
        target_kwh double, entered_at timestamp_ntz""",
    "shift_output": """
        report_id bigint, meter_id bigint, shift_day date, shift_name string, planned_minutes int,
        run_minutes int, rated_tonnes_per_hour double, total_tonnes double, good_tonnes double""",
    "fault_log": "fault_id bigint, meter_id bigint, failed_at timestamp_ntz, fault_kind string, notes string",
    "tariff_periods": """
        period_id bigint, plant_id bigint, valid_from date, day_kind string, start_hour int, end_hour int,
        is_peak boolean, price_per_kwh double""",
    "dashboard_values": """
        value_id bigint, meter_id bigint, shown_day date, shift_name string, measure string,
        shown_value double, decimals int""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_readings")
