"""Data quality queries for source files and stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions import clock
from wattmill.operators import cleaning, coverage, exports, quality, selection, sketches
from wattmill.operators.versions import READING_KEY
from wattmill.sources import csv_files
from wattmill.sources.archive import restore_exports
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import NUMBER_COLUMNS, read_readings, read_table
from wattmill.workspace import materialize, generate_unique_path


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = restore_exports(
        read_table(spark, data_dir, "csv_exports"), generate_unique_path(spark, "inbox")
    )
    return csv_files.read_lines(spark, landing_dir)


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the header fields of each export, flagging empty or colliding names."""
    return csv_files.read_archive_headers(read_table(spark, data_dir, "csv_exports"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values for each valid export to detect schema drift."""
    return exports.infer_schemas(_read_export_lines(spark, data_dir))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, duplicates, weekday mismatches and irregular intervals in each valid export."""
    return exports.summarize_file_quality(
        materialize(exports.parse_lines(_read_export_lines(spark, data_dir)))
    )


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each valid export that match, differ from or are missing from the stored readings."""
    lines = csv_files.read_archive_lines(read_table(spark, data_dir, "csv_exports"))
    return exports.reconcile(exports.parse_lines(lines), read_readings(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nonstandard label spellings in the feed with their normalized values."""
    return cleaning.count_label_spellings(read_table(spark, data_dir, "meter_feed"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible readings per meter and check, such as negative usage or a power factor over 100."""
    return quality.find_implausible_readings(read_readings(spark, data_dir))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more identical values from a meter, which suggest a stuck register."""
    return quality.find_stuck_runs(read_readings(spark, data_dir))


def weekday_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per meter whose reported weekday does not match their timestamp."""
    return quality.weekday_mismatches(read_readings(spark, data_dir), ["meter_id"])


def cadence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the intervals between a meter's consecutive readings, most frequent first."""
    return quality.compute_cadence_histogram(read_readings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the readings."""
    return quality.profile_columns(read_readings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate readings per meter, comparing all meter-reported columns."""
    return quality.count_duplicates(read_readings(spark, data_dir), ["meter_id"])


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for the three measurements and the timestamp, per plant."""
    return quality.describe(
        read_readings(spark, data_dir), [*NUMBER_COLUMNS, "reading_ts"], ["plant_id"]
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the three measurements per plant in a single pass."""
    return sketches.approx_quantiles(read_readings(spark, data_dir), ["plant_id"])


def approx_reporting_coverage(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate reporting meters and distinct readings per plant and month from persisted daily sketches."""
    sketch_table = StoredTable(
        spark, folder or generate_unique_path(spark, "reporting_sketches")
    )
    sketch_table.replace(sketches.build_daily_sketches(read_readings(spark, data_dir)))
    month = clock.month_start("reading_day").alias("month_start")
    return sketches.estimate_reporting_coverage(
        sketch_table.read(), ["plant_id", month]
    )


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each label column in order of first appearance."""
    return quality.get_category_values(read_readings(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (meter, timestamp) keys that are null or duplicated."""
    distinct_ids = F.count_distinct("reading_id").alias("distinct_ids")
    return quality.find_key_violations(
        read_readings(spark, data_dir), READING_KEY, distinct_ids
    )


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the readings and energy per plant with no match in the meter, plant, date or shift dimension."""
    meters = read_table(spark, data_dir, "meters")
    plants = read_table(spark, data_dir, "plants")
    return quality.find_unmatched_dimension_keys(
        read_readings(spark, data_dir), meters, plants
    )


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five readings of each meter."""
    preview = selection.head_and_tail(
        read_readings(spark, data_dir), ["reading_ts", "reading_id"], ["meter_id"]
    )
    return preview.select(
        "meter_id", "side", "place", "reading_id", "reading_ts", "usage_kwh"
    )


def monitored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitored hours, actual coverage ratio and late readings per meter and day."""
    return coverage.compute_daily_coverage(read_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: runs of 15-minute intervals in which a meter has no reading."""
    return coverage.find_reading_gaps(read_readings(spark, data_dir))


def fill_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter to 15-minute intervals, imputing gaps of up to an hour."""
    return coverage.resample_readings(read_readings(spark, data_dir))
