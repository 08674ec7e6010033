"""Full load: overwrite the readings table from a directory of CSV exports and write data quality reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators import cleaning, exports, quality
from wattmill.operators.selection import head_and_tail
from wattmill.session import run_in_parallel
from wattmill.sources.stored import StoredTable
from wattmill.workspace import discarding_scratch, materialize

_SORT_COLUMNS = ("reading_ts", "file_id", "line_number")
_LINEAGE_COLUMNS = (
    "file_id",
    "meter_id",
    "plant_id",
    "delivered_at",
    "line_number",
    "reading_day",
)


class LoadRefused(ValueError):
    """Raised when a load is aborted before modifying the readings table."""


@dataclass(frozen=True)
class LoadResult:
    """The loaded readings table and its reports, keyed by name. ``reports`` always includes ``failed_files``."""

    table: StoredTable
    reports: dict[str, StoredTable]


def with_reading_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_day", F.to_date("reading_ts"))


def overwrite_readings(readings: DataFrame, target: str) -> StoredTable:
    """Overwrite the data and schema of the table at ``target`` with ``readings``, partitioned by ``reading_day``."""
    return StoredTable(
        readings.sparkSession, target, "reading_day", salted=True
    ).replace(with_reading_day(readings))


@discarding_scratch()
def load_exports(
    spark: SparkSession,
    source: str,
    target: str,
    profile: bool = True,
    strict: bool = False,
) -> LoadResult:
    """Overwrite the table at ``target`` with the cleaned rows of all valid files in ``source``, sorted by timestamp.

    Invalid files are skipped and listed in the ``failed_files`` report; with ``strict``, any invalid file aborts the
    load. Extra columns are preserved. Reports are written to ``<target>/reports/<name>``; without ``profile``, only
    ``failed_files`` is written. A source with no readings raises an error instead of truncating a populated table.
    """
    parsed = materialize(exports.parse_folder(spark, source))
    failed_files, extra_types = run_in_parallel(
        spark,
        lambda: get_report_table(spark, target, "failed_files").replace(
            exports.find_rejected_files(parsed)
        ),
        lambda: exports.infer_extra_column_types(parsed),
    )
    if strict and (failure := failed_files.read().orderBy("file_name").first()):
        raise LoadRefused(
            f"{failure.file_name} failed ({failure.reason}), so {target} is kept; see {failed_files.path}"
        )
    readings = exports.promote_extra_columns(
        with_reading_day(exports.get_valid_readings(parsed, failed_files.read())),
        extra_types,
    )
    table = StoredTable(spark, target, "reading_day")
    if table.partitions() and readings.isEmpty():
        raise LoadRefused(
            f"{source} has no loadable readings, so {target} is kept; see {failed_files.path}"
        )
    table.replace(readings, order=_SORT_COLUMNS)
    return LoadResult(
        table,
        {"failed_files": failed_files} | (write_reports(table) if profile else {}),
    )


def import_table(export_df: DataFrame, target: str) -> StoredTable:
    """Overwrite the table at ``target`` with an already typed export, such as one read from Parquet or JSON.

    Column names, timestamps and labels are cleaned as for CSV files. An unparseable timestamp fails the job and
    leaves the table unchanged. Missing ``meter_id`` and ``plant_id`` columns default to 0.
    """
    readings = cleaning.normalize_labels(
        cleaning.parse_timestamps(cleaning.standardize_columns(export_df))
    )
    default_ids = {
        name: F.lit(0).cast("long")
        for name in ("meter_id", "plant_id")
        if name not in readings.columns
    }
    return overwrite_readings(readings.withColumns(default_ids), target)


def to_export_schema(readings: DataFrame) -> DataFrame:
    """Convert loaded readings to the export schema, plus ``meter_id`` and ``plant_id``, for a SQL database."""
    return readings.drop(
        *set(_LINEAGE_COLUMNS) - {"meter_id", "plant_id"}
    ).withColumnRenamed("reading_ts", "date")


def get_report_table(spark: SparkSession, target: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{target}/reports/{name}")


def write_reports(table: StoredTable) -> dict[str, StoredTable]:
    """Write profiling reports from the stored Parquet, which is far cheaper than reparsing the CSV for each report."""
    readings = table.read()
    data_columns = [name for name in readings.columns if name not in _LINEAGE_COLUMNS]
    numeric_columns = [
        name
        for name, dtype in readings.dtypes
        if name in data_columns and dtype != "string"
    ]
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "statistics": lambda: quality.describe(readings, numeric_columns),
        "gaps": lambda: quality.compute_cadence_histogram(readings),
        "label_values": lambda: quality.get_category_values(readings),
        "weekday_mismatches": lambda: quality.weekday_mismatches(readings),
        "columns": lambda: quality.profile_columns(readings.select(*data_columns)),
        "duplicates": lambda: quality.count_duplicates(
            readings, columns=["meter_id", *data_columns]
        ),
        "head_and_tail": lambda: head_and_tail(readings, _SORT_COLUMNS),
    }

    def make_writer(name: str) -> Callable[[], StoredTable]:
        return lambda: get_report_table(table.spark, table.path, name).replace(
            report_builders[name]()
        )

    return dict(
        zip(
            report_builders,
            run_in_parallel(table.spark, *map(make_writer, report_builders)),
        )
    )
