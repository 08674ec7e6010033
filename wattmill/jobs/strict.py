"""Atomically replace each meter's stored readings with the contents of its export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.jobs.backfill import conform_to_table_schema
from wattmill.jobs.load import get_report_table
from wattmill.operators import exports
from wattmill.operators.selection import filter_not_null
from wattmill.operators.summaries import summarize
from wattmill.sources.stored import StoredTable
from wattmill.workspace import discarding_scratch, materialize


@discarding_scratch()
def replace_meters(table: StoredTable, source: str) -> StoredTable:
    """Replace all of each meter's rows with the data in its files, skipping meters that have any invalid file.

    ``table`` must have been created by ``backfill.initialize_table``. All files are validated before anything is
    written, and the table is updated atomically. Returns the ``meter_loads`` report, which lists each meter with files
    as ``replaced``, or as ``stopped`` with the first error's ``failed_file_id``, ``failed_line`` and ``reason``.
    """
    parsed = materialize(exports.parse_folder(table.spark, source))
    load_report = get_report_table(table.spark, table.path, "meter_loads").replace(
        _get_meter_load_status(parsed)
    )
    valid_meters = load_report.read().filter("status = 'replaced'").select("meter_id")
    old_meter_days = join_lookup(
        table.read().select("meter_id", "reading_day").distinct(),
        valid_meters,
        ["meter_id"],
    )
    new_rows = conform_to_table_schema(
        join_lookup(
            exports.get_data_lines(parsed), valid_meters, ["meter_id"], "left_semi"
        ),
        table,
    )
    table.replace_groups(materialize(old_meter_days), new_rows)
    return load_report


def summarize_load_outcome(table: StoredTable, load_report: StoredTable) -> DataFrame:
    """Return each meter's load status, stored row count and total kWh. Meters without files have status ``kept``."""
    stored_totals = summarize(table.read(), ["readings", "total_kwh"], ["meter_id"])
    return stored_totals.join(load_report.read(), "meter_id", "full").select(
        "meter_id",
        F.coalesce("status", F.lit("kept")).alias("status"),
        F.coalesce("readings", F.lit(0)).alias("stored_rows"),
        *("total_kwh", "failed_file_id", "failed_line", "reason"),
    )


def _get_meter_load_status(parsed: DataFrame) -> DataFrame:
    first_error = F.min(
        F.struct(
            "delivered_at",
            "file_id",
            F.col("line_number").alias("offending"),
            "problem",
        )
    )
    errors = materialize(
        filter_not_null(parsed, "problem")
        .groupBy("meter_id")
        .agg(first_error.alias("first"))
        .select("first.*")
    )
    # Reported line numbers exclude blank lines: count the data lines up to the error and add one for the header.
    failed_line = (
        F.count_if(F.col("is_data") & (F.col("line_number") <= F.col("offending"))) + 1
    )
    failed_meters = (
        join_lookup(
            parsed.select("meter_id", "file_id", "line_number", "is_data"),
            errors,
            ["file_id"],
        )
        .groupBy(
            "meter_id",
            F.col("file_id").alias("failed_file_id"),
            exports.defect_kind().alias("reason"),
        )
        .agg(failed_line.alias("failed_line"))
        .withColumn(
            "failed_line", F.when(F.col("reason") != "empty", F.col("failed_line"))
        )
    )
    meters = (
        parsed.select("meter_id").distinct().join(failed_meters, "meter_id", "left")
    )
    return meters.withColumn(
        "status", F.when(F.isnull("reason"), "replaced").otherwise("stopped")
    )
