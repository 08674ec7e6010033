"""Backfill of stored readings for meter-days that were re-exported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.jobs.load import get_report_table, overwrite_readings, with_reading_day
from wattmill.operators import exports
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.versions import latest
from wattmill.sources.stored import StoredTable, distinct_days
from wattmill.workspace import discarding_scratch, materialize

_METER_DAY_KEY = ["meter_id", "reading_day"]
_FILE_VERSION_COLUMNS = ["received_at", "source_file_id"]


def initialize_table(readings_df: DataFrame, target_path: str) -> StoredTable:
    """Write the readings with a null ``source_file_id``, ready for ``reload_days``."""
    return overwrite_readings(
        readings_df.withColumn("source_file_id", F.lit(None).cast("long")), target_path
    )


def conform_to_table_schema(lines_df: DataFrame, table: StoredTable) -> DataFrame:
    """Conform data lines to the table schema, with the file delivery time as ``received_at`` and a null reading ID."""
    df = with_reading_day(lines_df).withColumnsRenamed(
        {"file_id": "source_file_id", "delivered_at": "received_at"}
    )
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in table.schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(table.schema.names)


@discarding_scratch()
def reload_days(table: StoredTable, source: str) -> StoredTable:
    """Overwrite each meter-day covered by a valid file in ``source`` with the rows of the latest such file.

    Previously loaded files are included in the comparison, so reloading the same or older files is a
    no-op. Only days that change are rewritten. Invalid files are listed in the table's
    ``failed_files`` report.
    """
    parsed_df = materialize(exports.parse_folder(table.spark, source))
    failed_table = get_report_table(table.spark, table.path, "failed_files").replace(
        exports.find_rejected_files(parsed_df)
    )
    incoming_df = conform_to_table_schema(
        filter_timestamped(exports.get_valid_readings(parsed_df, failed_table.read())),
        table,
    )
    stored_df = table.read(distinct_days(incoming_df, "reading_day"))
    versions_df = (
        _select_file_versions(incoming_df, is_stored=False)
        .union(_select_file_versions(stored_df, is_stored=True))
        .distinct()
    )
    new_versions_df = materialize(
        latest(
            versions_df, _METER_DAY_KEY, [*_FILE_VERSION_COLUMNS, "is_stored"]
        ).filter("NOT is_stored")
    )

    join_keys = ["source_file_id", "reading_day"]
    updates_df = join_lookup(
        incoming_df, new_versions_df.select(*join_keys), join_keys, "left_semi"
    )
    return table.replace_groups(new_versions_df.select(*_METER_DAY_KEY), updates_df)


def _select_file_versions(df: DataFrame, is_stored: bool) -> DataFrame:
    return filter_not_null(df, "source_file_id").select(
        *_METER_DAY_KEY, *_FILE_VERSION_COLUMNS, F.lit(is_stored).alias("is_stored")
    )
