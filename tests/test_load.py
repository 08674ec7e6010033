"""Tests for loading CSV exports. The dirty and malformed files are synthetic."""

import gzip
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADER
from tests.rows import values
from wattmill import cli
from wattmill.distributed.skew import BROADCAST_BYTES_KEY
from wattmill.jobs.ledger import IncrementalLoader
from wattmill.jobs.load import LoadRefused, to_export_schema, load_exports
from wattmill.operators import exports
from wattmill.sources import csv_files
from wattmill.sources.archive import restore_exports
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import read_table
from wattmill.workspace import materialize

DIRTY_CSV = """\
date,Usage_kWh,CO2(tCO2),Lagging_Current_Power_Factor,WeekStatus,Day_of_week,Load_Type,NSM,Reactive.Power,Meter ID
01/01/2018 00:15,4.0,0.0,73.5,Weekday,Monday,Light_Load,900,2.95,m7
01/01/2018 00:30,3.0,0.0,92.0, weekday ,MONDAY,light_load,1800,4,m7
01/01/2018 00:30,3.0,0.0,92.0,Weekday,Monday,LIGHT_LOAD,1800,4,m7
01/01/2018 01:15,,0.01,NA,Weekday,Tuesday,Medium_Load,4500,NA,m7
1/1/2018 1:30,2.0,0.02,99.0,Weekday,,Idle_Load,5400,1,m7
01/01/2018 00:00,1.0,0.0,80.0,Weekday,Monday,Maximum_Load,0,1,m7
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "dirty export.csv").write_text(DIRTY_CSV)
    (export_dir / "bad_date.csv").write_text(
        f"{HEADER}\n1/1/2018 0:00,1\n\n31/02/2018 00:15,1\n"
    )
    (export_dir / "no_load_type.csv").write_text(HEADER.removesuffix(",Load_Type"))
    (export_dir / "blank.csv").write_text("\n")
    (export_dir / "empty.csv").touch()
    return str(export_dir)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    return load_exports(spark, source, str(tmp_path_factory.mktemp("table")))


def read_report(load_result, report_name, *columns):
    return values(load_result.reports[report_name].read(), *columns)


def test_reports_each_failed_file_with_reason(loaded):
    assert read_report(loaded, "failed_files", "file_name", "reason") == [
        ("bad_date.csv", "line 4: unreadable date: 31/02/2018 00:15"),
        ("blank.csv", "no header"),
        ("empty.csv", "no header"),
        ("no_load_type.csv", "missing columns: load_type"),
    ]


def test_all_rows_are_stored_in_timestamp_order(loaded):
    files = sorted(loaded.table.read().inputFiles())
    arrow_tables = [
        pq.ParquetFile(file.removeprefix("file://")).read() for file in files
    ]
    timestamps = [
        ts
        for arrow_table in arrow_tables
        for ts in arrow_table["reading_ts"].to_pylist()
    ]
    assert len(timestamps) == 6 and timestamps == sorted(timestamps)


def test_extra_columns_are_kept_with_inferred_types(loaded):
    stored_df = loaded.table.read()
    assert stored_df.dtypes[-2:] == [("nsm", "bigint"), ("reactive_power", "double")]
    assert stored_df.select("meter_id", "extra__meter_id").first() == (0, "m7")
    assert to_export_schema(stored_df).columns[:4] == [
        "meter_id",
        "plant_id",
        "date",
        "usage_kwh",
    ]


def test_extra_column_type_inference_uses_only_data_rows_of_valid_files(
    spark, tmp_path
):
    line = "1/1/2018 0:00,1,1,1,Weekday,Monday,Light_Load"
    (tmp_path / "whole.csv").write_text(f"{HEADER},a,b,c\n{line},1,2,3")
    (tmp_path / "wider.csv").write_text(f"{HEADER},b,c\n{line},2.5,x")
    (tmp_path / "no_lines.csv").write_text(f"{HEADER},a,d\n")
    (tmp_path / "bad_line.csv").write_text(f"{HEADER},a,e\n{line},x,5\nnever")
    (tmp_path / "bad_header.csv").write_text(f"\n{HEADER},a,f,f\n{line},x,6,7")
    column_types = exports.infer_extra_column_types(
        materialize(exports.parse_folder(spark, str(tmp_path)))
    )
    assert column_types == {"a": "bigint", "b": "double", "c": "string"}


def test_profiling_reports_match_stored_rows(loaded):
    assert read_report(loaded, "weekday_mismatches") == [(6, 2)]
    assert read_report(loaded, "duplicates") == [(6, 1)]

    gaps = read_report(loaded, "gaps", "frequency_rank", "gap_seconds", "occurrences")
    assert gaps == [(1, 900, 3), (2, 0, 1), (3, 2700, 1)]

    columns_with_nulls = [
        name
        for name, null_count in read_report(
            loaded, "columns", "column_name", "null_count"
        )
        if null_count
    ]
    assert columns_with_nulls == [
        "day_of_week",
        "lagging_current_power_factor",
        "reactive_power",
        "usage_kwh",
    ]

    statistics = read_report(
        loaded, "statistics", "column_name", "value_count", "mean_value", "p25", "p75"
    )
    assert statistics[-1] == ("usage_kwh", 5, 2.6, 2, 3)

    labels = read_report(
        loaded, "label_values", "column_name", "appearance", "label_value"
    )
    load_types = [label for column, _, label in labels if column == "load_type"]
    assert load_types == ["Maximum_Load", "Light_Load", "Medium_Load", "Idle_Load"]

    preview = read_report(loaded, "head_and_tail", "side", "place", "line_number")
    assert [line_number for _, _, line_number in preview] == [
        7,
        2,
        3,
        4,
        5,
        2,
        3,
        4,
        5,
        6,
    ]


def test_loading_only_invalid_files_preserves_existing_table(spark, source, tmp_path):
    load_exports(spark, source, str(tmp_path), profile=False)
    with pytest.raises(ValueError, match="no loadable readings"):
        load_exports(spark, f"{source}/bad_date.csv", str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).read().count() == 6


def test_parsed_lines_are_independent_of_split_size(
    spark, awkward_dir, tmp_path, configure
):
    export_dir = restore_exports(
        read_table(spark, awkward_dir, "csv_exports"), f"{tmp_path}/in box"
    )
    configure("spark.sql.files.openCostInBytes", 0)

    def read_and_parse(broadcast_bytes, split_bytes):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        configure(BROADCAST_BYTES_KEY, broadcast_bytes)
        lines_df = csv_files.read_lines(spark, export_dir)
        data_rows = values(
            lines_df.filter("fields IS NOT NULL"),
            *csv_files.FILE_COLUMNS,
            "line_number",
            "names",
            "fields",
        )
        return data_rows, values(
            exports.find_rejected_files(exports.parse_lines(lines_df))
        )

    assert read_and_parse(broadcast_bytes=0, split_bytes=500) == read_and_parse(
        broadcast_bytes=2**20, split_bytes=2**20
    )


def test_file_fingerprints_are_independent_of_split_size(spark, source, configure):
    def compute_fingerprints(split_bytes):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        return values(exports.fingerprint_files(csv_files.read_lines(spark, source)))

    assert compute_fingerprints(50) == compute_fingerprints(2**20)


def test_both_read_passes_use_same_splits_after_config_change(spark, source, configure):
    lines_df = csv_files.read_lines(spark, f"{source}/dirty export.csv")
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert values(lines_df, "line_number", "line") == list(
        enumerate(DIRTY_CSV.splitlines(), 1)
    )


def test_gzip_and_uncompressed_files_yield_same_lines(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(DIRTY_CSV)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(DIRTY_CSV.encode()))
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert (
        values(lines_df.groupBy("line_number", "names", "fields").count(), "count")
        == [2] * 7
    )


def test_zero_byte_file_is_recorded_in_ledger_as_rejected(spark, source, tmp_path):
    job = IncrementalLoader(spark, str(tmp_path))
    assert (job.run(f"{source}/empty.csv"), job.run(f"{source}/empty.csv")) == (1, 0)
    assert values(job.ledger.read(), "file_name", "status") == [
        ("empty.csv", "rejected")
    ]
    assert values(job.quarantine.read(), "reason") == ["no header"]


def test_strict_load_aborts_before_writing(spark, source, tmp_path):
    with pytest.raises(LoadRefused, match="bad_date.csv failed .line 4"):
        load_exports(spark, source, str(tmp_path), strict=True)
    assert not StoredTable(spark, str(tmp_path)).exists


def test_parses_file_metadata_from_path(spark, tmp_path):
    (tmp_path / "plant_id=7").mkdir()
    (
        tmp_path
        / "plant_id=7"
        / "meter_id=5,file_id=12,delivered_at=20181104T001500.csv"
    ).write_text(HEADER)
    (file_metadata,) = values(csv_files.ExportFolder(spark, str(tmp_path)).files())
    assert file_metadata[:4] == (12, 5, 7, datetime(2018, 11, 4, 0, 15))


def test_cli_computes_measures_from_stored_table(spark, loaded, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        f"measure {loaded.table.path} total_kwh --by shift_name --days 2018-01-01 --output {tmp_path}/out".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [("Turno C", 13)]
    cli.main(f"validate {loaded.table.path} --output {tmp_path}/suite".split())
    assert values(
        spark.read.parquet(f"{tmp_path}/suite"), "worst_shift", "weekly_trend"
    ) == [("Turno C", 13)]


def test_cli_accepts_date_and_rule_overrides(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [
        (f"{day}/2024 7:00", usage, 93.0, 0.0, "a", "b", "c")
        for day, usage in [("3/5", 30.0), ("9/4", 10.0)]
    ]
    spark.createDataFrame(rows, HEADER.split(",")).coalesce(1).write.json(
        f"{tmp_path}/export"
    )
    cli.main(f"import {tmp_path}/export {tmp_path}/table --format json".split())
    command = f"validate {tmp_path}/table --day 2024-05-03 --output {tmp_path}/out --rule power_factor_floor=95"
    cli.main(
        [
            *command.split(),
            "--rule",
            "Turno A=50",
            "--calendar",
            "2024-01-01",
            "2024-12-31",
        ]
    )
    measures = [
        "hours_off_target",
        "target_deviation",
        "calendar_target",
        "change_thousand_kwh",
    ]
    assert values(spark.read.parquet(f"{tmp_path}/out"), *measures) == [
        (0.25, 30 - 680, 680, 0.02)
    ]
