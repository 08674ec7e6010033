"""Tests for cleaning column names, labels, timestamps and numbers. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_same_rows
from tests.rows import table, values
from wattmill.distributed.skew import BROADCAST_BYTES_KEY
from wattmill.functions import fields, text
from wattmill.operators import cleaning, exports
from wattmill.sources.csv_files import read_archive_lines
from wattmill.sources.tables import LABEL_COLUMNS, read_readings, read_table
from wattmill.workspace import materialize

CLEAN_NAMES = {
    " Usage kWh ": "usage_kwh",
    "CO2(tCO2)": "co2tco2",
    "Reactive.Power_kVarh": "reactive_power_kvarh",
    "WeekStatus": "week_status",
    "a - b": "a_b",
    "a-b": "ab",
    "Potência (%)": "potncia_",
}


def apply_column_function(spark, column_fn, raw_values):
    df = spark.createDataFrame([(value,) for value in raw_values], "raw string")
    return dict(df.select("raw", column_fn(F.col("raw"))).collect())


def test_name_cleaning_is_consistent_for_values_and_column_names(spark):
    assert apply_column_function(spark, text.clean_name, CLEAN_NAMES) == CLEAN_NAMES
    cleaned_df = cleaning.standardize_columns(
        spark.createDataFrame([tuple(range(7))], list(CLEAN_NAMES))
    )
    assert cleaned_df.columns == list(CLEAN_NAMES.values())
    assert cleaning.standardize_columns(cleaned_df).columns == cleaned_df.columns


@pytest.mark.parametrize(
    "headers", [["A.B", "a b"], ["%", "ok"], ["WeekStatus", "Week Status"]]
)
def test_rejects_empty_or_colliding_column_names(spark, headers):
    with pytest.raises(ValueError, match="empty or colliding"):
        cleaning.standardize_columns(spark.createDataFrame([(1, 2)], headers))


def test_label_normalization_matches_python_strip_and_title(spark):
    rng = random.Random(1)
    labels = {
        "".join(rng.choices("abXYçÃé_ -'1\t\xa0\N{EM SPACE}", k=rng.randint(1, 9)))
        for _ in range(2000)
    }
    labels |= {"LIGHT_LOAD", " monday ", "wEEKEND\t"}
    assert apply_column_function(spark, fields.read_label, labels) == {
        label: label.strip().title() for label in labels
    }


def test_parses_day_first_timestamps_and_returns_null_if_invalid(spark):
    def parse_with_strptime(value):
        try:
            return datetime.strptime(value, "%d/%m/%Y %H:%M")
        except ValueError:
            return None

    rng = random.Random(2)
    components = (range(33), range(14), [1500, 2018, 2020], range(25), range(61))
    timestamps = {
        "{}/{:02}/{} {}:{}".format(*map(rng.choice, components)) for _ in range(2000)
    }
    assert apply_column_function(spark, fields.read_time, timestamps) == {
        value: parse_with_strptime(value) for value in timestamps
    }


def test_csv_split_preserves_long_quoted_field(spark):
    long_field = 'say "hi", then ' * 20_000
    line = ',"' + long_field.replace('"', '""') + '","",x'
    assert apply_column_function(spark, fields.split_csv_line, [line]) == {
        line: ["", long_field, "", "x"]
    }


def test_cleaning_steps_accept_spark_csv_reader_output(spark, tmp_path):
    def load_and_clean(line):
        path = tmp_path / f"{len(line)}.csv"
        path.write_text(f"{awkward.HEADER}\n{line}\n")
        raw_df = spark.read.csv(str(path), header=True, inferSchema=True)
        return values(
            cleaning.normalize_labels(
                cleaning.parse_timestamps(cleaning.standardize_columns(raw_df))
            )
        )

    assert load_and_clean("4/11/2018 0:15,4.0,73.5,0.0, weekend,SUNDAY,light_load") == [
        (
            datetime(2018, 11, 4, 0, 15),
            4.0,
            73.5,
            0.0,
            "Weekend",
            "Sunday",
            "Light_Load",
        )
    ]
    with pytest.raises(Exception, match="unreadable time '31/02/2018 00:15'"):
        load_and_clean("31/02/2018 00:15,1,1,1,a,b,c")


@pytest.mark.parametrize("step", [cleaning.clean_records, cleaning.rejected_records])
def test_strict_mode_fails_on_invalid_timestamp_but_not_invalid_number(spark, step):
    def make_feed(raw_timestamp):
        return table(
            spark,
            "meter_feed",
            [
                (
                    7,
                    1,
                    1,
                    datetime(2018, 1, 1),
                    raw_timestamp,
                    "3,5",
                    "",
                    "",
                    "a",
                    "b",
                    "c",
                )
            ],
        )

    step(make_feed("NA"), strict=True).collect()
    with pytest.raises(
        Exception, match="record 7 has the unreadable time '30/02/2018 1:00'"
    ):
        step(make_feed("30/02/2018 1:00"), strict=True).collect()


def test_parser_codegen_stays_below_jit_method_size_limit(spark, awkward_dir, capsys):
    cleaning.clean_records(read_table(spark, awkward_dir, "meter_feed")).explain(
        "codegen"
    )
    exports.parse_lines(
        read_archive_lines(read_table(spark, awkward_dir, "csv_exports"))
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_every_record_is_either_cleaned_or_rejected(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "meter_feed").distinct()
    processed_ids = values(cleaning.clean_records(feed_df), "record_id") + values(
        cleaning.rejected_records(feed_df), "record_id"
    )
    assert sorted(processed_ids) == values(feed_df, "record_id")


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_label_encoding_round_trips(spark, awkward_dir, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    labels_df = read_readings(spark, awkward_dir).select("reading_id", *LABEL_COLUMNS)
    codes_df = materialize(cleaning.build_category_codes(labels_df))
    decoded_df = cleaning.decode_labels(
        cleaning.encode_labels(labels_df, codes_df), codes_df
    )
    assert_same_rows(decoded_df.select(labels_df.columns), labels_df)
