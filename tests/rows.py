"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tests.awkward import make_arrow_table
from wattmill.sources.tables import SCHEMAS


def make_reading(
    ts: str | datetime | None, usage: float | None = 1.0, **columns: object
) -> dict:
    """Build an ``energy_readings`` row with defaults for any unspecified columns."""
    defaults = {
        "reading_id": None,
        "meter_id": 1,
        "plant_id": 1,
        "reading_ts": datetime.fromisoformat(ts) if isinstance(ts, str) else ts,
        "usage_kwh": usage,
        "lagging_current_power_factor": 95.0,
        "co2tco2": 0.0,
        "week_status": "Weekday",
        "day_of_week": "Monday",
        "load_type": "Light_Load",
        "received_at": datetime(2019, 1, 1),
    }
    return defaults | columns


def assign_reading_ids(rows: Iterable[dict]) -> list[tuple]:
    return [
        tuple((row | {"reading_id": reading_id}).values())
        for reading_id, row in enumerate(rows)
    ]


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "energy_readings", assign_reading_ids(rows))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in selected_df.orderBy(selected_df.columns).collect()
    ]


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
