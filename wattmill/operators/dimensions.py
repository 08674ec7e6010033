"""The five dimensions and the fact view of the star schema.

Each is defined once, in SQL, to keep these DataFrames consistent with the published views.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, MINUTES_PER_DAY, Period, Rules
from wattmill.functions import clock
from wattmill.functions.text import relabel, to_sql_list

# Portuguese captions displayed on the dashboard.
LOAD_TYPE_CAPTIONS = {
    "Light_Load": "Carga Leve",
    "Medium_Load": "Carga Média",
    "Maximum_Load": "Carga Máxima",
}
WEEK_STATUS_CAPTIONS = {"Weekday": "Dia Útil", "Weekend": "Fim de Semana"}
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)
DAY_NAMES = (
    "segunda-feira",
    "terça-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sábado",
    "domingo",
)

# Label column -> (caption column name, label-to-caption mapping).
LABEL_DIMENSIONS: Mapping[str, tuple[str, Mapping[str, str]]] = {
    "load_type": ("regime_carga", LOAD_TYPE_CAPTIONS),
    "week_status": ("status_da_semana", WEEK_STATUS_CAPTIONS),
}


def label_dimension_sql(readings_table: str, column: str) -> str:
    """Return SQL for a label column's distinct values and captions. Unmapped values, including null, pass through."""
    caption_col, captions = LABEL_DIMENSIONS[column]
    caption_map = (
        f"map({to_sql_list(part for pair in captions.items() for part in pair)})"
    )
    return f"""
        SELECT {column}, coalesce(try_element_at({caption_map}, {column}), {column}) AS {caption_col}
        FROM {readings_table} GROUP BY {column}"""


def calendar_sql(period: Period) -> str:
    return f"""
        SELECT calendar_date,
               year(calendar_date) AS year,
               month(calendar_date) AS month,
               elt(month(calendar_date), {to_sql_list(MONTH_NAMES)}) AS month_name,
               day(calendar_date) AS day,
               elt(weekday(calendar_date) + 1, {to_sql_list(DAY_NAMES)}) AS day_name,
               weekofyear(calendar_date) AS week_number,
               int(weekday(calendar_date) >= 5) AS is_weekend
        FROM (SELECT date_add(DATE '{period.first}', int(id)) AS calendar_date FROM range(0, {period.days}, 1, 1))"""


def shift_dimension_sql(dim_time_table: str, rules: Rules) -> str:
    shifts_by_hour = [rules.shift_at(hour) for hour in range(24)]
    return f"""
        SELECT time_key, full_time,
               array({to_sql_list(shift.name for shift in shifts_by_hour)})[hour] AS shift_name,
               array({to_sql_list(shift.period for shift in shifts_by_hour)})[hour] AS shift_period
        FROM {dim_time_table}"""


def fact_view_sql(readings_table: str, rules: Rules) -> str:
    """Return SQL that adds ``time_key`` and shift columns. Timestamps with nonzero seconds get a key but no shift.

    The shift is looked up in a 24-entry array. A join with the shift dimension would stay in the plan
    of every query on the view, even those that select no shift columns.
    """
    shifts_by_hour = [rules.shift_at(hour) for hour in range(24)]
    hour_index = "if(extract(SECOND FROM reading_ts) = 0, hour(reading_ts), NULL)"
    return f"""
        SELECT *, hour(reading_ts) * 60 + minute(reading_ts) AS time_key,
               get(array({to_sql_list(shift.name for shift in shifts_by_hour)}), {hour_index}) AS shift_name,
               get(array({to_sql_list(shift.period for shift in shifts_by_hour)}), {hour_index}) AS shift_period
        FROM {readings_table}"""


def build_label_dimension(readings: DataFrame, column: str) -> DataFrame:
    return readings.sparkSession.sql(
        label_dimension_sql("{readings}", column), readings=readings
    )


def build_dim_date(
    spark: SparkSession, period: Period = DEFAULT_RULES.calendar
) -> DataFrame:
    """Build the date dimension: one row per day, with Portuguese names, the ISO week and a 0/1 weekend flag."""
    return spark.sql(calendar_sql(period))


def build_dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute of the day."""
    hour = F.floor(F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return spark.range(MINUTES_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
    )


def build_dim_shift(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the shift dimension: the shift name and period for each minute of the day."""
    return spark.sql(
        shift_dimension_sql("{dim_time}", rules), dim_time=build_dim_time(spark)
    )


def build_fact_view(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return readings.sparkSession.sql(
        fact_view_sql("{readings}", rules), readings=readings
    )


def with_dimension_attributes(
    fact_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add all date and label dimension attributes to the fact view without a shuffle.

    The date dimension has one row per day and is broadcast. Captions are derived from the labels, which
    avoids rescanning the readings to build the label dimensions.
    """
    dim_date = F.broadcast(build_dim_date(fact_df.sparkSession, rules.calendar))
    captions = {
        name: relabel(F.col(column), labels)
        for column, (name, labels) in LABEL_DIMENSIONS.items()
    }
    return fact_df.join(
        dim_date, F.to_date("reading_ts") == F.col("calendar_date"), "left"
    ).withColumns(captions)


def count_readings_by_minute(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the time and shift dimensions and add a ``readings`` count for each minute of the day."""
    spark = readings.sparkSession
    minutes = build_dim_time(spark).join(
        build_dim_shift(spark, rules).drop("full_time"), "time_key"
    )
    return _with_counts(
        minutes, readings.select(clock.minute_of_day("reading_ts").alias("time_key"))
    )


def days_with_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the date dimension with a ``readings`` count for each day."""
    dim_date = build_dim_date(readings.sparkSession, rules.calendar)
    return _with_counts(
        dim_date, readings.select(F.to_date("reading_ts").alias("calendar_date"))
    )


def _with_counts(dimension: DataFrame, keys: DataFrame) -> DataFrame:
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("readings"))
    return dimension.join(counts, keys.columns, "left").fillna(0, "readings")
