"""Queries that train a model on historical readings, save it, and apply it to later readings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import Period
from wattmill.models import demand_forecast, load_shapes, risk
from wattmill.models.load_type import LoadTypeModel
from wattmill.models.unusual_days import detect_unusual_days
from wattmill.operators.selection import filter_timestamped
from wattmill.operators.versions import deduplicate_by_id
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import read_readings, read_table
from wattmill.workspace import materialize, generate_unique_path

TRAINING_CUTOFF = date(2018, 3, 1)
FORECAST_WEEK = Period(date(2018, 3, 25), date(2018, 3, 31))


def load_profile_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each meter-day with full coverage to one of four load shape clusters and save the centroids."""
    clusters = load_shapes.cluster_shapes(
        load_shapes.compute_daily_shapes(read_readings(spark, data_dir))
    )
    StoredTable(
        spark, folder or generate_unique_path(spark, "load_shape_centers")
    ).replace(clusters.center_table())
    return clusters.members


def load_type_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict the load type for readings on or after the cutoff and for earlier unlabeled readings."""
    columns = [
        "meter_id",
        "reading_ts",
        "usage_kwh",
        "lagging_current_power_factor",
        "load_type",
    ]
    readings = deduplicate_by_id(
        filter_timestamped(read_readings(spark, data_dir)), *columns
    )
    is_historical = F.to_date("reading_ts") < cutoff
    model = LoadTypeModel.train(readings.filter(is_historical))
    model.save(folder or generate_unique_path(spark, "load_type_model"))
    readings_to_score = readings.filter(~is_historical | F.isnull("load_type"))
    return model.predict(readings_to_score).select(
        "reading_id", "load_type", "predicted_load_type"
    )


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    week: Period = FORECAST_WEEK,
    folder: str | None = None,
) -> DataFrame:
    """Write a week of daily forecasts per meter, along with the moving average and actual usage."""
    readings = read_readings(spark, data_dir)
    forecasts = demand_forecast.forecast_demand(
        readings, week.first - timedelta(days=1), week.days
    )
    table = StoredTable(
        spark, folder or generate_unique_path(spark, "daily_demand_forecast")
    )
    return table.replace(demand_forecast.with_actuals(forecasts, readings, week)).read()


def peak_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict the day-ahead probability of exceeding the peak limit for each meter-day on or after the cutoff."""
    examples = risk.build_peak_examples(read_readings(spark, data_dir))
    scores = _backtest(
        examples, cutoff, 0, folder or generate_unique_path(spark, "peak_risk_model")
    )
    return scores.withColumnsRenamed({"label": "had_peak", "risk": "peak_risk"})


def fault_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability of a fault in the next three days for each meter-day on or after the cutoff."""
    examples = risk.build_fault_examples(
        read_readings(spark, data_dir), read_table(spark, data_dir, "fault_log")
    )
    scores = _backtest(
        examples,
        cutoff,
        risk.FAULT_HORIZON_DAYS,
        folder or generate_unique_path(spark, "fault_risk_model"),
    )
    return scores.withColumnsRenamed({"label": "fault_follows", "risk": "fault_risk"})


def unusual_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each meter's days by the combined deviation of usage, power factor and CO2 from its baseline."""
    return detect_unusual_days(read_readings(spark, data_dir))


def _backtest(
    examples: DataFrame, cutoff: date, horizon_days: int, model_folder: str
) -> DataFrame:
    examples = materialize(examples)
    model = risk.train(risk.filter_labeled_before(examples, cutoff, horizon_days))
    model.save(model_folder)
    return risk.score(model, examples.filter(F.col("reading_day") >= cutoff))
