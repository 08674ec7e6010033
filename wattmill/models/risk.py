"""Daily per-meter risk scores for peak limit violations and equipment faults."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock
from wattmill.functions.numbers import clamp
from wattmill.operators.selection import filter_not_null
from wattmill.operators.summaries import group_readings
from wattmill.operators.trends import day_window

FAULT_HORIZON_DAYS = 3

_METER_DAY_KEY = ["meter_id", "reading_day"]


def build_peak_examples(
    readings: DataFrame, lookback_days: int = 56, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per meter-day, with a ``label`` indicating whether usage exceeded the peak limit.

    Features are known by the end of the previous day and include the meter's baseline over ``lookback_days``.
    """
    limit = rules.peak_limit_kwh
    meter_days = group_readings(readings, _METER_DAY_KEY).agg(
        (F.count_if(F.col("usage_kwh") > limit) > 0).alias("label"),
        F.log(clamp(F.max("usage_kwh") / limit, 0.05, 2.0)).alias("height"),
    )
    meter_days = meter_days.withColumn("weekend", clock.is_weekend("reading_day"))
    windows = {
        "yesterday": day_window(["meter_id"], "reading_day", -1, -1),
        "week": day_window(["meter_id"], "reading_day", -7, -1),
        "like_days": day_window(
            ["meter_id", "weekend"], "reading_day", -lookback_days, -1
        ),
    }
    features = {"weekend": F.col("weekend")}
    for name, window in windows.items():
        features[f"{name}_known"] = F.count("height").over(window) > 0
        features[f"{name}_height"] = F.avg("height").over(window)
        features[f"{name}_peak_rate"] = F.avg(F.col("label").cast("int")).over(window)
    return _select_examples(meter_days, features)


def build_fault_examples(
    readings: DataFrame, tickets: DataFrame, lookback_days: int = 56
) -> DataFrame:
    """Build one example per meter-day, with a ``label`` indicating a fault in the next ``FAULT_HORIZON_DAYS``.

    Features are known by the end of the day. The main predictor is ``sag``: the drop in power factor from
    the meter's mean for the same day type (weekday or weekend) over the previous ``lookback_days``.
    Recent faults are also features, because they explain a drop that has since been resolved.
    """
    power_factor = F.col("lagging_current_power_factor")
    day_offsets = F.sequence(F.lit(-FAULT_HORIZON_DAYS), F.lit(FAULT_HORIZON_DAYS))
    faults = (
        filter_not_null(tickets, "failed_at")
        .select("meter_id", "failed_at", F.explode(day_offsets).alias("days_since"))
        .groupBy(
            "meter_id",
            F.date_add(F.to_date("failed_at"), F.col("days_since")).alias(
                "reading_day"
            ),
        )
        .agg(
            F.bool_or(F.col("days_since") < 0).alias("label"),
            F.bool_or(F.col("days_since") == 0).alias("fault_today"),
            F.bool_or(F.col("days_since") > 0).alias("fault_lately"),
        )
    )
    baseline = F.avg("factor").over(
        day_window(["meter_id", "weekend"], "reading_day", -lookback_days, -1)
    )
    meter_days = (
        group_readings(readings, _METER_DAY_KEY)
        .agg(
            F.avg(
                F.when((power_factor > 0) & (power_factor <= 100), power_factor)
            ).alias("factor")
        )
        .join(faults, _METER_DAY_KEY, "left")
        .fillna(False, "label")
        .withColumn("weekend", clock.is_weekend("reading_day"))
        .withColumn("sag", clamp(baseline - F.col("factor"), -2.0, 5.0))
    )
    features = {
        "weekend": F.col("weekend"),
        "sag_known": F.isnotnull("sag"),
        "sag": F.col("sag"),
        "slight_sag": clamp(F.col("sag"), 0.0, 2.0),
        "earlier_sag": F.avg("sag").over(
            day_window(["meter_id"], "reading_day", -2, -1)
        ),
        "unexplained_shortfall": F.when(
            F.isnull("sag"), clamp(100 - F.col("factor"), 0.0, 25.0)
        ),
        "fault_today": F.col("fault_today"),
        "fault_lately": F.col("fault_lately"),
    }
    return _select_examples(meter_days, features)


def _select_examples(meter_days: DataFrame, features: dict[str, Column]) -> DataFrame:
    feature_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    return meter_days.select(*_METER_DAY_KEY, "label", *feature_cols)


def filter_labeled_before(
    examples: DataFrame, cutoff: date, horizon_days: int = 0
) -> DataFrame:
    """Return the examples whose label was known before ``cutoff``."""
    return examples.filter(F.col("reading_day") < cutoff - timedelta(days=horizon_days))


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on all feature columns.

    Two all-zero examples, one per class, act as a prior, so the model is usable even if the training
    set is empty or has no positive examples.
    """
    feature_names = [
        name for name in examples.columns if name not in (*_METER_DAY_KEY, "label")
    ]
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("outcome"),
        *[F.lit(0.0).alias(name) for name in feature_names],
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(labelCol="outcome", regParam=0.005, tol=1e-4),
    ]
    training_df = examples.select(
        F.col("label").cast("double").alias("outcome"), *feature_names
    )
    return Pipeline(stages=stages).fit(training_df.unionByName(prior))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each meter-day with its ``label`` and the positive-class probability as ``risk``."""
    return model.transform(examples).select(
        *_METER_DAY_KEY, "label", vector_to_array("probability")[1].alias("risk")
    )
