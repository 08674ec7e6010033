"""Evaluate models on held-out data and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.rows import make_reading, readings, values
from wattmill.models import load_shapes, risk
from wattmill.models.demand_forecast import forecast_demand
from wattmill.models.load_type import LOAD_CLASSES, LoadTypeModel
from wattmill.models.unusual_days import detect_unusual_days
from wattmill.operators.selection import filter_timestamped
from wattmill.plans import learning
from wattmill.sources.tables import read_readings

MARCH_DAYS = "(SELECT *, reading_ts::DATE AS reading_day FROM energy_readings WHERE reading_ts >= '2018-03-01') march"


@pytest.fixture
def altered(data_dir, tmp_path):
    """Return a factory that copies the tables, overriding readings and dropping faults from ``cutoff_date`` on."""

    def write_altered_tables(cutoff_date, **replacements):
        output_dir = awkward.write_tables(tmp_path, {})
        replace_sql = ", ".join(
            f"if(reading_ts >= '{cutoff_date}', {expr}, {name}) AS {name}"
            for name, expr in replacements.items()
        )
        with connect(data_dir) as conn:
            altered_readings = conn.sql(
                f"SELECT * REPLACE ({replace_sql}) FROM energy_readings"
            )
            altered_readings.write_parquet(f"{output_dir}/energy_readings.parquet")
            conn.sql(f"FROM fault_log WHERE failed_at < '{cutoff_date}'").write_parquet(
                f"{output_dir}/fault_log.parquet"
            )
        return output_dir

    return write_altered_tables


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_clusters_are_compact_and_centroids_match_cluster_means(spark, data_dir):
    profiles = (
        connect(data_dir)
        .sql("""SELECT meter_id, day, list(kwh ORDER BY hour) FROM (
               SELECT meter_id, reading_ts::DATE AS day, hour(reading_ts) AS hour, avg(usage_kwh) AS kwh
               FROM energy_readings WHERE usage_kwh >= 0 GROUP BY ALL)
           GROUP BY ALL HAVING count(*) = 24 AND sum(kwh) > 0 ORDER BY 1, 2""")
        .fetchall()
    )
    assignments = values(learning.load_profile_clusters(spark, data_dir))
    assert [row[:2] for row in assignments] == [row[:2] for row in profiles]

    points = np.array([np.divide(row[2], sum(row[2])) for row in profiles])
    cluster_ids = np.array([row[2] for row in assignments])
    distances = np.array(
        [
            np.linalg.norm(points - points[cluster_ids == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    assigned_distances = distances[cluster_ids, np.arange(len(points))]
    assert [row[3] for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.75 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("peak_hours", [[3], [3, 9, 9], [3] * 60 + [9, 15, 21]])
def test_rare_load_shapes_get_separate_clusters(spark, peak_hours):
    rows = [
        make_reading(
            datetime(2018, 1, 1, hour),
            2.0 ** (meter % 3) * (1 + (hour == peak_hour)),
            meter_id=meter,
        )
        for meter, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    clusters = load_shapes.cluster_shapes(
        load_shapes.compute_daily_shapes(readings(spark, rows))
    )
    assert set(values(clusters.members, "cluster_id")) == set(
        range(len(set(peak_hours)))
    )
    assert max(values(clusters.members, "distance")) < 1e-12
    assert values(
        clusters.center_table().where("usage_share > 0.05"), "hour"
    ) == sorted(set(peak_hours))


def test_load_type_classifier_beats_baseline_without_label_leakage(
    spark, data_dir, altered
):
    result_df = learning.load_type_classifier(spark, data_dir)
    expected_sql = """SELECT DISTINCT reading_id, load_type FROM energy_readings
                       WHERE reading_ts >= '2018-03-01' OR reading_ts NOT NULL AND load_type IS NULL"""
    assert_matches_sql(result_df.drop("predicted_load_type"), expected_sql, data_dir)
    holdout_pdf = result_df.toPandas().query("load_type in @LOAD_CLASSES")
    accuracy = (holdout_pdf.load_type == holdout_pdf.predicted_load_type).mean()
    assert accuracy >= holdout_pdf.load_type.value_counts(normalize=True).max() + 0.15

    altered_df = learning.load_type_classifier(
        spark, altered("2018-03-01", load_type="'Maximum_Load'")
    )
    assert_same_rows(altered_df.drop("load_type"), result_df.drop("load_type"))


def test_classifier_round_trips_and_handles_missing_data(spark, awkward_dir, tmp_path):
    train_df = filter_timestamped(read_readings(spark, awkward_dir))
    nulls_df = readings(
        spark,
        [
            make_reading(
                "2018-03-01", None, lagging_current_power_factor=None, meter_id=777
            )
        ],
    )
    model = LoadTypeModel.train(train_df)
    model.save(f"{tmp_path}/model")
    predictions_df = LoadTypeModel.load(spark, f"{tmp_path}/model").predict(
        train_df.union(nulls_df)
    )
    assert_same_rows(predictions_df, model.predict(train_df.union(nulls_df)))
    assert set(values(predictions_df, "predicted_load_type")) <= set(LOAD_CLASSES)
    assert (
        values(
            LoadTypeModel.train(nulls_df.limit(0)).predict(nulls_df),
            "predicted_load_type",
        )[0]
        in LOAD_CLASSES
    )


def test_forecast_beats_moving_average_without_leakage(spark, data_dir, altered):
    result_df = learning.daily_demand_forecast(spark, data_dir)
    expected_sql = """
        WITH days AS (SELECT meter_id, reading_ts::DATE AS forecast_day, sum(usage_kwh) AS actual_kwh
                      FROM energy_readings WHERE usage_kwh NOT NULL GROUP BY ALL)
        SELECT * FROM (
            SELECT meter_id, DATE '2018-03-25' + unnest(range(7))::INTEGER AS forecast_day, avg(actual_kwh) AS trend_kwh
            FROM days WHERE days.forecast_day BETWEEN '2018-03-18' AND '2018-03-24' GROUP BY meter_id)
        LEFT JOIN days USING (meter_id, forecast_day)"""
    assert_matches_sql(result_df.drop("forecast_kwh"), expected_sql, data_dir)
    pdf = result_df.toPandas()
    assert (pdf.forecast_kwh - pdf.actual_kwh).abs().sum() <= 0.9 * (
        pdf.trend_kwh - pdf.actual_kwh
    ).abs().sum()

    altered_df = learning.daily_demand_forecast(
        spark, altered("2018-03-25", usage_kwh="1")
    )
    assert_same_rows(altered_df.drop("actual_kwh"), result_df.drop("actual_kwh"))


def test_forecast_uses_meter_reporting_interval(spark):
    hourly_rows = [
        make_reading(datetime(2018, 1, 1) + timedelta(hours=hour), 10.0)
        for hour in range(14 * 24)
    ]
    forecasts_df = forecast_demand(
        readings(spark, hourly_rows), origin=date(2018, 1, 14)
    )
    assert values(forecasts_df, "forecast_kwh") == [240] * 7


def test_forecast_uses_full_history(spark):
    # The meter's only weekend readings are three months before the forecast origin.
    usage_by_day = {datetime(2018, 1, day): 5.0 for day in (6, 7)} | {
        datetime(2018, 4, day): 10.0 for day in range(2, 7)
    }
    forecasts_df = forecast_demand(
        readings(spark, [make_reading(*item) for item in usage_by_day.items()]),
        origin=date(2018, 4, 6),
    )
    assert values(forecasts_df, "forecast_kwh") == [5] * 2 + [10] * 5


def test_forecasts_are_never_null_or_negative(spark, awkward_dir):
    forecasts = values(
        learning.daily_demand_forecast(spark, awkward_dir), "forecast_kwh"
    )
    assert len(forecasts) == 7 and all(0 <= forecast < np.inf for forecast in forecasts)


def test_peak_risk_meets_auc_threshold_without_leakage(spark, data_dir, altered):
    result_df = learning.peak_risk_forecast(spark, data_dir)
    labels_sql = f"""SELECT meter_id, reading_day, count(*) FILTER (usage_kwh > 480) > 0 AS had_peak
                 FROM {MARCH_DAYS} GROUP BY ALL"""
    assert_matches_sql(result_df.drop("peak_risk"), labels_sql, data_dir)
    pdf = result_df.toPandas()
    assert (
        pdf.peak_risk.between(0, 1).all()
        and compute_roc_auc(pdf.had_peak, pdf.peak_risk) >= 0.8
    )

    altered_df = learning.peak_risk_forecast(
        spark, altered("2018-03-10", usage_kwh="900")
    )
    assert_same_rows(
        *[
            df.where("reading_day <= '2018-03-10'").drop("had_peak")
            for df in (altered_df, result_df)
        ]
    )


def test_fault_risk_meets_auc_threshold_without_leakage(spark, data_dir, altered):
    result_df = learning.fault_risk_forecast(spark, data_dir)
    labels_sql = f"""SELECT DISTINCT meter_id, reading_day, EXISTS (
                     FROM fault_log WHERE meter_id = march.meter_id AND failed_at::DATE - reading_day IN (1, 2, 3)
                 ) AS fault_follows FROM {MARCH_DAYS}"""
    assert_matches_sql(result_df.drop("fault_risk"), labels_sql, data_dir)
    pdf = result_df.toPandas()
    assert (
        pdf.fault_risk.between(0, 1).all()
        and compute_roc_auc(pdf.fault_follows, pdf.fault_risk) >= 0.7
    )

    altered_df = learning.fault_risk_forecast(
        spark, altered("2018-03-02", lagging_current_power_factor="50")
    )
    assert_same_rows(
        *[
            df.where("reading_day = '2018-03-01'").drop("fault_follows")
            for df in (altered_df, result_df)
        ]
    )


def test_reloaded_risk_model_matches_original_scores(spark, awkward_dir, tmp_path):
    examples_df = risk.build_peak_examples(read_readings(spark, awkward_dir))
    model = risk.train(examples_df.where("NOT label"))
    model.save(f"{tmp_path}/model")
    assert_same_rows(
        risk.score(PipelineModel.load(f"{tmp_path}/model"), examples_df),
        risk.score(model, examples_df),
    )
    assert all(
        0 < score < 1 for score in values(risk.score(model, examples_df), "risk")
    )


def test_flags_injected_anomalies_but_not_partial_days_or_weekends(spark):
    rng, rows = np.random.default_rng(6), []
    anomalies = {10: (3, 93, 5e-4), 23: (1, 80, 5e-4), 37: (1.25, 93, 3e-4)}
    for day in range(70):
        usage_scale = rng.uniform(0.8, 1.2)
        power_factor = rng.normal(93, 0.5)
        co2_intensity = rng.normal(5e-4, 2e-6)
        usage_scale, power_factor, co2_intensity = anomalies.get(
            day, (usage_scale, power_factor, co2_intensity)
        )
        for hour in range(6 if day == 30 else 24):
            usage = usage_scale * (100 if hour >= 8 and day % 7 < 5 else 20)
            ts = datetime(2018, 1, 1, hour) + timedelta(days=day)
            rows.append(
                make_reading(
                    ts,
                    usage,
                    lagging_current_power_factor=power_factor,
                    co2tco2=usage * co2_intensity,
                )
            )
    flagged_df = detect_unusual_days(readings(spark, rows)).where("is_unusual")
    signals = dict(values(flagged_df, "reading_day", "main_signal"))
    assert list(signals) == [date(2018, 1, 11), date(2018, 1, 24), date(2018, 2, 7)]
    assert signals[date(2018, 1, 24)] == "power_factor"
    assert values(flagged_df, "meter_rank") == [1, 2, 3]


def test_anomaly_scores_are_finite_on_edge_cases(spark, awkward_dir):
    scores_df = learning.unusual_day_detection(spark, awkward_dir)
    meter_days_sql = """SELECT DISTINCT meter_id, reading_ts::DATE AS reading_day
                    FROM energy_readings WHERE reading_ts NOT NULL"""
    assert_matches_sql(
        scores_df.select("meter_id", "reading_day"), meter_days_sql, awkward_dir
    )
    assert np.isfinite(values(scores_df, "anomaly_score")).all()
