"""Classify a reading's load type from its measurements."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.functions import clock
from wattmill.functions.numbers import clamp
from wattmill.workspace import materialize

LOAD_CLASSES = ("Light_Load", "Medium_Load", "Maximum_Load")

_MISSING_VALUE = -99.0
_CELL_FILES = 4


@dataclass(frozen=True)
class LoadTypeModel:
    """Decision tree classifier on features centered on the per-meter baselines in ``profiles``.

    Load levels vary between meters, so absolute usage is a poor predictor. For meters without a
    profile, the tree falls back to the power factor and time features.
    """

    profiles: DataFrame
    tree: DecisionTreeClassificationModel

    @classmethod
    def train(cls, readings: DataFrame) -> LoadTypeModel:
        """Train on timestamped ``readings``, using only those whose load type is in ``LOAD_CLASSES``.

        Features are discretized and the tree is fitted on weighted bin combinations, which bounds the
        training set size. Each reading is also counted once as if its meter had no profile.
        """
        labeled_readings = readings.filter(F.col("load_type").isin(*LOAD_CLASSES))
        profiles = materialize(
            labeled_readings.groupBy("meter_id", "load_type")
            .agg(
                F.avg(_log_usage()).alias("usage"),
                F.avg("lagging_current_power_factor").alias("factor"),
            )
            .groupBy("meter_id")
            .agg(
                F.avg("usage").alias("middle_usage"),
                F.avg("factor").alias("middle_factor"),
            )
        )
        label = (
            F.array_position(F.lit(list(LOAD_CLASSES)), F.col("load_type")) - 1
        ).alias("label")
        bins = (
            join_lookup(labeled_readings, profiles, ["meter_id"])
            .withColumn("known", F.explode(F.lit([True, False])))
            .groupBy(label, *_discretize_features())
            .agg(F.count("*").cast("double").alias("weight"))
        )
        classes = readings.sparkSession.range(len(LOAD_CLASSES), numPartitions=1)
        prior = classes.selectExpr("id AS label", "1e-3D AS weight")
        examples = bins.unionByName(prior, allowMissingColumns=True).fillna(
            _MISSING_VALUE
        )
        # MLlib samples split points by row position, so fixed partitioning and ordering make training deterministic.
        examples = materialize(
            examples.repartition(_CELL_FILES, *bins.columns).sortWithinPartitions(
                *bins.columns
            )
        )
        features = array_to_vector(F.array(*bins.drop("label", "weight").columns))
        tree = DecisionTreeClassifier(
            maxDepth=9, maxBins=64, weightCol="weight", minInstancesPerNode=5, seed=1
        )
        return cls(profiles, tree.fit(examples.withColumn("features", features)))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_load_type`` to ``readings``. A class is assigned even if all measurements are null."""
        features_df = (
            join_lookup(readings, self.profiles, ["meter_id"], "left")
            .withColumn("known", F.isnotnull("middle_usage"))
            .withColumn("features", array_to_vector(F.array(*_discretize_features())))
        )
        predicted_class = F.lit(list(LOAD_CLASSES))[F.col("prediction").cast("int")]
        return self.tree.transform(features_df).select(
            *readings.columns, predicted_class.alias("predicted_load_type")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.profiles.write.parquet(f"{path}/profiles")
        self.tree.save(f"{path}/tree")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LoadTypeModel:
        return cls(
            spark.read.parquet(f"{path}/profiles"),
            DecisionTreeClassificationModel.load(f"{path}/tree"),
        )


def _log_usage() -> Column:
    return F.when(F.col("usage_kwh") > 0, F.log("usage_kwh"))


def _discretize_features() -> list[Column]:
    power_factor = F.col("lagging_current_power_factor")
    has_profile = F.col("known")
    features = {
        "usage_offset": F.when(
            has_profile, clamp((_log_usage() - F.col("middle_usage")) * 10, -25.0, 25.0)
        ),
        "factor_offset": F.when(
            has_profile, clamp(power_factor - F.col("middle_factor"), -10.0, 10.0)
        ),
        "factor": F.when(~has_profile, clamp(power_factor, 70.0, 100.0)),
        "hour": F.hour("reading_ts"),
        "weekend": clock.is_weekend("reading_ts").cast("int"),
    }
    return [
        F.coalesce(F.rint(value), F.lit(_MISSING_VALUE)).alias(name)
        for name, value in features.items()
    ]
