"""Congestion of the whole network at several times ahead, each by a model of its own."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import clip
from roadpulse.operators.features import FEATURES, TARGET

HORIZONS_MIN = (5, 15, 30, 60)


def with_later(features: DataFrame, split: DataFrame, horizon_min: int) -> DataFrame:
    """Each minute's features with the congestion exactly ``horizon_min`` later, null where the table lacks that minute, and the part that minute is in."""
    later = features.select((F.col("minute") - F.expr(f"interval {horizon_min} minutes")).alias("minute"), F.col(TARGET).alias("actual"),
                            F.col("minute").alias("later")).join(split.select(F.col("minute").alias("later"), F.col("split").alias("later_split")), "later")
    return features.join(split, "minute").join(later.drop("later"), "minute", "left")


def fit_outlook(features: DataFrame, split: DataFrame, horizon_min: int) -> PipelineModel:
    """Fits how far congestion moves within the horizon, on pairs of minutes that both lie in the train part."""
    pairs = with_later(features, split, horizon_min).where("later_split = 'train'").withColumn("change", F.col("actual") - F.col(TARGET))
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*FEATURES, TARGET], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="change", predictionCol="moved", regParam=0.01, elasticNetParam=0.0)]).fit(pairs)


def congestion_outlook(features: DataFrame, split: DataFrame, models: dict[int, PipelineModel]) -> DataFrame:
    """One row for each minute and horizon, also where the later minute is unknown."""
    parts = [model.transform(with_later(features, split, horizon)).select(
        "minute", F.lit(horizon).alias("horizon_min"), "split", clip(F.col(TARGET) + F.col("moved"), 0.0, 1.0).alias("predicted"), "actual",
        F.col(TARGET).alias("last_value")) for horizon, model in models.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
