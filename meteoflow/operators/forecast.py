"""Next-hour temperature forecast learned from the serving table with Spark ML.

Readings are reduced to one mean per (place, wall-clock hour). A training pair joins an
hour to the next hour of the same place (an equi-join on hour + 1, no window), and each
pair carries the place's usual temperature for both hours of day. A linear regression over

    temperature now, usual temperature of the next hour of day, usual change into it

learns how much of the current anomaly persists into the next hour. Forecasts start from
each place's latest hour.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import hour_of

FEATURES = ["temp_now", "usual_next", "usual_change"]


def hourly_means(serving: DataFrame) -> DataFrame:
    """location, hour, hod, temp: mean non-null temperature per place and wall-clock hour."""
    rows = serving.where(F.col("temperature_c").isNotNull())
    return rows.groupBy("location", hour_of(F.col("localtime")).alias("hour")).agg(
        F.avg("temperature_c").alias("temp")
    ).withColumn("hod", F.hour("hour"))


def usual_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    """location, hod, usual: a place's mean hourly temperature for each hour of day."""
    return hourly.groupBy("location", "hod").agg(F.avg("temp").alias("usual"))


def with_features(hourly: DataFrame, usual: DataFrame) -> DataFrame:
    """Hourly rows with the features of a forecast for the following hour."""
    now = usual.select("location", "hod", F.col("usual").alias("usual_now"))
    nxt = usual.select("location", F.col("hod").alias("next_hod"), F.col("usual").alias("usual_next"))
    rows = hourly.withColumn("next_hod", (F.col("hod") + 1) % 24)
    feats = rows.join(now, ["location", "hod"], "left").join(nxt, ["location", "next_hod"], "left")
    return feats.select(
        "location", "hour", F.col("temp").alias("temp_now"),
        F.coalesce("usual_next", "temp").alias("usual_next"),
        (F.coalesce("usual_next", "temp") - F.coalesce("usual_now", "temp")).alias("usual_change"),
    )


def training_pairs(serving: DataFrame) -> DataFrame:
    """Feature rows of each hour with `label`, the mean temperature of the same place one hour later."""
    hourly = hourly_means(serving)
    feats = with_features(hourly, usual_by_hour_of_day(hourly))
    later = hourly.select(
        "location", F.timestamp_add("HOUR", F.lit(-1), F.col("hour")).alias("hour"), F.col("temp").alias("label")
    )
    return feats.join(later, ["location", "hour"])


def fit_next_hour_model(pairs: DataFrame, reg: float = 0.0) -> PipelineModel:
    """Linear regression of the next hour's temperature on the features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg)
    return Pipeline(stages=[assembler, lr]).fit(pairs)


def forecast_next_hour(serving: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Per place: its latest hour, that hour's mean and the forecast for the hour after.

    Trains on all stored pairs unless a fitted `model` is given.
    """
    hourly = hourly_means(serving)
    feats = with_features(hourly, usual_by_hour_of_day(hourly))
    if model is None:
        model = fit_next_hour_model(training_pairs(serving))
    latest = feats.groupBy("location").agg(F.max("hour").alias("hour")).join(feats, ["location", "hour"])
    scored = model.transform(latest)
    return scored.select(
        "location", F.col("hour").alias("base_hour"), F.col("temp_now").alias("base_c"),
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("forecast_hour"),
        F.col("prediction").alias("forecast_c"),
    )
