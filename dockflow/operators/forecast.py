"""Forecast whether an open station will have no bikes an hour later, from its own history.

The model is a smoothed frequency table, learned entirely with Spark
aggregations:

* **label** - for each deduplicated snapshot at minute ``t``, the station's
  first snapshot at or after ``t + horizon`` (within ``tolerance``) has no
  bikes.  Found by a window over (station, UTC day) that looks ahead; each
  day also gets the next snapshots that its own ones look for, so no window
  holds much more than one station-day;
* **features** - wall-clock hour and a bucket of the current bike count;
* **estimate** - the empty rate of (station, hour, bucket), shrunk toward
  the station's rate for the bucket, which is shrunk toward the rate of the
  bucket over all stations (additive smoothing at each level);
* **evaluation** - snapshots before a time cutoff train the tables; later
  ones are held out and scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.session import saved

HORIZON_MINUTES = 60
TOLERANCE_MINUTES = 15
SHRINK = 5.0
TRAIN_SHARE = 0.75


def bike_bucket(bikes: Column) -> Column:
    """Coarse bike-count classes: 0, 1, 2, 3-5, 6-10, over 10."""
    return (F.when(bikes <= 0, 0).when(bikes == 1, 1).when(bikes == 2, 2).when(bikes <= 5, 3)
            .when(bikes <= 10, 4).otherwise(5)).cast("int")


def empty_later_labels(dedup: DataFrame, horizon: int = HORIZON_MINUTES,
                       tolerance: int = TOLERANCE_MINUTES) -> DataFrame:
    """Each snapshot with ``empty_later``: no bikes at the first snapshot >= t + horizon (null if none in time)."""
    minute = 60 * 1_000_000
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(horizon + tolerance), F.lit(0))
    own_day = F.to_date("minute_utc")
    # Just after midnight, also what snapshots late on the day before look for.
    seen = dedup.withColumn("from_day", F.explode(F.sequence(F.to_date(F.col("minute_utc") - reach), own_day)))
    ahead = (Window.partitionBy("station_id", "from_day").orderBy(F.unix_micros("minute_utc"))
             .rangeBetween(horizon * minute, (horizon + tolerance) * minute))
    return (seen.withColumn("empty_later", F.first(F.col("bikes") == 0).over(ahead))
            .where(F.col("from_day") == own_day).drop("from_day"))


def forecast_empty(dedup: DataFrame, horizon: int = HORIZON_MINUTES, train_share: float = TRAIN_SHARE,
                   shrink: float = SHRINK) -> DataFrame:
    """Per open deduplicated snapshot: the forecast probability of no bikes ``horizon`` minutes later.

    Columns: station_id, minute_utc, bikes, local_hour, p_empty_later,
    predicted_empty, empty_later (the observed label, null when unknown)
    and is_holdout (after the training cutoff).
    """
    # The labelled rows feed the cutoff, the model and the scores: written
    # once to the checkpoint folder so they are computed once.
    labelled = empty_later_labels(dedup, horizon).where(classify.is_active(F.col("status"))).select(
        "station_id", "minute_utc", "bikes", F.hour("ts").alias("local_hour"),
        bike_bucket(F.col("bikes")).alias("bucket"), F.col("empty_later").cast("int").alias("y"))
    labelled = saved(labelled, "forecast-labels")
    span = labelled.agg(F.min(F.unix_micros("minute_utc")).alias("lo"), F.max(F.unix_micros("minute_utc")).alias("hi"))
    cutoff = span.select((F.col("lo") + (F.col("hi") - F.col("lo")) * F.lit(train_share)).cast("bigint")).scalar()
    # A label looks ahead; those that look past the cutoff don't train.
    known_by = F.unix_micros("minute_utc") + (horizon + TOLERANCE_MINUTES) * 60 * 1_000_000
    # The small saved table has a known size, so Spark needn't shuffle the snapshots to join it.
    model = saved(_model(labelled.withColumn("y", F.when(known_by <= cutoff, F.col("y"))), shrink), "forecast-model")
    return labelled.join(model, ["station_id", "local_hour", "bucket"]).select(
        "station_id", "minute_utc", "bikes", "local_hour", "p_empty_later",
        (F.col("p_empty_later") >= 0.5).alias("predicted_empty"), F.col("y").cast("boolean").alias("empty_later"),
        (F.unix_micros("minute_utc") > cutoff).alias("is_holdout"))


def _model(rows: DataFrame, shrink: float) -> DataFrame:
    """``p_empty_later`` for each station, hour and bucket of the rows, learned from those whose label ``y`` isn't null."""
    def counts(level: str) -> list[Column]:
        return [F.sum(c).over(Window.partitionBy(*keys[level])).alias(f"{level}_{c}") for c in ("pos", "n")]

    keys = {"bucket": ["bucket"], "station": ["station_id", "bucket"]}
    by_hour = rows.groupBy("station_id", "local_hour", "bucket").agg(
        F.coalesce(F.sum("y"), F.lit(0)).alias("pos"), F.count("y").alias("n"))
    p0 = (F.col("bucket_pos") + 1.0) / (F.col("bucket_n") + 2.0)
    p1 = (F.col("station_pos") + F.lit(shrink) * p0) / (F.col("station_n") + shrink)
    p2 = (F.col("pos") + F.lit(shrink) * p1) / (F.col("n") + shrink)
    return by_hour.select("*", *counts("bucket"), *counts("station")).select(
        "station_id", "local_hour", "bucket", p2.alias("p_empty_later"))


def holdout_scores(forecast: DataFrame) -> DataFrame:
    """Held-out rows with a known label: count, accuracy, and the accuracy of always predicting the majority."""
    held = forecast.where(F.col("is_holdout") & F.col("empty_later").isNotNull())
    return held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_empty") == F.col("empty_later")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("empty_later").cast("double")), F.avg((~F.col("empty_later")).cast("double")))
        .alias("majority_accuracy"),
        F.avg(F.pow(F.col("p_empty_later") - F.col("empty_later").cast("double"), 2)).alias("brier"),
    )
