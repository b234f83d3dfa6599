"""Learned views of the history: short-term availability forecasts and
station usage types.

Features come from DataFrame aggregations; the forecast is fitted by least
squares in one aggregation and the clusters by Spark ML KMeans. Training
data grows linearly with the history and never leaves the cluster.

Forecast model, per horizon ``h`` hours: the station's typical free bikes at
the target's (weekday/weekend, hour) plus a learned share of the station's
current deviation from its own typical level at the issue time::

    predicted = profile(target) + b_h * (now - profile(now)) + a_h

``b_h`` and ``a_h`` come from a least-squares fit over every station and
every poll of the training history (pairs of a poll and the poll ``h`` hours
later, matched by an equi-join on the target slot).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.clock import slot_start
from dockwise.functions.measures import is_weekend
from dockwise.session import checkpoint_root

DEFAULT_HORIZONS = (1, 2, 3, 6)
_HOUR_US = 3_600_000_000


def station_slots(readings: DataFrame) -> DataFrame:
    """Mean free bikes per station and 30-minute poll slot (repeats collapse)."""
    return (readings.groupBy("city", "station_id", slot_start("ingestion_timestamp").alias("slot"))
            .agg(F.avg("free_bikes").alias("v")))


def _profile_key(ts: str) -> list:
    return [is_weekend(F.to_date(ts)).alias("weekend"), F.hour(ts).alias("hour")]


def station_profiles(slots: DataFrame) -> DataFrame:
    """Typical free bikes per station, weekday/weekend and hour."""
    return (slots.select("city", "station_id", *_profile_key("slot"), "v")
            .groupBy("city", "station_id", "weekend", "hour").agg(F.avg("v").alias("profile")))


def _with_profile(df: DataFrame, profiles: DataFrame, ts: str, name: str) -> DataFrame:
    p = profiles.withColumnRenamed("profile", name)
    keyed = df.select("*", is_weekend(F.to_date(ts)).alias("weekend"), F.hour(ts).alias("hour"))
    return keyed.join(p, ["city", "station_id", "weekend", "hour"], "left").drop("weekend", "hour")


def training_pairs(slots: DataFrame, profiles: DataFrame, horizon_hours: int) -> DataFrame:
    """Pairs (poll, poll ``h`` hours later) of each station with features."""
    base = slots.select("city", "station_id", F.col("slot").alias("t"), F.col("v").alias("now"))
    target = slots.select("city", "station_id", F.col("slot").alias("target"), F.col("v").alias("label"))
    base = base.withColumn("target", F.timestamp_micros(
        F.unix_micros("t") + F.lit(horizon_hours * _HOUR_US)))
    pairs = base.join(target, ["city", "station_id", "target"])
    pairs = _with_profile(pairs, profiles, "t", "profile_now")
    pairs = _with_profile(pairs, profiles, "target", "profile_target")
    return pairs.where(F.col("profile_now").isNotNull() & F.col("profile_target").isNotNull()).select(
        "city", "station_id", "t", "target", "label", "profile_target",
        (F.col("now") - F.col("profile_now")).alias("anomaly"))


def all_pairs(slots: DataFrame, profiles: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Training pairs of every horizon, tagged with ``horizon_hours``."""
    parts = [training_pairs(slots, profiles, h).withColumn("horizon_hours", F.lit(int(h)))
             for h in horizons]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_features(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Slot values and station profiles, checkpointed once (reliable
    checkpoint) because fitting, scoring and evaluation all reuse them."""
    checkpoint_root(readings.sparkSession)
    slots = station_slots(readings).checkpoint(eager=True)
    profiles = station_profiles(slots).checkpoint(eager=True)
    return slots, profiles


def fit_coefficients(pairs: DataFrame) -> dict[int, tuple[float, float]]:
    """Ordinary least squares of ``label - profile_target`` on ``anomaly``,
    per horizon, in one aggregation: slope = cov / var, intercept from means."""
    stats = (pairs.withColumn("residual", F.col("label") - F.col("profile_target"))
             .groupBy("horizon_hours")
             .agg(F.covar_pop("anomaly", "residual").alias("cov"),
                  F.var_pop("anomaly").alias("var"),
                  F.avg("anomaly").alias("mx"), F.avg("residual").alias("my")))
    out: dict[int, tuple[float, float]] = {}
    for r in stats.collect():
        slope = (r["cov"] / r["var"]) if r["var"] else 0.0
        out[int(r["horizon_hours"])] = (float(slope), float(r["my"] - slope * r["mx"]))
    return out


def fit_forecast(readings: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
                 ) -> tuple[DataFrame, DataFrame, dict[int, tuple[float, float]]]:
    """Features and per-horizon coefficients ``{h: (anomaly weight, intercept)}``."""
    slots, profiles = forecast_features(readings)
    coefficients = fit_coefficients(all_pairs(slots, profiles, horizons))
    for h in horizons:
        coefficients.setdefault(int(h), (0.0, 0.0))
    return slots, profiles, coefficients


def _predict(frame: DataFrame, coefficients: dict[int, tuple[float, float]]) -> DataFrame:
    weight = F.lit(0.0)
    bias = F.lit(0.0)
    for h, (b, a) in coefficients.items():
        weight = F.when(F.col("horizon_hours") == h, F.lit(b)).otherwise(weight)
        bias = F.when(F.col("horizon_hours") == h, F.lit(a)).otherwise(bias)
    return frame.withColumn(
        "predicted_free_bikes",
        F.greatest(F.lit(0.0), F.col("profile_target") + weight * F.col("anomaly") + bias))


def availability_forecast(readings: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
                          ) -> DataFrame:
    """Predicted free bikes for each station ``h`` hours after its latest poll."""
    slots, profiles, coefficients = fit_forecast(readings, horizons)
    w = Window.partitionBy("city", "station_id")
    latest = (slots.withColumn("_last", F.max("slot").over(w)).where(F.col("slot") == F.col("_last"))
              .select("city", "station_id", F.col("slot").alias("issued_at"), F.col("v").alias("now")))
    issued = _with_profile(latest, profiles, "issued_at", "profile_now")
    hz = F.array(*[F.lit(int(h)) for h in horizons])
    frame = issued.select("*", F.explode(hz).alias("horizon_hours")).withColumn(
        "target_time", F.timestamp_micros(F.unix_micros("issued_at")
                                          + F.col("horizon_hours").cast("long") * F.lit(_HOUR_US)))
    frame = _with_profile(frame, profiles, "target_time", "profile_target")
    frame = frame.withColumn("anomaly", F.col("now") - F.coalesce(F.col("profile_now"), F.col("now")))
    frame = frame.withColumn("profile_target", F.coalesce(F.col("profile_target"), F.col("now")))
    return _predict(frame, coefficients).select(
        "city", "station_id", "issued_at", "horizon_hours", "target_time",
        F.col("now").alias("current_free_bikes"), "predicted_free_bikes")


def evaluate_forecast(readings: DataFrame, cutoff: dt.datetime,
                      horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Held-out accuracy: fit on polls before ``cutoff``, score pairs issued
    after it. Mean absolute error of the model against two baselines: the
    current value carried forward, and the profile alone."""
    train = readings.where(F.col("ingestion_timestamp") < F.lit(cutoff))
    _, profiles, coefficients = fit_forecast(train, horizons)
    slots = station_slots(readings)
    held_out = all_pairs(slots, profiles, horizons).where(F.col("t") >= F.lit(cutoff))
    scored = _predict(held_out, coefficients)
    now = F.col("profile_target") + F.col("anomaly")
    return scored.groupBy("horizon_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("predicted_free_bikes") - F.col("label"))).alias("mae_model"),
        F.avg(F.abs(now - F.col("label"))).alias("mae_persistence"),
        F.avg(F.abs(F.col("profile_target") - F.col("label"))).alias("mae_profile"))


# ---------------------------------------------------------------------------
# Usage clusters.
# ---------------------------------------------------------------------------

HOURS = list(range(24))


def weekday_rate_profiles(readings: DataFrame) -> DataFrame:
    """Per station: the weekday availability rate by hour, centred on the
    station's own mean (shape, not level); hours without data take the mean."""
    total = F.col("free_bikes") + F.col("empty_slots")
    rows = (readings.where(~is_weekend("date") & (total > 0))
            .select("city", "station_id", F.hour("ingestion_timestamp").alias("h"),
                    (F.col("free_bikes") / total).alias("r")))
    wide = rows.groupBy("city", "station_id").pivot("h", HOURS).agg(F.avg("r"))
    cols = [F.col(str(h)) for h in HOURS]
    mean = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0)) / \
        sum((c.isNotNull().cast("double") for c in cols), F.lit(0.0))
    wide = wide.withColumn("_mean", mean)
    return wide.select("city", "station_id", *[
        (F.coalesce(F.col(str(h)), F.col("_mean")) - F.col("_mean")).alias(f"h{h:02d}") for h in HOURS])


def _daytime_shift(prefix: str = "h") -> F.Column:
    """Centred availability in the working day (10-15) minus the night (0-5):
    negative where bikes leave in the morning, positive where they arrive."""
    day = sum((F.col(f"{prefix}{h:02d}") for h in range(10, 16)), F.lit(0.0)) / 6.0
    night = sum((F.col(f"{prefix}{h:02d}") for h in range(0, 6)), F.lit(0.0)) / 6.0
    return day - night


def station_usage_clusters(readings: DataFrame, k: int = 3, seed: int = 7,
                           balance_band: float = 0.05) -> DataFrame:
    """Cluster stations by weekday availability shape (KMeans on 24 centred
    hourly rates) and name each cluster by its centroid's daytime shift:
    bikes leaving in the morning -> 'commuter_origin', bikes arriving ->
    'commuter_destination', little shift -> 'leisure'."""
    profiles = weekday_rate_profiles(readings)
    feats = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features")
    data = feats.transform(profiles)
    n = data.limit(k).count()
    if n == 0:
        return profiles.select("city", "station_id", F.lit(0).alias("cluster"),
                               F.lit("leisure").alias("usage_type"),
                               F.lit(0.0).alias("daytime_shift")).limit(0)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    spark = readings.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    centres = centres.select("cluster", *[F.col("centre")[h].alias(f"c{h:02d}") for h in HOURS])
    centres = centres.withColumn("_shift", _daytime_shift("c"))
    usage = (F.when(F.col("_shift") <= -balance_band, "commuter_origin")
             .when(F.col("_shift") >= balance_band, "commuter_destination").otherwise("leisure"))
    named = centres.select("cluster", usage.alias("usage_type"))
    return (model.transform(data).join(F.broadcast(named), "cluster")
            .select("city", "station_id", "cluster", "usage_type",
                    _daytime_shift().alias("daytime_shift")))


__all__ = ["availability_forecast", "evaluate_forecast", "station_usage_clusters",
           "weekday_rate_profiles"]
