"""Analyses of readings that keep their network: service levels and how well
availability can be forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.clock import SLOT_MINUTES, slot_start
from dockwise.operators.history import station_flow_estimate
from dockwise.operators.spatial import nearby_pairs, station_positions
from dockwise.session import checkpoint_root
from dockwise.sources.catalogue import load_catalogue

STATION = ["network_id", "station_id"]
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000

#: Earlier weeks that a forecast averages, the last one included.
WEEKS_BACK = 3


def latest_networks(snapshots: DataFrame) -> DataFrame:
    """Name and companies of each network in the latest accepted catalogue."""
    networks = load_catalogue(snapshots)
    latest = networks.agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_latest"))
    return (networks.join(latest, F.struct("fetched_at", "snapshot_id") == F.col("_latest"))
            .select("network_id", F.col("name").alias("network_name"), "company").dropDuplicates(["network_id"]))


def network_service_levels(readings: DataFrame, snapshots: DataFrame, max_minutes: int = 30) -> DataFrame:
    """Weekly share of station time without a bike and without a free dock.

    A station's instant lasts until its next one, at most ``max_minutes``.
    Repeated rows collapse to one row per instant before the window."""
    instants = readings.groupBy(*STATION, "ingestion_timestamp").agg(
        (F.max("free_bikes") <= 0).alias("_no_bike"), (F.max("empty_slots") <= 0).alias("_no_dock"))
    following = F.lead("ingestion_timestamp").over(Window.partitionBy(*STATION).orderBy("ingestion_timestamp"))
    most = max_minutes * 60_000_000
    lasts = F.coalesce(F.least(F.unix_micros(following) - F.unix_micros("ingestion_timestamp"), F.lit(most)), F.lit(most))
    timed = instants.withColumn("_us", lasts.cast("long"))

    def share(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("_us"))), F.lit(0)) / F.sum("_us")

    weekly = timed.groupBy("network_id", F.to_date(F.date_trunc("week", "ingestion_timestamp")).alias("week_start")).agg(
        (F.sum("_us") / 3_600_000_000).alias("station_hours"),
        share("_no_bike").alias("share_without_bikes"), share("_no_dock").alias("share_without_docks"))
    return weekly.join(latest_networks(snapshots), "network_id", "left").select(
        "network_id", "week_start", "network_name", "company", "station_hours",
        "share_without_bikes", "share_without_docks")


def slot_levels(readings: DataFrame) -> DataFrame:
    """Each station's level (largest free bikes) per half-hour slot."""
    return readings.groupBy(*STATION, slot_start("ingestion_timestamp", SLOT_MINUTES).alias("slot")).agg(
        F.max("free_bikes").alias("level")).where(F.col("level").isNotNull() & F.col("slot").isNotNull())


def forecast_backtest(readings: DataFrame, days: int = 7) -> DataFrame:
    """Forecast error per network and day over the last ``days`` days, against
    repeating last week.

    A slot is forecast as the mean level of the same slot in up to
    ``WEEKS_BACK`` earlier weeks, all of them before the day begins."""
    last = F.to_date(F.lit(readings.agg(F.max("ingestion_timestamp").alias("m")).first()["m"]).cast("timestamp"))
    levels = slot_levels(readings.where(F.col("ingestion_timestamp") >= F.date_sub(last, days + 7 * WEEKS_BACK)))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(WEEKS_BACK))).alias("_weeks")
    later = F.timestamp_micros(F.unix_micros("slot") + F.col("_weeks").cast("long") * WEEK_MICROS)
    past = (levels.select(*STATION, "slot", "level", ahead)
            .select(*STATION, later.alias("slot"), "level", "_weeks")
            .groupBy(*STATION, "slot").agg(F.avg("level").alias("_forecast"),
                                           F.max(F.when(F.col("_weeks") == 1, F.col("level"))).alias("_naive")))
    tested = levels.where(F.to_date("slot") > F.date_sub(last, days))
    return (tested.join(past, [*STATION, "slot"]).where(F.col("_naive").isNotNull())
            .groupBy("network_id", F.to_date("slot").alias("date"))
            .agg(F.count("*").alias("cases"), F.avg(F.abs(F.col("level") - F.col("_naive"))).alias("naive_mae"),
                 F.avg(F.abs(F.col("level") - F.col("_forecast"))).alias("model_mae")))


def station_forecast(readings: DataFrame, target: dt.datetime) -> DataFrame:
    """Free bikes expected at one instant, by the model that
    :func:`forecast_backtest` measures. Only the slots it averages are read."""
    week, slot = dt.timedelta(weeks=1), dt.timedelta(minutes=SLOT_MINUTES)
    start = target - (target - dt.datetime(1970, 1, 1, tzinfo=target.tzinfo)) % slot
    polled = F.col("ingestion_timestamp")
    used = F.lit(False)
    for weeks in range(1, WEEKS_BACK + 1):
        used = used | ((polled >= F.lit(start - weeks * week)) & (polled < F.lit(start - weeks * week + slot)))
    return slot_levels(readings.where(used)).groupBy(*STATION).agg(F.avg("level").alias("forecast"))


def neighbours(readings: DataFrame, radius_m: float, same_network: bool) -> DataFrame:
    """(a, b, distance_m): pairs ``a < b`` of stations near each other, each a
    struct of network and station id."""
    own = readings.drop("city").withColumnRenamed("network_id", "city")
    station = F.struct(F.col("city").alias("network_id"), "station_id")
    positions = station_positions(own).select((F.col("city") if same_network else F.lit("")).alias("city"),
                                              station.alias("station_id"), "latitude", "longitude")
    return nearby_pairs(positions, radius_m).select(
        F.col("station_id_a").alias("a"), F.col("station_id_b").alias("b"), "distance_m")


def share_out(pairs: DataFrame) -> DataFrame:
    """``pairs`` (giver, taker, distance_m, from_bikes, to_docks) with
    ``bikes_to_move``: whole bikes, so that no station gives or takes more than
    it can and no pair could move one more.

    In each round every giver offers all it has left to its nearest taker with
    room, and takers accept the nearest offers first. Then the giver has no bike
    left or that taker no room, so there are at most as many rounds as a giver
    has neighbours. Rounds are checkpointed to the session's reliable folder."""
    checkpoint_root(pairs.sparkSession)
    by_giver, by_taker = Window.partitionBy("giver"), Window.partitionBy("taker")
    moved = F.col("bikes_to_move")
    state = pairs.withColumn("bikes_to_move", F.lit(0).cast("long"))
    while True:
        state = (state.withColumn("_has", F.floor("from_bikes") - F.sum(moved).over(by_giver))
                 .withColumn("_room", F.floor("to_docks") - F.sum(moved).over(by_taker))
                 .withColumn("_open", (F.col("_has") > 0) & (F.col("_room") > 0)).checkpoint())
        if state.where("_open").isEmpty():
            return state.drop("_has", "_room", "_open")
        nearest = F.row_number().over(by_giver.orderBy(F.desc("_open"), "distance_m", "taker")) == 1
        offered = state.withColumn("_offer", F.when(nearest & F.col("_open"), F.col("_has")).otherwise(0))
        before = F.sum("_offer").over(by_taker.orderBy("distance_m", "giver")) - F.col("_offer")
        accepted = F.greatest(F.lit(0), F.least("_offer", F.col("_room") - before))
        state = offered.withColumn("bikes_to_move", (moved + accepted).cast("long")).drop("_has", "_room", "_open", "_offer")


def rebalancing_moves(readings: DataFrame, horizon_hours: float = 10, radius_m: float = 300.0) -> DataFrame:
    """Bike moves from stations forecast full to near ones of their network
    forecast empty. Stations without a forecast or capacity take no part."""
    latest = readings.agg(F.max("ingestion_timestamp").alias("m")).first()["m"]
    target = (latest or dt.datetime(1970, 1, 1)) + dt.timedelta(hours=horizon_hours)
    capacity = readings.groupBy(*STATION).agg(F.max(F.struct(
        "ingestion_timestamp", F.coalesce("slots", F.col("free_bikes") + F.col("empty_slots")).alias("capacity"))).alias("_c"))
    bikes = F.greatest(F.lit(0.0), F.least("forecast", F.col("_c.capacity").cast("double")))
    expected = (station_forecast(readings, target).join(capacity, STATION).where(F.col("_c.capacity") > 0)
                .select(F.struct(*STATION).alias("station"), bikes.alias("bikes"), (F.col("_c.capacity") - bikes).alias("docks")))
    near = neighbours(readings, radius_m, same_network=True)
    both_ways = near.select(F.col("a").alias("giver"), F.col("b").alias("taker"), "distance_m").unionByName(
        near.select(F.col("b").alias("giver"), F.col("a").alias("taker"), "distance_m"))
    full = expected.where("docks < 1").select(F.col("station").alias("giver"), F.col("bikes").alias("from_bikes"))
    empty = expected.where("bikes < 1").select(F.col("station").alias("taker"), F.col("docks").alias("to_docks"))
    return share_out(both_ways.join(full, "giver").join(empty, "taker")).select(
        "giver.network_id", F.col("giver.station_id").alias("from_station_id"),
        F.col("taker.station_id").alias("to_station_id"), "distance_m", F.lit(target).cast("timestamp").alias("target_at"),
        "from_bikes", "to_docks", "bikes_to_move")


def usage_changes(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """The day on which each station's daily use shifted most.

    All splits of a station's days are judged from running sums of its use and
    of its squares, one row per station and day."""
    own = readings.drop("city").withColumnRenamed("network_id", "city")
    use = station_flow_estimate(own).select(F.col("city").alias("network_id"), "station_id", "date",
                                            F.col("bikes_taken").alias("use"))
    station = Window.partitionBy(*STATION)
    earlier = station.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n, total, squares = F.count("use").over(station), F.sum("use").over(station), F.sum(F.col("use") * F.col("use")).over(station)
    split = use.select(*STATION, "date", n.alias("n"), total.alias("total"), squares.alias("squares"),
                       F.count("use").over(earlier).alias("days_before"), F.sum("use").over(earlier).alias("sum_before"))
    after, sum_after = F.col("n") - F.col("days_before"), F.col("total") - F.col("sum_before")
    judged = (split.where((F.col("days_before") >= min_days) & (after >= min_days) & (F.col("n") * F.col("squares") > F.col("total") * F.col("total")))
              .withColumn("undivided", F.col("squares") - F.col("total") * F.col("total") / F.col("n"))
              .withColumn("error", F.col("squares") - F.col("sum_before") * F.col("sum_before") / F.col("days_before")
                          - sum_after * sum_after / after))
    good = judged.withColumn("_least", F.min("error").over(station)).where(
        F.col("error") - F.col("_least") < F.col("undivided") * 1e-9)
    first = good.groupBy(*STATION).agg(F.min(F.struct(
        F.col("date").alias("changed_on"), "days_before", after.alias("days_after"),
        (F.col("sum_before") / F.col("days_before")).alias("use_before"), (sum_after / after).alias("use_after"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("error") / F.col("undivided"))).alias("explained"))).alias("_s"))
    return first.select(*STATION, "_s.*")


def stocked_slots(readings: DataFrame) -> DataFrame:
    """(station, slots): one row per station with its half-hour slots as bits.

    ``slots`` maps each run of 64 slots to the ones in which the station was
    ``seen`` and those in which it had a bike (``stocked``)."""
    number = F.unix_micros(slot_start("ingestion_timestamp", SLOT_MINUTES)) / F.lit(SLOT_MINUTES * 60_000_000)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))
    runs = (readings.where(F.col("free_bikes").isNotNull() & F.col("ingestion_timestamp").isNotNull())
            .groupBy(F.struct(*STATION).alias("station"), F.floor(number / 64).alias("run"))
            .agg(F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("free_bikes") > 0, bit).otherwise(0)).alias("stocked")))
    return runs.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("run", F.struct("seen", "stocked")))).alias("slots"))


def _common_slots(a: Column, b: Column) -> Column:
    """How many slots two stations share, and in how many of these either or both are empty."""
    def split(_run: Column, x: Column, y: Column) -> Column:
        both = F.coalesce(x["seen"].bitwiseAND(y["seen"]), F.lit(0).cast("long"))
        no_a, no_b = (F.coalesce(F.bitwise_not(z["stocked"]), F.lit(0).cast("long")) for z in (x, y))
        return F.struct(both.alias("slots"), both.bitwiseAND(no_a).alias("empty_a"), both.bitwiseAND(no_b).alias("empty_b"),
                        both.bitwiseAND(no_a).bitwiseAND(no_b).alias("empty_both"))

    names = ["slots", "empty_a", "empty_b", "empty_both"]
    return F.aggregate(F.map_values(F.map_zip_with(a, b, split)), F.struct(*[F.lit(0).cast("long").alias(n) for n in names]),
                       lambda total, run: F.struct(*[(total[n] + F.bit_count(run[n])).alias(n) for n in names]))


def stations_empty_together(readings: DataFrame, radius_m: float = 300.0) -> DataFrame:
    """How often near stations are out of bikes at the same time, by half-hour
    slot. A pair meets the slots of each of its stations as one row of bits."""
    slots = stocked_slots(readings)
    a, b = (slots.select(F.col("station").alias(x), F.col("slots").alias(f"slots_{x}")) for x in "ab")
    counted = (neighbours(readings, radius_m, same_network=False).join(a, "a").join(b, "b")
               .select("a", "b", "distance_m", _common_slots(F.col("slots_a"), F.col("slots_b")).alias("common"))
               .select("a", "b", "distance_m", "common.*").where("slots > 0"))
    by_chance = F.col("empty_a").cast("double") * F.col("empty_b")
    return counted.select(
        F.col("a.network_id").alias("network_id_a"), F.col("a.station_id").alias("station_id_a"),
        F.col("b.network_id").alias("network_id_b"), F.col("b.station_id").alias("station_id_b"), "distance_m", "slots",
        "empty_a", "empty_b", "empty_both",
        F.when(by_chance > 0, F.col("empty_both").cast("double") * F.col("slots") / by_chance).alias("lift"))


# Reference SQL (DuckDB) of the service levels, without the catalogue columns.
NETWORK_SERVICE_HOURS_SQL = """
WITH i AS (SELECT network_id, station_id, timezone('UTC', ingestion_timestamp) AS t,
                  max(free_bikes) <= 0 AS no_bike, max(empty_slots) <= 0 AS no_dock
           FROM network_readings GROUP BY ALL),
d AS (SELECT *, least(1800000000, coalesce(epoch_us(lead(t) OVER (PARTITION BY network_id, station_id ORDER BY t))
                                           - epoch_us(t), 1800000000)) AS us FROM i)
SELECT network_id, CAST(date_trunc('week', t) AS DATE) AS week_start, sum(us) / 3600000000.0 AS station_hours,
       coalesce(sum(us) FILTER (no_bike), 0) / sum(us) AS share_without_bikes,
       coalesce(sum(us) FILTER (no_dock), 0) / sum(us) AS share_without_docks
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB) of the counts of near stations that are empty together.
STATIONS_EMPTY_TOGETHER_SQL = """
WITH p AS (
  SELECT network_id AS n, station_id AS s, arg_min(latitude, (-epoch_us(ingestion_timestamp), latitude, longitude)) AS lat,
         arg_min(longitude, (-epoch_us(ingestion_timestamp), latitude, longitude)) AS lon
  FROM network_readings GROUP BY ALL),
d AS (
  SELECT a.n AS n_a, a.s AS s_a, b.n AS n_b, b.s AS s_b,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM p a JOIN p b ON (a.n, a.s) < (b.n, b.s)),
l AS (SELECT network_id AS n, station_id AS s, epoch_us(ingestion_timestamp) // 1800000000 AS slot, max(free_bikes) <= 0 AS e
      FROM network_readings GROUP BY ALL),
c AS (SELECT d.*, count(*) AS slots, count_if(a.e) AS empty_a, count_if(b.e) AS empty_b, count_if(a.e AND b.e) AS empty_both
      FROM d JOIN l a ON a.n = n_a AND a.s = s_a JOIN l b ON b.n = n_b AND b.s = s_b AND b.slot = a.slot
      WHERE distance_m <= 300 GROUP BY ALL)
SELECT n_a AS network_id_a, s_a AS station_id_a, n_b AS network_id_b, s_b AS station_id_b, distance_m, slots::BIGINT AS slots,
       empty_a::BIGINT AS empty_a, empty_b::BIGINT AS empty_b, empty_both::BIGINT AS empty_both,
       CASE WHEN empty_a * empty_b > 0 THEN empty_both * slots / (empty_a * empty_b)::DOUBLE END AS lift
FROM c
"""
