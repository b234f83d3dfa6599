"""Reports over the stored ``extra`` JSON of readings: e-bikes, payment
methods and stations with renting switched off.

``extra`` is parsed once per row as a variant (JVM-side, no UDF); only the
few members a report needs are extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions import variant as V


def _extra(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_x", F.try_parse_json("extra"))


def _has_extra() -> Column:
    return V.is_object(F.col("_x"))


def ebike_availability(readings: DataFrame) -> DataFrame:
    """Per city and day: readings, readings with extra data, mean e-bikes
    (integer or integer text values), share of readings offering e-bikes and
    the distinct stations offering them."""
    x = F.col("_x")
    has = _has_extra()
    ebikes = F.when(has, V.integer(V.member(x, "ebikes")))
    offers = has & F.coalesce(V.boolean(V.member(x, "has_ebikes")), F.lit(False))
    return (
        _extra(readings).groupBy("city", "date")
        .agg(F.count(F.lit(1)).alias("readings_count"),
             F.count_if(has).alias("with_extra"),
             F.avg(ebikes).alias("avg_ebikes"),
             F.count_if(offers).alias("_offers"),
             F.count_distinct(F.when(offers, F.col("station_id"))).alias("ebike_stations"))
        .select("city", "date", "readings_count", "with_extra", "avg_ebikes",
                F.try_divide(F.col("_offers").cast("double"), F.col("with_extra").cast("double"))
                .alias("share_has_ebikes"),
                "ebike_stations")
    )


def payment_methods(readings: DataFrame) -> DataFrame:
    """Per city and payment method: distinct stations accepting it and the
    readings listing it (a method listed twice in one reading counts once)."""
    methods = V.text_list(V.member(F.col("_x"), "payment"))
    return (
        _extra(readings)
        .select("city", "station_id", F.explode(F.array_distinct(methods)).alias("method"))
        .groupBy("city", "method")
        .agg(F.count_distinct("station_id").alias("stations"),
             F.count(F.lit(1)).alias("readings_count"))
    )


def _not_renting() -> Column:
    r = V.member(F.col("_x"), "renting")
    as_int = F.when(V.vtype(r).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                    F.try_variant_get(r, "$", "bigint"))
    as_text = F.when(V.is_text(r), F.try_variant_get(r, "$", "string"))
    return F.coalesce((as_int == 0) | (as_text == "0"), F.lit(False))


def out_of_service_stations(readings: DataFrame) -> DataFrame:
    """Station-days with at least one reading reporting renting switched off
    (``renting`` is the integer 0 or the text "0")."""
    off = _not_renting()
    return (
        _extra(readings).groupBy("city", "station_id", "date")
        .agg(F.count(F.lit(1)).alias("readings_count"),
             F.count_if(off).alias("not_renting"),
             F.min(F.when(off, F.col("ingestion_timestamp"))).alias("first_not_renting"))
        .where(F.col("not_renting") > 0)
        .select("city", "station_id", "date", "readings_count", "not_renting",
                (F.col("not_renting") / F.col("readings_count")).alias("share_not_renting"),
                "first_not_renting")
    )


# Reference SQL (DuckDB). ``extra`` is parsed with json functions; types are
# tested with json_type.
EBIKE_AVAILABILITY_SQL = r"""
WITH x AS (
  SELECT city, date, station_id,
         CASE WHEN json_valid(extra) AND json_type(extra::JSON) = 'OBJECT' THEN extra::JSON END AS j
  FROM readings),
y AS (
  SELECT *, j IS NOT NULL AS has,
         CASE WHEN json_type(j, '$.ebikes') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.ebikes')::BIGINT
              WHEN json_type(j, '$.ebikes') = 'DOUBLE'
                   AND (j->>'$.ebikes')::DOUBLE = floor((j->>'$.ebikes')::DOUBLE)
                   THEN (j->>'$.ebikes')::DOUBLE::BIGINT
              WHEN json_type(j, '$.ebikes') = 'VARCHAR' AND regexp_full_match(j->>'$.ebikes', '[+-]?[0-9]+')
                   THEN (j->>'$.ebikes')::BIGINT END AS eb,
         coalesce(json_type(j, '$.has_ebikes') = 'BOOLEAN' AND (j->>'$.has_ebikes') = 'true', false) AS offers
  FROM x)
SELECT city, date, count(*)::BIGINT AS readings_count, count_if(has)::BIGINT AS with_extra,
       avg(eb) AS avg_ebikes,
       count_if(offers)::DOUBLE / nullif(count_if(has), 0) AS share_has_ebikes,
       count(DISTINCT CASE WHEN offers THEN station_id END)::BIGINT AS ebike_stations
FROM y GROUP BY city, date
"""

PAYMENT_METHODS_SQL = r"""
WITH x AS (
  SELECT city, station_id, row_number() OVER () AS rid,
         CASE WHEN json_valid(extra) AND json_type(extra::JSON, '$.payment') = 'ARRAY'
              THEN extra::JSON->'$.payment' END AS p
  FROM readings),
e AS (SELECT city, station_id, rid, unnest(CASE WHEN p IS NOT NULL
                                                 AND len(p::JSON[]) = len(list_filter(p::JSON[], lambda v: json_type(v) = 'VARCHAR'))
                                            THEN list_transform(p::JSON[], lambda v: v->>'$') END) AS method
      FROM x),
d AS (SELECT DISTINCT city, station_id, rid, method FROM e WHERE method IS NOT NULL)
SELECT city, method, count(DISTINCT station_id)::BIGINT AS stations, count(*)::BIGINT AS readings_count
FROM d GROUP BY city, method
"""

OUT_OF_SERVICE_STATIONS_SQL = r"""
WITH x AS (
  SELECT city, station_id, date, timezone('UTC', ingestion_timestamp) AS ts,
         CASE WHEN json_valid(extra) THEN extra::JSON END AS j FROM readings),
y AS (
  SELECT *, coalesce((json_type(j, '$.renting') IN ('BIGINT', 'UBIGINT') AND (j->>'$.renting')::BIGINT = 0)
                     OR (json_type(j, '$.renting') = 'VARCHAR' AND (j->>'$.renting') = '0'), false) AS off
  FROM x)
SELECT city, station_id, date, count(*)::BIGINT AS readings_count, count_if(off)::BIGINT AS not_renting,
       count_if(off)::DOUBLE / count(*) AS share_not_renting, min(ts) FILTER (WHERE off) AS first_not_renting
FROM y GROUP BY ALL HAVING count_if(off) > 0
"""
