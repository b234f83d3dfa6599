"""Declared schemas of the stored tables.

Nothing is inferred on read: every job scans with one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of the raw reading history, in stored order.
READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("free_bikes", T.LongType()),
    T.StructField("empty_slots", T.LongType()),
    T.StructField("slots", T.LongType()),
    T.StructField("extra", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
])
READING_COLUMNS = [f.name for f in READINGS.fields]

# Re-landed batches: the reading columns plus batch identity.
READING_BATCHES = T.StructType(READINGS.fields + [
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Staged readings: the station clock typed and renamed.
STAGED_COLUMNS = [
    "station_id", "name", "latitude", "longitude", "free_bikes", "empty_slots",
    "slots", "extra", "station_timestamp", "ingestion_timestamp", "city", "date",
]

# Readings that keep their network: station ids are unique within one.
NETWORK_READINGS = T.StructType([T.StructField("network_id", T.StringType())] + [
    f for f in READINGS.fields if f.name not in ("name", "extra", "timestamp")])

# Landed feed documents, one per network per poll (or per page of a poll).
FEED_PAYLOADS = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Landed network catalogue documents.
CATALOGUE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# The ten known keys of a station's ``extra`` object, in output order.
EXTRA_KEYS = [
    "uid", "renting", "returning", "last_updated", "has_ebikes", "ebikes",
    "payment", "payment_terminal", "slots", "rental_uris",
]
