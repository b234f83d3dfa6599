"""dockwise: bike-share station availability analytics on Apache Spark.

The package turns landed bike-share feed documents into an append-only,
date- and city-partitioned history of station readings, and builds marts,
data checks, backfills and analyses over that history with the DataFrame API.

Layout:

* ``functions``  -- Column helpers (clock parsing, ratios, calendar parts,
  the time-of-day availability profile, great-circle distance).
* ``sources``    -- reading and writing tables: feed documents, the network
  catalogue, the partitioned reading history.
* ``operators``  -- DataFrame -> DataFrame transformations: staging, marts,
  checks, history analyses, backfill generation, spatial and learned models.
* ``plans``      -- jobs that load tables from a folder and run operators,
  including the multi-step ingest, refresh and merge jobs.
* ``streaming``  -- Structured Streaming versions of ingest and refresh.

Every timestamp is an instant; jobs pin the session time zone to UTC.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
