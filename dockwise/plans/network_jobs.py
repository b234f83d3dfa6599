"""Jobs over readings that keep their network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import networks, similar_demand as rhythms
from dockwise.session import use_utc
from dockwise.sources.tables import read_catalogue_snapshots, read_network_readings


def network_service_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly share of station time without bikes or docks, by network."""
    use_utc(spark)
    return networks.network_service_levels(read_network_readings(spark, base_dir),
                                           read_catalogue_snapshots(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the availability forecast over the last week, by network and day."""
    use_utc(spark)
    return networks.forecast_backtest(read_network_readings(spark, base_dir))


def rebalancing_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bike moves between near stations, planned on tomorrow's forecast."""
    use_utc(spark)
    return networks.rebalancing_moves(read_network_readings(spark, base_dir))


def usage_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day on which each station's use shifted most."""
    use_utc(spark)
    return networks.usage_changes(read_network_readings(spark, base_dir))


def stations_empty_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often near stations run out of bikes at the same time."""
    use_utc(spark)
    return networks.stations_empty_together(read_network_readings(spark, base_dir))


def similar_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stations anywhere whose daily rhythm is most like each station's."""
    use_utc(spark)
    return rhythms.similar_demand(read_network_readings(spark, base_dir))
