"""Queries that fit models to the ping history. Predictions are returned alongside the held-out ground truth."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.models.anomalies import score_daily_anomalies
from pingtrail.models.home_depot import predict_depots
from pingtrail.models.next_stop import backtest_next_stops
from pingtrail.models.ping_volume import backtest_volume
from pingtrail.models.roads import infer_junctions, infer_roads, snap_pings
from pingtrail.models.staging_yards import plan_staging_yards
from pingtrail.models.trip_duration import backtest_durations
from pingtrail.sources.datasets import Dataset


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each trip in the last two days."""
    return backtest_durations(Dataset(spark, data_dir).pings)


def predict_next_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next stop for each stop in the last two days."""
    return backtest_next_stops(Dataset(spark, data_dir).pings)


def infer_home_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's roster depot and the depot inferred from its pings."""
    dataset = Dataset(spark, data_dir)
    return predict_depots(dataset.pings, dataset.roster)


def forecast_ping_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast ping arrivals per region for the last 24 hours."""
    dataset = Dataset(spark, data_dir)
    return backtest_volume(dataset.pings, dataset.roster)


def place_staging_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight staging yard locations close to the fleet's stops."""
    return plan_staging_yards(Dataset(spark, data_dir).pings)


def anomalous_truck_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all truck-days by their deviation from the truck's usual hours, distance and operating area."""
    dataset = Dataset(spark, data_dir)
    return score_daily_anomalies(dataset.pings, dataset.roster)


def infer_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every ping to the road network inferred from the fleet's tracks."""
    return snap_pings(Dataset(spark, data_dir).pings)


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred roads with their junctions, length and traffic."""
    return infer_roads(Dataset(spark, data_dir).pings)


def road_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred junctions with their location and degree (number of arms)."""
    return infer_junctions(Dataset(spark, data_dir).pings)
