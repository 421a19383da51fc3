"""Declared schemas of the input tables and the Parquet table reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("time_utc", T.TimestampType()),
        T.StructField("XDSegID", T.LongType()),
        T.StructField("response_time_sec", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("unit_count", T.IntegerType()),
        T.StructField("load_time", T.TimestampType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("dew_point_c", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("visibility_km", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("raw_report", T.StringType()),
    ]
)

TRAFFIC = T.StructType(
    [
        T.StructField("xd_id", T.LongType()),
        T.StructField("measurement_tstamp", T.TimestampType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("reference_speed", T.DoubleType()),
        T.StructField("travel_time_seconds", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("cvalue", T.DoubleType()),
        T.StructField("congestion", T.DoubleType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
    ]
)

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

ROADS = T.StructType(
    [
        T.StructField("XDSegID", T.LongType()),
        T.StructField("RoadName", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("FRC", T.IntegerType()),
        T.StructField("Miles", T.DoubleType()),
        T.StructField("Lanes", T.IntegerType()),
        T.StructField("Bearing", T.StringType()),
        T.StructField("geometry", T.ArrayType(VERTEX)),
    ]
)

SCHEMAS = {"incidents": INCIDENTS, "weather": WEATHER, "traffic": TRAFFIC, "roads": ROADS}


def read_table(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet file, a folder or several paths as one table.

    With a declared schema the footers are not used for inference and only
    the declared columns are read; filters and projections still reach the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` (incidents, weather, traffic or roads) with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schema=SCHEMAS[name])
