"""GeoJSON road reader: one row per feature with its properties and line vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenscope.functions.geometry import line_points
from sirenscope.session import materialize
from sirenscope.sources.tables import ROADS, VERTEX

# Lines of a collection besides its features, and characters of each, that are looked at.
FRAME_LINES, FRAME_CHARS = 100, 1_000

# Coordinates are kept as raw JSON text and parsed once the geometry type is known.
_GEOMETRY = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])


def feature_schema(properties: T.StructType) -> T.StructType:
    """Schema of one GeoJSON Feature with the given property columns."""
    return T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("properties", properties),
            T.StructField("geometry", _GEOMETRY),
        ]
    )


def _collections(spark: SparkSession, path: str, feature: T.StructType) -> tuple[DataFrame, list[str], list[str]]:
    """Features of all lines that hold nothing else, the collections these lines make up, and all other documents.

    Most programs give every feature of a collection a line of its own. Read by
    lines, a large file is shared by many tasks, which one JSON document is not.
    A file is such a collection if its other lines, put together, are one
    without features.
    """
    name = F.col("_metadata.file_path").alias("_file")
    lines = spark.read.text(path).select("value", name, F.col("_metadata.file_block_start").alias("start"))
    # Without the commas around it, each line is the inside of an array.
    inside = F.concat(F.lit("["), F.btrim("value", F.lit(", \t\r")), F.lit("]"))
    types = F.from_json(inside, T.ArrayType(T.StructType([feature["type"]])))
    plain = F.coalesce((F.size(types) > 0) & F.forall(types, lambda f: f["type"].eqNullSafe("Feature")), F.lit(False))
    rest = lines.filter(~plain & (F.trim("value") != "")).select(
        "_file", F.struct("start", F.monotonically_increasing_id().alias("n"), F.substring("value", 1, FRAME_CHARS).alias("text")).alias("line")
    )
    rest = materialize(rest)
    few = rest.groupBy("_file").count().filter(F.col("count") <= FRAME_LINES)
    frame = F.array_join(F.transform(F.array_sort(F.collect_list("line")), lambda line: line["text"]), "")
    frames = rest.join(few, "_file").groupBy("_file").agg(F.regexp_replace(frame, r"\s", "").alias("frame"))
    kind, features = F.get_json_object("frame", "$.type"), F.get_json_object("frame", "$.features")
    # The one empty list is where the features were.
    frames = frames.filter((kind == "FeatureCollection") & (features == "[]") & (F.size(F.split("frame", r"\[\]")) == 2))
    by_line = [row["_file"] for row in frames.select("_file").collect()]
    others = [row["_file"] for row in rest.select("_file").distinct().collect() if row["_file"] not in set(by_line)]
    return lines.select("_file", F.inline(F.from_json(inside, T.ArrayType(feature)))), by_line, others


def read_geojson(
    spark: SparkSession,
    path: str,
    properties: T.StructType | None = None,
    layout: str = "collection",
    partitions: int | None = None,
) -> DataFrame:
    """Read line-string features into rows of properties plus ``geometry``.

    ``layout`` is ``"collection"`` for FeatureCollection documents (split across
    tasks if each feature has lines of its own, else one record) or ``"lines"`` for one
    Feature per line (split across tasks); ``"any"`` takes files of both kinds,
    told apart by the type of their first JSON value. ``geometry`` becomes the vertex
    list ``array<struct<lon, lat>>`` for a LineString, an empty list for empty
    coordinates, and null for a null or any other geometry. A third ordinate
    is ignored. ``partitions`` spreads the exploded features over that many tasks.
    """
    if properties is None:
        properties = T.StructType([f for f in ROADS.fields if f.name != "geometry"])
    feature = feature_schema(properties)
    collection = T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature))])
    documents = spark.read.schema(collection).option("multiLine", True)
    if layout in ("collection", "any"):
        features, by_line, others = _collections(spark, path, feature)
        whole = documents.json(path).filter(F.col("_metadata.file_path").isin(others))
        if layout == "collection":
            features = features.filter(F.col("_file").isin(by_line)).drop("_file").unionByName(whole.select(F.inline("features")))
        else:
            name = F.col("_metadata.file_path").alias("_file")
            whole = whole.filter("type = 'FeatureCollection'")
            lines = spark.read.schema(feature).json(path).filter(F.col("_metadata.file_path").isin(others) & (F.col("type") == "Feature"))
            lines = lines.select("*", name).join(whole.select(name), "_file", "left_anti").drop("_file")
            features = features.filter(~F.col("_file").isin(others)).drop("_file")
            features = features.unionByName(whole.select(F.inline("features"))).unionByName(lines)
    elif layout == "lines":
        features = spark.read.schema(feature).json(path)
    else:
        raise ValueError(f"unknown GeoJSON layout: {layout!r}")
    if partitions:
        features = features.repartition(partitions)
    points = F.from_json(F.col("geometry.coordinates"), T.ArrayType(T.ArrayType(T.DoubleType())))
    vertices = line_points(points)
    geometry = F.when(F.col("geometry.type") == "LineString", vertices).cast(T.ArrayType(VERTEX))
    return features.select("properties.*", geometry.alias("geometry"))
