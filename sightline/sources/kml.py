"""Managed-area polygons from a KML export.

Placemarks are read with Spark's XML source (one row per ``Placemark``, XML
entities decoded); the outer ring's ``lon,lat,alt`` coordinate text is split
with array functions into an ordered array of (lon, lat) points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACEMARK = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "ExtendedData",
            T.StructType(
                [T.StructField("Data", T.ArrayType(T.StructType([T.StructField("_name", T.StringType()), T.StructField("value", T.StringType())])))]
            ),
        ),
        T.StructField(
            "Polygon",
            T.StructType(
                [
                    T.StructField(
                        "outerBoundaryIs",
                        T.StructType([T.StructField("LinearRing", T.StructType([T.StructField("coordinates", T.StringType())]))]),
                    )
                ]
            ),
        ),
    ]
)


def read_boundaries_kml(spark: SparkSession, path: str, id_field: str = "boundary_id") -> DataFrame:
    """One row per Placemark with a polygon: ``boundary_id, name, ring`` (points in file
    order, altitude dropped, closing point kept as written)."""
    marks = spark.read.format("xml").option("rowTag", "Placemark").option("ignoreSurroundingSpaces", False).schema(PLACEMARK).load(path)
    coords = F.col("Polygon.outerBoundaryIs.LinearRing.coordinates")
    triples = F.filter(F.split(F.trim(F.regexp_replace(coords, r"\s+", " ")), " "), lambda s: s != "")
    ring = F.transform(
        triples,
        lambda s: F.struct(F.split(s, ",")[0].cast("double").alias("lon"), F.split(s, ",")[1].cast("double").alias("lat")),
    )
    ident = F.filter(F.col("ExtendedData.Data"), lambda d: d["_name"] == id_field)[0]["value"]
    return marks.filter(coords.isNotNull()).select(ident.alias("boundary_id"), F.col("name"), ring.alias("ring"))


def ingest_boundaries_kml(spark: SparkSession, kml_path: str, parquet_path: str) -> DataFrame:
    """Read polygons from KML and write them as a table."""
    read_boundaries_kml(spark, kml_path).write.parquet(parquet_path)
    from sightline.schema import BOUNDARIES

    return spark.read.schema(BOUNDARIES).parquet(parquet_path)
