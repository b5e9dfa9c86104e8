"""Parquet tables of occurrences and their dimension tables, read with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, optional: Iterable[str] = ()) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Columns bind by name; Catalyst prunes unused columns and pushes filters
    into the Parquet scan. A declared column that the file lacks is null, but
    one named in ``optional`` stays absent, for reports that have another rule
    without it.
    """
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None and optional:
        present = set(spark.read.parquet(table_path(folder, name)).columns)
        schema = StructType([f for f in schema if f.name in present or f.name not in optional])
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def with_declared_columns(frame: DataFrame, name: str, optional: Iterable[str] = ()) -> DataFrame:
    """``frame`` with every declared column of table ``name``, nulls where it lacks one.

    Columns named in ``optional`` stay absent if they are.
    """
    absent = [f for f in TABLE_SCHEMAS[name] if f.name not in frame.columns and f.name not in optional]
    return frame.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent])


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or no rows if the path doesn't exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
