"""Tables that are replaced as a whole, in one step.

Every version of the content is a folder of its own under ``data``. A row in
``versions`` says which one holds; readers follow the newest row. The row is
written after the content, as one file that appears whole, so a reader sees the
old content or the new, and a stop at any moment leaves a complete table. Old
versions stay until someone removes them. One writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sightline.sources.tables import read_table_or_empty

VERSIONS = StructType([StructField("version", LongType()), StructField("data", StringType()), StructField("merged", ArrayType(StringType()))])


class StoredTable:
    """A table in a folder; ``merged`` names the deliveries that its content already includes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def newest(self) -> Row | None:
        versions = read_table_or_empty(self.spark, os.path.join(self.path, "versions"), VERSIONS)
        return versions.orderBy(versions.version.desc()).first()

    def merged(self) -> list[str]:
        newest = self.newest()
        return list(newest.merged) if newest else []

    def read(self) -> DataFrame | None:
        """The current content, or None if nothing was stored yet."""
        newest = self.newest()
        return newest and self.spark.read.schema(self.schema).parquet(os.path.join(self.path, newest.data))

    def replace(self, content: DataFrame, merged: Iterable[str] = ()) -> DataFrame:
        """Store ``content`` as the new version and return it as stored."""
        newest = self.newest()
        data = f"data/{uuid.uuid4().hex}"
        content.select(*[f"`{name}`" for name in self.schema.fieldNames()]).write.parquet(os.path.join(self.path, data))
        row = (newest.version + 1 if newest else 1, data, sorted({*self.merged(), *merged}))
        self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions"))
        return self.read()
