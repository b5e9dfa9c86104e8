"""Gapless positions within keys, also where one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import stored


def placed(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Turns ``part`` and ``line`` into ``place``, the position from 0 within the keys, and ``members``.

    ``part`` orders the pieces of a key and ``line`` grows without gaps within
    one piece, from any start. Only the sizes of the pieces are sorted.
    """
    parts = lines.groupBy(*keys, "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*keys)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    parts = parts.select(*keys, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("members"))
    others = [F.col(f"`{c}`") for c in lines.columns if c not in ("part", "line")]
    return lines.join(parts, [*keys, "part"]).select(*others, (F.col("line") + F.col("shift")).alias("place"), "members")


def numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` within the keys, and ``members``, the rows of the keys.

    The rows are sorted over all partitions by keys and order and written, so a
    frequent key is spread over many tasks. Keys must not be null. Rows equal in
    keys and order may come in any order.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    lines = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    return placed(stored(lines, "ordered"), keys)
