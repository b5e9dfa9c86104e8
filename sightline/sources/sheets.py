"""Trait sheets exported from a workbook as CSV.

The bird trait sheet arrives with a banner line above its header row and with
source headers; only six columns are kept, under canonical names. The header
row is located and read (one line) to learn each wanted column's position;
everything else stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source header of each canonical trait column.
TRAIT_SHEET_HEADERS = {
    "scientific_name": "Latin (BirdLife > IOC > Clements>AviList)",
    "iucn_status": "2024 IUCN Red List category",
    "average_mass_g": "Average Mass",
    "primary_habitat": "Primary Habitat",
    "primary_diet": "Primary Diet",
    "migratory": "Mig",
}
NUMERIC_TRAITS = ("average_mass_g", "migratory")


def _header_fields(spark: SparkSession, path: str, marker: str, encoding: str) -> list[str]:
    """The header line (the first line naming ``marker``), split as CSV; one line reaches the driver."""
    import csv

    line = spark.read.option("encoding", encoding).text(path).filter(F.col("value").contains(marker)).limit(1).collect()
    if not line:
        raise ValueError(f"no header row with {marker!r} in {path}")
    return next(csv.reader([line[0][0]]))


def read_trait_sheet(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read an exported trait sheet (banner line, then headers, then data) into
    ``scientific_name, iucn_status, average_mass_g, primary_habitat, primary_diet, migratory``.

    Mass and migratory status become doubles (non-numeric text is null); empty
    fields are null; every data line gives a row. A sheet is one file.
    """
    latin = TRAIT_SHEET_HEADERS["scientific_name"]
    fields = _header_fields(spark, path, latin, encoding)
    missing = [h for h in TRAIT_SHEET_HEADERS.values() if h not in fields]
    if missing:
        raise ValueError(f"trait sheet lacks columns {missing}")
    width = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(fields))])
    raw = (
        spark.read.schema(width)
        .option("header", False)
        .option("multiLine", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    position = {name: f"c{fields.index(name)}" for name in TRAIT_SHEET_HEADERS.values()}
    key = F.col(position[latin])
    # Everything up to the header row is banner, everything after it data, whatever it holds.
    lines = raw.withColumn("line", F.monotonically_increasing_id())
    header_line = lines.filter(key == latin).agg(F.min("line")).first()[0]
    data = lines.filter(F.col("line") > header_line)
    cols = []
    for name, source in TRAIT_SHEET_HEADERS.items():
        text = F.nullif(F.col(position[source]), F.lit(""))
        cols.append((text.try_cast("double") if name in NUMERIC_TRAITS else text).alias(name))
    return data.select(*cols)
