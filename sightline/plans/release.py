"""Copies of the occurrences for others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geo import grid_cell
from sightline.functions.names import clean_collapse
from sightline.operators.cells import CELL
from sightline.plans.spatial import THREAT_CATEGORIES
from sightline.session import stored

WITHHELD_TEXT = ("locality", "verbatimLocality", "occurrenceRemarks")
GENERALISED = {"sensitive": "alreadyGeneralised", "dataGeneralizations": "Coordinates generalised to 0.01 degrees"}


def protected_names(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """``scientificName, species`` of all records of threatened taxa, each pair once.

    A name is protected if it is a threatened taxon or one of its subspecies:
    every beginning of the clean name that ends before a space is looked up in
    the list. Names are cleaned and looked up once, however many records have them.
    """
    threatened = statuses.filter(F.col("aus_status").isin(*THREAT_CATEGORIES) | F.col("nsw_status").isin(*THREAT_CATEGORIES))
    names = occ.select("scientificName", "species").distinct()
    words = F.split(clean_collapse("scientificName"), " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    candidates = F.array_append(F.when(F.col("scientificName").isNotNull(), beginnings).otherwise(F.array().cast("array<string>")), F.col("species"))
    looked_up = names.withColumn("scientific_name", F.explode(candidates))
    return looked_up.join(threatened.select("scientific_name"), "scientific_name", "left_semi").select("scientificName", "species").distinct()


def public_release_extract(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """The occurrences fit for publication: exact places of threatened taxa are withheld.

    Their coordinates become the middle of a 0.01-degree cell, texts that may
    name the place become null, and the record says so. All else is unchanged.
    The protected names are stored first: once their real size is known, a short
    list is sent to the records instead of shuffling all records to the names.
    """
    listed = stored(protected_names(occ, statuses), "protected").select(F.col("scientificName").alias("n"), F.col("species").alias("s"), F.lit(True).alias("protected"))
    rows = occ.join(listed, F.col("scientificName").eqNullSafe(F.col("n")) & F.col("species").eqNullSafe(F.col("s")), "left")

    def released(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name in ("decimalLatitude", "decimalLongitude"):
            hidden = F.when(F.isnan(value), value).otherwise((grid_cell(value, CELL) + 0.5) * F.lit(CELL))
        elif name in WITHHELD_TEXT:
            hidden = F.lit(None).cast("string")
        elif name in GENERALISED:
            hidden = F.lit(GENERALISED[name])
        else:
            return value
        return F.when(F.col("protected"), hidden).otherwise(value).alias(name)

    return rows.select(*map(released, occ.columns))
