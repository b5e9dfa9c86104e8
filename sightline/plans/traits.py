"""Bird sightings against the trait and nest sheets and the status lists.

Bird sightings are reduced to one row per species (with its row count) before
any sheet is joined, so the joins work on the compact species side and the
sheets (a few thousand rows) are broadcast by the planner on their measured
size rather than by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.names import clean_collapse, unicode_trim
from sightline.plans import sql_parts as S
from sightline.schema import NEST_TYPE_LABELS


def _bird_species(occ: DataFrame) -> DataFrame:
    return (
        occ.filter((F.col("class") == "Aves") & F.col("species").isNotNull())
        .groupBy("species")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def trait_match_coverage(occ: DataFrame, traits: DataFrame, nests: DataFrame) -> DataFrame:
    """Per bird order: species recorded, and how many match the trait and nest sheets exactly."""
    pairs = (
        occ.filter((F.col("class") == "Aves") & F.col("species").isNotNull() & F.col("order").isNotNull())
        .select("order", "species")
        .distinct()
    )
    trait_names = traits.select(F.col("scientific_name").alias("species")).distinct().withColumn("has_traits", F.lit(True))
    nest_names = nests.select(F.col("latin_name").alias("species")).distinct().withColumn("has_nests", F.lit(True))
    return (
        pairs.join(trait_names, "species", "left")
        .join(nest_names, "species", "left")
        .groupBy("order")
        .agg(
            F.count(F.lit(1)).alias("species"),
            F.count("has_traits").alias("with_traits"),
            F.count("has_nests").alias("with_nests"),
        )
        .withColumn("trait_share", F.col("with_traits") / F.col("species"))
    )


TRAIT_MATCH_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT "order", species FROM occurrences
           WHERE "class" = 'Aves' AND species IS NOT NULL AND "order" IS NOT NULL)
SELECT "order", CAST(count(*) AS BIGINT) AS species,
       CAST(count(*) FILTER (WHERE species IN (SELECT scientific_name FROM bird_traits)) AS BIGINT) AS with_traits,
       CAST(count(*) FILTER (WHERE species IN (SELECT latin_name FROM nest_details)) AS BIGINT) AS with_nests,
       count(*) FILTER (WHERE species IN (SELECT scientific_name FROM bird_traits)) / count(*) AS trait_share
FROM p GROUP BY "order"
"""


def unmatched_bird_names(occ: DataFrame, traits: DataFrame) -> DataFrame:
    """Recorded bird species with no exact trait-sheet name, and whether one matches up to case and outer spaces."""
    loose = traits.select(F.lower(unicode_trim("scientific_name")).alias("loose")).distinct().withColumn("loose_match", F.lit(True))
    return (
        _bird_species(occ)
        .join(traits.select(F.col("scientific_name").alias("species")), "species", "left_anti")
        .join(loose, F.lower(unicode_trim("species")) == F.col("loose"), "left")
        .select("species", "rows", F.coalesce("loose_match", F.lit(False)).alias("loose_match"))
    )


UNMATCHED_BIRD_NAMES_SQL = f"""
SELECT species, CAST(count(*) AS BIGINT) AS rows,
       lower({S.trim('species')}) IN (SELECT lower({S.trim('scientific_name')}) FROM bird_traits) AS loose_match
FROM occurrences
WHERE "class" = 'Aves' AND species IS NOT NULL AND species NOT IN (SELECT scientific_name FROM bird_traits)
GROUP BY species
"""

GUILD_TRAITS = ("primary_diet", "primary_habitat", "iucn_status")


def trait_guild_summary(occ: DataFrame, traits: DataFrame, trait: str = "primary_diet") -> DataFrame:
    """Bird species and sightings per value of one trait-sheet category (null a value of its own).

    A species takes every distinct value of the trait among its sheet rows;
    unmatched species take null.
    """
    if trait not in GUILD_TRAITS:
        raise ValueError(f"trait must be one of {GUILD_TRAITS}")
    values = traits.select(F.col("scientific_name").alias("species"), F.col(trait).alias("value")).distinct()
    return (
        _bird_species(occ)
        .join(values, "species", "left")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("species"), F.sum("rows").alias("observations"))
        .select(F.lit(trait).alias("trait"), "value", "species", "observations")
    )


def trait_guild_summary_sql(trait: str = "primary_diet") -> str:
    return f"""
WITH b AS (SELECT species, count(*) AS rows FROM occurrences WHERE "class" = 'Aves' AND species IS NOT NULL GROUP BY species),
v AS (SELECT DISTINCT scientific_name, {trait} AS value FROM bird_traits)
SELECT '{trait}' AS trait, v.value, CAST(count(*) AS BIGINT) AS species, CAST(sum(b.rows) AS BIGINT) AS observations
FROM b LEFT JOIN v ON b.species = v.scientific_name GROUP BY v.value
"""


def nest_type_summary(occ: DataFrame, nests: DataFrame) -> DataFrame:
    """Per nest type label: recorded bird species that build it and their sightings."""
    present = set(nests.columns)
    labels = F.array(
        *[F.when(F.col(f"nest_type_{code}") == 1, F.lit(label)) for code, label in NEST_TYPE_LABELS if f"nest_type_{code}" in present]
    )
    species_types = (
        nests.select(F.col("latin_name").alias("species"), F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("nest_type"))
        .distinct()
    )
    return (
        _bird_species(occ)
        .join(species_types, "species")
        .groupBy("nest_type")
        .agg(F.count(F.lit(1)).alias("species"), F.sum("rows").alias("observations"))
    )


def _nest_type_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT latin_name, '{label.replace(chr(39), chr(39) * 2)}' AS nest_type FROM nest_details WHERE nest_type_{code} = 1"
        for code, label in NEST_TYPE_LABELS
    )
    return f"""
WITH b AS (SELECT species, count(*) AS rows FROM occurrences WHERE "class" = 'Aves' AND species IS NOT NULL GROUP BY species),
n AS (SELECT DISTINCT latin_name, nest_type FROM ({parts}))
SELECT nest_type, CAST(count(*) AS BIGINT) AS species, CAST(sum(rows) AS BIGINT) AS observations
FROM b JOIN n ON b.species = n.latin_name GROUP BY nest_type
"""


NEST_TYPE_SUMMARY_SQL = _nest_type_sql()


def iucn_local_status_crosswalk(occ: DataFrame, traits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Global red-list category of recorded birds beside their national and state listing."""
    birds = (
        occ.filter(F.col("class") == "Aves")
        .select(clean_collapse("scientificName").alias("clean_name"))
        .filter(F.col("clean_name").isNotNull())
        .groupBy("clean_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    iucn = traits.select(F.col("scientific_name").alias("clean_name"), "iucn_status", F.lit(True).alias("in_traits")).distinct()
    listed = statuses.select(F.col("scientific_name").alias("clean_name"), "aus_status", "nsw_status", F.lit(True).alias("in_list"))
    return (
        birds.join(iucn, "clean_name", "left")
        .join(listed, "clean_name", "left")
        .filter(F.col("in_traits").isNotNull() | F.col("in_list").isNotNull())
        .select("clean_name", "iucn_status", "aus_status", "nsw_status", "rows")
    )


IUCN_LOCAL_STATUS_CROSSWALK_SQL = f"""
WITH b AS (SELECT clean_name, count(*) AS rows FROM {S.OCC} WHERE "class" = 'Aves' AND clean_name IS NOT NULL GROUP BY 1),
i AS (SELECT DISTINCT scientific_name, iucn_status FROM bird_traits)
SELECT b.clean_name, i.iucn_status, s.aus_status, s.nsw_status, CAST(b.rows AS BIGINT) AS rows
FROM b LEFT JOIN i ON b.clean_name = i.scientific_name LEFT JOIN conservation_status s ON b.clean_name = s.scientific_name
WHERE i.scientific_name IS NOT NULL OR s.scientific_name IS NOT NULL
"""
