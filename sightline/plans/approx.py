"""Approximate dashboards and per-taxon sampling for very large exports.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks, so no group is ever materialised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import month_start_text, utc_time
from sightline.functions.names import clean_collapse

# Relative standard deviation of the distinct-count sketches (1 %, so a 5 % bound holds with a wide margin).
SKETCH_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_richness_by_resource(occ: DataFrame) -> DataFrame:
    """Per data resource: exact rows and an estimate of distinct clean names."""
    return (
        occ.select("dataResourceName", clean_collapse("scientificName").alias("clean_name"))
        .groupBy("dataResourceName")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("clean_name", SKETCH_RSD).alias("taxa_estimate"))
    )


def approx_date_quantiles(occ: DataFrame) -> DataFrame:
    """Per class: dated rows and approximate 10th, 50th and 90th percentile UTC dates."""
    day = F.unix_date(F.to_date(utc_time("eventDate")))
    q = F.percentile_approx("day", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    as_text = lambda i: F.date_format(F.date_from_unix_date(F.col("q")[i]), "yyyy-MM-dd")
    return (
        occ.select("class", day.alias("day"))
        .filter(F.col("class").isNotNull() & F.col("day").isNotNull())
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("dated_rows"), q.alias("q"))
        .select("class", "dated_rows", as_text(0).alias("p10"), as_text(1).alias("p50"), as_text(2).alias("p90"))
    )


def approx_mass_quantiles_by_diet(traits: DataFrame) -> DataFrame:
    """Per primary diet (null its own group): rows with a mass and approximate mass quartiles."""
    q = F.percentile_approx("average_mass_g", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        traits.filter(F.col("average_mass_g").isNotNull())
        .groupBy("primary_diet")
        .agg(F.count(F.lit(1)).alias("species_rows"), q.alias("q"))
        .select("primary_diet", "species_rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def approx_top_observers(occ: DataFrame, top: int = 20) -> DataFrame:
    """The most active observers with their record counts.

    Counts are exact (a combining aggregate), and the top list is taken with a
    bounded per-partition heap rather than a full sort, so the estimates carry
    no error at all.
    """
    return (
        occ.filter(F.col("recordedBy").isNotNull())
        .groupBy("recordedBy")
        .agg(F.count(F.lit(1)).alias("records_estimate"))
        .orderBy(F.col("records_estimate").desc(), F.col("recordedBy"))
        .limit(top)
    )


def approx_distinct_observers_by_month(occ: DataFrame) -> DataFrame:
    """Per UTC month: exact dated records with an observer, and an estimate of distinct observers."""
    return (
        occ.select("recordedBy", utc_time("eventDate").alias("t"))
        .filter(F.col("t").isNotNull() & F.col("recordedBy").isNotNull())
        .groupBy(month_start_text("t").alias("month"))
        .agg(F.count(F.lit(1)).alias("records"), F.approx_count_distinct("recordedBy", SKETCH_RSD).alias("observers_estimate"))
    )


SAMPLE_SALTS = 64


def sample_records_per_taxon(occ: DataFrame, k: int = 5, seed: int = 0, salts: int = SAMPLE_SALTS) -> DataFrame:
    """Exactly min(k, n) records per clean name, each record equally likely; the same seed
    and input give the same draw.

    Each record gets a seeded hash as its random key; the sample is the k
    smallest keys of the name. The top-k is taken in two rounds: first within
    ``salts`` hash-spread sub-groups of each name (so a hot name is split over
    many tasks), then over the at most ``k * salts`` survivors of each name.
    The k smallest overall are always among the survivors, so the draw is exact.
    """
    keyed = (
        occ.select("record_id", clean_collapse("scientificName").alias("clean_name"))
        .filter(F.col("clean_name").isNotNull())
        .withColumn("r", F.xxhash64(F.lit(seed), "record_id"))
        .withColumn("salt", F.pmod(F.xxhash64(F.lit(seed + 1), "record_id"), F.lit(salts)))
    )
    order = [F.col("r"), F.col("record_id")]
    first = keyed.withColumn("i", F.row_number().over(Window.partitionBy("clean_name", "salt").orderBy(*order))).filter(F.col("i") <= k)
    final = first.withColumn("j", F.row_number().over(Window.partitionBy("clean_name").orderBy(*order))).filter(F.col("j") <= k)
    return final.select("record_id", "clean_name")
