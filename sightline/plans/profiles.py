"""Profiles and data-quality audits of the occurrence table.

These jobs answer "what is in the export and how clean is it": one-row
profiles, per-resource quality counts, the effect of the name cleaners,
quarantine of failing rows and repeated sightings. All are single-pass
aggregations (partial aggregation first, so a dominant data resource or hot
name never sits whole in one task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import date_text, rebuilt_time, utc_time
from sightline.functions.geo import valid_point
from sightline.functions.labels import is_generalised
from sightline.functions.names import clean_collapse, clean_drop, clean_spaced, is_blank
from sightline.plans import sql_parts as S
from sightline.plans.reports import MAP_COLUMNS


def dataset_profile(occ: DataFrame) -> DataFrame:
    """One row, also for empty input: rows, dated rows, first and last UTC date, distinct raw names."""
    t = utc_time("eventDate")
    return occ.select(t.alias("t"), "scientificName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("t").alias("dated_rows"),
        date_text(F.min("t")).alias("first_date"),
        date_text(F.max("t")).alias("last_date"),
        F.count_distinct("scientificName").alias("distinct_names"),
    )


DATASET_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(t) AS BIGINT) AS dated_rows,
       {S.date_text('min(t)')} AS first_date, {S.date_text('max(t)')} AS last_date,
       CAST(count(DISTINCT scientificName) AS BIGINT) AS distinct_names
FROM {S.OCC}
"""


def name_cleaning_audit(occ: DataFrame) -> DataFrame:
    """Each distinct raw name that at least one cleaner changes, with the three cleaned forms and its row count."""
    names = occ.filter(F.col("scientificName").isNotNull()).groupBy(F.col("scientificName").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    out = names.select(
        "raw_name",
        clean_collapse("raw_name").alias("collapse"),
        clean_drop("raw_name").alias("drop"),
        clean_spaced("raw_name").alias("spaced"),
        "rows",
    )
    raw = F.col("raw_name")
    return out.filter((F.col("collapse") != raw) | (F.col("drop") != raw) | (F.col("spaced") != raw))


NAME_CLEANING_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT scientificName AS raw_name, {S.CLEAN} AS "collapse", {S.DROP} AS "drop", {S.SPACED} AS spaced,
         CAST(count(*) AS BIGINT) AS rows
  FROM occurrences WHERE scientificName IS NOT NULL GROUP BY scientificName
) WHERE "collapse" <> raw_name OR "drop" <> raw_name OR spaced <> raw_name
"""

PLACEHOLDER_BEFORE = "1901-01-01 00:00:01"


def date_quality_audit(occ: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per (data resource, problem): undated ('missing'), unparseable ('invalid'),
    placeholder (before 1901-01-01 00:00:01) and future (on or after the day after
    ``as_of``) records, and how many of them could be rebuilt from date parts."""
    t = utc_time("eventDate")
    future_from = F.date_add(F.lit(str(as_of)).cast("date"), 1).cast("timestamp")
    problem = (
        F.when(is_blank("eventDate"), F.lit("missing"))
        .when(F.col("t").isNull(), F.lit("invalid"))
        .when(F.col("t") < F.lit(PLACEHOLDER_BEFORE).cast("timestamp"), F.lit("placeholder"))
        .when(F.col("t") >= future_from, F.lit("future"))
    )
    return (
        occ.withColumn("t", t)
        .select("dataResourceName", problem.alias("problem"), rebuilt_time().isNotNull().alias("rebuildable"))
        .filter(F.col("problem").isNotNull())
        .groupBy("dataResourceName", "problem")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("rebuildable").alias("rebuildable"))
    )


def date_quality_audit_sql(as_of: str) -> str:
    rebuilt = (
        "try_cast(CASE WHEN year BETWEEN 1 AND 9999 THEN lpad(CAST(year AS VARCHAR), 4, '0') || '-' || "
        "lpad(CAST(coalesce(month, 6) AS VARCHAR), 2, '0') || '-' || lpad(CAST(coalesce(day, 15) AS VARCHAR), 2, '0') END AS DATE)"
    )
    return f"""
WITH r AS (
  SELECT dataResourceName, {rebuilt} IS NOT NULL AS rebuildable,
         CASE WHEN eventDate IS NULL OR {S.trim('eventDate')} = '' THEN 'missing'
              WHEN t IS NULL THEN 'invalid'
              WHEN t < TIMESTAMP '1901-01-01 00:00:01' THEN 'placeholder'
              WHEN t >= CAST(DATE '{as_of}' + INTERVAL 1 DAY AS TIMESTAMP) THEN 'future' END AS problem
  FROM {S.OCC}
)
SELECT dataResourceName, problem, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rebuildable) AS BIGINT) AS rebuildable
FROM r WHERE problem IS NOT NULL GROUP BY ALL
"""


def coordinate_quality_report(occ: DataFrame) -> DataFrame:
    """Per data resource: rows, mappable, missing and NaN coordinates, generalised rows, mappable share."""
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    return occ.groupBy("dataResourceName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid_point()).alias("mappable"),
        F.count_if(lat.isNull() | lon.isNull()).alias("missing"),
        F.count_if(F.isnan(lat) | F.isnan(lon)).alias("nan"),
        F.count_if(is_generalised("sensitive")).alias("generalised"),
        (F.count_if(valid_point()) / F.count(F.lit(1))).alias("mappable_share"),
    )


COORDINATE_QUALITY_REPORT_SQL = f"""
SELECT dataResourceName, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {S.VALID_POINT}) AS BIGINT) AS mappable,
       CAST(count(*) FILTER (WHERE decimalLatitude IS NULL OR decimalLongitude IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE isnan(decimalLatitude) OR isnan(decimalLongitude)) AS BIGINT) AS nan,
       CAST(count(*) FILTER (WHERE {S.GENERALISED}) AS BIGINT) AS generalised,
       count(*) FILTER (WHERE {S.VALID_POINT}) / count(*) AS mappable_share
FROM occurrences GROUP BY dataResourceName
"""


def sensitive_share_by_class(occ: DataFrame) -> DataFrame:
    """Per class (null its own group): rows, generalised rows, rows with a described generalisation, share."""
    return occ.groupBy("class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_generalised("sensitive")).alias("generalised"),
        F.count_if(~is_blank("dataGeneralizations")).alias("described"),
        (F.count_if(is_generalised("sensitive")) / F.count(F.lit(1))).alias("share"),
    )


SENSITIVE_SHARE_BY_CLASS_SQL = f"""
SELECT "class", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {S.GENERALISED}) AS BIGINT) AS generalised,
       CAST(count(*) FILTER (WHERE dataGeneralizations IS NOT NULL AND {S.trim('dataGeneralizations')} <> '') AS BIGINT)
         AS described,
       count(*) FILTER (WHERE {S.GENERALISED}) / count(*) AS share
FROM occurrences GROUP BY "class"
"""

VALIDATION_REASONS = ("no_name", "no_date", "bad_date", "no_coordinates", "bad_coordinates")


def validation_reasons(occ: DataFrame) -> DataFrame:
    """Each row with the array of every reason it fails validation (empty when it passes)."""
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    numbers = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    reasons = F.array(
        F.when(is_blank("scientificName"), F.lit("no_name")),
        F.when(is_blank("eventDate"), F.lit("no_date")),
        F.when(~is_blank("eventDate") & utc_time("eventDate").isNull(), F.lit("bad_date")),
        F.when(~numbers, F.lit("no_coordinates")),
        F.when(numbers & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)), F.lit("bad_coordinates")),
    )
    return occ.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def occurrence_quarantine(occ: DataFrame, path: str) -> DataFrame:
    """Write passing rows to ``path/clean`` and failing rows, with their reasons, to ``path/quarantine``.

    Both tables must be new. Returns one row per failing (record_id, reason),
    read from the quarantine table; rows that pass every check are absent.
    """
    checked = validation_reasons(occ)
    checked.filter(F.size("reasons") == 0).drop("reasons").write.parquet(f"{path}/clean")
    checked.filter(F.size("reasons") > 0).write.parquet(f"{path}/quarantine")
    return occ.sparkSession.read.parquet(f"{path}/quarantine").select("record_id", F.explode("reasons").alias("reason"))


OCCURRENCE_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT record_id, t,
         scientificName IS NULL OR {S.trim('scientificName')} = '' AS no_name,
         eventDate IS NULL OR {S.trim('eventDate')} = '' AS no_date,
         decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL AND NOT isnan(decimalLatitude)
           AND NOT isnan(decimalLongitude) AS numbers, decimalLatitude AS lat, decimalLongitude AS lon
  FROM {S.OCC}
)
SELECT record_id, 'no_name' AS reason FROM r WHERE no_name
UNION ALL SELECT record_id, 'no_date' FROM r WHERE no_date
UNION ALL SELECT record_id, 'bad_date' FROM r WHERE NOT no_date AND t IS NULL
UNION ALL SELECT record_id, 'no_coordinates' FROM r WHERE NOT numbers
UNION ALL SELECT record_id, 'bad_coordinates' FROM r
  WHERE numbers AND NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
"""


def duplicate_sighting_groups(occ: DataFrame) -> DataFrame:
    """Sets of dated records equal in all seventeen mapping columns (date cut to the UTC day).

    Grouping on the full row image is a hash aggregate with map-side combine; only
    the record ids of groups with two or more copies are gathered.
    """
    image = [date_text("t").alias("eventDate") if c == "eventDate" else F.col(f"`{c}`") for c in MAP_COLUMNS]
    return (
        occ.withColumn("t", utc_time("eventDate"))
        .filter(F.col("t").isNotNull())
        .select("record_id", *image)
        .groupBy(*MAP_COLUMNS)
        .agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies"), F.collect_list("record_id").alias("ids"))
        .filter(F.col("copies") >= 2)
        .select("first_record_id", "copies", F.array_sort("ids").alias("record_ids"))
    )


def _duplicate_groups_sql() -> str:
    cols = ", ".join(f"{S.date_text('t')} AS eventDate" if c == "eventDate" else f'"{c}"' for c in MAP_COLUMNS)
    keys = ", ".join(f'"{c}"' for c in MAP_COLUMNS)
    return f"""
SELECT CAST(min(record_id) AS BIGINT) AS first_record_id, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(record_id)) AS record_ids
FROM (SELECT record_id, {cols} FROM {S.OCC} WHERE t IS NOT NULL)
GROUP BY {keys} HAVING count(*) >= 2
"""


DUPLICATE_SIGHTING_GROUPS_SQL = _duplicate_groups_sql()
