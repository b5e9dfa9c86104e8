"""Observers, data resources and survey effort.

Observer and resource columns are heavily skewed (one app holds about half of
all rows, a few observers dominate), so everything here is a hash aggregate
with map-side combine; distinct counts are planned by Spark as a two-level
aggregate on (key, value), which keeps a hot key's work spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import date_text, month_start_text, utc_time
from sightline.functions.geo import grid_cell, valid_point
from sightline.functions.labels import is_generalised
from sightline.functions.names import clean_collapse
from sightline.plans import sql_parts as S
from sightline.session import stored


def data_resource_summary(occ: DataFrame) -> DataFrame:
    """Per publishing data set: records, distinct clean names, UTC date range, generalised share."""
    return (
        occ.select(
            "dataResourceName",
            clean_collapse("scientificName").alias("clean_name"),
            utc_time("eventDate").alias("t"),
            is_generalised("sensitive").alias("gen"),
        )
        .groupBy("dataResourceName")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("clean_name").alias("taxa"),
            date_text(F.min("t")).alias("first_date"),
            date_text(F.max("t")).alias("last_date"),
            (F.count_if("gen") / F.count(F.lit(1))).alias("generalised_share"),
        )
    )


DATA_RESOURCE_SUMMARY_SQL = f"""
SELECT dataResourceName, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT clean_name) AS BIGINT) AS taxa,
       {S.date_text('min(t)')} AS first_date, {S.date_text('max(t)')} AS last_date,
       count(*) FILTER (WHERE {S.GENERALISED}) / count(*) AS generalised_share
FROM {S.OCC} GROUP BY dataResourceName
"""


def observer_summary(occ: DataFrame) -> DataFrame:
    """Per recordedBy text (taken whole): records, distinct species, first and last UTC date."""
    return (
        occ.filter(F.col("recordedBy").isNotNull())
        .select("recordedBy", "species", utc_time("eventDate").alias("t"))
        .groupBy("recordedBy")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("species").alias("species"),
            date_text(F.min("t")).alias("first_date"),
            date_text(F.max("t")).alias("last_date"),
        )
    )


OBSERVER_SUMMARY_SQL = f"""
SELECT recordedBy, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT species) AS BIGINT) AS species,
       {S.date_text('min(t)')} AS first_date, {S.date_text('max(t)')} AS last_date
FROM {S.OCC} WHERE recordedBy IS NOT NULL GROUP BY recordedBy
"""


def _observer_rows(occ: DataFrame) -> DataFrame:
    return (
        occ.select("recordedBy", utc_time("eventDate").alias("t"), clean_collapse("scientificName").alias("clean_name"))
        .filter(F.col("t").isNotNull() & F.col("recordedBy").isNotNull())
        .withColumn("d", F.to_date("t"))
    )


def survey_effort_by_month(occ: DataFrame) -> DataFrame:
    """Per UTC month: distinct observer-days, records, and records per observer-day."""
    per_day = (
        _observer_rows(occ)
        .groupBy("recordedBy", "d")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(month_start_text("d").alias("month"))
        .agg(F.count(F.lit(1)).alias("observer_days"), F.sum("n").alias("records"))
    )
    return per_day.select("month", "observer_days", "records", (F.col("records") / F.col("observer_days")).alias("per_day"))


SURVEY_EFFORT_BY_MONTH_SQL = f"""
WITH d AS (SELECT recordedBy, CAST(t AS DATE) AS d, count(*) AS n FROM {S.OCC}
           WHERE t IS NOT NULL AND recordedBy IS NOT NULL GROUP BY ALL)
SELECT {S.month_text('d')} AS month, CAST(count(*) AS BIGINT) AS observer_days, CAST(sum(n) AS BIGINT) AS records,
       sum(n) / count(*) AS per_day
FROM d GROUP BY 1
"""


def reporting_rate(occ: DataFrame) -> DataFrame:
    """Per (clean name, UTC year): observer-days it was recorded on, the year's observer-days, and the rate."""
    rows = _observer_rows(occ)
    days = rows.select("recordedBy", "d").distinct().groupBy(F.year("d").alias("year")).agg(F.count(F.lit(1)).alias("days"))
    detections = (
        rows.filter(F.col("clean_name").isNotNull())
        .select("clean_name", "recordedBy", "d")
        .distinct()
        .groupBy("clean_name", F.year("d").alias("year"))
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    return detections.join(days, "year").select(
        "clean_name", "year", "detections", "days", (F.col("detections") / F.col("days")).alias("rate")
    )


REPORTING_RATE_SQL = f"""
WITH r AS (SELECT recordedBy, CAST(t AS DATE) AS d, clean_name FROM {S.OCC} WHERE t IS NOT NULL AND recordedBy IS NOT NULL),
y AS (SELECT year(d) AS year, count(*) AS days FROM (SELECT DISTINCT recordedBy, d FROM r) GROUP BY 1),
x AS (SELECT clean_name, year(d) AS year, count(*) AS detections
      FROM (SELECT DISTINCT clean_name, recordedBy, d FROM r WHERE clean_name IS NOT NULL) GROUP BY ALL)
SELECT clean_name, CAST(x.year AS INTEGER) AS year, CAST(detections AS BIGINT) AS detections,
       CAST(days AS BIGINT) AS days, detections / days AS rate
FROM x JOIN y USING (year)
"""


def observer_first_records(occ: DataFrame) -> DataFrame:
    """Per observer: number of clean names whose earliest dated record (ties: smallest record_id) they made."""
    firsts = (
        occ.select("record_id", "recordedBy", clean_collapse("scientificName").alias("clean_name"), utc_time("eventDate").alias("t"))
        .filter(F.col("clean_name").isNotNull() & F.col("t").isNotNull())
        .groupBy("clean_name")
        .agg(F.min(F.struct("t", "record_id", "recordedBy")).alias("first"))
    )
    return (
        firsts.select(F.col("first.recordedBy").alias("recordedBy"))
        .filter(F.col("recordedBy").isNotNull())
        .groupBy("recordedBy")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )


OBSERVER_FIRST_RECORDS_SQL = f"""
WITH f AS (
  SELECT clean_name, arg_min_null(recordedBy, (t, record_id)) AS recordedBy FROM {S.OCC}
  WHERE clean_name IS NOT NULL AND t IS NOT NULL GROUP BY clean_name
)
SELECT recordedBy, CAST(count(*) AS BIGINT) AS firsts FROM f WHERE recordedBy IS NOT NULL GROUP BY recordedBy
"""


def survey_outings(occ: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Field outings rebuilt from the times of each observer's records.

    An outing goes on while each record comes at most ``gap_minutes`` (one or
    more) after the one before. Only records with a time of day count. Per outing: first and last
    time, records, distinct grid cells and the taxa listed.

    Records are first reduced to the minutes in which an observer made any, and
    breaks are found within a day before days are chained, so nobody's records are
    ever sorted as a whole.
    """
    timed = occ.filter(F.col("recordedBy").isNotNull() & F.col("eventDate").rlike("^.{10}[T ]")).withColumn("t", utc_time("eventDate")).filter(F.col("t").isNotNull())
    cell = F.when(valid_point(), F.struct(grid_cell("decimalLatitude").alias("lat"), grid_cell("decimalLongitude").alias("lon")))
    keys = ["recordedBy", "day", "minute"]
    found = stored(timed.select("recordedBy", F.to_date("t").alias("day"), F.date_trunc("minute", "t").alias("minute"), "t", cell.alias("cell"), clean_collapse("scientificName").alias("taxon"))
                   .groupBy(*keys, "cell", "taxon").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last")), "outings")
    minutes = found.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_day, by_day = Window.partitionBy("recordedBy", "day").orderBy("minute"), Window.partitionBy("recordedBy").orderBy("day")
    days = minutes.groupBy("recordedBy", "day").agg(F.max("last").alias("day_last")).select("recordedBy", "day", F.lag("day_last").over(by_day).alias("day_before"))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    before = F.coalesce(F.lag("last").over(in_day), F.col("day_before"))
    begins = minutes.join(days, ["recordedBy", "day"]).withColumn("before", before).withColumn(
        "begin", F.when(F.col("before").isNull() | (F.col("first") > F.col("before") + gap), F.col("first")))
    carried = begins.groupBy("recordedBy", "day").agg(F.max("begin").alias("day_begin")).select(
        "recordedBy", "day", F.max("day_begin").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    started = begins.join(carried, ["recordedBy", "day"]).select(*keys, F.coalesce(F.max("begin").over(in_day), "carried").alias("started"))
    return found.join(started, keys).groupBy("recordedBy", "started").agg(
        F.max("last").alias("ended"), F.sum("n").alias("records"), F.size(F.collect_set("cell")).cast("bigint").alias("cells"),
        F.array_sort(F.collect_set("taxon")).alias("taxa"))
