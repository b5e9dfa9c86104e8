"""Taxon-level analytics: richness over time, first and last records, gaps, trends,
naming conflicts and watchlist / threatened-list tracking.

Sightings are first reduced to compact keys (taxon, day, year, ...) with
partial aggregation; windows only ever run over those per-taxon aggregates
(bounded by calendar days or years per taxon), never over raw sightings of a
hot taxon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import date_text, month_start_text, utc_time, years_before
from sightline.functions.labels import habitat_tags
from sightline.functions.names import clean_collapse, clean_drop, clean_spaced
from sightline.plans import sql_parts as S


def _dated(occ: DataFrame) -> DataFrame:
    return occ.withColumn("t", utc_time("eventDate")).filter(F.col("t").isNotNull())


def yearly_richness(occ: DataFrame) -> DataFrame:
    """Per UTC year of dated rows: observations, distinct species, distinct raw names."""
    return (
        _dated(occ)
        .groupBy(F.year("t").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("species").alias("species"),
            F.count_distinct("scientificName").alias("names"),
        )
    )


YEARLY_RICHNESS_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT species) AS BIGINT) AS species, CAST(count(DISTINCT scientificName) AS BIGINT) AS names
FROM {S.OCC} WHERE t IS NOT NULL GROUP BY 1
"""


def monthly_class_counts(occ: DataFrame) -> DataFrame:
    """Per (class, UTC month): observations and distinct raw names, over dated rows with a class."""
    return (
        _dated(occ)
        .filter(F.col("class").isNotNull())
        .groupBy("class", month_start_text("t").alias("month"))
        .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("scientificName").alias("taxa"))
    )


MONTHLY_CLASS_COUNTS_SQL = f"""
SELECT "class", {S.month_text('t')} AS month, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT scientificName) AS BIGINT) AS taxa
FROM {S.OCC} WHERE t IS NOT NULL AND "class" IS NOT NULL GROUP BY ALL
"""


def rolling_year_counts(occ: DataFrame) -> DataFrame:
    """Per (class, month with rows): rows in the month and in the twelve months ending with it.

    The trailing window runs over the per-class monthly aggregate, ranged on a
    month index so months without rows are still counted as calendar months.
    """
    monthly = (
        _dated(occ)
        .filter(F.col("class").isNotNull())
        .groupBy("class", F.date_trunc("month", "t").alias("m"))
        .agg(F.count(F.lit(1)).alias("in_month"))
        .withColumn("idx", F.year("m") * 12 + F.month("m"))
    )
    trailing = Window.partitionBy("class").orderBy("idx").rangeBetween(-11, 0)
    return monthly.select(
        "class",
        F.date_format("m", "yyyy-MM-dd").alias("month"),
        "in_month",
        F.sum("in_month").over(trailing).alias("last_12_months"),
    )


ROLLING_YEAR_COUNTS_SQL = f"""
WITH m AS (
  SELECT "class", date_trunc('month', t) AS m, count(*) AS in_month
  FROM {S.OCC} WHERE t IS NOT NULL AND "class" IS NOT NULL GROUP BY ALL
)
SELECT "class", strftime(m, '%Y-%m-%d') AS month, CAST(in_month AS BIGINT) AS in_month,
       CAST(sum(in_month) OVER (PARTITION BY "class" ORDER BY year(m) * 12 + month(m)
                                RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_12_months
FROM m
"""


def species_first_last_seen(occ: DataFrame) -> DataFrame:
    """Per clean name with a dated row: first and last UTC date, days between, dated and all rows."""
    per = (
        occ.select(clean_collapse("scientificName").alias("clean_name"), utc_time("eventDate").alias("t"))
        .filter(F.col("clean_name").isNotNull())
        .groupBy("clean_name")
        .agg(F.min("t").alias("t0"), F.max("t").alias("t1"), F.count("t").alias("dated_rows"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("dated_rows") > 0)
    )
    return per.select(
        "clean_name",
        date_text("t0").alias("first_date"),
        date_text("t1").alias("last_date"),
        F.datediff(F.to_date("t1"), F.to_date("t0")).cast("bigint").alias("days"),
        "dated_rows",
        "rows",
    )


SPECIES_FIRST_LAST_SEEN_SQL = f"""
SELECT clean_name, {S.date_text('min(t)')} AS first_date, {S.date_text('max(t)')} AS last_date,
       CAST(date_diff('day', CAST(min(t) AS DATE), CAST(max(t) AS DATE)) AS BIGINT) AS days,
       CAST(count(t) AS BIGINT) AS dated_rows, CAST(count(*) AS BIGINT) AS rows
FROM {S.OCC} WHERE clean_name IS NOT NULL GROUP BY clean_name HAVING count(t) > 0
"""


def species_accumulation(occ: DataFrame) -> DataFrame:
    """Discovery curve: per year from the first to the last first-record year, taxa first
    recorded that year (0 allowed) and the running total."""
    firsts = (
        _dated(occ)
        .select(clean_collapse("scientificName").alias("clean_name"), "t")
        .filter(F.col("clean_name").isNotNull())
        .groupBy("clean_name")
        .agg(F.year(F.min("t")).alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("new_taxa"))
    )
    years = firsts.agg(F.min("year").alias("y0"), F.max("year").alias("y1")).select(
        F.explode(F.sequence("y0", "y1")).alias("year")
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        years.join(firsts, "year", "left")
        .select("year", F.coalesce("new_taxa", F.lit(0)).cast("bigint").alias("new_taxa"))
        .withColumn("cumulative_taxa", F.sum("new_taxa").over(running).cast("bigint"))
    )


SPECIES_ACCUMULATION_SQL = f"""
WITH f AS (
  SELECT year(min(t)) AS year FROM {S.OCC} WHERE t IS NOT NULL AND clean_name IS NOT NULL GROUP BY clean_name
), n AS (SELECT year, count(*) AS new_taxa FROM f GROUP BY year),
y AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM f)
SELECT CAST(y.year AS INTEGER) AS year, CAST(coalesce(new_taxa, 0) AS BIGINT) AS new_taxa,
       CAST(sum(coalesce(new_taxa, 0)) OVER (ORDER BY y.year) AS BIGINT) AS cumulative_taxa
FROM y LEFT JOIN n ON y.year = n.year
"""


def habitat_tag_summary(occ: DataFrame) -> DataFrame:
    """Per habitat tag found in the free-text notes: rows and distinct clean names."""
    return (
        occ.select(clean_collapse("scientificName").alias("clean_name"), F.explode(habitat_tags("habitat")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("clean_name").alias("taxa"))
    )


HABITAT_TAG_SUMMARY_SQL = f"""
WITH r AS (
  SELECT 'burrow' AS tag, clean_name FROM {S.OCC} WHERE lower(habitat) LIKE '%burrow%'
  UNION ALL SELECT 'tree hollow', clean_name FROM {S.OCC} WHERE lower(habitat) LIKE '%hollow%'
)
SELECT tag, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT clean_name) AS BIGINT) AS taxa FROM r GROUP BY tag
"""


def species_rank_by_class(occ: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most recorded clean names per class (rows descending, then name), ranked 1..top."""
    counts = (
        occ.select("class", clean_collapse("scientificName").alias("clean_name"))
        .dropna(subset=["class", "clean_name"])
        .groupBy("class", "clean_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = F.row_number().over(Window.partitionBy("class").orderBy(F.col("rows").desc(), F.col("clean_name")))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= top).select("class", "rank", "clean_name", "rows")


SPECIES_RANK_BY_CLASS_SQL = f"""
SELECT "class", CAST(rank AS INTEGER) AS rank, clean_name, CAST(rows AS BIGINT) AS rows FROM (
  SELECT "class", clean_name, count(*) AS rows,
         row_number() OVER (PARTITION BY "class" ORDER BY count(*) DESC, clean_name) AS rank
  FROM {S.OCC} WHERE "class" IS NOT NULL AND clean_name IS NOT NULL GROUP BY "class", clean_name
) WHERE rank <= 5
"""


def taxonomy_conflicts(occ: DataFrame) -> DataFrame:
    """Clean names filed under two or more distinct (class, order, family) placements."""
    keys = ["clean_name", "class", "order", "family"]
    return (
        occ.select(clean_collapse("scientificName").alias("clean_name"), "class", "order", "family")
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("clean_name")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.array_sort(F.collect_list(F.concat_ws("/", "class", "order", "family"))).alias("triples"),
            F.sum("n").alias("rows"),
        )
        .filter(F.col("placements") >= 2)
    )


TAXONOMY_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT clean_name, "class", "order", family, count(*) AS n FROM {S.OCC}
  WHERE clean_name IS NOT NULL AND "class" IS NOT NULL AND "order" IS NOT NULL AND family IS NOT NULL GROUP BY ALL
)
SELECT clean_name, CAST(count(*) AS BIGINT) AS placements,
       list_sort(list("class" || '/' || "order" || '/' || family)) AS triples, CAST(sum(n) AS BIGINT) AS rows
FROM p GROUP BY clean_name HAVING count(*) >= 2
"""


def vernacular_name_conflicts(occ: DataFrame) -> DataFrame:
    """Common names used for two or more distinct clean names."""
    return (
        occ.select("vernacularName", clean_collapse("scientificName").alias("clean_name"))
        .dropna(subset=["vernacularName", "clean_name"])
        .groupBy("vernacularName", "clean_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vernacularName")
        .agg(
            F.count(F.lit(1)).alias("taxa"),
            F.array_sort(F.collect_list("clean_name")).alias("names"),
            F.sum("n").alias("rows"),
        )
        .filter(F.col("taxa") >= 2)
    )


VERNACULAR_NAME_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT vernacularName, clean_name, count(*) AS n FROM {S.OCC}
  WHERE vernacularName IS NOT NULL AND clean_name IS NOT NULL GROUP BY ALL
)
SELECT vernacularName, CAST(count(*) AS BIGINT) AS taxa, list_sort(list(clean_name)) AS names,
       CAST(sum(n) AS BIGINT) AS rows
FROM p GROUP BY vernacularName HAVING count(*) >= 2
"""


def record_gap_analysis(occ: DataFrame) -> DataFrame:
    """Per clean name with two or more distinct sighting days: the longest gap between
    consecutive days and the day it starts (earliest on ties).

    The window runs over distinct (taxon, day) pairs, at most one row per
    calendar day per taxon.
    """
    days = (
        _dated(occ)
        .select(clean_collapse("scientificName").alias("clean_name"), F.to_date("t").alias("d"))
        .filter(F.col("clean_name").isNotNull())
        .distinct()
    )
    prev = F.lag("d").over(Window.partitionBy("clean_name").orderBy("d"))
    gaps = days.withColumn("prev", prev)
    return (
        gaps.groupBy("clean_name")
        .agg(
            F.count(F.lit(1)).alias("sighting_days"),
            F.min(F.when(F.col("prev").isNotNull(), F.struct((-F.datediff("d", "prev")).alias("neg_gap"), F.col("prev").alias("start")))).alias(
                "g"
            ),
        )
        .filter(F.col("sighting_days") >= 2)
        .select(
            "clean_name",
            "sighting_days",
            (-F.col("g.neg_gap")).cast("bigint").alias("longest_gap_days"),
            F.date_format("g.start", "yyyy-MM-dd").alias("gap_start"),
        )
    )


RECORD_GAP_ANALYSIS_SQL = f"""
WITH d AS (SELECT DISTINCT clean_name, CAST(t AS DATE) AS d FROM {S.OCC} WHERE t IS NOT NULL AND clean_name IS NOT NULL),
g AS (SELECT clean_name, d, lag(d) OVER (PARTITION BY clean_name ORDER BY d) AS prev FROM d),
r AS (
  SELECT clean_name, count(*) AS sighting_days,
         arg_min(prev, (-(d - prev), prev)) FILTER (WHERE prev IS NOT NULL) AS start,
         max(d - prev) AS gap
  FROM g GROUP BY clean_name
)
SELECT clean_name, CAST(sighting_days AS BIGINT) AS sighting_days, CAST(gap AS BIGINT) AS longest_gap_days,
       strftime(start, '%Y-%m-%d') AS gap_start
FROM r WHERE sighting_days >= 2
"""


def species_yearly_trend(occ: DataFrame, min_years: int = 5) -> DataFrame:
    """Per clean name seen in at least ``min_years`` UTC years: least-squares slope of the
    yearly count on the year (over years with sightings) and the mean yearly count."""
    yearly = (
        _dated(occ)
        .select(clean_collapse("scientificName").alias("clean_name"), F.year("t").alias("y"))
        .filter(F.col("clean_name").isNotNull())
        .groupBy("clean_name", "y")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )
    return (
        yearly.groupBy("clean_name")
        .agg(
            F.count(F.lit(1)).alias("years"),
            (F.covar_pop("y", "c") / F.var_pop("y")).alias("slope"),
            F.avg("c").alias("mean_count"),
        )
        .filter(F.col("years") >= min_years)
    )


SPECIES_YEARLY_TREND_SQL = f"""
WITH y AS (
  SELECT clean_name, year(t) AS y, CAST(count(*) AS DOUBLE) AS c FROM {S.OCC}
  WHERE t IS NOT NULL AND clean_name IS NOT NULL GROUP BY ALL
)
SELECT clean_name, CAST(count(*) AS BIGINT) AS years, covar_pop(y, c) / var_pop(y) AS slope, avg(c) AS mean_count
FROM y GROUP BY clean_name HAVING count(*) >= 5
"""


def introduced_share_by_year(occ: DataFrame, introduced: DataFrame) -> DataFrame:
    """Per UTC year: dated rows, rows of introduced species (spaced-name match) and their share."""
    species = introduced.filter(F.col("rank") == "species").select(F.col("name").alias("intro_name"), F.lit(True).alias("is_intro"))
    per_name = (
        _dated(occ)
        .select(F.year("t").alias("year"), clean_spaced("scientificName").alias("spaced"))
        .groupBy("year", "spaced")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_name.join(species, F.col("spaced") == F.col("intro_name"), "left")
        .groupBy("year")
        .agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("is_intro"), F.col("n"))), F.lit(0)).alias("introduced"))
        .select("year", "rows", "introduced", (F.col("introduced") / F.col("rows")).alias("share"))
    )


INTRODUCED_SHARE_BY_YEAR_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {S.SPACED} IN (SELECT name FROM introduced_taxa WHERE rank = 'species')) AS BIGINT)
         AS introduced,
       count(*) FILTER (WHERE {S.SPACED} IN (SELECT name FROM introduced_taxa WHERE rank = 'species')) / count(*) AS share
FROM {S.OCC} WHERE t IS NOT NULL GROUP BY 1
"""


def watchlist_yearly_trend(occ: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist name and UTC year with dated sightings: sightings and distinct observers."""
    return (
        _dated(occ)
        .select(clean_drop("scientificName").alias("scientific_name"), F.year("t").alias("year"), "recordedBy")
        .join(watchlist.select("scientific_name"), "scientific_name", "left_semi")
        .groupBy("scientific_name", "year")
        .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("recordedBy").alias("observers"))
    )


WATCHLIST_YEARLY_TREND_SQL = f"""
SELECT {S.DROP} AS scientific_name, CAST(year(t) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS sightings,
       CAST(count(DISTINCT recordedBy) AS BIGINT) AS observers
FROM {S.OCC} WHERE t IS NOT NULL AND {S.DROP} IN (SELECT scientific_name FROM watchlist) GROUP BY ALL
"""


def threatened_status_trend(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per (UTC year, national status): sightings of listed taxa and distinct listed taxa."""
    listed = statuses.filter(F.col("aus_status").isNotNull()).select(F.col("scientific_name").alias("clean_name"), "aus_status")
    return (
        _dated(occ)
        .select(clean_collapse("scientificName").alias("clean_name"), F.year("t").alias("year"))
        .groupBy("clean_name", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(listed, "clean_name")
        .groupBy("year", "aus_status")
        .agg(F.sum("n").alias("sightings"), F.count_distinct("clean_name").alias("taxa"))
    )


THREATENED_STATUS_TREND_SQL = f"""
SELECT CAST(year(o.t) AS INTEGER) AS year, s.aus_status, CAST(count(*) AS BIGINT) AS sightings,
       CAST(count(DISTINCT o.clean_name) AS BIGINT) AS taxa
FROM {S.OCC} o JOIN conservation_status s ON o.clean_name = s.scientific_name
WHERE o.t IS NOT NULL AND s.aus_status IS NOT NULL GROUP BY ALL
"""


def status_list_coverage(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every listed threatened taxon: how often it was recorded and its last UTC date (0 and null if never)."""
    seen = (
        occ.select(clean_collapse("scientificName").alias("scientific_name"), utc_time("eventDate").alias("t"))
        .join(statuses.select("scientific_name"), "scientific_name", "left_semi")
        .groupBy("scientific_name")
        .agg(F.count(F.lit(1)).alias("sightings"), F.max("t").alias("t"))
    )
    return statuses.join(seen, "scientific_name", "left").select(
        "scientific_name",
        "aus_status",
        "nsw_status",
        F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"),
        date_text("t").alias("last_date"),
    )


STATUS_LIST_COVERAGE_SQL = f"""
WITH g AS (SELECT clean_name, count(*) AS n, max(t) AS t FROM {S.OCC} GROUP BY clean_name)
SELECT s.scientific_name, s.aus_status, s.nsw_status, CAST(coalesce(g.n, 0) AS BIGINT) AS sightings,
       {S.date_text('g.t')} AS last_date
FROM conservation_status s LEFT JOIN g ON g.clean_name = s.scientific_name
"""


def watchlist_not_recently_seen(occ: DataFrame, watchlist: DataFrame, as_of: dt.date | str, years: int = 5) -> DataFrame:
    """Watchlist names with no dated sighting at or after ``as_of`` minus ``years`` calendar
    years, including never-seen names: latest earlier date and all sightings."""
    cutoff = years_before(as_of, years)
    per = (
        occ.select(clean_drop("scientificName").alias("scientific_name"), utc_time("eventDate").alias("t"))
        .join(watchlist.select("scientific_name"), "scientific_name", "left_semi")
        .groupBy("scientific_name")
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            F.max(F.when(F.col("t") < cutoff, F.col("t"))).alias("before"),
            F.count_if(F.col("t") >= cutoff).alias("recent"),
        )
    )
    return (
        watchlist.select("scientific_name")
        .join(per, "scientific_name", "left")
        .filter(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select("scientific_name", date_text("before").alias("last_date"), F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"))
    )


def watchlist_not_recently_seen_sql(as_of: str, years: int = 5) -> str:
    cutoff = f"CAST(DATE '{as_of}' - INTERVAL {years} YEAR AS TIMESTAMP)"
    return f"""
WITH g AS (
  SELECT {S.DROP} AS scientific_name, count(*) AS n, max(t) FILTER (WHERE t < {cutoff}) AS before,
         count(*) FILTER (WHERE t >= {cutoff}) AS recent
  FROM {S.OCC} GROUP BY 1
)
SELECT w.scientific_name, {S.date_text('g.before')} AS last_date, CAST(coalesce(g.n, 0) AS BIGINT) AS sightings
FROM watchlist w LEFT JOIN g USING (scientific_name) WHERE coalesce(g.recent, 0) = 0
"""
