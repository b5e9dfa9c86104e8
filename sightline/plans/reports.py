"""The eight standard reports over the occurrence table.

Each report is a pure function of DataFrames. Aggregations run as partial
(map-side) plus final aggregation, so a hot taxon or order never lands whole in
one task; small dimension tables join after aggregation where the result
allows it, which keeps joins on the compact side. Ordering follows the report
files: ascending by code point with nulls last unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import (
    date_text,
    local_date_text,
    local_time,
    months_before,
    rebuilt_time,
    sql_date_text,
    sql_utc_time,
    utc_time,
)
from sightline.functions.labels import (
    EN_DASH,
    UNDERSCORE,
    display_class,
    generalised_flag,
    habitat_tag,
    nest_site,
    nest_type,
    risk_status,
    yes_no,
)
from sightline.functions.geo import has_coordinates
from sightline.functions.names import (
    clean_collapse,
    clean_drop,
    clean_spaced,
    sql_clean_collapse,
    sql_clean_drop,
    sql_clean_spaced,
    sql_trim,
    unicode_trim,
)
from sightline.operators.aggregates import (
    commonest,
    distinct_joined,
    first_non_null,
    mean_ignoring_nan,
    with_grand_total,
)
from sightline.operators.ordering import asc_last

OTHER_SPECIES = "Other Species"
GRAND_TOTAL = "Grand Total"


# ---------------------------------------------------------------------------
# Order summary
# ---------------------------------------------------------------------------


def order_summary_compact(occ: DataFrame) -> DataFrame:
    """Row counts at (order, class, vernacularName, scientificName) grain, rows with an order only.

    This compact aggregate is all the order summary needs; partial aggregates
    of it from separate batches combine by summing ``n``.
    """
    return (
        occ.filter(F.col("order").isNotNull())
        .groupBy("order", "class", "vernacularName", "scientificName")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def order_summary_from_compact(compact: DataFrame) -> DataFrame:
    """The order summary derived from (possibly several, unsummed) compact aggregates."""
    compact = compact.groupBy("order", "class", "vernacularName", "scientificName").agg(F.sum("n").alias("n"))
    pairs = (
        compact.filter(F.col("class").isNotNull())
        .groupBy("order", "class")
        .agg(
            F.count_distinct("scientificName").alias("total_species"),
            F.coalesce(F.sum(F.when(F.col("scientificName").isNotNull(), F.col("n"))), F.lit(0)).alias(
                "total_observations"
            ),
        )
    )
    names = (
        compact.filter(F.col("vernacularName").isNotNull())
        .groupBy("order", "vernacularName")
        .agg(F.sum("n").alias("n"))
        .groupBy("order")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("vernacularName").alias("v")))["v"].alias("order_description"))
    )
    total = F.sum("total_observations").over(Window.partitionBy())
    return (
        pairs.join(names, "order", "left")
        .select(
            "order",
            "class",
            F.col("total_species").cast("bigint"),
            F.col("total_observations").cast("bigint"),
            F.when(total > 0, F.rint(F.lit(1000.0) * F.col("total_observations") / total) / 10).alias("proportion"),
            F.coalesce("order_description", F.lit(OTHER_SPECIES)).alias("order_description"),
        )
        .orderBy(F.col("total_observations").desc(), *asc_last("order", "class"))
    )


def order_summary(occ: DataFrame) -> DataFrame:
    """Per (order, class): species richness, observations, share of all observations and
    the order's commonest common name.

    One scan feeds a compact aggregate at (order, class, vernacularName,
    scientificName) grain; both the pair counts and the per-order name ranking
    are derived from that small aggregate, so the facts are shuffled once.
    """
    return order_summary_from_compact(order_summary_compact(occ))


ORDER_SUMMARY_SQL = """
WITH p AS (
  SELECT "order", "class", count(scientificName) AS total_observations,
         count(DISTINCT scientificName) AS total_species
  FROM occurrences WHERE "order" IS NOT NULL AND "class" IS NOT NULL GROUP BY ALL
), v AS (
  SELECT "order", vernacularName, count(*) AS c FROM occurrences
  WHERE "order" IS NOT NULL AND vernacularName IS NOT NULL GROUP BY ALL
), m AS (
  SELECT "order", vernacularName FROM (
    SELECT *, row_number() OVER (PARTITION BY "order" ORDER BY c DESC, vernacularName) AS rn FROM v
  ) WHERE rn = 1
)
SELECT p."order", p."class", CAST(total_species AS BIGINT) AS total_species,
       CAST(total_observations AS BIGINT) AS total_observations,
       round_even(1000.0::DOUBLE * total_observations / nullif(sum(total_observations) OVER (), 0), 0) / 10
         AS proportion,
       coalesce(m.vernacularName, 'Other Species') AS order_description
FROM p LEFT JOIN m USING ("order")
ORDER BY total_observations DESC, "order", "class"
"""


# ---------------------------------------------------------------------------
# Class summary
# ---------------------------------------------------------------------------


def class_summary(occ: DataFrame, class_labels: DataFrame, introduced: DataFrame) -> DataFrame:
    """Observations and species per display class, exotic mammal orders left out, plus a
    ``Grand Total`` row summing the rows above (species summed, not recounted)."""
    excluded = introduced.filter(F.col("rank") == "order").select(F.col("name").alias("excluded_order"))
    rows = occ.select("class", "order", "scientificName").join(
        excluded,
        (F.col("class") == "Mammalia") & (unicode_trim("order") == F.col("excluded_order")),
        "left_anti",
    )
    summary = (
        rows.withColumn("class_display", display_class("class", "order", UNDERSCORE))
        .filter(F.col("class_display").isNotNull())
        .groupBy("class_display")
        .agg(
            F.count("scientificName").alias("num_observations"),
            F.count_distinct("scientificName").alias("num_species"),
        )
        .join(class_labels.select("class_display", "class_description"), "class_display", "left")
        .select(
            "class_display",
            "num_observations",
            "num_species",
            F.coalesce("class_description", F.lit("")).alias("class_description"),
        )
    )
    report = with_grand_total(
        summary, "class_display", GRAND_TOTAL, ["num_observations", "num_species"], {"class_description": ""}
    )
    is_total = F.col("is_total")
    return (
        report.withColumn("is_total", F.col("class_display") == GRAND_TOTAL)
        .withColumn("num_observations", F.col("num_observations").cast("bigint"))
        .withColumn("num_species", F.col("num_species").cast("bigint"))
        .orderBy(is_total, F.col("class_display"))
        .drop("is_total")
    )


def _sql_display_class(sep: str) -> str:
    trimmed = sql_trim('"order"')
    return (
        f"CASE WHEN \"class\" = 'Mammalia' THEN CASE WHEN {trimmed} IN ('Chiroptera', 'Monotremata') "
        f"THEN 'Mammalia{sep}' || {trimmed} ELSE 'Mammalia{sep}other' END ELSE \"class\" END"
    )


CLASS_SUMMARY_SQL = f"""
WITH r AS (
  SELECT scientificName, {_sql_display_class(UNDERSCORE)} AS class_display
  FROM occurrences
  WHERE NOT coalesce("class" = 'Mammalia'
        AND {sql_trim('"order"')} IN (SELECT name FROM introduced_taxa WHERE rank = 'order'), false)
), s AS (
  SELECT class_display, count(scientificName) AS num_observations,
         count(DISTINCT scientificName) AS num_species
  FROM r WHERE class_display IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT s.class_display, CAST(num_observations AS BIGINT) AS num_observations,
         CAST(num_species AS BIGINT) AS num_species, coalesce(l.class_description, '') AS class_description
  FROM s LEFT JOIN class_labels l USING (class_display)
  UNION ALL
  SELECT 'Grand Total', CAST(coalesce(sum(num_observations), 0) AS BIGINT),
         CAST(coalesce(sum(num_species), 0) AS BIGINT), '' FROM s
)
ORDER BY class_display = 'Grand Total', class_display
"""


# ---------------------------------------------------------------------------
# Species summary
# ---------------------------------------------------------------------------

INTRODUCED = "Introduced"
NATIVE = "Native"


def species_summary(occ: DataFrame, introduced: DataFrame) -> DataFrame:
    """Per (display class, order, clean name, common name, native status): observations and
    latest sighting date, undated rows rebuilt from their date parts.

    Native status depends on the clean name alone, so it is joined to the
    aggregate rather than to every sighting.
    """
    introduced_species = introduced.filter(F.col("rank") == "species").select(F.col("name").alias("intro_name"))
    t = F.coalesce(utc_time("eventDate"), rebuilt_time("year", "month", "day"))
    keys = ["class_display", "order", "scientificName_clean", "vernacularName"]
    grouped = (
        occ.select(
            display_class("class", "order", UNDERSCORE).alias("class_display"),
            "order",
            clean_spaced("scientificName").alias("scientificName_clean"),
            "vernacularName",
            t.alias("t"),
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("num_observations"), F.max("t").alias("t"))
    )
    return (
        grouped.join(introduced_species, F.col("scientificName_clean") == F.col("intro_name"), "left")
        .select(
            *keys[:3],
            "vernacularName",
            F.when(F.col("intro_name").isNotNull(), F.lit(INTRODUCED)).otherwise(F.lit(NATIVE)).alias("native_status"),
            "num_observations",
            date_text("t").alias("most_recent_date"),
        )
        .orderBy(*asc_last("class_display", "vernacularName", "order", "scientificName_clean"))
    )


def _sql_time_or_rebuilt() -> str:
    rebuilt = (
        "try_cast(CASE WHEN year BETWEEN 1 AND 9999 THEN "
        "lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(coalesce(month, 6) AS VARCHAR), 2, '0') || '-' "
        "|| lpad(CAST(coalesce(day, 15) AS VARCHAR), 2, '0') END AS DATE)"
    )
    return f"coalesce({sql_utc_time('eventDate')}, CAST({rebuilt} AS TIMESTAMP))"


SPECIES_SUMMARY_SQL = f"""
WITH r AS (
  SELECT {_sql_display_class(UNDERSCORE)} AS class_display, "order",
         {sql_clean_spaced('scientificName')} AS scientificName_clean, vernacularName,
         {_sql_time_or_rebuilt()} AS t
  FROM occurrences
), g AS (
  SELECT class_display, "order", scientificName_clean, vernacularName,
         count(*) AS num_observations, max(t) AS t
  FROM r WHERE class_display IS NOT NULL AND "order" IS NOT NULL AND scientificName_clean IS NOT NULL
    AND vernacularName IS NOT NULL
  GROUP BY ALL
)
SELECT class_display, "order", scientificName_clean, vernacularName,
       CASE WHEN scientificName_clean IN (SELECT name FROM introduced_taxa WHERE rank = 'species')
            THEN 'Introduced' ELSE 'Native' END AS native_status,
       CAST(num_observations AS BIGINT) AS num_observations, {sql_date_text('t')} AS most_recent_date
FROM g
ORDER BY class_display, vernacularName, "order", scientificName_clean
"""


# ---------------------------------------------------------------------------
# Key species
# ---------------------------------------------------------------------------


KEY_SPECIES_KEYS = ["class", "common_name", "scientific_name"]


def key_species_partial(occ: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (class label, common name, clean name) of watchlist taxa: row count and latest
    UTC time. Partials from separate batches combine by sum and max."""
    return (
        occ.select(
            display_class("class", "order", EN_DASH).alias("class"),
            F.col("vernacularName").alias("common_name"),
            clean_drop("scientificName").alias("scientific_name"),
            utc_time("eventDate").alias("t"),
        )
        .join(watchlist.select("scientific_name"), "scientific_name", "left_semi")
        .dropna(subset=KEY_SPECIES_KEYS)
        .groupBy(*KEY_SPECIES_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("t"))
    )


def key_species_from_partial(partial: DataFrame) -> DataFrame:
    return (
        partial.groupBy(*KEY_SPECIES_KEYS)
        .agg(F.sum("n").alias("num_observations"), F.max("t").alias("t"))
        .select(*KEY_SPECIES_KEYS, F.col("num_observations").cast("bigint"), date_text("t").alias("most_recent_date"))
        .orderBy(*asc_last(*KEY_SPECIES_KEYS))
    )


def key_species_report(occ: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For watchlist taxa: observations (dated or not) and latest UTC sighting date per
    (class label, common name, clean name). Listed taxa never seen give no row."""
    return key_species_from_partial(key_species_partial(occ, watchlist))


KEY_SPECIES_REPORT_SQL = f"""
WITH r AS (
  SELECT {_sql_display_class(EN_DASH)} AS "class", vernacularName AS common_name,
         {sql_clean_drop('scientificName')} AS scientific_name, {sql_utc_time('eventDate')} AS t
  FROM occurrences
)
SELECT "class", common_name, scientific_name, CAST(count(*) AS BIGINT) AS num_observations,
       {sql_date_text('max(t)')} AS most_recent_date
FROM r
WHERE scientific_name IN (SELECT scientific_name FROM watchlist)
  AND "class" IS NOT NULL AND common_name IS NOT NULL
GROUP BY ALL
ORDER BY "class", common_name, scientific_name
"""


# ---------------------------------------------------------------------------
# At-risk register
# ---------------------------------------------------------------------------

AT_RISK_COLUMNS = [
    "class",
    "order",
    "scientificName",
    "vernacularName",
    "number_of_observations",
    "most_recent_observation",
    "aus_status",
    "nsw_status",
    "sensitive_generalised_gps",
    "habitat_flag",
    "at_risk_status",
    "decimalLatitude",
    "decimalLongitude",
]


def at_risk_register(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per clean taxon name that is threatened, has generalised coordinates or a
    burrow/hollow habitat: counts, latest date, statuses, flags and centroid.

    Null names form one group (reported with name ''). "First" values follow
    ``record_id`` order, so the result does not depend on partitioning. The
    status list joins the per-taxon aggregate, not the sightings.
    """
    rows = occ.select(
        "record_id",
        clean_collapse("scientificName").alias("name_key"),
        "class",
        "order",
        "vernacularName",
        local_date_text("eventDate").alias("local_date"),
        generalised_flag(occ.columns).alias("generalised"),
        habitat_tag("habitat").alias("tag"),
        "decimalLatitude",
        "decimalLongitude",
    )
    per_taxon = rows.groupBy("name_key").agg(
        F.coalesce(first_non_null("class"), F.lit("")).alias("class"),
        F.coalesce(first_non_null("order"), F.lit("")).alias("order"),
        F.coalesce(first_non_null("vernacularName"), F.lit("")).alias("vernacularName"),
        F.count(F.lit(1)).alias("number_of_observations"),
        F.max("local_date").alias("most_recent_observation"),
        F.bool_or("generalised").alias("generalised"),
        distinct_joined(F.col("tag")).alias("habitat_flag"),
        mean_ignoring_nan("decimalLatitude").alias("decimalLatitude"),
        mean_ignoring_nan("decimalLongitude").alias("decimalLongitude"),
    )
    listed = statuses.select(
        F.col("scientific_name").alias("listed_name"), F.col("aus_status").alias("aus"), F.col("nsw_status").alias("nsw")
    )
    joined = per_taxon.join(listed, F.col("name_key") == F.col("listed_name"), "left").select(
        "*",
        F.coalesce("aus", F.lit("")).alias("aus_status"),
        F.coalesce("nsw", F.lit("")).alias("nsw_status"),
    )
    return (
        joined.withColumn("at_risk_status", risk_status("aus_status", "nsw_status", "generalised", "habitat_flag"))
        .filter(F.col("at_risk_status") != "")
        .withColumn("scientificName", F.coalesce("name_key", F.lit("")))
        .withColumn("sensitive_generalised_gps", yes_no("generalised"))
        .select(*AT_RISK_COLUMNS)
        .orderBy(*asc_last("class", "order", "vernacularName", "scientificName"))
    )


def _sql_local_date() -> str:
    return f"CASE WHEN {sql_utc_time('eventDate')} IS NOT NULL THEN substr(eventDate, 1, 10) END"


AT_RISK_REGISTER_SQL = f"""
WITH r AS (
  SELECT record_id, {sql_clean_collapse('scientificName')} AS name_key, "class", "order", vernacularName,
         {_sql_local_date()} AS local_date,
         coalesce(lower({sql_trim('sensitive')}) = 'alreadygeneralised', false) AS generalised,
         CASE WHEN lower(habitat) LIKE '%burrow%' AND lower(habitat) LIKE '%hollow%' THEN 'burrow; tree hollow'
              WHEN lower(habitat) LIKE '%burrow%' THEN 'burrow'
              WHEN lower(habitat) LIKE '%hollow%' THEN 'tree hollow' END AS tag,
         decimalLatitude, decimalLongitude
  FROM occurrences
), g AS (
  SELECT name_key,
         coalesce(arg_min("class", record_id) FILTER (WHERE "class" IS NOT NULL), '') AS "class",
         coalesce(arg_min("order", record_id) FILTER (WHERE "order" IS NOT NULL), '') AS "order",
         coalesce(arg_min(vernacularName, record_id) FILTER (WHERE vernacularName IS NOT NULL), '') AS vernacularName,
         count(*) AS number_of_observations, max(local_date) AS most_recent_observation,
         bool_or(generalised) AS generalised,
         coalesce(array_to_string(list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))), '; '), '')
           AS habitat_flag,
         avg(decimalLatitude) FILTER (WHERE NOT isnan(decimalLatitude)) AS decimalLatitude,
         avg(decimalLongitude) FILTER (WHERE NOT isnan(decimalLongitude)) AS decimalLongitude
  FROM r GROUP BY name_key
), j AS (
  SELECT g.*, coalesce(s.aus_status, '') AS aus_status, coalesce(s.nsw_status, '') AS nsw_status
  FROM g LEFT JOIN conservation_status s ON g.name_key = s.scientific_name
), k AS (
  SELECT *, concat_ws('; ',
      CASE WHEN aus_status IN ('Endangered', 'Vulnerable') THEN 'Aus: ' || aus_status END,
      CASE WHEN nsw_status IN ('Endangered', 'Vulnerable') THEN 'NSW: ' || nsw_status END,
      CASE WHEN generalised THEN 'Sensitive (generalised GPS)' END,
      CASE WHEN habitat_flag <> '' THEN 'Habitat: ' || habitat_flag END) AS at_risk_status
  FROM j
)
SELECT "class", "order", coalesce(name_key, '') AS scientificName, vernacularName,
       CAST(number_of_observations AS BIGINT) AS number_of_observations, most_recent_observation,
       aus_status, nsw_status, CASE WHEN generalised THEN 'Yes' ELSE 'No' END AS sensitive_generalised_gps,
       habitat_flag, at_risk_status, decimalLatitude, decimalLongitude
FROM k WHERE at_risk_status <> ''
ORDER BY "class", "order", vernacularName, scientificName
"""


def at_risk_register_top20(occ: DataFrame, statuses: DataFrame) -> DataFrame:
    """Preview: the first twenty rows of the at-risk register in report order."""
    return at_risk_register(occ, statuses).limit(20)


AT_RISK_REGISTER_TOP20_SQL = f"SELECT * FROM ({AT_RISK_REGISTER_SQL}) LIMIT 20"


# ---------------------------------------------------------------------------
# Bird trait profile
# ---------------------------------------------------------------------------

TRAIT_COLUMNS = ["iucn_status", "average_mass_g", "primary_habitat", "primary_diet", "migratory"]
DATE_FLOOR = "1901-01-01 00:00:00"


def decode_nest_sheet(nests: DataFrame) -> DataFrame:
    """The nest sheet as readable label lists: one row per sheet row (repeats kept)."""
    cols = nests.columns
    return nests.select(
        F.col("latin_name").alias("scientific_name"),
        nest_type(cols).alias("nest_type"),
        nest_site(cols).alias("nest_site"),
    )


def bird_trait_profile(occ: DataFrame, traits: DataFrame, nests: DataFrame) -> DataFrame:
    """Per bird species seen after 1901-01-01: commonest common name, latest local date,
    trait-sheet traits and decoded nest type and site.

    Sightings are aggregated to one row per species first, then left-joined to
    the two sheets on the exact name; repeated sheet names multiply rows.
    """
    t = local_time("eventDate")
    per_species = (
        occ.filter((F.col("class") == "Aves") & F.col("species").isNotNull())
        .select("species", "vernacularName", t.alias("t"))
        .filter(F.col("t") > F.lit(DATE_FLOOR).cast("timestamp_ntz"))
        .groupBy("species")
        .agg(commonest("vernacularName").alias("common_name"), F.max("t").alias("t"))
    )
    trait_rows = traits.select(F.col("scientific_name").alias("trait_name"), *TRAIT_COLUMNS)
    nest_rows = decode_nest_sheet(nests).withColumnRenamed("scientific_name", "nest_name")
    out_cols = ["scientific_name", "common_name", "most_recent_date", *TRAIT_COLUMNS, "nest_type", "nest_site"]
    return (
        per_species.join(trait_rows, F.col("species") == F.col("trait_name"), "left")
        .join(nest_rows, F.col("species") == F.col("nest_name"), "left")
        .select(
            F.col("species").alias("scientific_name"),
            "common_name",
            date_text("t").alias("most_recent_date"),
            *TRAIT_COLUMNS,
            "nest_type",
            "nest_site",
        )
        .orderBy(*asc_last(*out_cols))
    )


def _sql_flag_labels(prefix: str, labels: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {prefix}{code} = 1 THEN '{label.replace(chr(39), chr(39) * 2)}' END" for code, label in labels)
    return f"nullif(concat_ws(', ', {parts}), '')"


def _nest_sql() -> str:
    from sightline.schema import NEST_SITE_LABELS, NEST_TYPE_LABELS

    return (
        f"SELECT latin_name AS scientific_name, {_sql_flag_labels('nest_type_', NEST_TYPE_LABELS)} AS nest_type, "
        f"{_sql_flag_labels('nest_sbs_', NEST_SITE_LABELS)} AS nest_site FROM nest_details"
    )


NEST_SHEET_DECODE_SQL = _nest_sql()

BIRD_TRAIT_PROFILE_SQL = f"""
WITH b AS (
  SELECT species, vernacularName,
         CASE WHEN {sql_utc_time('eventDate')} IS NOT NULL THEN
           CAST(regexp_replace(eventDate, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) END AS t
  FROM occurrences WHERE "class" = 'Aves' AND species IS NOT NULL
), b2 AS (SELECT * FROM b WHERE t > TIMESTAMP '1901-01-01 00:00:00'),
v AS (
  SELECT species, vernacularName FROM (
    SELECT species, vernacularName, row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, vernacularName) AS rn
    FROM b2 WHERE vernacularName IS NOT NULL GROUP BY species, vernacularName
  ) WHERE rn = 1
), s AS (SELECT species, max(t) AS t FROM b2 GROUP BY species),
n AS ({NEST_SHEET_DECODE_SQL})
SELECT s.species AS scientific_name, v.vernacularName AS common_name, {sql_date_text('s.t')} AS most_recent_date,
       tr.iucn_status, tr.average_mass_g, tr.primary_habitat, tr.primary_diet, tr.migratory, n.nest_type, n.nest_site
FROM s LEFT JOIN v USING (species)
LEFT JOIN bird_traits tr ON s.species = tr.scientific_name
LEFT JOIN n ON s.species = n.scientific_name
ORDER BY scientific_name
"""


# ---------------------------------------------------------------------------
# Recent survey map
# ---------------------------------------------------------------------------

MAP_COLUMNS = [
    "scientificName",
    "vernacularName",
    "class",
    "order",
    "family",
    "eventDate",
    "year",
    "month",
    "day",
    "dataResourceName",
    "recordedBy",
    "samplingProtocol",
    "decimalLatitude",
    "decimalLongitude",
    "dataGeneralizations",
    "locality",
    "verbatimLocality",
]
MAP_ORDER = ["eventDate", "scientificName", "decimalLatitude", "decimalLongitude"] + [
    c for c in MAP_COLUMNS if c not in ("eventDate", "scientificName", "decimalLatitude", "decimalLongitude")
]
#: Columns the map fills with empty text when a delivery lacks them.
MAP_OPTIONAL = [c for c in MAP_COLUMNS if c != "eventDate"]
_DOUBLE_MAP_COLUMNS = ("year", "month", "day", "decimalLatitude", "decimalLongitude")


def survey_map_rows(occ: DataFrame, as_of: dt.date | str, months: int = 6) -> DataFrame:
    """The distinct, dated, geolocated sightings since ``as_of`` minus ``months`` calendar
    months (00:00 UTC, no upper bound), in the seventeen mapping columns, unordered.

    A mapping column missing from the input is filled with '' (null for the
    numeric ones), so partial exports still map.
    """
    t = utc_time("eventDate")
    present = set(occ.columns)

    def column(c: str):
        if c == "eventDate":
            return date_text("t").alias(c)
        if c in _DOUBLE_MAP_COLUMNS:
            return (F.col(f"`{c}`").cast("double") if c in present else F.lit(None).cast("double")).alias(c)
        return (F.col(f"`{c}`") if c in present else F.lit("")).alias(c)

    lat = F.col("decimalLatitude") if "decimalLatitude" in present else F.lit(None).cast("double")
    lon = F.col("decimalLongitude") if "decimalLongitude" in present else F.lit(None).cast("double")
    return (
        occ.withColumn("t", t)
        .filter(F.col("t") >= months_before(as_of, months))
        .filter(has_coordinates(lat, lon))
        .select(*[column(c) for c in MAP_COLUMNS])
        .distinct()
    )


def recent_survey_map(occ: DataFrame, as_of: dt.date | str, months: int = 6) -> DataFrame:
    """Recent survey map extract, ordered by date, name, position, then the other columns."""
    return survey_map_rows(occ, as_of, months).orderBy(*asc_last(*MAP_ORDER))


def survey_map_preview(occ: DataFrame, as_of: dt.date | str, months: int = 6) -> DataFrame:
    """Preview: the first five rows of the recent survey map in its order."""
    return recent_survey_map(occ, as_of, months).limit(5)


def recent_survey_map_sql(as_of: str, months: int = 6) -> str:
    cols = []
    for c in MAP_COLUMNS:
        if c == "eventDate":
            cols.append(f"{sql_date_text('t')} AS eventDate")
        elif c in ("year", "month", "day"):
            cols.append(f'CAST("{c}" AS DOUBLE) AS "{c}"')
        else:
            cols.append(f'"{c}"')
    order = ", ".join(f'"{c}" NULLS LAST' for c in MAP_ORDER)
    return f"""
SELECT DISTINCT {', '.join(cols)}
FROM (SELECT *, {sql_utc_time('eventDate')} AS t FROM occurrences)
WHERE t >= CAST(DATE '{as_of}' - INTERVAL {months} MONTH AS TIMESTAMP)
  AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL
  AND NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude)
ORDER BY {order}
"""


# ---------------------------------------------------------------------------
# Sighting timeline
# ---------------------------------------------------------------------------

TIMELINE_COLUMNS = ["scientificName", "vernacularName", "class", "order", "family", "eventDate"]
YEAR_FROM = 1970
MIN_RECORDS = 2


def timeline_stages(occ: DataFrame, introduced: DataFrame, year_from: int = YEAR_FROM) -> list[tuple[str, DataFrame]]:
    """The timeline's row filters, each applied to the survivors of the one before.

    Returns ``(stage name, survivors)`` for the four row-level stages. The
    native test uses ``establishmentMeans`` when the table has it (null and
    other spellings kept); otherwise it drops genera listed as introduced
    (null genus kept).
    """
    species_rank = occ.filter(F.col("taxonRank") == "species")
    if "establishmentMeans" in occ.columns:
        native = species_rank.filter(~F.col("establishmentMeans").eqNullSafe("introduced"))
    else:
        genera = introduced.filter(F.col("rank") == "genus").select(F.col("name").alias("intro_genus"))
        native = species_rank.join(genera, F.col("genus") == F.col("intro_genus"), "left_anti")
    recent = native.filter(F.col("year") >= year_from)
    dated = recent.withColumn("t", utc_time("eventDate")).filter(
        F.col("t").isNotNull() & F.col("scientificName").isNotNull()
    )
    return [("species rank", species_rank), ("native", native), (f"year from {year_from}", recent), ("valid date and name", dated)]


def sighting_timeline(
    occ: DataFrame, introduced: DataFrame, year_from: int = YEAR_FROM, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Dated, native, species-rank sightings since ``year_from`` of taxa (raw names) seen at
    least ``min_records`` times among the survivors; one row per sighting.

    Minimum support is an aggregate joined back with a semi join instead of a
    window over the taxon, so a hot taxon never becomes one window partition;
    adaptive execution broadcasts the name list when it is small and splits
    skewed partitions when it is not.
    """
    dated = timeline_stages(occ, introduced, year_from)[-1][1]
    supported = (
        dated.groupBy("scientificName").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_records).select("scientificName")
    )
    return (
        dated.join(supported, "scientificName", "left_semi")
        .select("scientificName", "vernacularName", "class", "order", "family", date_text("t").alias("eventDate"))
        .orderBy(*asc_last("class", "order", "scientificName", "eventDate", "vernacularName", "family"))
    )


SIGHTING_TIMELINE_SQL = f"""
WITH s AS (
  SELECT *, {sql_utc_time('eventDate')} AS t FROM occurrences
  WHERE taxonRank = 'species' AND establishmentMeans IS DISTINCT FROM 'introduced' AND year >= 1970
), d AS (SELECT * FROM s WHERE t IS NOT NULL AND scientificName IS NOT NULL),
k AS (SELECT scientificName FROM d GROUP BY scientificName HAVING count(*) >= 2)
SELECT scientificName, vernacularName, "class", "order", family, {sql_date_text('t')} AS eventDate
FROM d WHERE scientificName IN (SELECT scientificName FROM k)
ORDER BY "class" NULLS LAST, "order" NULLS LAST, scientificName, eventDate, vernacularName NULLS LAST, family NULLS LAST
"""


def timeline_filter_funnel(occ: DataFrame, introduced: DataFrame | None = None, year_from: int = YEAR_FROM, min_records: int = MIN_RECORDS) -> DataFrame:
    """Rows kept and removed by each successive timeline filter, as a table.

    One pass: each row is tagged with how many leading stages it survives,
    counted per raw name (partial aggregation absorbs hot names), and the
    per-name counts are summed; stage 5 keeps the names with enough stage-4
    rows.
    """
    p1 = F.coalesce(F.col("taxonRank") == "species", F.lit(False))
    if "establishmentMeans" in occ.columns:
        p2 = ~F.col("establishmentMeans").eqNullSafe("introduced")
        base = occ
    else:
        genera = introduced.filter(F.col("rank") == "genus").select(F.col("name").alias("intro_genus"), F.lit(True).alias("intro"))
        base = occ.join(genera, F.col("genus") == F.col("intro_genus"), "left")
        p2 = F.col("intro").isNull()
    p3 = F.coalesce(F.col("year") >= year_from, F.lit(False))
    p4 = utc_time("eventDate").isNotNull() & F.col("scientificName").isNotNull()
    s1, s2 = p1, p1 & p2
    s3 = s2 & p3
    s4 = s3 & p4
    per_name = base.groupBy("scientificName").agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(s1).alias("c1"),
        F.count_if(s2).alias("c2"),
        F.count_if(s3).alias("c3"),
        F.count_if(s4).alias("c4"),
    )
    totals = per_name.agg(
        *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"k{i}") for i in range(5)],
        F.coalesce(F.sum(F.when(F.col("c4") >= min_records, F.col("c4"))), F.lit(0)).alias("k5"),
    )
    names = ["loaded", "species rank", "native", f"year from {year_from}", "valid date and name", "two or more records"]
    stages = F.array(
        *[F.struct(F.lit(i).alias("step"), F.lit(n).alias("stage"), F.col(f"k{i}").cast("bigint").alias("kept")) for i, n in enumerate(names)]
    )
    exploded = totals.select(F.inline(stages))
    prev = F.lag("kept").over(Window.orderBy("step"))
    return exploded.select(
        "step", "stage", "kept", F.coalesce(prev - F.col("kept"), F.lit(0)).cast("bigint").alias("removed")
    ).orderBy("step")


TIMELINE_FILTER_FUNNEL_SQL = f"""
WITH r AS (
  SELECT scientificName,
         coalesce(taxonRank = 'species', false) AS p1,
         establishmentMeans IS DISTINCT FROM 'introduced' AS p2,
         coalesce(year >= 1970, false) AS p3,
         {sql_utc_time('eventDate')} IS NOT NULL AND scientificName IS NOT NULL AS p4
  FROM occurrences
), n AS (
  SELECT scientificName, count(*) c0, count(*) FILTER (WHERE p1) c1, count(*) FILTER (WHERE p1 AND p2) c2,
         count(*) FILTER (WHERE p1 AND p2 AND p3) c3, count(*) FILTER (WHERE p1 AND p2 AND p3 AND p4) c4
  FROM r GROUP BY scientificName
), t AS (
  SELECT coalesce(sum(c0), 0) k0, coalesce(sum(c1), 0) k1, coalesce(sum(c2), 0) k2, coalesce(sum(c3), 0) k3,
         coalesce(sum(c4), 0) k4, coalesce(sum(c4) FILTER (WHERE c4 >= 2), 0) k5 FROM n
), s AS (
  SELECT 0 AS step, 'loaded' AS stage, k0 AS kept FROM t UNION ALL
  SELECT 1, 'species rank', k1 FROM t UNION ALL
  SELECT 2, 'native', k2 FROM t UNION ALL
  SELECT 3, 'year from 1970', k3 FROM t UNION ALL
  SELECT 4, 'valid date and name', k4 FROM t UNION ALL
  SELECT 5, 'two or more records', k5 FROM t
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(kept AS BIGINT) AS kept,
       CAST(coalesce(lag(kept) OVER (ORDER BY step) - kept, 0) AS BIGINT) AS removed
FROM s ORDER BY step
"""
