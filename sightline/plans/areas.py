"""Managed areas: survey gaps, completeness of species lists, and threatened records near their edges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import utc_time
from sightline.functions.geo import EARTH_RADIUS_KM, grid_cell, valid_point
from sightline.functions.labels import is_generalised
from sightline.functions.names import clean_collapse
from sightline.operators.cells import CELL, edge_cells, in_areas, middles_inside
from sightline.plans.spatial import THREAT_CATEGORIES


def _dated_points(occ: DataFrame) -> DataFrame:
    dated = occ.filter(valid_point()).withColumn("day", F.to_date(utc_time("eventDate")))
    return dated.filter(F.col("day").isNotNull())


def survey_gap_cells(occ: DataFrame, boundaries: DataFrame, size: float = CELL) -> DataFrame:
    """Every grid cell of every managed area with its survey effort, cells never visited included.

    A cell belongs to an area if its middle lies inside. Effort counts everything
    in the cell, also where it reaches beyond the area: dated records, distinct
    observer-days, and the latest day.
    """
    cells = middles_inside(boundaries, size)
    keys = ["lat_cell", "lon_cell"]
    rows = _dated_points(occ).select(
        grid_cell("decimalLatitude", size).alias("lat_cell"), grid_cell("decimalLongitude", size).alias("lon_cell"), "recordedBy", "day")
    effort = (
        rows.join(cells.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys, "recordedBy", "day").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys).agg(F.sum("n").alias("records"), F.count("recordedBy").alias("observer_days"), F.max("day").cast("string").alias("last_date"))
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return cells.join(effort, keys, "left").select("boundary_id", *keys, zero("records"), zero("observer_days"), "last_date")


def area_inventory_completeness(occ: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per managed area: how much of its expected species list has been recorded.

    A visit is an observer's day in the area. The expected number of taxa is the
    bias-corrected Chao2 estimate, which adds to the taxa found a term from those
    found on exactly one and exactly two visits. Areas without visits are listed too.
    """
    visits = _dated_points(occ).filter(F.col("recordedBy").isNotNull()).select(
        "recordedBy", "day", clean_collapse("scientificName").alias("taxon"), "decimalLatitude", "decimalLongitude")
    found = in_areas(visits, boundaries).select("boundary_id", "recordedBy", "day", "taxon").distinct()
    per_area = found.select("boundary_id", "recordedBy", "day").distinct().groupBy("boundary_id").agg(F.count(F.lit(1)).alias("visits"))
    per_taxon = found.filter(F.col("taxon").isNotNull()).groupBy("boundary_id", "taxon").agg(F.count(F.lit(1)).alias("n"))
    taxa = per_taxon.groupBy("boundary_id").agg(
        F.count(F.lit(1)).alias("taxa"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    counts = ["visits", "taxa", "once", "twice"]
    areas = boundaries.select("boundary_id").join(per_area, "boundary_id", "left").join(taxa, "boundary_id", "left").select(
        "boundary_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    v, once, twice = F.col("visits"), F.col("once"), F.col("twice")
    unseen = (v - 1) / F.nullif(v, F.lit(0)) * once * (once - 1) / (2 * (twice + 1))
    expected = F.coalesce(F.col("taxa") + unseen, F.lit(0.0))
    return areas.withColumn("expected", expected).withColumn("completeness", F.col("taxa") / F.nullif("expected", F.lit(0.0)))


KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def _km_to_edge() -> Column:
    """Distance from the record to the edge, on a plane scaled at the record's latitude."""
    wide = F.cos(F.radians("decimalLatitude")) * KM_PER_DEGREE
    ax, ay = (F.col("x1") - F.col("decimalLongitude")) * wide, (F.col("y1") - F.col("decimalLatitude")) * KM_PER_DEGREE
    dx, dy = (F.col("x2") - F.col("x1")) * wide, (F.col("y2") - F.col("y1")) * KM_PER_DEGREE
    along = F.coalesce(-(ax * dx + ay * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0)), F.lit(0.0))
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), along))
    return F.sqrt(F.pow(ax + t * dx, 2) + F.pow(ay + t * dy, 2))


def threatened_records_near_areas(occ: DataFrame, boundaries: DataFrame, statuses: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Records of threatened taxa inside a managed area (distance 0) or at most ``max_km`` from its edge.

    Records only meet edges that come within reach of their grid cell.
    """
    listed = statuses.filter(F.col("aus_status").isin(*THREAT_CATEGORIES) | F.col("nsw_status").isin(*THREAT_CATEGORIES))
    records = occ.filter(valid_point()).select(
        "record_id", clean_collapse("scientificName").alias("scientific_name"), is_generalised("sensitive").alias("generalised"),
        "decimalLatitude", "decimalLongitude",
    ).join(listed.select("scientific_name"), "scientific_name", "left_semi")
    inside = in_areas(records, boundaries).withColumn("km", F.lit(0.0))
    reach = max_km / KM_PER_DEGREE * 1.001
    farthest = F.least(F.greatest(F.abs(F.col("lat_cell")), F.abs(F.col("lat_cell") + 1)) * CELL, F.lit(89.9))
    edges = edge_cells(boundaries, CELL, reach, reach / F.cos(F.radians(farthest)))
    placed = records.withColumn("lat_cell", grid_cell("decimalLatitude", CELL)).withColumn("lon_cell", grid_cell("decimalLongitude", CELL))
    near = placed.join(edges, ["lat_cell", "lon_cell"]).withColumn("km", _km_to_edge()).filter(F.col("km") <= max_km)
    columns = ["record_id", "boundary_id", "scientific_name", "generalised"]
    both = inside.select(*columns, "km").unionByName(near.select(*columns, "km"))
    return both.groupBy(*columns).agg(F.min("km").alias("distance_km")).select(*columns[:3], "distance_km", "generalised")
