"""Deliveries that lack columns, reruns of the report batch, stopped streams, and long chains."""

import os

import pytest
from pyspark.sql import functions as F
from sightline.functions.dates import utc_time
from sightline.operators.graph import connected_components
from sightline.plans import jobs
from sightline.sources.tables import read_table
from sightline.streaming import jobs as streams

DIMENSIONS = ["introduced_taxa", "conservation_status", "class_labels", "watchlist", "bird_traits", "nest_details"]


@pytest.fixture
def delivery(spark, sf001, tmp_path):
    """A folder of tables whose occurrences lack the given columns."""

    def make(*absent):
        folder = str(tmp_path / "delivery")
        read_table(spark, sf001, "occurrences").drop(*absent).write.mode("overwrite").parquet(f"{folder}/occurrences.parquet")
        for name in DIMENSIONS:
            if not os.path.exists(f"{folder}/{name}.parquet"):
                os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
        return folder

    return make


def test_timeline_without_establishment_means_drops_introduced_genera(spark, delivery):
    folder = delivery("establishmentMeans")
    names = jobs.sighting_timeline(spark, folder).select(F.split("scientificName", " ")[0].alias("name")).distinct()
    genera = read_table(spark, folder, "introduced_taxa").filter("rank = 'genus'").select("name")
    assert names.join(genera, "name").count() == 0


def test_map_fills_absent_columns_with_empty_text(spark, delivery):
    rows = jobs.recent_survey_map(spark, delivery("locality", "family"), "2026-07-01").select("family").distinct().collect()
    assert [r.family for r in rows] == [""]


def test_risk_flag_falls_back_to_generalisations(spark, delivery):
    """Without the marker column the free text on generalised coordinates decides."""
    folder = delivery("sensitive")
    kept = read_table(spark, folder, "occurrences", ["sensitive"])
    assert "sensitive" not in kept.columns and "sensitive" in read_table(spark, folder, "occurrences").columns
    flagged = jobs.occurrence_clean_store(spark, folder).filter("generalised").count()
    assert flagged == kept.filter(F.trim("dataGeneralizations") != "").count() > 0


def test_a_chain_is_one_component(spark):
    chain = spark.range(1, 1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(1, 1003), chain).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(1, 1000), (1001, 1), (1002, 1)}


def test_a_date_before_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2026-01-02",), ("2026-01-02\n",), ("2026-01-02T03:04Z\n",)], "d string")
    assert [r.t is None for r in rows.select(utc_time("d").alias("t")).collect()] == [False, True, True]
