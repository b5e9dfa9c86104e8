"""Streams survive stops and restarts; ingest readers round-trip exactly."""

import os

from pyspark.sql import functions as F

from sightline.plans import reports
from sightline.sources import kml, sheets
from sightline.sources.tables import read_table
from sightline.streaming import jobs as S
from helpers import same_rows


def _split(updates, folder, parts):
    """Write the deliveries as ``parts`` files, shuffled so that files are not in export order."""
    shuffled = updates.withColumn("p", F.pmod(F.xxhash64("record_id", "exported_at"), F.lit(parts)))
    for i in range(parts):
        shuffled.filter(F.col("p") == i).drop("p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_order_summary_stream_equals_batch(spark, sf001, tmp_path):
    occ = read_table(spark, sf001, "occurrences")
    landing = tmp_path / "occ"
    occ.withColumn("p", F.pmod("record_id", F.lit(3))).write.partitionBy("p").parquet(str(landing))
    got = S.streaming_order_summary(spark, str(landing / "p=*" / "*.parquet"), str(tmp_path / "w"), max_files_per_trigger=2)
    assert same_rows(got.collect(), reports.order_summary(occ).collect())


def test_class_counts_count_repeats_once(spark, sf001, tmp_path):
    updates = read_table(spark, sf001, "occurrence_updates")
    landing = tmp_path / "landing"
    _split(updates, str(landing), 3)
    updates.limit(50).coalesce(1).write.parquet(str(landing / "again"))  # repeats delivered a second time
    got = S.streaming_class_counts(spark, str(landing / "*" / "*.parquet"), str(tmp_path / "w"))
    exp = updates.distinct().groupBy("class").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"))
    assert same_rows(got.collect(), exp.collect())


def test_trait_sheet_with_banner(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    header = ",".join(['"Latin (BirdLife > IOC > Clements>AviList)"', "Family", '"2024 IUCN Red List category"', '"Average Mass"', '"Primary Habitat"', '"Primary Diet"', "Mig"])
    path.write_text("Made-up banner line for the test\n" + header + "\nAus bus,F,LC,12.5,Forest,Seeds,1\nAus bus,F,,abc,,Fish,\n,F,LC,,,,\nMade-up banner line for the test,,,,,,\n", encoding="utf-8")
    got = [tuple(r) for r in sheets.read_trait_sheet(spark, str(path)).collect()]
    assert sorted(got, key=repr) == sorted([("Aus bus", "LC", 12.5, "Forest", "Seeds", 1.0), ("Aus bus", None, None, None, "Fish", None),
        (None, "LC", None, None, None, None), ("Made-up banner line for the test", None, None, None, None, None)], key=repr)


def test_kml_polygons(spark, tmp_path):
    path = tmp_path / "areas.kml"
    path.write_text(
        """<?xml version="1.0" encoding="UTF-8"?><kml xmlns="http://www.opengis.net/kml/2.2"><Document>
<Placemark><name>North &amp; South</name><description><![CDATA[<b>pop-up</b>]]></description>
<ExtendedData><Data name="boundary_id"><value>B1</value></Data></ExtendedData>
<Polygon><outerBoundaryIs><LinearRing><coordinates>
 149.1,-36.5,0 149.2,-36.5,0
 149.2,-36.4,0 149.1,-36.5,0
</coordinates></LinearRing></outerBoundaryIs></Polygon></Placemark>
<Placemark><name>No polygon</name></Placemark>
</Document></kml>""",
        encoding="utf-8",
    )
    rows = kml.read_boundaries_kml(spark, str(path)).collect()
    assert len(rows) == 1 and rows[0]["name"] == "North & South" and rows[0]["boundary_id"] == "B1"
    assert [(p["lon"], p["lat"]) for p in rows[0]["ring"]] == [(149.1, -36.5), (149.2, -36.5), (149.2, -36.4), (149.1, -36.5)]


def test_watchlist_alerts_and_export_counts_equal_batch(spark, sf001, tmp_path):
    from sightline.functions.names import clean_drop

    occ = read_table(spark, sf001, "occurrences")
    updates = read_table(spark, sf001, "occurrence_updates")
    watchlist = read_table(spark, sf001, "watchlist")
    landing = tmp_path / "landing"
    _split(updates, str(landing), 3)
    source = str(landing / "*" / "*.parquet")
    alerts = S.streaming_watchlist_alerts(spark, source, watchlist, str(tmp_path / "a"), max_files_per_trigger=1)
    first = (
        updates.select(clean_drop("scientificName").alias("scientific_name"), "exported_at", "record_id", "eventDate")
        .join(watchlist, "scientific_name", "left_semi")
        .groupBy("scientific_name")
        .agg(F.min(F.struct("exported_at", "record_id", "eventDate")).alias("f"))
        .select("scientific_name", "f.record_id", "f.exported_at", "f.eventDate")
    )
    assert same_rows(alerts.collect(), first.collect())
    counts = S.streaming_export_counts(spark, occ, source, str(tmp_path / "c"), max_files_per_trigger=2)
    known = occ.select("record_id").withColumn("k", F.lit(1))
    exp = (
        updates.join(known, "record_id", "left")
        .groupBy(F.date_trunc("hour", "exported_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("k").isNull()).alias("new_records"))
    )
    assert same_rows(counts.collect(), exp.collect())


def test_key_species_stream_equals_batch(spark, sf001, tmp_path):
    occ = read_table(spark, sf001, "occurrences")
    watchlist = read_table(spark, sf001, "watchlist")
    landing = tmp_path / "occ"
    occ.withColumn("p", F.pmod("record_id", F.lit(4))).write.partitionBy("p").parquet(str(landing))
    got = S.streaming_key_species(spark, str(landing / "p=*" / "*.parquet"), watchlist, str(tmp_path / "w"), max_files_per_trigger=1)
    assert same_rows(got.collect(), reports.key_species_report(occ, watchlist).collect())
