"""The eight reports: agreement with their reference SQL, report order, and hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from sightline.plans import jobs, reports
from sightline.schema import OCCURRENCES
from helpers import same_rows

CASES = [
    (jobs.order_summary, reports.ORDER_SUMMARY_SQL),
    (jobs.class_summary, reports.CLASS_SUMMARY_SQL),
    (jobs.species_summary, reports.SPECIES_SUMMARY_SQL),
    (jobs.key_species_report, reports.KEY_SPECIES_REPORT_SQL),
    (jobs.at_risk_register, reports.AT_RISK_REGISTER_SQL),
    (jobs.bird_trait_profile, reports.BIRD_TRAIT_PROFILE_SQL),
    (jobs.nest_sheet_decode, reports.NEST_SHEET_DECODE_SQL),
    (jobs.recent_survey_map, reports.recent_survey_map_sql(jobs.DEFAULT_AS_OF)),
    (jobs.sighting_timeline, reports.SIGHTING_TIMELINE_SQL),
    (jobs.timeline_filter_funnel, reports.TIMELINE_FILTER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    assert same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall())


def test_report_order(spark, sf001):
    rows = jobs.order_summary(spark, sf001).collect()
    keys = [(-r["total_observations"], r["order"], r["class"]) for r in rows]
    assert keys == sorted(keys)
    cls = [r["class_display"] for r in jobs.class_summary(spark, sf001).collect()]
    assert cls[-1] == "Grand Total" and cls[:-1] == sorted(cls[:-1])


def test_grand_total_is_sum_of_rows(spark, sf001):
    rows = jobs.class_summary(spark, sf001).collect()
    body, total = rows[:-1], rows[-1]
    assert total["num_observations"] == sum(r["num_observations"] for r in body)
    assert total["num_species"] == sum(r["num_species"] for r in body)


def _occ(spark, rows):
    cols = OCCURRENCES.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, OCCURRENCES)


def test_order_summary_ties_fallback_and_rounding(spark):
    rows = [{"record_id": i, "order": "O1", "class": "C", "scientificName": f"n{i}", "vernacularName": v} for i, v in enumerate(["b", "a", None, None])]
    rows += [{"record_id": 10 + i, "order": "O2", "class": "C", "scientificName": "x", "vernacularName": None} for i in range(12)]
    out = {r["order"]: r for r in reports.order_summary(_occ(spark, rows)).collect()}
    assert out["O1"]["order_description"] == "a"
    assert out["O2"]["order_description"] == "Other Species"
    assert out["O1"]["proportion"] == 25.0 and out["O2"]["proportion"] == 75.0
    one_of_16 = [{"record_id": i, "order": "A" if i == 0 else "B", "class": "C", "scientificName": "x"} for i in range(16)]
    prop = {r["order"]: r["proportion"] for r in reports.order_summary(_occ(spark, one_of_16)).collect()}
    assert prop["A"] == 6.2


def test_class_summary_on_empty_input(spark, sf001):
    from sightline.sources.tables import read_table

    empty = spark.createDataFrame([], OCCURRENCES)
    out = reports.class_summary(empty, read_table(spark, sf001, "class_labels"), read_table(spark, sf001, "introduced_taxa")).collect()
    assert [tuple(r) for r in out] == [("Grand Total", 0, 0, "")]


def test_timeline_keeps_null_establishment_and_counts_support_after_filters(spark, sf001):
    from sightline.sources.tables import read_table

    rows = [
        {"record_id": 1, "scientificName": "A b", "taxonRank": "species", "year": 2000, "eventDate": "2000-01-01"},
        {"record_id": 2, "scientificName": "A b", "taxonRank": "species", "year": 2000, "eventDate": "2000-01-01T10:00:00Z"},
        {"record_id": 3, "scientificName": "C d", "taxonRank": "species", "year": 1969, "eventDate": "1969-01-01"},
        {"record_id": 4, "scientificName": "C d", "taxonRank": "species", "year": 2001, "eventDate": "2001-01-01"},
        {"record_id": 5, "scientificName": "E f", "taxonRank": "species", "year": 2001, "eventDate": "2001-01-01", "establishmentMeans": "introduced"},
        {"record_id": 6, "scientificName": "E f", "taxonRank": "species", "year": 2001, "eventDate": "2001-01-02", "establishmentMeans": "Introduced"},
    ]
    out = reports.sighting_timeline(_occ(spark, rows), read_table(spark, sf001, "introduced_taxa")).collect()
    assert sorted(r["scientificName"] for r in out) == ["A b", "A b"]


def test_funnel_adds_up(spark, sf001):
    rows = jobs.timeline_filter_funnel(spark, sf001).collect()
    assert rows[0]["kept"] == spark.read.parquet(f"{sf001}/occurrences.parquet").count()
    for prev, cur in zip(rows, rows[1:]):
        assert prev["kept"] - cur["kept"] == cur["removed"]
    assert rows[-1]["kept"] == jobs.sighting_timeline(spark, sf001).count()


def test_at_risk_register_independent_of_partitioning(spark, sf001):
    from sightline.sources.tables import read_table

    occ = read_table(spark, sf001, "occurrences")
    statuses = read_table(spark, sf001, "conservation_status")
    a = reports.at_risk_register(occ, statuses).collect()
    b = reports.at_risk_register(occ.repartition(13, "habitat"), statuses).collect()
    assert same_rows(a, b)


def test_at_risk_compound_tags(spark):
    rows = [
        {"record_id": 1, "scientificName": "A b", "habitat": "burrow"},
        {"record_id": 2, "scientificName": "A b", "habitat": "burrow and hollow"},
        {"record_id": 3, "scientificName": "A b", "habitat": None, "class": "Aves"},
    ]
    empty_status = spark.createDataFrame([], "scientific_name string, aus_status string, nsw_status string")
    out = reports.at_risk_register(_occ(spark, rows), empty_status).collect()
    assert out[0]["habitat_flag"] == "burrow; burrow; tree hollow"
    assert out[0]["class"] == "Aves" and out[0]["order"] == ""


def test_recent_map_is_distinct_and_pads_missing_columns(spark):
    rows = [
        {"record_id": i, "scientificName": "A b", "eventDate": f"2026-06-0{1 + i % 2}T0{i}:00:00Z", "decimalLatitude": -35.0, "decimalLongitude": 149.0}
        for i in range(4)
    ]
    occ = _occ(spark, rows).drop("locality")
    out = reports.recent_survey_map(occ, "2026-07-01").collect()
    assert len(out) == 2 and all(r["locality"] == "" for r in out)
    assert [r["eventDate"] for r in out] == ["2026-06-01", "2026-06-02"]
