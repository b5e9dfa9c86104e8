"""Tables that jobs store: they are read back, rerun, stopped and corrected. Records here are made up."""

import random
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.names import clean_collapse
from sightline.plans import effort, jobs, release
from sightline.schema import OCCURRENCES
from sightline.sources.stored_table import StoredTable
from sightline.sources.tables import Tables
from sightline.streaming import jobs as streams


def test_quarantine_splits_all_records_into_two_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "checked")
    reasons = jobs.occurrence_quarantine(spark, sf001, out)
    clean, failed = spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantine")
    everything = spark.read.parquet(f"{sf001}/occurrences.parquet")
    assert clean.count() + failed.count() == everything.count()
    assert reasons.select("record_id").distinct().count() == failed.count()
    assert clean.filter("decimalLatitude is null or eventDate is null or scientificName is null").isEmpty()
    with pytest.raises(AnalysisException):
        jobs.occurrence_quarantine(spark, sf001, out)


def test_clean_store_keeps_every_record_by_year(spark, sf001, tmp_path):
    out = tmp_path / "clean"
    stored = jobs.occurrence_clean_store(spark, sf001, str(out))
    assert stored.count() == spark.read.parquet(f"{sf001}/occurrences.parquet").count()
    assert stored.filter("event_year != year(event_time_utc)").isEmpty()
    assert any(p.name.startswith("event_year=") for p in out.iterdir())


def occurrences(spark, rows):
    """Made-up records: (record_id, scientificName, eventDate) and any further columns by name."""
    full = [{"record_id": r[0], "scientificName": r[1], "eventDate": r[2], **(r[3] if len(r) > 3 else {})} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in OCCURRENCES.fieldNames()) for r in full], OCCURRENCES)


def updates(spark, rows):
    """Made-up deliveries: (hour of export, record)."""
    frames = [occurrences(spark, [r]).withColumn("exported_at", F.lit(f"2026-07-01 {hour:02d}:00:00").cast("timestamp")) for hour, r in rows]
    return reduce(DataFrame.unionByName, frames)


def state_of(frame):
    return {r.record_id: (r.scientificName, r.exported_at and r.exported_at.hour) for r in frame.collect()}


def test_every_record_stands_in_one_master_record(spark, sf001, tmp_path):
    merged = jobs.merged_sightings(spark, sf001, str(tmp_path / "merged"))
    ids = merged.select(F.explode("record_ids").alias("record_id"))
    occ = spark.read.parquet(f"{sf001}/occurrences.parquet").select("record_id")
    assert ids.count() == occ.count() > merged.count() and ids.exceptAll(occ).isEmpty()
    assert merged.filter("record_id != array_min(record_ids)").isEmpty()


def test_release_withholds_places_of_threatened_taxa(spark):
    place = {"decimalLatitude": -36.12345, "decimalLongitude": 149.98765, "locality": "nest tree", "verbatimLocality": "x", "occurrenceRemarks": "y"}
    names = [("Aus bus", None), ("Aus  bus (G 1) minor", None), ("Aus busanus", None), (None, "Aus bus"), (None, None), ("aus bus", None), ("Cus dus", None), ("Eus", "Eus fus")]
    occ = occurrences(spark, [(k, n, None, {**place, "species": s}) for k, (n, s) in enumerate(names)] + [(99, "Aus bus", None, {"decimalLatitude": float("nan")})])
    statuses = spark.createDataFrame([("Aus bus", None, "Endangered"), ("Cus dus", "Not listed", None), ("Eus fus", "Vulnerable", None)], "scientific_name string, aus_status string, nsw_status string")
    got = {r.record_id: r for r in release.public_release_extract(occ, statuses).collect()}
    hidden = {k for k, r in got.items() if r.sensitive == "alreadyGeneralised"}
    assert hidden == {0, 1, 3, 7, 99} and len(got) == len(names) + 1
    for k in hidden - {99}:
        assert (round(got[k].decimalLatitude, 9), round(got[k].decimalLongitude, 9), got[k].locality, got[k].occurrenceRemarks) == (-36.125, 149.985, None, None)
    assert got[99].decimalLatitude != got[99].decimalLatitude and got[99].decimalLongitude is None
    assert got[2].decimalLatitude == -36.12345 and got[2].locality == "nest tree" and got[2].dataGeneralizations is None


def test_release_sends_names_to_records_instead_of_shuffling_records(spark, capsys):
    statuses = spark.createDataFrame([("Aus bus", None, "Endangered")], "scientific_name string, aus_status string, nsw_status string")
    release.public_release_extract(occurrences(spark, [(1, "Aus bus", None), (2, "b", None)]), statuses).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_outings_equal_walking_through_each_observers_times(spark):
    draw = random.Random(9)
    start, rows = datetime(2024, 2, 28, 20), []
    for k in range(1200):
        at = start + timedelta(minutes=draw.choice([0, 1, 120, 121, 700, 1440, 3000]) * draw.randint(0, 4), seconds=draw.choice([0, 0, 1, 59]))
        rows.append((k, draw.choice(["a", "b (G 1)", None]), at.isoformat() + draw.choice(["", "Z"]), {"recordedBy": draw.choice(["A", " A", "B"]), "decimalLatitude": draw.choice([1.0, 1.02]), "decimalLongitude": draw.choice([2.0, None])}))
    odd = [(5000, "a", "2024-03-01", {"recordedBy": "A"}), (5001, "a", "2024-03-01T10:00", {}), (5002, "a", "2024-02-30T10:00", {"recordedBy": "A"})]
    expected = {}
    for who in ("A", " A", "B"):
        last = None
        for at, (_, name, _, more) in sorted(((datetime.fromisoformat(r[2].rstrip("Z")), r) for r in rows if r[3]["recordedBy"] == who), key=lambda x: x[0]):
            if last is None or at - last > timedelta(minutes=120):
                outing = expected[who, at] = {"ended": at, "n": 0, "cells": set(), "taxa": set()}
            last = outing["ended"] = at
            outing["n"] += 1
            outing["cells"] |= {more["decimalLatitude"]} if more["decimalLongitude"] else set()
            outing["taxa"] |= {name[0]} if name else set()
    got = {(r.recordedBy, r.started): tuple(r)[2:] for r in effort.survey_outings(occurrences(spark, rows + odd)).collect()}
    assert got == {k: (o["ended"], o["n"], len(o["cells"]), sorted(o["taxa"])) for k, o in expected.items()} and len(got) > 10


def test_finished_windows_are_appended_once_and_corrected(spark, tmp_path):
    occ, landing, work = occurrences(spark, [(1, "a", None)]), tmp_path / "landing", str(tmp_path / "work")
    run = lambda: {r.window_start.hour: (r.deliveries, r.new_records) for r in streams.streaming_export_counts(spark, occ, str(landing), work, max_files_per_trigger=1).collect()}
    told = lambda: {r.window_start.hour: (r.deliveries, r.new_records) for r in streams.finished_windows(spark, work).collect()}
    deliver = lambda *rows: updates(spark, rows).coalesce(1).write.mode("append").parquet(str(landing))
    deliver((3, (1, "a", None)), (3, (2, "b", None)), (5, (2, "b", None)))
    assert run() == {3: (2, 1), 5: (1, 1)} and told() == {3: (2, 1)}
    deliver((6, (1, "a", None)))
    deliver((3, (9, "late", None)))
    assert run() == {3: (3, 2), 5: (1, 1), 6: (1, 0)} and told() == {3: (3, 2), 5: (1, 1)}
    appended = spark.read.parquet(f"{work}/windows").groupBy("window_start").count().collect()
    assert {r.window_start.hour: r["count"] for r in appended} == {3: 2, 5: 1}
    assert run() == {3: (3, 2), 5: (1, 1), 6: (1, 0)} and spark.read.parquet(f"{work}/windows").count() == 3


def test_alerts_are_stored_once_a_species(spark, tmp_path):
    watchlist, landing, work = spark.createDataFrame([("Aus bus",), ("Never",)], "scientific_name string"), tmp_path / "landing", str(tmp_path / "work")
    table = StoredTable(spark, f"{work}/alerts", streams.ALERTS)
    for rows, first in [([(5, (1, "Aus bus", None))], (1, 5)), ([(6, (2, "Aus bus", None))], (1, 5)), ([(4, (3, "Aus bus (G 1)", None))], (3, 4))]:
        updates(spark, rows).coalesce(1).write.mode("append").parquet(str(landing))
        streams.streaming_watchlist_alerts(spark, str(landing), watchlist, work)
        assert [(r.scientific_name, r.record_id, r.exported_at.hour) for r in table.read().collect()] == [("Aus bus", *first)]
    assert table.newest().version == 2
