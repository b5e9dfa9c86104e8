import datetime

import numpy as np
from pyspark.sql import functions as F

from sightline.plans import jobs, models
from sightline.schema import OCCURRENCES


def survey(spark, cells, visits, occupied, detected, seed=5):
    """Made-up sightings: every visit records a common taxon, and a shy one where it lives and is noticed."""
    rng = np.random.default_rng(seed)
    day = datetime.date(2024, 1, 1)
    rows = []
    for cell in range(cells):
        lives = rng.random() < occupied
        for visit in range(visits):
            names = ["Common bird"] + ["Shy bird"] * int(lives and rng.random() < detected)
            when = str(day + datetime.timedelta(days=visit))
            rows += [(name, "someone", when, -36.0 - 0.01 * (cell // 50) - 0.005, 149.0 + 0.01 * (cell % 50) + 0.005) for name in names]
    made = spark.createDataFrame(rows, "scientificName string, recordedBy string, eventDate string, decimalLatitude double, decimalLongitude double")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in OCCURRENCES.fields if f.name not in made.columns]
    return made.select("*", *missing)


def test_occupancy_recovers_known_values(spark):
    found = {r.clean_name: r for r in models.species_occupancy_model(survey(spark, 2000, 2, 0.6, 0.5)).collect()}
    shy, common = found["Shy bird"], found["Common bird"]
    assert abs(shy.occupancy - 0.6) < 0.06 and abs(shy.detection_prob - 0.5) < 0.05
    assert shy.naive_occupancy < 0.5
    assert common.occupancy > 0.999 and common.detection_prob > 0.999


def test_occupancy_is_unknown_without_repeated_visits(spark):
    for row in models.species_occupancy_model(survey(spark, 60, 1, 0.6, 0.5)).collect():
        assert row.occupancy is None and row.detection_prob is None
        assert row.cells_surveyed == 60


def test_verification_model_holds_on_unseen_records(spark, sf001):
    report = jobs.verification_holdout_report(spark, sf001).first()
    assert report.holdout_auc >= 0.65
    assert abs(report.mean_p_verified - report.share_verified) <= 0.05
    scored = jobs.verification_model(spark, sf001)
    assert scored.filter("p_verified is null or p_verified < 0 or p_verified > 1").isEmpty()
