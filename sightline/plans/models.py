"""Learned scores over occurrence records, trained and applied with Spark ML."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import utc_time
from sightline.functions.geo import valid_point
from sightline.functions.labels import is_generalised
from sightline.session import new_folder

LABELS = {"verified": 1.0, "unconfirmed": 0.0}
CATEGORICAL = ["dataResourceName", "basisOfRecord", "class", "order", "taxonRank", "establishmentMeans", "recordedBy"]
HOLDOUT_MODULUS = 5
#: Categories are hashed to this many inputs, so the model's size does not follow the number of observers.
HASHED_FEATURES = 1 << 14


def verification_features(occ: DataFrame) -> DataFrame:
    """Label (1 verified, 0 unconfirmed, null otherwise) and model inputs per record."""
    status = F.col("identificationVerificationStatus")
    label = F.when(status == "verified", F.lit(1.0)).when(status == "unconfirmed", F.lit(0.0))
    t = utc_time("eventDate")
    return occ.select(
        "record_id",
        label.alias("label"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.year(t), F.lit(0)).cast("double").alias("event_year"),
        t.isNull().cast("double").alias("undated"),
        valid_point().cast("double").alias("mapped"),
        is_generalised("sensitive").cast("double").alias("generalised"),
        F.col("individualCount").isNotNull().cast("double").alias("counted"),
        F.coalesce(F.length("occurrenceRemarks"), F.lit(0)).cast("double").alias("remarks_len"),
        F.col("habitat").isNotNull().cast("double").alias("has_habitat"),
    )


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, VectorAssembler

    numeric = ["event_year", "undated", "mapped", "generalised", "counted", "remarks_len", "has_habitat"]
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=CATEGORICAL, outputCol="hashed", numFeatures=HASHED_FEATURES),
            VectorAssembler(inputCols=["hashed", *numeric], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
        ]
    )


def _p1(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return scored.withColumn("p_verified", vector_to_array("probability")[1])


def fit_verification_model(occ: DataFrame):
    """Fit on labelled records outside the hold-out (record_id % 5 != 0).

    Returns the fitted pipeline and the feature table. The pipeline is stored
    and loaded again: a freshly fitted one keeps its training summary, which
    holds the whole session and would be sent along to every task.
    """
    from pyspark.ml import PipelineModel

    feats = verification_features(occ)
    train = feats.filter(F.col("label").isNotNull() & (F.col("record_id") % HOLDOUT_MODULUS != 0))
    path = new_folder(occ.sparkSession, "verification-model")
    _pipeline().fit(train).write().save(path)
    return PipelineModel.load(path), feats


def verification_holdout_report(occ: DataFrame) -> DataFrame:
    """One row: hold-out ROC area, mean predicted probability and share of label 1 on the hold-out."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model, feats = fit_verification_model(occ)
    held = _p1(model.transform(feats.filter(F.col("label").isNotNull() & (F.col("record_id") % HOLDOUT_MODULUS == 0))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(held)
    return held.agg(F.lit(auc).alias("holdout_auc"), F.avg("p_verified").alias("mean_p_verified"), F.avg("label").alias("share_verified"))


def verification_model(occ: DataFrame) -> DataFrame:
    """Probability of verification for every record still awaiting review."""
    model, feats = fit_verification_model(occ)
    return _p1(model.transform(feats.filter(F.col("label").isNull()))).select("record_id", "p_verified")


def fit_occupancy(
    visits: np.ndarray, without: np.ndarray, found: np.ndarray, seen: np.ndarray, missed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Most likely occupancy and detection probability per visit, for several taxa at once.

    A taxon occupies a cell with probability ``psi`` and is then recorded on a
    visit with probability ``p``. ``without[t, i]`` is the number of cells with
    ``visits[i]`` visits in which taxon ``t`` was never recorded; ``found``
    counts the cells that have it, ``seen`` and ``missed`` the visits to those
    with and without a record. Both slopes of the likelihood are followed to
    zero by halving: for ``psi`` at a given ``p``, then for ``p``.
    """

    def best_psi(hit: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(found)), np.ones(len(found))
        for _ in range(50):
            psi = (low + high) / 2
            rising = found / psi > (without * hit / (1 - psi[:, None] * hit)).sum(axis=1)
            low, high = np.where(rising, psi, low), np.where(rising, high, psi)
        return (low + high) / 2

    low, high = np.zeros(len(found)), np.ones(len(found))
    for _ in range(50):
        p = (low + high) / 2
        blank = (1 - p)[:, None] ** visits
        psi = best_psi(1 - blank)
        lost = without * psi[:, None] * visits * blank / (1 - psi[:, None] * (1 - blank))
        rising = seen / p > (missed + lost.sum(axis=1)) / (1 - p)
        low, high = np.where(rising, p, low), np.where(rising, high, p)
    p = (low + high) / 2
    return best_psi(1 - (1 - p)[:, None] ** visits), p


def species_occupancy_model(occ: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Per clean taxon: share of surveyed 0.01-degree cells it occupies, corrected for
    imperfect detection from repeated observer-days.

    A site is a grid cell and a visit is one observer-day in it. Occupancy and
    detection probability are fitted by maximum likelihood (``fit_occupancy``)
    on counts of cells by number of visits. Cells without the taxon are the
    surveyed cells less those that have it, so taxa are never paired with
    cells they were not seen in. Where no cell was visited twice, detection
    can't be told from absence and both estimates are null.
    """
    from sightline.functions.geo import grid_cell
    from sightline.functions.names import clean_collapse

    rows = (
        occ.filter(valid_point() & F.col("recordedBy").isNotNull())
        .select(
            clean_collapse("scientificName").alias("clean_name"),
            "recordedBy",
            F.to_date(utc_time("eventDate")).alias("d"),
            grid_cell("decimalLatitude", cell_size).alias("lat_cell"),
            grid_cell("decimalLongitude", cell_size).alias("lon_cell"),
        )
        .filter(F.col("d").isNotNull())
    )
    visits = rows.select("lat_cell", "lon_cell", "recordedBy", "d").distinct().groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("k"))
    # Distinct visit counts: n of them take at least n * n / 2 visits, so the list stays short.
    surveyed = visits.groupBy("k").count().orderBy("k").toPandas()
    ks, cells = surveyed["k"].to_numpy(np.int64), surveyed["count"].to_numpy(np.int64)
    detections = (
        rows.filter(F.col("clean_name").isNotNull())
        .select("clean_name", "lat_cell", "lon_cell", "recordedBy", "d")
        .distinct()
        .groupBy("clean_name", "lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("det"))
        .join(visits, ["lat_cell", "lon_cell"])
    )
    per_taxon = (
        detections.groupBy("clean_name", "k").agg(F.count(F.lit(1)).alias("n"), F.sum("det").alias("det"))
        .groupBy("clean_name").agg(
            F.sum("n").alias("found"), F.sum("det").alias("seen"), F.sum(F.col("n") * F.col("k") - F.col("det")).alias("missed"),
            F.collect_list("k").alias("ks"), F.collect_list("n").alias("ns"))
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, (1 << 20) // max(1, len(ks)))
        for batch in batches:
            for start in range(0, len(batch), step):
                taxa = batch.iloc[start : start + step]
                without = np.tile(cells, (len(taxa), 1))
                for row, some, counts in zip(without, taxa["ks"], taxa["ns"]):
                    np.subtract.at(row, np.searchsorted(ks, some), counts)
                found = taxa["found"].to_numpy()
                psi = p = np.full(len(taxa), np.nan)
                if ks[-1] > 1:
                    psi, p = fit_occupancy(ks, without, found, taxa["seen"].to_numpy(), taxa["missed"].to_numpy())
                yield pd.DataFrame({
                    "clean_name": taxa["clean_name"], "cells_surveyed": cells.sum(), "cells_detected": found,
                    "detection_prob": p, "naive_occupancy": found / cells.sum(), "occupancy": psi,
                })

    return per_taxon.mapInPandas(
        fit, "clean_name string, cells_surveyed long, cells_detected long, detection_prob double, naive_occupancy double, occupancy double")
