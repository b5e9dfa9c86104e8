"""Streaming jobs.

Export deliveries (``occurrence_updates`` files) and newly landed occurrence
files are read as file streams with declared schemas; every job keeps its
progress in a checkpoint under its work folder and can be stopped and
restarted at any point. Each function processes all input available now and
returns the job's current result table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.names import clean_drop
from sightline.plans import records, reports
from sightline.schema import OCCURRENCES, OCCURRENCE_UPDATES
from sightline.session import use_utc
from sightline.sources.stored_table import StoredTable
from sightline.sources.tables import read_table_or_empty
from sightline.streaming.batches import file_stream, job_dir, read_parts, run_to_completion


def occurrence_update_stream(
    spark: SparkSession, occ: DataFrame, deliveries: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply export deliveries arriving as files to the current occurrence state.

    The state is ``occ`` (every row older than any update) and, of each batch,
    the newest version per record in a folder named by the batch. A batch
    writes in proportion to its own size, and one that is replayed after a stop
    overwrites its own folder, so no delivery is lost or applied twice.
    ``records.UpdateState(spark, work_dir).fold(occ)`` merges the batches into a
    stored base, which then takes the place of ``occ``.
    """
    use_utc(spark)
    wd = job_dir(spark, "occurrence_update_stream", work_dir)
    run_to_completion(file_stream(spark, deliveries, OCCURRENCE_UPDATES, max_files_per_trigger), wd, records.newest_versions)
    return records.UpdateState(spark, wd).current(occ)


EXPORT_COUNTS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("deliveries", T.LongType()), T.StructField("new_records", T.LongType())]
)


def streaming_export_counts(
    spark: SparkSession, occ: DataFrame, deliveries: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries per one-hour window of export time (UTC, aligned to the hour), and how
    many of them carry a record_id unknown to the occurrence table.

    Each batch stores its per-window counts. A window is finished once a later one
    has begun; it is then appended to the table that :func:`finished_windows`
    reads. Rows that come late for a finished window append its new counts, so
    none is dropped. What a batch appends has its own folder, which a replay after
    a stop overwrites. Returns all windows, the open one included.
    """
    use_utc(spark)
    wd = job_dir(spark, "streaming_export_counts", work_dir)
    known = occ.select("record_id").distinct().withColumn("known", F.lit(True))

    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.select("record_id", F.date_trunc("hour", "exported_at").alias("window_start"))
        # Only the ids of the batch are looked up, so the occurrences are never shuffled.
        delivered = known.join(rows.select("record_id").distinct(), "record_id", "left_semi")
        return (
            rows.join(delivered, "record_id", "left")
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("known").isNull()).alias("new_records"))
        )

    def totals() -> DataFrame:
        parts = read_parts(spark, os.path.join(wd, "parts"), EXPORT_COUNTS)
        return parts.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("deliveries", "new_records")])

    def append_finished(_batch: DataFrame, batch_id: int) -> None:
        counts = totals()
        latest = counts.agg(F.max("window_start")).first()[0]
        told = finished_windows(spark, wd, before_batch=batch_id)
        news = counts.filter(F.col("window_start") < F.lit(latest)).exceptAll(told)
        news.coalesce(1).write.mode("overwrite").parquet(os.path.join(wd, "windows", f"batch_id={batch_id}"))

    run_to_completion(file_stream(spark, deliveries, OCCURRENCE_UPDATES, max_files_per_trigger), wd, partial, append_finished)
    return totals()


def finished_windows(spark: SparkSession, work_dir: str, before_batch: int | None = None) -> DataFrame:
    """The finished windows of :func:`streaming_export_counts` with their newest counts.

    With ``before_batch``, as they stood before that batch.
    """
    rows = read_table_or_empty(spark, os.path.join(work_dir, "windows"), T.StructType([*EXPORT_COUNTS.fields, T.StructField("batch_id", T.LongType())]))
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") < before_batch)
    newest = rows.groupBy("window_start").agg(F.max_by(F.struct("deliveries", "new_records"), "batch_id").alias("counts"))
    return newest.select("window_start", "counts.*")


ALERT_PARTS = T.StructType(
    [
        T.StructField("scientific_name", T.StringType()),
        T.StructField(
            "first",
            T.StructType(
                [
                    T.StructField("exported_at", T.TimestampType()),
                    T.StructField("record_id", T.LongType()),
                    T.StructField("eventDate", T.StringType()),
                ]
            ),
        ),
    ]
)


def streaming_watchlist_alerts(
    spark: SparkSession, deliveries: str, watchlist: DataFrame, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per watchlist name: its earliest delivery by export time (ties: smallest
    record_id). Batches keep only their earliest match per name, and the alert
    table takes the minimum over batches, so repeats and restarts never add a
    second alert. The table is the :class:`StoredTable` ``alerts`` in the work folder."""
    use_utc(spark)
    wd = job_dir(spark, "streaming_watchlist_alerts", work_dir)
    names = watchlist.select("scientific_name")
    table = StoredTable(spark, os.path.join(wd, "alerts"), ALERTS)

    def partial(batch: DataFrame) -> DataFrame:
        return (
            batch.select(clean_drop("scientificName").alias("scientific_name"), "exported_at", "record_id", "eventDate")
            .join(names, "scientific_name", "left_semi")
            .groupBy("scientific_name")
            .agg(F.min(F.struct("exported_at", "record_id", "eventDate")).alias("first"))
        )

    def raise_alerts(_batch: DataFrame, _batch_id: int) -> None:
        firsts = read_parts(spark, os.path.join(wd, "parts"), ALERT_PARTS).groupBy("scientific_name").agg(F.min("first").alias("first"))
        alerts = firsts.select("scientific_name", "first.record_id", "first.exported_at", "first.eventDate")
        raised = table.read()
        if raised is None or not alerts.exceptAll(raised).isEmpty():
            table.replace(alerts)

    run_to_completion(file_stream(spark, deliveries, OCCURRENCE_UPDATES, max_files_per_trigger), wd, partial, raise_alerts)
    alerts = table.read()
    return spark.createDataFrame([], ALERTS) if alerts is None else alerts


ALERTS = T.StructType(
    [
        T.StructField("scientific_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("eventDate", T.StringType()),
    ]
)

CLASS_ROWS = T.StructType([T.StructField("class", T.StringType()), T.StructField("record_id", T.LongType())])


def streaming_class_counts(
    spark: SparkSession, deliveries: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct delivered rows and distinct record_ids per class.

    Exact repeats are removed by the stream's own de-duplication state (kept
    in the checkpoint), so a repeat counts once whenever it arrives; each batch
    stores the (class, record_id) of its newly seen rows.
    """
    use_utc(spark)
    wd = job_dir(spark, "streaming_class_counts", work_dir)
    stream = file_stream(spark, deliveries, OCCURRENCE_UPDATES, max_files_per_trigger).dropDuplicates()
    parts = run_to_completion(stream, wd, lambda batch: batch.select("class", "record_id"))
    return (
        read_parts(spark, parts, CLASS_ROWS)
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"))
    )


def streaming_recent_map_refresh(
    spark: SparkSession,
    occ: DataFrame,
    deliveries: str,
    as_of: dt.date | str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the recent survey map current while deliveries stream in: each batch stores its
    newest versions, and the map table is rewritten from the state they give."""
    use_utc(spark)
    wd = job_dir(spark, "streaming_recent_map_refresh", work_dir)
    parts, map_path = os.path.join(wd, "parts"), os.path.join(wd, "map")

    def current_map() -> DataFrame:
        return reports.recent_survey_map(records.current_versions(occ, read_parts(spark, parts, OCCURRENCE_UPDATES)), as_of)

    def refresh(_batch: DataFrame, _batch_id: int) -> None:
        current_map().write.mode("overwrite").parquet(map_path)

    run_to_completion(file_stream(spark, deliveries, OCCURRENCE_UPDATES, max_files_per_trigger), wd, records.newest_versions, refresh)
    return current_map()


ORDER_COMPACT = T.StructType(
    [
        T.StructField("order", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("vernacularName", T.StringType()),
        T.StructField("scientificName", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def streaming_order_summary(
    spark: SparkSession, occurrence_files: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the order summary current as occurrence files land: each batch stores its
    compact (order, class, name) counts and the summary table is rewritten from
    the sum of all batches, never recomputed from the raw files."""
    use_utc(spark)
    wd = job_dir(spark, "streaming_order_summary", work_dir)
    parts, table = os.path.join(wd, "parts"), os.path.join(wd, "summary")

    def rewrite(_batch: DataFrame, _batch_id: int) -> None:
        reports.order_summary_from_compact(read_parts(spark, parts, ORDER_COMPACT)).write.mode("overwrite").parquet(table)

    stream = file_stream(spark, occurrence_files, OCCURRENCES, max_files_per_trigger)
    run_to_completion(stream, wd, reports.order_summary_compact, rewrite)
    return reports.order_summary_from_compact(read_parts(spark, parts, ORDER_COMPACT))


KEY_PARTIAL = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("scientific_name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("t", T.TimestampType()),
    ]
)


def streaming_key_species(
    spark: SparkSession, occurrence_files: str, watchlist: DataFrame, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the key species report current as occurrence files land (per-batch counts and
    latest times, combined by sum and max; the report table is rewritten after each batch)."""
    use_utc(spark)
    wd = job_dir(spark, "streaming_key_species", work_dir)
    parts, table = os.path.join(wd, "parts"), os.path.join(wd, "report")

    def rewrite(_batch: DataFrame, _batch_id: int) -> None:
        reports.key_species_from_partial(read_parts(spark, parts, KEY_PARTIAL)).write.mode("overwrite").parquet(table)

    stream = file_stream(spark, occurrence_files, OCCURRENCES, max_files_per_trigger)
    run_to_completion(stream, wd, lambda b: reports.key_species_partial(b, watchlist), rewrite)
    return reports.key_species_from_partial(read_parts(spark, parts, KEY_PARTIAL))


def delivery_files(folder: str) -> str:
    """File-stream path of the export deliveries in a data folder."""
    return os.path.join(folder, "occurrence_updates.parque[t]")


def occurrence_files(folder: str) -> str:
    """File-stream path of the occurrence files in a data folder."""
    return os.path.join(folder, "occurrences.parque[t]")
