"""Running a file stream to completion with idempotent per-batch results.

Each micro-batch turns its rows into a partial result that is written to its
own folder named after the batch id. Spark's checkpoint records which files
each batch id covers before the batch runs, so a restart replays an
unfinished batch with the same id and the same files, and the overwrite of
that batch's folder makes the replay harmless: nothing is lost and nothing is
applied twice. Partial results combine associatively (sums, minima, newest
version), so the final answer does not depend on how the input was split.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.session import shared_folder
from sightline.sources.tables import read_table_or_empty


def job_dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    """Where a streaming job keeps its checkpoint and tables: ``work_dir`` or a folder
    named after the job under the session's shared checkpoint folder."""
    if work_dir:
        return work_dir
    return os.path.join(shared_folder(spark), "sightline", job)


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` (a landing folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_completion(
    stream: DataFrame,
    work_dir: str,
    partial: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> str:
    """Process everything available now, then stop; returns the folder of partial results.

    ``partial(batch)`` gives the DataFrame stored for the batch (overwritten on
    replay); ``after_batch(batch, batch_id)`` runs next, e.g. to refresh a
    derived table.
    """
    parts = os.path.join(work_dir, "parts")

    def each(batch: DataFrame, batch_id: int) -> None:
        if partial is not None:
            partial(batch).write.mode("overwrite").parquet(os.path.join(parts, f"batch_id={batch_id}"))
        if after_batch is not None:
            after_batch(batch, batch_id)

    query = (
        stream.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(each)
        .start()
    )
    query.awaitTermination()
    return parts


def read_parts(spark: SparkSession, parts: str, schema: StructType) -> DataFrame:
    """All partial results written so far (empty when no batch has run)."""
    return read_table_or_empty(spark, parts, schema)
