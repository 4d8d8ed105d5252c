"""The run manifest: an append-only log of (uuid, batch, processState, stateChangeTime).

Times are written as fixed-width UTC text so that text order is time order,
and read back from any ISO-8601 text with an offset.  Every report below
treats exact repeated rows as one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.functions.terms import iso_instant, utc_text

MANIFEST_SCHEMA = "uuid string, batch string, processState string, stateChangeTime string"
INITIATED, COMPLETE = "initiated", "complete"


def state_rows(batches: DataFrame, run_id: str, state: str, at: datetime) -> DataFrame:
    """One manifest row per distinct batch: (run_id, batch, state, UTC text of at)."""
    return batches.select("batch").distinct().select(
        F.lit(run_id).alias("uuid"), "batch", F.lit(state).alias("processState"),
        utc_text(F.lit(at).cast("timestamp")).alias("stateChangeTime"),
    )


def state_time(manifest: DataFrame) -> DataFrame:
    """The manifest with state_time: stateChangeTime as a UTC instant, null if unparsable."""
    return manifest.withColumn("state_time", iso_instant("stateChangeTime", require_offset=True))


def completed(manifest: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rows whose processState is exactly 'complete', optionally of one run; repeats kept."""
    rows = manifest.filter(F.col("processState") == COMPLETE)
    return rows if run_id is None else rows.filter(F.col("uuid") == run_id)


def insert_new(new_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """New rows whose batch the manifest does not hold yet (matched on batch only)."""
    return new_rows.join(manifest.select("batch").distinct(), "batch", "left_anti").select(
        "uuid", "batch", "processState", "stateChangeTime")


def run_status(manifest: DataFrame) -> DataFrame:
    """Per run: smallest batch, start, completion, outcome and duration in seconds."""
    m = state_time(manifest.distinct())
    runs = m.groupBy("uuid").agg(
        F.min("batch").alias("batch"),
        F.min(F.when(F.col("processState") == INITIATED, F.col("state_time"))).alias("started_at"),
        F.max(F.when(F.col("processState") == COMPLETE, F.col("state_time"))).alias("completed_at"),
        F.max((F.col("processState") == COMPLETE).cast("int")).alias("has_complete"),
    )
    return runs.select(
        "uuid", "batch", "started_at", "completed_at",
        F.when(F.col("has_complete") == 1, COMPLETE).otherwise("incomplete").alias("outcome"),
        ((F.unix_micros("completed_at") - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
    )


def latest_state(manifest: DataFrame) -> DataFrame:
    """Per batch, the state with the latest instant; ties go to 'complete', then the greater uuid."""
    m = state_time(manifest)
    best = m.groupBy("batch").agg(F.max(F.struct(
        "state_time", (F.col("processState") == COMPLETE).cast("int").alias("rank"), "uuid", "processState",
    )).alias("v"))
    known = F.col("v.state_time").isNotNull()
    return best.select(
        "batch", F.when(known, F.col("v.uuid")).alias("uuid"),
        F.when(known, F.col("v.processState")).alias("state"), F.col("v.state_time").alias("state_time"),
    )


def repeated_loads(manifest: DataFrame) -> DataFrame:
    """Batches with two or more completed runs, with first and last completion."""
    done = state_time(manifest.distinct()).filter(F.col("processState") == COMPLETE)
    return done.groupBy("batch").agg(
        F.count_distinct("uuid").alias("completed_runs"),
        F.min("state_time").alias("first_complete"),
        F.max("state_time").alias("last_complete"),
    ).filter(F.col("completed_runs") >= 2)


def batches_to_rerun(batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """(batch, reason) for landed batches that never ran or whose latest run did not complete.

    A run's start is the earliest instant of its 'initiated' rows; ties in
    start go to the run that completed.
    """
    m = state_time(manifest.distinct())
    runs = m.groupBy("batch", "uuid").agg(
        F.min(F.when(F.col("processState") == INITIATED, F.col("state_time"))).alias("start"),
        F.max((F.col("processState") == COMPLETE).cast("int")).alias("done"),
    )
    last = runs.groupBy("batch").agg(F.max(F.struct("start", "done")).alias("v"))
    landed = batches.select("batch").distinct()
    return landed.join(last, "batch", "left").select(
        "batch",
        F.when(F.col("v").isNull(), "never_run").when(F.col("v.done") == 0, "incomplete").alias("reason"),
    ).filter(F.col("reason").isNotNull())


def merge_new_batches(candidates: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Insert into the manifest table the candidate rows whose batch it does not hold yet.

    Matches on batch only; existing rows stay as they are and a rerun
    inserts nothing.  The rows to insert are materialised before the append,
    since the append writes to the table the match reads.  Returns them.
    """
    from graphfold.session import cut_lineage
    from graphfold.sources.tables import table_append

    spark = candidates.sparkSession
    inserted = cut_lineage(insert_new(candidates, spark.table(table)))
    table_append(inserted, table, fmt)
    return inserted
