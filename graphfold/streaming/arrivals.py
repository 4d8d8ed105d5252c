"""Documents landed per business day, with a lateness bound on arrival.

Event time is as_of and the window is its UTC day.  Arriving in received_at
order, a row is late when its window end is at or before the watermark: the
greatest as_of among rows that arrived strictly earlier, minus the allowed
lateness.  So a row of day D is late exactly when some earlier arrival has a
UTC day of at least D + 1 + lateness.  `arrival_counts` replays that rule
over a landed table without ordering the rows: it only needs, per business
day, the earliest arrival among rows of that day or any later day, which is
a window over one row per calendar day -- a table bounded by the date range,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphfold.functions.terms import utc_date

_DAY_MICROS = 86_400_000_000


def arrival_counts(docs: DataFrame, lateness_days: int = 2) -> DataFrame:
    """(day, documents, batches) over documents that were not late when they arrived."""
    rows = (
        docs.select("doc_id", "batch", "as_of", "received_at").dropDuplicates(["doc_id"])
        .withColumn("day", utc_date("as_of"))
        .withColumn("day_no", F.datediff("day", F.lit("1970-01-01").cast("date")))
    )
    per_day = rows.groupBy("day_no").agg(F.min("received_at").alias("first_arrival"))
    # Earliest arrival among days at least (1 + lateness) after each day.
    ahead = Window.orderBy("day_no").rangeBetween(lateness_days + 1, Window.unboundedFollowing)
    bound = per_day.select("day_no", F.min("first_arrival").over(ahead).alias("late_after"))
    # One row per calendar day: broadcast is bounded by the date range.
    judged = rows.join(F.broadcast(bound), "day_no")
    counted = judged.filter(F.col("late_after").isNull() | (F.col("late_after") >= F.col("received_at")))
    return counted.groupBy("day").agg(
        F.count_distinct("doc_id").alias("documents"), F.count_distinct("batch").alias("batches"))


def arrival_counts_stream(stream: DataFrame, counted_path: str, watermark_path: str, checkpoint: str,
                          lateness_days: int = 2) -> DataFrame:
    """The live form: count documents per business day as they stream in.

    Each micro-batch is judged against the watermark left by the earlier
    ones (greatest as_of seen minus the lateness); its on-time documents are
    added once each to a table of counted documents, and the watermark moves
    on.  A replayed micro-batch finds its documents counted already and
    adds nothing.  Returns (day, documents, batches) over the counted table.
    """
    from graphfold.plans.loads import path_exists
    from graphfold.session import cut_lineage

    spark = stream.sparkSession

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        rows = batch_df.select("doc_id", "batch", "as_of").dropDuplicates(["doc_id"]).withColumn("day", utc_date("as_of"))
        marks = spark.read.parquet(watermark_path).filter(F.col("epoch") < epoch_id) if path_exists(spark, watermark_path) else None
        if marks is not None and not marks.isEmpty():
            watermark = marks.agg(F.max(F.unix_micros("max_as_of"))).first()[0] - lateness_days * _DAY_MICROS
            window_end = (F.datediff("day", F.lit("1970-01-01").cast("date")) + 1).cast("long") * _DAY_MICROS
            rows = rows.filter(window_end > F.lit(watermark))
        if path_exists(spark, counted_path):
            rows = rows.join(spark.read.parquet(counted_path).select("doc_id"), "doc_id", "left_anti")
        cut_lineage(rows).write.mode("append").parquet(counted_path)
        seen = batch_df.agg(F.max("as_of").alias("max_as_of")).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        if not (path_exists(spark, watermark_path)
                and not spark.read.parquet(watermark_path).filter(F.col("epoch") == epoch_id).isEmpty()):
            seen.write.mode("append").parquet(watermark_path)

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    counted = spark.read.parquet(counted_path)
    return counted.groupBy("day").agg(
        F.count_distinct("doc_id").alias("documents"), F.count_distinct("batch").alias("batches"))
