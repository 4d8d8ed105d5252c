"""Position values that follow a stream of price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.operators.valuation import closing_quotes, latest_quote
from graphfold.plans.loads import path_exists
from graphfold.plans.merge import replace_rows
from graphfold.session import cut_lineage

BUCKETS = 256
RESULT = (
    "portfolio_id string, position_id string, asset string, shares decimal(20,6), quote_id bigint, "
    "price decimal(20,6), currency string, observed_at timestamp, value double")


def live_position_values(quotes: DataFrame, held: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Keep the table at path current: each held position at its asset's latest closing quote.

    quotes: streaming price quotes; held: (portfolio_id, position_id, asset,
    shares).  The query's state is the latest quote per instrument, so quotes
    that arrive late or again change nothing, and a restart goes on from the
    checkpoint.  Each micro-batch replaces the rows of the positions whose
    quote changed.  Positions without a quote have nulls.  Returns the table.
    """
    spark = quotes.sparkSession
    # Stored once, or every micro-batch would derive the positions again.
    held = cut_lineage(held.withColumn("bucket", F.pmod(F.xxhash64("asset"), F.lit(BUCKETS)).cast("int")))
    schema = f"{RESULT}, bucket int"

    def valued(rows: DataFrame) -> DataFrame:
        return rows.select(
            "portfolio_id", "position_id", "asset", "shares", F.col("q.quote_id").alias("quote_id"), F.col("q.amount").alias("price"),
            F.col("q.currency").alias("currency"), F.col("q.observed_at").alias("observed_at"),
            (F.col("shares").cast("double") * F.col("q.amount").cast("double")).alias("value"), "bucket")

    latest = closing_quotes(quotes).groupBy(F.col("instrument").alias("asset")).agg(latest_quote().alias("q"))
    if not path_exists(spark, path):
        none = F.lit(None).cast(latest.schema["q"].dataType)
        replace_rows(valued(held.withColumn("q", none)), path, ["portfolio_id", "position_id"], "bucket")

    def each(changed: DataFrame, epoch_id: int) -> None:
        replace_rows(valued(held.join(changed, "asset")), path, ["portfolio_id", "position_id"], "bucket")

    query = latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(schema).parquet(path).drop("bucket")
