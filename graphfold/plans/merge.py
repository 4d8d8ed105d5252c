"""Replace rows of a stored table by key.

The table is Parquet, in folders by one column.  Spark reads and rewrites only
the folders that hold keys of the new rows.  The merged rows are stored before
they replace the old ones, and a merge that stopped midway is put right by
running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.plans.loads import path_exists
from graphfold.session import cut_lineage


def replace_rows(new: DataFrame, path: str, keys: list[str], folder: str, gone: DataFrame | None = None) -> None:
    """Write new to the table at path in place of the stored rows with the same keys.

    folder: the column whose values are the table's folders; each key lies in
    one of them.  gone, if given, holds folder and the keys whose stored rows
    go, whether or not new has rows for them.  All other rows stay.  Keys
    must not be null.  Merging the same rows again changes nothing.
    """
    spark = new.sparkSession
    new = cut_lineage(new)
    gone = (new if gone is None else gone).select(folder, *(k for k in keys if k != folder)).distinct()
    touched = [r[0] for r in gone.select(folder).distinct().collect()]
    merged, before = new, set()
    if path_exists(spark, path):
        old = spark.read.schema(new.schema).parquet(path).where(F.col(folder).isin(touched))
        before = {r[0] for r in old.select(folder).distinct().collect()}
        merged = cut_lineage(old.join(gone, gone.columns, "left_anti").unionByName(new)) if before else new
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(path)
    for value in before - {r[0] for r in merged.select(folder).distinct().collect()}:
        # No row is left here, so the write above did not touch this folder.
        merged.drop(folder).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}={value}")
