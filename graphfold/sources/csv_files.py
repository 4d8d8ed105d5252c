"""Read CSV files into typed rows, whatever the order of their columns.

Fields may be quoted and hold commas, quotes and line breaks.  An empty field
is null, a quoted empty one is empty text.  Files whose headers are equal are
read together, and columns are matched by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from graphfold.sources.csv_text import split_fields

DEFAULT_COLUMNS = "name string, place string, age int"
#: What the reader puts for an empty field, to tell it from a quoted empty one; no text may equal it.
NO_VALUE = "\x00\x00"
#: Different headers that the files of one call may have; each is a read of its own.
MOST_HEADERS = 1000


def _headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files below folder by their header, which ends with the first line."""
    lines = spark.read.format("text").options(recursiveFileLookup=True, pathGlobFilter="*.csv").load(folder)
    lines = lines.where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.collect():
        files.setdefault(row.header.removeprefix("\ufeff").rstrip("\r"), []).append(row.file)
    if len(files) > MOST_HEADERS:
        raise ValueError(f"the files have {len(files)} different headers; load folders of the same kind of files")
    return files


def _fits(text: Column, kind) -> Column:
    """Whether a text is a value of kind; a decimal must not lose digits."""
    fits = text.try_cast(kind).isNotNull()
    if isinstance(kind, DecimalType):
        wide = DecimalType(38, 38 - kind.precision + kind.scale)
        fits &= text.try_cast(kind) == text.try_cast(wide)
    return fits


def csv_file_rows(spark: SparkSession, folder: str, columns: str = DEFAULT_COLUMNS) -> DataFrame:
    """Every record of the .csv files below folder: file, record, reason, and the columns asked for.

    columns: names and types, such as "name string, age int".  Names match
    header names whatever their case; a column that a file lacks is null, and
    others are left out.  reason is null for good records, else 'field_count'
    or 'bad_<column>', and record is then the record's text.
    """
    wanted = StructType.fromDDL(columns)
    result = spark.createDataFrame([], f"file string, record string, reason string, {columns}")
    for header, files in _headers(spark, folder).items():
        names = [n.strip().lower() for n in spark.range(1).select(split_fields(F.lit(header))).first()[0]]
        schema = ", ".join([*(f"c{k} string" for k in range(len(names))), "_record string"])
        rows = spark.read.schema(schema).options(
            header=True, multiLine=True, nullValue=NO_VALUE, quote='"', escape='"', columnNameOfCorruptRecord="_record", columnPruning=False,
            recursiveFileLookup=True, pathGlobFilter="*.csv",
        ).format("csv").load(folder).where(F.col("_metadata.file_path").isin(files))
        texts = {n: F.col(f"c{k}") for k, n in reversed(list(enumerate(names)))}  # of equal names the first counts
        reason = F.when(F.col("_record").isNotNull(), F.lit("field_count"))
        values = []
        for field in wanted:
            text = texts.get(field.name.lower(), F.lit(None).cast("string"))
            if not isinstance(field.dataType, StringType):
                reason = reason.when(text.isNotNull() & ~_fits(text, field.dataType), F.lit(f"bad_{field.name}"))
                text = text.try_cast(field.dataType)
            values.append(text.alias(field.name))
        record = F.when(reason.isNotNull(), F.coalesce("_record", F.to_csv(F.struct(*(f"c{k}" for k in range(len(names)))))))
        result = result.unionByName(rows.select(F.col("_metadata.file_path").alias("file"), record.alias("record"), reason.alias("reason"), *values))
    return result
