"""Command-line entry for the holdings job, for spark-submit or python -m.

    python -m graphfold.plans.cli --landing /data/landing --database holdings \\
        --batches landing/jsonld/custodian-01/index-mandate/ [more batches] [--all] [--format parquet]

With --folder instead of --landing, the batches are files or folders of .jsonld
and .nt files below that folder.

Every batch gets its own run id (the call's id and a hash of the batch).
An empty batch list is rejected before anything is written.  Exit status is
0 when every batch completed and 1 when any batch failed its checks.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from graphfold.plans import holdings_job
from graphfold.plans.landing import read, run_ids


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    ap = argparse.ArgumentParser(prog="graphfold-job", description="Load JSON-LD holdings batches into tables.")
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder holding ld_documents.parquet")
    source.add_argument("--folder", help="folder holding the batches as files")
    ap.add_argument("--database", required=True, help="database of the positions, manifest and failures tables")
    ap.add_argument("--batches", nargs="*", default=[], help="batch locations to load")
    ap.add_argument("--all", action="store_true", help="load every batch of the landing table")
    ap.add_argument("--format", default="parquet", help="table format (parquet, delta, ...)")
    ap.add_argument("--ntriples", action="store_true", help="read nt_lines instead of ld_documents")
    args = ap.parse_args(argv)
    if args.folder and args.all:
        ap.error("--all goes with --landing; name the batches of a folder")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("graphfold-job").getOrCreate()
    batches = spark.createDataFrame([(b,) for b in args.batches], "batch string")
    db = args.database
    tables = holdings_job.JobTables(
        positions=f"{db}.positions", manifest=f"{db}.manifest", failures=f"{db}.failures",
        line_counts=f"{db}.line_counts", fmt=args.format,
    )
    if args.folder:
        runs = run_ids(batches, str(uuid.uuid4()))
        holdings_job.run_holdings_job_folder(spark, args.folder, {r.batch: r.run_id for r in runs.collect()}, tables)
    else:
        documents = read(spark, args.landing, "nt_lines" if args.ntriples else "ld_documents")
        if args.all:
            batches = documents.select("batch").distinct()
        else:
            documents = documents.join(batches, "batch", "left_semi")
        runs = run_ids(batches, str(uuid.uuid4()))
        job = holdings_job.run_holdings_job_ntriples if args.ntriples else holdings_job.run_holdings_job
        job(documents, runs, tables)
    done = spark.table(tables.manifest).filter(F.col("processState") == "complete").select(
        F.col("uuid").alias("run_id"), "batch")
    incomplete = runs.join(done, ["run_id", "batch"], "left_anti")
    return 1 if incomplete.limit(1).count() else 0


if __name__ == "__main__":
    sys.exit(main())
