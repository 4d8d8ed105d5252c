"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and works on all of them;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.llm.mixing import mix_sources, mixing_plan
from graphfold.llm.near_duplicates import near_duplicates
from graphfold.llm.packing import pack_documents
from graphfold.llm.quality import clean_documents
from graphfold.llm.secrets import mask_secrets
from graphfold.session import copies_dropped, scratch_path, write_and_read


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns that docs holds in _row, with another text, and n_chars to match where there is such a column."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their failing lines."""
    kept = clean_documents(docs.select("text", F.struct("*").alias("_row"))).where("kept")
    return _with_text(kept, F.col("clean_text"), docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; rows that repeat go too."""
    with copies_dropped(spark):
        kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
        kept = write_and_read(kept, scratch_path(spark, "kept-documents"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by marks."""
    masked = mask_secrets(docs.select("text", F.struct("*").alias("_row")))
    return _with_text(masked, F.col("text"), docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that sources come near to equal weights, with copy and block.

    These two replace columns of the same names.
    """
    mixed = mix_sources(docs.select("doc_id", "source", F.struct("*").alias("_row")), mixing_plan(docs))
    own = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("copy", "block")]
    return mixed.select(*own, "copy", "block")


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents in sequences of 4096, which are stored in the order of their blocks."""
    with copies_dropped(spark):
        packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), mixed=True)
        packed = write_and_read(packed, scratch_path(spark, "packed"))
    order = ["block", F.xxhash64("sequence_id"), "sequence_id"]
    return packed.repartitionByRange(*order).sortWithinPartitions(*order, "offset")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
