"""Preparation of a documents table for training, stage by stage.

Every stage gets the documents that the one before kept, and its result is written to the shared state
folder before the next one starts. Run it with ``run(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import stored, table
from tillsync.llm.decontaminate import remove_passages
from tillsync.llm.line_dedup import drop_shared_lines
from tillsync.llm.near_duplicates import keep_one_of_each
from tillsync.llm.packing import pack_documents
from tillsync.llm.quality import keep_good
from tillsync.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = drop_shared_lines(docs)
    return kept.select(*[F.when(F.col("n_dropped") > 0, F.col("kept_text"))
                         .otherwise(F.col("row.text")).alias(c) if c == "text"
                         else F.col("row").getField(c).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_passages(docs, table(spark, base_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training windows."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [("quality rules", quality), ("line dedup", shared_lines),
          ("near duplicates", near_duplicates), ("benchmark decontamination", benchmarks),
          ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
