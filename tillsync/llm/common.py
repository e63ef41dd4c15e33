"""Helpers shared by the corpus operators: table access, stored intermediates and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.session import fresh_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a frame once to the shared state folder and read it back.

    Later steps start from the files, so a lost executor never repeats the steps before them.
    """
    path = f"{fresh_folder(df.sparkSession, kind)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Tells apart rows that repeat a ``doc_id`` with another text."""
    return F.xxhash64("text")


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of a frame; ``None`` means no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = rows(batch)
            if out is not None and out.num_rows:
                yield out
    return df.mapInArrow(run, schema)
