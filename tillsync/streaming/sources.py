"""Streaming reads of landed tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillsync.sources.tables import SCHEMAS, table_path


def _is_local_file(path: str) -> bool:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme == "file" else path
    return parsed.scheme in ("", "file") and os.path.isfile(local)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema and columns.

    A table is either a folder of Parquet files (new files are new rows) or a
    single Parquet file inside the base folder, selected with a file-name
    filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_local_file(path):
        df = reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)
    else:
        df = reader.parquet(path)
    # partition folders of a table add columns; only the declared ones are returned
    return df.select(*SCHEMAS[name].fieldNames())
