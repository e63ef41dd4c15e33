"""Landing the voucher source tables as typed, date-partitioned Parquet copies.

Later runs read the landed copies instead of the live database: each table
lands as ``<target>/<table>.parquet``, the layout :class:`Source` reads, so
``Source(spark, target)`` runs every job on the copies. Headers are
partitioned by the UTC date of their insert time so that incremental reads
prune by date; the other tables are small or keyed by header id and are
written unpartitioned. A rerun replaces the copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import utc_date
from tillsync.job import job
from tillsync.session import fresh_folder
from tillsync.sources.tables import SCHEMAS, VOUCHER_TABLES, Source, table_path

PARTITION_COLUMN = "receipt_date"

# Files per landed date: rows of one date are spread over this many writers
# by a hash of the header id (deterministic, so a retried task rewrites the
# same rows), which bounds both the file count and the size of a busy date.
WRITERS_PER_DATE = 4
MAX_RECORDS_PER_FILE = 2_000_000


def land_tables(src: Source, target_dir: str, tables=VOUCHER_TABLES) -> None:
    """Write each table with its declared schema; headers partitioned by receipt date."""
    for name in tables:
        df = src.table(name)
        path = table_path(target_dir, name)
        writer = df
        if name == "voucher_headers":
            dated = df.withColumn(PARTITION_COLUMN, utc_date("dateinsert"))
            spread = F.pmod(F.xxhash64("qbguid"), F.lit(WRITERS_PER_DATE))
            (dated.repartition(F.col(PARTITION_COLUMN), spread)
                  .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
                  # Dates that the source no longer has must go as well.
                  .option("partitionOverwriteMode", "static")
                  .partitionBy(PARTITION_COLUMN).parquet(path))
        else:
            writer.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE) \
                  .parquet(path)


def read_landed(spark, target_dir: str, name: str) -> DataFrame:
    """A landed copy with its declared schema (the partition column dropped)."""
    df = spark.read.parquet(table_path(target_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


@job
def landed_source_copy(src: Source, target_dir: str | None = None) -> DataFrame:
    """Land the seven voucher tables and summarise what was written per table."""
    spark = src.spark
    target_dir = target_dir or fresh_folder(spark, "landed")
    land_tables(src, target_dir)
    parts = []
    for name in VOUCHER_TABLES:
        df = spark.read.parquet(table_path(target_dir, name))
        key = SCHEMAS[name].fields[0].name
        if name == "voucher_headers":
            partitions = (F.count_distinct(PARTITION_COLUMN)
                          + F.max(F.col(PARTITION_COLUMN).isNull().cast("int")))
        else:
            partitions = F.lit(1)
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                            partitions.cast("bigint").alias("partitions")))
    return reduce(DataFrame.unionByName, parts)
