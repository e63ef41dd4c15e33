"""Reading source tables straight from a relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a key column, each
holding one connection, so the number of partitions also caps the load on the
database. Numeric and date keys are split evenly between bounds; for text keys
the database is asked how its rows are spread over their first characters. The declared schema of the table is enforced on
the result (``customSchema`` plus a final cast), and filters on the result
are pushed into each range query by Spark.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsync.sources.tables import SCHEMAS


def _reader(spark: SparkSession, url: str, properties: dict | None,
            session_init: str | None = None) -> DataFrameReader:
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.option("sessionInitStatement", session_init) if session_init else reader


def _declared(df: DataFrame, name: str) -> DataFrame:
    """The columns of a table as declared, whatever case the database gives their names."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def read_jdbc(spark: SparkSession, url: str, table: str, name: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 1, properties: dict | None = None,
              session_init: str | None = None) -> DataFrame:
    """Read ``table`` and return it in the declared schema of ``name`` (default: table)."""
    reader = _reader(spark, url, properties, session_init).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound))
                        .option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions)))
    return _declared(reader.load(), name or table)


def _ask(spark: SparkSession, url: str, query: str, properties: dict | None) -> list:
    return _reader(spark, url, properties).option("query", query).load().collect()


def text_splits(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                properties: dict | None = None) -> list[str]:
    """Keys that cut a table into about ``num_partitions`` parts of similar size.

    Rows are counted by their first characters, one more each time until no
    group is larger than a part or there are several groups a part. What the
    database returns is bounded by that, not by the table.
    """
    low, high = _ask(spark, url, f"SELECT MIN({column}) low, MAX({column}) high FROM {table}",
                     properties)[0]
    if low is None:
        return []
    length, groups = len(commonprefix([low, high])), []
    while length < len(high) and len(groups) < 8 * num_partitions:
        length += 1
        start = f"{{fn SUBSTRING({column}, 1, {length})}}"
        groups = sorted((r[0], r[1]) for r in _ask(
            spark, url, f"SELECT MIN({column}) first_key, COUNT(*) n FROM {table} "
                        f"WHERE {column} IS NOT NULL GROUP BY {start}", properties))
        if max(n for _, n in groups) * num_partitions <= sum(n for _, n in groups):
            break
    splits, held, share = [], 0, sum(n for _, n in groups) / num_partitions
    for key, n in groups:
        if held >= share * (len(splits) + 1):
            splits.append(key)
        held += n
    return splits


def text_predicates(column: str, splits: list[str]) -> list[str]:
    """Conditions of which every row meets exactly one, however the database sorts text."""
    keys = ["'" + s.replace("'", "''") + "'" for s in splits]
    if not keys:
        return ["1 = 1"]
    parts = [[f"{column} >= {k}" for k in keys[:i]] + [f"{column} < {k}" for k in keys[i:i + 1]]
             for i in range(len(keys) + 1)]
    first, *rest = [" AND ".join(p) for p in parts]
    return [f"({first}) OR {column} IS NULL", *rest]


def read_by_key(spark: SparkSession, url: str, table: str, name: str, num_partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read a table in several parts, split on its first declared column."""
    key = SCHEMAS[name].fields[0]
    if isinstance(key.dataType, StringType):
        splits = text_splits(spark, url, table, key.name, num_partitions, properties)
        return _declared(spark.read.jdbc(url, table, properties=properties or {},
                                         predicates=text_predicates(key.name, splits)), name)
    low, high = _ask(spark, url, f"SELECT MIN({key.name}) low, MAX({key.name}) high FROM {table}",
                     properties)[0]
    if low is None or low == high:
        return read_jdbc(spark, url, table, name, properties=properties)
    return read_jdbc(spark, url, table, name, key.name, low, high, num_partitions, properties)


def jdbc_source_tables(spark: SparkSession, url: str, tables: dict[str, str],
                       properties: dict | None = None,
                       num_partitions: int = 8) -> dict[str, DataFrame]:
    """Read several tables (logical name -> database table) for a ``Source``, each in parts."""
    return {name: read_by_key(spark, url, table, name, num_partitions, properties)
            for name, table in tables.items()}
