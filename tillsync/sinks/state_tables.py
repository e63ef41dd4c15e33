"""Run-keyed state tables (outbox, attempt log, quarantine, cursors, run results) and their commits.

Every write goes to a folder of its own under its run, and counts only once a
commit record names it. A later commit for the same run and phase replaces the
earlier one, also when it has no rows; nothing is ever overwritten or deleted.
A :class:`Run` uses the records to resume: steps that an earlier start has
finished are read back, all others are written anew. Read the tables with
:func:`read_state`, because their folders also hold writes that don't count.
Reads of a table nothing has written yet return an empty frame of the declared
schema.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.sources.tables import SCHEMAS

S, TS, INT, LONG = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATE_SCHEMAS = {
    "attempts": T.StructType(SCHEMAS["delivery_attempts"].fields
                             + [T.StructField("phase", S, True)]),
    "outbox": _schema(("run_id", LONG), ("receipt_no", S), ("receipt_id", S),
                      ("receipt_ts", TS), ("attempt", INT), ("phase", S), ("payload", S)),
    "quarantine": _schema(("run_id", LONG), ("receipt_no", S), ("receipt_id", S),
                          ("series", S), ("seq", LONG), ("reason", S)),
    "extract": _schema(("run_id", LONG), ("receipt_no", S), ("receipt_id", S), ("series", S),
                       ("seq", LONG), ("status", S), ("receipt_ts", TS), ("total_item", INT),
                       ("total_tax", T.DecimalType(29, 2)),
                       ("loyalty_redemptions", T.DecimalType(19, 4)), ("payload", S)),
    "due": _schema(("run_id", LONG), ("receipt_no", S), ("receipt_ts", TS), ("next_attempt", INT)),
    "read_cursors": _schema(("run_id", LONG), ("series", S), ("destination_seq", LONG),
                            ("stored_seq", LONG), ("cursor_seq", LONG),
                            ("delivered_until", TS)),
    "held": _schema(("run_id", LONG), ("receipt_no", S), ("received_at", TS)),
    "checks": _schema(("run_id", LONG), ("receipt_no", S), ("answer", S), ("error", S)),
    "headers": T.StructType([T.StructField("run_id", LONG), T.StructField("receipt_no", S),
                             *SCHEMAS["voucher_headers"].fields, T.StructField("attempt", INT),
                             T.StructField("looks", INT)]),
    "cursors": _schema(("run_id", LONG), ("series", S), ("previous_seq", LONG),
                       ("new_seq", LONG), ("new_receipt_no", S), ("moved", T.BooleanType())),
    "results": _schema(("run_id", LONG), ("receipt_no", S), ("series", S), ("seq", LONG),
                       ("status", S), ("total_item", INT), ("total_tax", T.DecimalType(29, 2)),
                       ("loyalty_redemptions", T.DecimalType(19, 4))),
    "attempt_log": T.StructType([T.StructField("run_id", LONG, True)]
                                + [f for f in SCHEMAS["delivery_attempts"].fields
                                   if f.name != "run_id"]),
    "queue": T.StructType(SCHEMAS["delivery_attempts"].fields
                          + [T.StructField("snapshot_run", LONG, True)]),
    "runs": _schema(("run_id", LONG), ("kind", S), ("finished_at", TS), ("extracted", LONG),
                    ("accepted", LONG), ("rejected", LONG)),
    "invoice_cursor": _schema(("run_id", LONG), ("last_date", TS), ("last_id", LONG)),
    "requests_quarantine": _schema(("run_id", LONG), ("request_id", S), ("requested_at", TS),
                                   ("kind", S), ("reason", S)),
}

# Headers of receipts that the next micro-batch takes up again.
STATE_SCHEMAS["waiting"] = STATE_SCHEMAS["headers"]

PARTITIONS = {"attempts": ("run_id", "phase"), "outbox": ("run_id", "phase"),
              "queue": ("snapshot_run",)}

# One row per finished write. ``place`` orders the writes of a run's step.
COMMITS = _schema(("table_name", S), ("run_id", LONG), ("phase", S), ("kind", S), ("write", S),
                  ("place", LONG))


def table_dir(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


def _read(spark: SparkSession, schema: T.StructType, base: str, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, state_dir: str) -> DataFrame:
    """The commit records of a state folder."""
    path = table_dir(state_dir, "commits")
    return _read(spark, COMMITS, path, path)


def _with_write(name: str) -> T.StructType:
    return T.StructType([*STATE_SCHEMAS[name].fields, T.StructField("write", S, True)])


def read_state(spark: SparkSession, state_dir: str, name: str, part: str = "") -> DataFrame:
    """The rows of a state table that count, or an empty frame when nothing was written yet.

    ``part`` names one partition folder (``run_id=7``): only that folder is
    listed and read, however many runs the table holds.
    """
    base = table_dir(state_dir, name)
    rows = _read(spark, _with_write(name), base, f"{base}/{part}")
    current = (commits(spark, state_dir).where(F.col("table_name") == name)
               .groupBy("run_id", "phase").agg(F.max_by("write", "place").alias("write")))
    return (rows.join(current.select("write"), "write", "left_semi")
                .select(*STATE_SCHEMAS[name].fieldNames()))


def _folder(name: str, run_id: int, phase: str | None, write: str) -> str:
    """Where a write lies in its table's folder."""
    keys = PARTITIONS.get(name, ("run_id",))
    return "/".join([f"{keys[0]}={run_id}", *[f"phase={phase or 'new'}"] * (len(keys) > 1),
                     f"write={write}"])


def _read_write(spark: SparkSession, state_dir: str, name: str, folder: str) -> DataFrame:
    base = table_dir(state_dir, name)
    return _read(spark, _with_write(name), base, f"{base}/{folder}").drop("write")


def _write(df: DataFrame, state_dir: str, name: str, run_id: int, phase: str | None,
           kind: str | None) -> str:
    """Write rows to a new folder, then the record that makes them count; returns its name."""
    keys, write = PARTITIONS.get(name, ("run_id",)), f"w{uuid.uuid4().hex}"
    fields = [f for f in STATE_SCHEMAS[name].fields if f.name not in keys]
    (df.select(*[F.col(f.name).cast(f.dataType) for f in fields])
       .write.parquet(f"{table_dir(state_dir, name)}/{_folder(name, run_id, phase, write)}"))
    record = {"table_name": name, "run_id": run_id, "phase": phase, "kind": kind, "write": write,
              "place": time.time_ns()}
    (df.sparkSession.range(1).select(*[F.lit(record[f.name]).cast(f.dataType).alias(f.name)
                                       for f in COMMITS.fields])
        .coalesce(1).write.mode("append").parquet(table_dir(state_dir, "commits")))
    return write


def write_run(df: DataFrame, state_dir: str, name: str, run_id: int,
              phase: str | None = None) -> DataFrame:
    """Replace this run's rows of a state table (and phase) with ``df``; return the stored rows."""
    write = _write(df, state_dir, name, run_id, phase, None)
    return _read_write(df.sparkSession, state_dir, name, _folder(name, run_id, phase, write))


class Run:
    """One run of a job: what an earlier start of it has finished is read back, never repeated.

    With ``resume`` off, every step is written again and replaces the earlier one.
    """

    def __init__(self, spark: SparkSession, state_dir: str, run_id: int, kind: str,
                 resume: bool = True):
        self.spark, self.state_dir, self.run_id, self.kind = spark, state_dir, run_id, kind
        mine = commits(spark, state_dir).where((F.col("run_id") == run_id)
                                               & (F.col("kind") == kind))
        self._writes = {(r["table_name"], r["phase"]): r["write"]
                        for r in mine.orderBy("place").collect()} if resume else {}

    def stored(self, name: str, phase: str | None = None) -> DataFrame:
        """The rows of a finished step."""
        folder = _folder(name, self.run_id, phase, self._writes[name, phase])
        return _read_write(self.spark, self.state_dir, name, folder)

    def step(self, name: str, rows: Callable[[], DataFrame], phase: str | None = None) -> DataFrame:
        """The stored rows of a step; ``rows`` builds them unless they exist already."""
        if (name, phase) not in self._writes:
            self._writes[name, phase] = _write(rows(), self.state_dir, name, self.run_id, phase,
                                               self.kind)
        return self.stored(name, phase)

    def finish(self, extracted: int | None = None, accepted: int | None = None,
               rejected: int | None = None) -> None:
        """Record the run as finished, with its figures."""
        self.step("runs", lambda: self.spark.range(1).select(
            F.lit(self.kind).alias("kind"), F.current_timestamp().alias("finished_at"),
            F.lit(extracted).alias("extracted"), F.lit(accepted).alias("accepted"),
            F.lit(rejected).alias("rejected")))


def known_runs(spark: SparkSession, state_dir: str, kind: str) -> tuple[int | None, int | None]:
    """The latest run id of a state folder, and the latest unfinished one of this kind."""
    runs = commits(spark, state_dir).groupBy("run_id", "kind").agg(
        F.max(F.col("table_name") == "runs").alias("finished"))
    open_run = F.when(~F.col("finished") & (F.col("kind") == kind), F.col("run_id"))
    return tuple(runs.agg(F.max("run_id"), F.max(open_run)).first())


def last_finished(spark: SparkSession, state_dir: str, kind: str, before: int) -> int | None:
    """The latest finished run of this kind before another one."""
    return commits(spark, state_dir).where(
        (F.col("table_name") == "runs") & (F.col("kind") == kind)
        & (F.col("run_id") < before)).agg(F.max("run_id")).first()[0]


def read_queue(spark: SparkSession, state_dir: str, run_id: int) -> DataFrame:
    """The receipts that were still failing after a run, one attempt row each."""
    return read_state(spark, state_dir, "queue", f"snapshot_run={run_id}").drop("snapshot_run")
