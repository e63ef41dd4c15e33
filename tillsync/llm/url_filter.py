"""Allow and block lists for URLs, kept as sorted arrays of digests.

A list may hold many millions of rules. Spark writes it once, sorted by the 64-bit xxhash of each
entry, as Arrow files that tasks map into memory: a lookup touches only the pages that its binary
search visits, and nothing is broadcast. Every hit is confirmed against the stored string, so rules
whose digests collide are told apart.

A rule is a host with a path, such as ``example.org/es/``. It fits that host and its subdomains, for
paths that start with the rule's; the longest rule that fits decides, of equally long ones that with
the longest host. Rules that fit nothing leave the default verdict. Each host of the list has an entry
of its own with the lengths of its rules' paths, so most URLs cost one lookup a host label.

Defined results: a null URL or one without ``://`` has an empty host and path and gets the default;
a rule listed with both verdicts blocks; null rules are ignored; repeated rows are judged each; other
columns are ignored whatever their names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, stored, table
from tillsync.llm.token_files import file_system
from tillsync.session import fresh_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_CASE = str.maketrans(UPPER, LOWER)
#: Entries of one file, which a task sorts and writes at once.
FILE_ENTRIES = 4_000_000

ENTRY_TYPE = pa.schema([("digest", pa.int64()), ("entry", pa.string()), ("verdict", pa.string()),
                        ("lengths", pa.list_(pa.int32()))])


def digests(keys: list[str]) -> np.ndarray:
    """64-bit hashes as signed integers."""
    return np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys)).view(np.int64)


def write_list(rules: DataFrame, folder: str, file_entries: int = FILE_ENTRIES) -> DataFrame:
    """Write ``rule`` and ``verdict`` rows as a list; returns its manifest, one row a file."""
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    parts = rules.where(F.col("rule").isNotNull()).select(
        host.alias("host"), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
        .alias("path"), "verdict")
    hosts = parts.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    own = (parts.groupBy(F.concat("host", "path").alias("entry"))
           .agg(F.max("verdict").alias("verdict")))  # "block" comes after "allow"
    entries = own.withColumn("lengths", F.lit(None).cast("array<int>")).unionByName(
        hosts.select(F.col("host").alias("entry"), F.lit(None).cast("string").alias("verdict"),
                     "lengths"))
    # A rule for all of a host is the host's entry too.
    entries = entries.groupBy("entry").agg(F.max("verdict").alias("verdict"),
                                           F.flatten(F.collect_list("lengths")).alias("lengths"))

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(digests(batch.column("entry").to_pylist())), *batch.columns],
            ["digest", *batch.schema.names])

    keyed = stored(map_batches(entries, hashed, "digest long, entry string, verdict string, "
                               "lengths array<int>"), "url-rules")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), None).cast(ENTRY_TYPE) if (
            batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        fs, place = file_system(f"{folder}/{uuid.uuid4().hex}.arrow")
        fs.create_dir(place.rpartition("/")[0], recursive=True)
        rows = rows.combine_chunks()
        with fs.open_output_stream(place) as out, pa.ipc.new_file(out, rows.schema) as file:
            file.write_table(rows, max_chunksize=rows.num_rows)
        found = rows.column("digest")
        labels = max(e.partition("/")[0].count(".") for e in rows.column("entry").to_pylist()) + 1
        yield pa.RecordBatch.from_pylist([{
            "path": f"{folder}/{place.rpartition('/')[2]}", "first": found[0].as_py(),
            "last": found[-1].as_py(), "labels": labels}])

    files = -(-keyed.count() // file_entries)
    ranged = keyed.repartitionByRange(max(1, files), "digest").sortWithinPartitions("digest", "entry")
    return stored(ranged.mapInArrow(write, "path string, first long, last long, labels long"),
                  "url-list")


class EntryFile:
    """One file of a list, mapped into memory where its store allows that."""

    def __init__(self, path: str, first: int, last: int):
        fs, place = file_system(path)
        local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(place) if local else fs.open_input_file(place)
        batch = pa.ipc.open_file(source).get_batch(0)
        self.first, self.last = first, last
        self.digests = batch.column("digest").to_numpy(zero_copy_only=True)
        self.entries, self.verdicts, self.lengths = (
            batch.column(c) for c in ("entry", "verdict", "lengths"))

    def rows_of(self, keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        at = np.searchsorted(self.digests, wanted)
        rows, left = np.full(len(keys), -1), np.arange(len(keys))
        while len(left):  # once, and again for entries that share a digest
            left = left[at[left] < len(self.digests)]
            left = left[self.digests[at[left]] == wanted[left]]
            same = np.array(self.entries.take(pa.array(at[left])).to_pylist(), object) == keys[left]
            rows[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
        return rows


def look_up(files: list[EntryFile], keys: list[str]) -> dict[str, tuple[str | None, list[int]]]:
    """Verdict and path lengths of the keys that are in the list."""
    names, hashed, found = np.array(keys, object), digests(keys), {}
    for file in files:
        here = np.flatnonzero((hashed >= file.first) & (hashed <= file.last))
        rows = file.rows_of(names[here], hashed[here])
        for i, row in zip(here[rows >= 0], rows[rows >= 0].tolist(), strict=True):
            found[keys[i]] = file.verdicts[row].as_py(), file.lengths[row].as_py() or []
    return found


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-case host and path of a URL, without query and fragment."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER_CASE), slash + path


def suffixes(host: str, labels: int) -> list[str]:
    """The host and its parent domains of at most ``labels`` labels, the longest first."""
    parts = host.rsplit(".", labels)
    whole = [host] if len(parts) <= labels else []
    return whole + [".".join(parts[i:]) for i in range(1, len(parts))]


def judge_urls(pages: DataFrame, manifest: DataFrame, id_column: str = "page_id",
               url: str = "url", default: str = "allow") -> DataFrame:
    """Id, ``host``, ``path``, the ``rule`` that decides and the ``verdict`` of every row."""
    listed = [tuple(r) for r in manifest.select("path", "first", "last", "labels").collect()]
    labels = max((f[3] for f in listed), default=0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [EntryFile(*f[:3]) for f in listed]
        for batch in batches:
            places = [host_and_path(u) for u in batch.column(1).to_pylist()]
            parents = {h: suffixes(h, labels) for h, _ in places}
            hosts = look_up(files, list({s for known in parents.values() for s in known}))
            fitting = [sorted(((s + p[:n]) for s in parents[h] if s in hosts for n in hosts[s][1]
                               if n <= len(p)), key=len, reverse=True) for h, p in places]
            rules = look_up(files, list({c for known in fitting for c in known}))
            chosen = [next((c for c in known if c in rules and rules[c][0]), None)
                      for known in fitting]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*places, strict=True)),
                 pa.array(chosen, pa.string()),
                 pa.array([rules[c][0] if c else default for c in chosen], pa.string())],
                [id_column, "host", "path", "rule", "verdict"])

    rows = pages.select(id_column, F.col(url).cast("string").alias("url"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_column}` {id_type}, host string, path string, rule string, "
                           "verdict string")


#: Domains and sections that the page filter lets through or keeps out.
PAGE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    manifest = write_list(rules, fresh_folder(spark, "url-list"))
    return judge_urls(table(spark, base_dir, "pages"), manifest)
