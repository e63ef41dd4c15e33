"""Search for benchmark passages in documents, with an FM-index for every shard of the corpus.

A benchmark item is searched by its windows of ten consecutive words. Each task reads its documents
in shards, keeps the stretches of benchmark words that are long enough to hold a window, and indexes
them: suffix array, Burrows-Wheeler transform, wavelet ranks and sampled suffix positions. All windows
are searched backwards at once, the matches are located from the samples and overlapping matches
merge into spans. Items are
prepared in files of bounded size, which a task loads one after another; documents never move.

Defined results: null and empty texts and items have no words and match nothing; an item shorter than
a window is searched whole; repeated rows are judged each; other columns are left alone whatever
their names.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import table
from tillsync.llm.token_files import file_system
from tillsync.session import fresh_folder

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: A-Z to a-z, and everything between words to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c in SEPARATORS else c for c in range(256))
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
END, GAP, FIRST_WORD = 0, 1, 2
SAMPLE, ITEMS_PER_BLOCK, SHARD_BYTES = 8, 20_000, 16_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    return (text or b"").translate(FOLD).split()


class Phrases:
    """The windows of a block of items, as word numbers."""

    def __init__(self, items: list[tuple], size: int = 10):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple, list] = {}
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + FIRST_WORD)
                     for w in words_of(text)]
            if words:
                for window in {tuple(words[i:i + size])
                               for i in range(max(1, len(words) - size + 1))}:
                    owners.setdefault(window, []).append(item_id)
        by_size: dict[int, list[tuple]] = {}
        for window in owners:
            by_size.setdefault(len(window), []).append(window)
        self.groups = [(np.array(ws, np.int64), [owners[w] for w in ws]) for ws in by_size.values()]
        self.shortest = min(by_size, default=0)


class FMIndex:
    """Backward search over an array of numbers whose last one, 0, occurs only there."""

    def __init__(self, text: np.ndarray):
        self.n, suffixes = len(text), _suffix_array(text)
        self.last = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        # Wavelet matrix: per bit, the zeros so far; then zeros first, ones after.
        self.levels, row = [], self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones, dtype=np.int64)))))
            row = np.concatenate((row[~ones], row[ones]))
        self.sampled = suffixes % SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        begins = np.zeros_like(ends)
        for bit, zeros in self.levels:
            ones = (symbols >> bit & 1).astype(bool)
            begins, ends = (np.where(ones, zeros[-1] + x - zeros[x], zeros[x])
                            for x in (begins, ends))
        return ends - begins

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases, all of one length: phrase number and position."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low[alive] = self.before[symbols] + self.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        counts = (high - low)[alive]
        rows = np.repeat(low[alive] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(alive, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, stepping back to the nearest sampled one."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = rows[open_]
            known = self.sampled[here]
            found[open_[known]] = self.samples[self.sample_rank[here[known]]] + steps
            open_, here = open_[~known], here[~known]
            symbols = self.last[here]
            rows[open_] = self.before[symbols] + self.rank(symbols, here)
            steps += 1
        return found


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling."""
    rank, reach = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order
        reach *= 2


def search_shard(texts: list[bytes | None], blocks: Iterable[Phrases]) -> list[tuple[int, list, list]]:
    """Per text: number of words, hit spans (first word, end) and ids of the items found."""
    sizes, spans = [0] * len(texts), None
    items: list[set] = [set() for _ in texts]
    for phrases in blocks:
        get, parts = phrases.vocabulary.get, []
        for i, text in enumerate(texts):
            words = words_of(text)
            sizes[i] = len(words)
            parts += [np.fromiter(map(get, words, repeat(GAP)), np.int32, len(words)), [GAP]]
        numbers = np.concatenate([*parts, [GAP]]).astype(np.int64)
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        if spans is None:
            spans = np.zeros(len(numbers) + 1, np.int64)
        # Stretches without a gap that can hold a phrase; each keeps the gap behind it.
        gaps = np.flatnonzero(numbers == GAP)
        lengths = np.diff(gaps, prepend=-1) - 1
        keep = np.repeat((lengths >= phrases.shortest) & (lengths > 0), lengths + 1)
        places = np.flatnonzero(keep)
        if not len(places) or not phrases.groups:
            continue
        index = FMIndex(np.concatenate((numbers[places], [END])))
        for windows, owners in phrases.groups:
            which, at = index.search(windows)
            first = places[at]
            np.add.at(spans, first, 1)
            np.add.at(spans, first + windows.shape[1], -1)
            docs = np.searchsorted(starts, first, "right") - 1
            for doc, window in set(zip(docs.tolist(), which.tolist(), strict=True)):
                items[doc].update(owners[window])
    hit = np.zeros(0, bool) if spans is None else np.cumsum(spans) > 0
    found = []
    for i, n in enumerate(sizes):
        own = hit[starts[i]:starts[i] + n] if len(hit) else np.zeros(n, bool)
        turns = np.flatnonzero(np.diff(np.concatenate(([0], own.astype(np.int8), [0]))))
        found.append((n, turns.reshape(-1, 2).tolist(), sorted(items[i], key=str)))
    return found


def _write_blocks(benchmark: DataFrame, size: int) -> list[str]:
    """Prepare the items in tasks, in files of bounded size in the shared folder; their paths."""
    folder = fresh_folder(benchmark.sparkSession, "benchmark-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, t) for b in batches for i, t in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while block := list(islice(rows, ITEMS_PER_BLOCK)):
            name = f"{uuid.uuid4().hex}.pickle"
            fs, place = file_system(f"{folder}/{name}")
            fs.create_dir(place.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(place) as out:
                out.write(pickle.dumps(Phrases(block, size)))
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}])

    items = benchmark.select("item_id", F.col("text").cast("binary"))
    files = items.repartition(max(1, -(-benchmark.count() // ITEMS_PER_BLOCK)))
    return [r.path for r in files.mapInArrow(run, "path string").collect()]


def _loaded(paths: list[str]) -> Iterable[Phrases]:
    return map(_block, paths) if paths else [Phrases([])]


@lru_cache(maxsize=1)
def _block(path: str) -> Phrases:
    """A block of items; a worker holds one at a time."""
    fs, place = file_system(path)
    with fs.open_input_stream(place) as source:
        return pickle.loads(source.read())


def _shards(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of bounded text size, at least one row each."""
    sizes = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + SHARD_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document ``n_words``, ``spans`` of hit words (``first``, ``end``) and ``items`` found."""
    blocks = _write_blocks(benchmark, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _shards(batch, "text"):
                found = search_shard(shard.column("text").to_pylist(), _loaded(blocks))
                yield pa.RecordBatch.from_arrays([
                    shard.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"first": a, "end": b} for a, b in s] for _, s, _ in found],
                             pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([[str(i) for i in ids] for _, _, ids in found], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "spans", "items"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, n_words long, spans array<struct<first: long, end: long>>, "
             "items array<string>")


def cut_words(text: bytes, spans: list) -> bytes:
    """The text without the given spans of words and what stands between those words."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents with all their columns, their texts without benchmark passages."""
    blocks, at = _write_blocks(benchmark, size), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _shards(batch, "text"):
                texts = [None if t is None else t.encode() for t in shard.column(at).to_pylist()]
                found = search_shard(texts, _loaded(blocks))
                clean = [cut_words(t, s).decode() if s else t and t.decode()
                         for t, (_, s, _) in zip(texts, found, strict=True)]
                yield shard.set_column(at, "text", pa.array(clean, batch.schema.types[at]))

    return docs.mapInArrow(run, docs.schema)


def decontamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit words and items found, for every document."""
    found = find_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
