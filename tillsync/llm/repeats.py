"""Search for repeated windows of a corpus, without a row for every window.

Windows of ``size`` elements (bytes or words) are dealt into runs: neighbouring windows that share
the same smallest gram form a run, cut at fixed distances from that gram. Equal windows therefore lie at
the same place of runs of the same shape. A run is known by two hashes: its core, which all its windows
cover, and its hull, which they cover together.

* Another run with the same hull repeats all windows of the run.
* A run whose core occurs with no other hull has no window that occurs elsewhere.
* Only the remaining runs, at the edges of repeated passages, are settled window by window.

Tasks settle what they can among their own rows before the shuffle, and send at most a few hulls of a
core, so that a passage which a third of all documents share fills no task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.llm.common import stored, text_key

OPEN, REPEATED, CHECK = 0, 1, 2
#: Elements hashed at once, and hulls of a core that one task sends on.
SHARD, HULLS_SENT = 1 << 21, 8
#: Bits of a key that hold an element's place, and elements whose runs are found at once.
PLACE_BITS = 24
STRETCH = 1 << PLACE_BITS
COLUMNS = ("core", "hull", "doc", "copy", "at", "n", "many", "state")
ROWS = ("core long, hull long, doc long, copy long, at long, n int, many boolean, state int")
BASE, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(32))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))))
                 for b in (BASE, inverse))


class RollingHash:
    """Rabin-Karp hashes of any stretches of an array, from its prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(1 << max(16, len(values).bit_length()))
        self.sums = np.concatenate((np.zeros(1, np.uint64),
                                    np.cumsum(values * powers[:len(values)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        stretch = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(stretch + (ends - starts).astype(np.uint64) * ODD)


def byte_elements(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each byte, and where it starts."""
    return mix(np.arange(1, 257, dtype=np.uint64) * BASE)[data], np.arange(len(data))


def word_elements(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between ASCII white space, and where it starts; texts end words."""
    inside, border = ~WHITE[data], np.zeros(len(data) + 1, bool)
    border[ends] = border[0] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
    return RollingHash(byte_elements(data, ends)[0]).of(starts, stops), starts


def _runs(values: np.ndarray, ends: np.ndarray, size: int, gram: int, cut: int) -> tuple:
    """First window, number of windows, core and hull of every run in joined documents.

    ``ends`` has for each element the end of its document.
    """
    hashes = RollingHash(values)
    n = len(values)
    none = np.zeros(0, np.int64)
    if n < size:
        return none, none, none, none
    at = np.arange(n - gram + 1)
    # The smallest gram of each window, the first of equal ones: the place fills the low bits.
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = (hashes.of(at, at + gram) & ~low) | at.astype(np.uint64)
    width, reach = size - gram + 1, 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    if width > reach:
        keys = np.minimum(keys[:len(keys) - (width - reach)], keys[width - reach:])
    windows = np.arange(n - size + 1)
    valid = windows + size <= ends[windows]
    anchor = (keys & low).astype(np.int64)
    shape = (anchor - windows) // cut
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1]) | (shape[1:] != shape[:-1])
    first = np.flatnonzero(new)
    last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    latest = anchor[first] - shape[first] * cut
    earliest = latest - cut + 1
    # Runs of neighbouring grams may share their stretches, but not the distance from the gram.
    place = mix(shape[first].astype(np.uint64) + np.uint64(1))
    core = mix(hashes.of(latest, earliest + size) + place)
    begins = np.searchsorted(np.unique(ends), first, "right")
    begins = np.concatenate(([0], np.unique(ends)))[begins]
    start, end = np.maximum(earliest, begins), np.minimum(latest + size, ends[first])
    hull = mix(hashes.of(start, end) + place + mix(((start - earliest) * 65_536 + latest + size - end)
                                           .astype(np.uint64)))
    return first, last - first + 1, core.view(np.int64), hull.view(np.int64)


def _runs_in_stretches(values: np.ndarray, ends: np.ndarray, size: int, gram: int, cut: int,
                       stretch: int) -> list[np.ndarray]:
    """Runs of joined documents of any length; a run cut by a stretch's end is as one cut by a text's."""
    found, step = [], stretch - size + 1  # every window lies in one stretch
    for at in range(0, max(1, len(values) - size + 1), step):
        part = values[at:at + stretch]
        first, *others = _runs(part, np.minimum(ends[at:at + stretch] - at, len(part)), size, gram, cut)
        found.append((first + at, *others))
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def settle(rows: dict[str, np.ndarray], keep_first: bool, here: bool) -> dict[str, np.ndarray]:
    """Settle runs by their cores and hulls; ``here``: other tasks may hold more of them.

    The first run of each hull stands for it. With ``keep_first`` it is not a repeat itself.
    """
    order = np.lexsort([rows[c] for c in ("at", "copy", "doc", "hull", "core")])
    rows = {c: v[order] for c, v in rows.items()}
    if not len(order):
        return rows
    edge = {c: np.append(True, rows[c][1:] != rows[c][:-1]) for c in ("core", "hull", "doc", "copy",
                                                                      "at")}
    new_core, new_hull = edge["core"], edge["core"] | edge["hull"]
    new_place = new_hull | edge["doc"] | edge["copy"] | edge["at"]  # else a repeated row
    hull = np.cumsum(new_hull) - 1
    heads = np.flatnonzero(new_hull)
    places = np.add.reduceat(new_place.astype(np.int64), heads)
    many = (places > 1) | np.logical_or.reduceat(rows["many"], heads)
    first = np.maximum.accumulate(np.where(new_place, np.arange(len(hull)), 0)) == heads[hull]
    core_of_hull = np.cumsum(new_core[heads]) - 1
    core_heads = np.flatnonzero(new_core[heads])
    hulls = np.diff(np.append(core_heads, len(heads)))[core_of_hull]
    state = np.where(first, OPEN, REPEATED)
    if here:
        rank = np.arange(len(heads)) - core_heads[core_of_hull]
        state[first & (rank >= HULLS_SENT)[hull]] = CHECK
    else:
        state[first & (hulls > 1)[hull]] = CHECK
    rows |= {"state": state.astype(np.int32), "many": many[hull]}
    out = (new_place | (state != OPEN)) & (new_place if here else True)
    rows = {c: v[out] for c, v in rows.items()}
    if not keep_first:  # the first of several is a repeat as well
        again = rows["many"] & (rows["state"] != REPEATED) & ((rows["state"] == CHECK) | (not here))
        more = {c: v[again] for c, v in rows.items()}
        more["state"] = np.full(again.sum(), REPEATED, np.int32)
        rows = {c: np.concatenate((v, more[c])) for c, v in rows.items()}
    return rows if here else {c: v[rows["state"] != OPEN] for c, v in rows.items()}


def _batch(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[c]) for c in COLUMNS], list(COLUMNS))


def _spread(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Settled rows only pass through the shuffle, to any task."""
    rows["core"] = np.where(rows["state"] == OPEN, rows["core"],
                            mix((rows["doc"] * 31 + rows["at"]).view(np.uint64)).view(np.int64))
    return rows


def _settled(rows: DataFrame, keep_first: bool) -> DataFrame:
    """Bring runs with the same core together and settle them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in COLUMNS}
            if held is not None:
                rows = {c: np.concatenate((held[c], v)) for c, v in rows.items()}
            ready = rows["core"] != rows["core"][-1]  # the last core may go on
            held = {c: v[~ready] for c, v in rows.items()}
            yield from finish({c: v[ready] for c, v in rows.items()})
        if held is not None:
            yield from finish(held)

    def finish(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        known = rows["state"] != OPEN
        for part in ({c: v[known] for c, v in rows.items()},
                     settle({c: v[~known] for c, v in rows.items()}, keep_first, False)):
            if len(part["core"]):
                yield _batch(part)

    return rows.repartition("core").sortWithinPartitions("core").mapInArrow(run, ROWS)


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from and to, their joined bytes and each text's end, at most ``SHARD`` bytes if possible."""
    texts = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SHARD, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at + 1:end + 1] - offsets[at]
        at = end


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc", "copy").agg(
        F.collect_list(F.struct("at", "n", "state")).alias("runs"))


def repeated_windows(docs: DataFrame, elements: Callable, size: int, gram: int, cut: int,
                     keep_first: bool, stretch: int = STRETCH) -> DataFrame:
    """All documents as ``doc``, ``copy`` and ``text`` (bytes) with the ``runs`` of windows that repeat.

    ``keep_first`` leaves out a window's first occurrence, by ``doc_id`` and place. ``stretch``, from
    ``size`` to ``STRETCH`` elements, bounds how much of a long text is searched at once.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                         text_key().alias("copy"),
                         F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def joined(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Elements of a shard, and for each its document's row, first element and end."""
        for low, high, data, ends in _shards(batch):
            values, places = elements(data, ends)
            counts = np.diff(np.searchsorted(places, np.concatenate(([0], ends))))
            yield low, high, values, counts

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = {c: batch.column(c).to_numpy() for c in ("doc", "copy")}
            for low, _, values, counts in joined(batch):
                ends = np.cumsum(counts)
                first, n, core, hull = _runs_in_stretches(values, np.repeat(ends, counts), size, gram,
                                                          cut, stretch)
                yield from local(ids, low, ends - counts, ends, first, n, core, hull)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = {c: batch.column(c).to_numpy() for c in ("doc", "copy")}
            for low, high, values, counts in joined(batch):
                ends, part = np.cumsum(counts), batch.column("runs").slice(low, high - low)
                flat = part.flatten()
                begins = np.repeat(ends - counts, pa.compute.list_value_length(part).to_numpy())
                at, n = (flat.field(c).to_numpy() for c in ("at", "n"))
                first = np.repeat(at + begins - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = RollingHash(values).of(first, first + size).view(np.int64)
                yield from local(ids, low, ends - counts, ends, first, np.ones_like(first), hashes,
                                 hashes)

    def local(ids, low, begins, ends, first, n, core, hull) -> Iterator[pa.RecordBatch]:
        doc = np.searchsorted(ends, first, "right")
        rows = settle({"core": core, "hull": hull, "doc": ids["doc"][low + doc],
                       "copy": ids["copy"][low + doc], "at": first - begins[doc],
                       "n": n.astype(np.int32), "many": np.zeros(len(n), bool),
                       "state": np.zeros(len(n), np.int32)}, keep_first, True)
        if len(rows["core"]):
            yield _batch(_spread(rows))

    found = stored(_by_document(_settled(source.mapInArrow(runs, ROWS), keep_first)), "repeats")
    def of(state):
        return F.filter("runs", lambda r: r["state"] == state)
    check = found.select("doc", "copy", of(CHECK).alias("runs")).where(F.size("runs") > 0)
    checked = _by_document(_settled(source.join(check, ["doc", "copy"])
                                    .mapInArrow(windows, ROWS), keep_first))
    repeats = (found.select("doc", "copy", of(REPEATED).alias("runs"))
               .unionByName(checked.select("doc", "copy", of(REPEATED).alias("runs")))
               .groupBy("doc", "copy").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    return source.join(repeats, ["doc", "copy"], "left")


def covered(runs: list | None, n: int, size: int) -> np.ndarray:
    """Which of ``n`` elements lie in a repeated window."""
    edges = np.zeros(n + 1, np.int64)
    for run in runs or ():
        edges[run["at"]] += 1
        edges[run["at"] + run["n"] + size - 1] -= 1
    return np.cumsum(edges[:n]) > 0
