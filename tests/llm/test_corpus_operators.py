"""Corpus operators against plain versions of their rules, on small texts made up for the tests."""

from __future__ import annotations

import gzip
import io
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillsync.llm import (decontaminate, line_dedup, near_duplicates, packing, quality, repeats,
                          secrets_scan, substring_dedup, suffix_dedup, token_files, tokens, warc)
from tillsync.session import fresh_folder

ODD = [(1, None), (2, ""), (3, " \n\t"), (3, " \n\t"), (None, "a b c"), (4, "é " * 3000)]


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def passages(seed: int) -> list[tuple]:
    """Texts that share passages of a few base texts, with rows that are odd."""
    rng = random.Random(seed)
    words = ["a b c d", "ab abc é x yy zzz qq r s t", "a"][seed % 3].split()
    base = [rng.choices(words, k=60) for _ in range(3)]
    rows = []
    for i in range(10, 45):
        text = []
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, 50)
            text += rng.choice(base)[at:at + rng.randint(0, 40)]
        rows.append((i, " ".join(text)))
    return rows + ODD[:3]


@pytest.mark.parametrize("stretch", [repeats.STRETCH, 30])
@pytest.mark.parametrize("seed", range(3))
def test_repeated_words_and_bytes(spark, seed, stretch):
    rows, seen, counts = passages(seed), set(), Counter()
    found = {r.doc_id: r for r in
             substring_dedup.drop_repeated_words(frame(spark, rows), 5, stretch).collect()}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 4):
            window = tuple(words[at:at + 5])
            if window in seen:
                gone[at:at + 5] = [True] * 5
            seen.add(window)
        assert found[doc_id].kept_text == b" ".join(
            w for w, g in zip(words, gone, strict=True) if not g)
    texts = {i: (t or "").encode() for i, t in rows}
    for t in texts.values():
        counts.update(t[at:at + 12] for at in range(len(t) - 11))
    for row in suffix_dedup.drop_repeated_bytes(frame(spark, rows), 12, stretch).collect():
        text, gone = texts[row.doc_id], set()
        for at in range(len(text) - 11):
            if counts[text[at:at + 12]] > 1:
                gone.update(range(at, at + 12))
        assert row.kept_bytes == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


def test_a_passage_is_found_far_into_a_long_text(spark):
    text = np.random.default_rng(4).integers(97, 123, (1 << 24) + 5000, np.uint8)
    text[-3000:-2000] = text[500:1500]
    docs = frame(spark, [(1, text.tobytes())], "doc_id long, text binary")
    row = suffix_dedup.drop_repeated_bytes(docs).drop("kept_bytes").first()
    assert (row.n_removed, row.n_spans) == (2000, 2)


def test_shared_lines_stay_in_the_largest_document(spark):
    line = "A line of forty characters or more, shared by all"
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\n") for i in range(6)] + ODD
    kept = [(r.row.doc_id, r.kept_text) for r in
            line_dedup.drop_shared_lines(frame(spark, rows)).collect()]
    expected = [(i, f"own {i}\n" if i < 5 else rows[5][1]) for i in range(6)]
    assert Counter(kept) == Counter(expected + [(i, t or "") for i, t in ODD])


def test_shared_lines_match_plain_counting(spark):
    rng = random.Random(5)
    lines = ["Common line " + "of a page footer " * 3] * 40 + [f"{k} " + "x" * 45 for k in range(30)]
    rows = [(i, "\n".join(rng.choices([*lines, "", "short", "É" * 41], k=rng.randint(0, 12))))
            for i in range(120)]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[line].add(i)
    expected = {i: "\n".join(x for x in text.split("\n") if len(x.strip()) < 40
                             or len(holders[x]) < 5 or i == max(holders[x])) for i, text in rows}
    kept = line_dedup.drop_shared_lines(frame(spark, rows)).collect()
    assert {r.row.doc_id: r.kept_text for r in kept} == expected


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 400])
def test_near_duplicates_match_all_pairs(spark, block):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = list(ODD)
    for i in range(10, 50):
        words = list(base) if i < 40 else [f"x{rng.random()}" for _ in range(30)]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))
    for i in range(50, 80):  # half of each text is shared, and every third one has a near copy
        own = [f"own{i - i % 3 // 2}-{k}" for k in range(60)]
        rows.append((i, " ".join(base[:70] + own) + " end" * (i % 3)))
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items()
             if i and j and a and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in sets:
        for i, j in links:
            root[i] = min(root[i], root[j])
    found = near_duplicates.near_duplicates(frame(spark, rows), 4, 85, block).collect()
    assert Counter(tuple(r) for r in found) == Counter((i, len(sets[i]), root[i]) for i, _ in rows)


def test_one_row_of_each_component_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    near = [t + " more" for t in texts]
    rows = [(1, texts[0]), (1, texts[0]), (2, near[0]),  # a repeated row and a near copy
            (None, texts[1]), (None, near[1]), (None, texts[2]),  # near copies without ids
            (3, near[3]), (4, texts[3]), (4, "an id used again " * 9),
            (5, ""), (5, ""), (6, None)]  # linked with nothing
    docs = frame(spark, rows).selectExpr("*", "1 AS at")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    without_id = [t for i, t in found if i is None]
    assert len(without_id) == 2 and texts[2] in without_id
    assert {k: n for k, n in found.items() if k[0]} == {
        rows[0]: 1, rows[6]: 1, rows[8]: 1, rows[9]: 2, rows[11]: 1}


def test_quality_keeps_clean_documents_and_drops_symbols(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(i, clean, None if i == 3 else "good") for i in range(20)]
    rows += [(i, clean.replace(" ", "$ "), "bad") for i in range(20, 40)]
    rows += [(i, t, "bad") for i, t in ODD]
    docs = frame(spark, rows, "doc_id long, text string, source string").selectExpr("*", "1 AS n_words")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert quality.repeated_words(b"a b c x a b c".split()) == 6


def test_one_failure_counts_only_in_a_host_known_for_it(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    noisy = clean.replace(" ", "$ ", 20)  # breaks one rule
    rng = random.Random(3)
    rows = [(i, noisy if rng.random() < 0.03 else clean, f"random{i % 40}") for i in range(2000)]
    rows += [(i, noisy if i % 3 else clean, "bad") for i in range(2000, 2060)]
    rows += [(9000, noisy, "bad"), (9000, noisy, "random1")]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    kept = {(r.doc_id, r.source) for r in quality.keep_good(docs).collect()}
    assert {(i, h) for i, t, h in rows} - kept == {(i, h) for i, t, h in rows if h == "bad" and t == noisy}


def test_quality_measures_equal_plain_counts():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b c ", "é", " ", "\n", "a b a b\n", "#", "|x", "\t", "word "],
                                   k=rng.randint(0, 30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if found[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.measure_text(text.encode()) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_passages_are_found_and_cut(spark):
    words = [f"Item{i}" for i in range(14)]
    docs = frame(spark, [(10, "before, " + ", ".join(words[2:13]) + "! after"),
                         (11, " ".join(words[:9])), *ODD])
    items = frame(spark, [(7, " ".join(words)), (8, None), (9, "after")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert [tuple(s) for s in found[10].spans] == [(1, 13)] and found[10].items == ["7", "9"]
    assert not found[11].spans and not found[1].spans
    assert {r.doc_id: r.text for r in decontaminate.remove_passages(docs, items).collect()}[10] == "before, "


@pytest.mark.parametrize("per_block", [4, 20_000])
def test_passages_equal_a_search_of_every_window(spark, monkeypatch, per_block):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", per_block)
    rng = random.Random(per_block)
    base = [rng.choice(["a", "B", "é", "c1", "dd"]) for _ in range(60)]

    def passage(longest: int) -> str:
        at = rng.randint(0, 50)
        return rng.choice([" ", ", ", "-"]).join(base[at:at + rng.randint(0, longest)])

    items = [(i, passage(9)) for i in range(14)] + [(14, None), (15, ""), (None, passage(7))]
    docs = [(i, " x ".join(passage(12) for _ in range(3))) for i in range(10, 70)] + ODD[:3]
    found = decontaminate.find_passages(frame(spark, docs), frame(spark, items, "item_id long, text string"), 5)
    rows = {r.doc_id: r for r in found.collect()}
    for doc_id, text in docs:
        words, hit, owners = decontaminate.words_of((text or "").encode()), set(), set()
        for item_id, item in items:
            own = decontaminate.words_of((item or "").encode())
            size = min(5, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    owners.add(str(item_id))
        row = rows[doc_id]
        assert row.n_words == len(words) and set(row["items"]) == owners
        assert {i for s in row.spans for i in range(s.first, s.end)} == hit


def test_secrets_match_regular_expressions():
    """The parts below are made up and open nothing."""
    assign = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        rb"""([A-Za-z0-9+/_.=-]+)""")
    parts = [b"secret", b"TOKEN", b"api_key", b"pass", b"passwd", b"=", b":", b" ", b"'", b"AKIA",
             b"abcdef012345", b"0123", b"ABCDEFG", b"\n", b"-", "é".encode()]
    rng, scan = random.Random(2), secrets_scan.Scanner()
    for _ in range(5000):
        text = b"".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [(*m.span(), 1) for m in re.finditer(rb"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(*m.span(), 2) for m in re.finditer(rb"[0-9a-f]{16,}", text)]
        assert [m for m in scan.find(text) if m[2] < 3] == sorted(expected, key=lambda m: (m[0], m[2]))


def test_packing_and_token_files_hold_every_id(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("some  words, don't\n repeat É".split(" "), k=rng.randint(0, 3000))))
            for i in range(10, 40)] + [(1, None), (2, "")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        source = tokens.tokenizer_file(name)
        plain = tokens.WordEncoder(source)
        expected = {i: np.array([*plain.tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
                    for i, t in rows}
        windows = defaultdict(list)
        for r in packing.pack_documents(frame(spark, rows), source, 1).collect():
            assert r.ids == expected[r.doc_id][r.start:r.start + r.length].tobytes()
            windows[r.sequence_id].append((r.offset, r.length))
        assert sum(n for w in windows.values() for _, n in w) == sum(map(len, expected.values()))
        for window in windows.values():
            ends = np.cumsum([n for _, n in sorted(window)])
            assert ends[-1] <= 2048 and [o for o, _ in sorted(window)] == [0, *ends[:-1]]
        manifest = token_files.write_tokens(frame(spark, rows), fresh_folder(spark, "tokens"), source, 1)
        at = 0
        for r in sorted(token_files.read_tokens(manifest).collect()):
            assert (r.start, zlib.crc32(r.ids)) == (at, zlib.crc32(expected[r.doc_id].tobytes()))
            at += r.n_tokens
        assert [r.doc_id for r in token_files.read_tokens(manifest, [12]).collect()] == [12]


@pytest.mark.parametrize("low, high, pieces", [(900, 1100, 600), (600, 700, 900), (1, 2047, 300)])
def test_packing_opens_no_window_too_many(low, high, pieces):
    sizes = np.random.default_rng(1).integers(low, high + 1, pieces)
    fewest = -(-sizes.sum() // 2048)
    while np.bincount(packing.difference(sizes, fewest), sizes).max() > 2048:
        fewest += 1
    windows = packing.pack(sizes, 2048)
    assert len(windows) == fewest and max(sizes[w].sum() for w in windows) <= 2048
    assert sorted(np.concatenate(windows)) == list(range(pieces))


def test_token_files_refuse_ids_that_do_not_fit():
    writer = token_files.TokenFileWriter(io.BytesIO(), 2)
    writer.add(1, np.array([65_535], np.uint32))
    with pytest.raises(ValueError, match="65536"):
        writer.add(2, np.array([5, 65_536], np.uint32))


def test_archives_refer_to_the_smallest_page(spark):
    warc.register(spark)
    folder = fresh_folder(spark, "warc")
    pages = frame(spark, [(2, "u", "x" * 9000), (1, "v", "x" * 9000), (3, None, None)],
                  "page_id long, url string, html string")
    warc.archive_pages(pages, folder)
    records = spark.read.format("warc").load(folder)
    assert {r.record_id: r.refers_to for r in records.collect()} == {
        "urn:page:1": None, "urn:page:2": "urn:page:1", "urn:page:3": None}
    assert records.where("record_type = 'revisit' AND payload_length = 9000").count() == 1
    assert bytes(records.where("target_uri = 'v'").first().payload) == b"x" * 9000


def test_archives_of_other_writers_and_cut_files():
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n"
    payloads = [b"x" * 200_000, b"", b"a\r\n\r\nb"]
    records = []
    for i, payload in enumerate(payloads):
        block = http % len(payload) + payload
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <r{i}>\r\nContent-Length: {len(block)}"
        records.append(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    one, many = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    for data in (one, many):
        rows = list(warc.read_records(io.BytesIO(data), len(data), lambda h: True))
        assert [r[-1] for r in rows] == payloads and [r[-2] for r in rows] == [200_000, 0, 6]
        some = list(warc.read_records(io.BytesIO(data), len(data), lambda h: h["warc-record-id"] == "r2"))
        assert [r[-1] for r in some] == payloads[2:]
    ours = b"".join(warc.record(f"r{i}", "u", b"y" * 9000) for i in range(2))
    assert len(list(warc.read_records(io.BytesIO(ours), len(ours), lambda h: True))) == 2
    for data in (one, many, ours):
        for cut in (1, 9, 30):
            part = data[:-cut]
            with pytest.raises(ValueError, match="cut off"):
                list(warc.read_records(io.BytesIO(part), len(part), lambda h: True))


def test_empty_tables(spark):
    docs = frame(spark, [], "doc_id long, text string, source string")
    items = frame(spark, [], "item_id long, text string")
    for found in (substring_dedup.drop_repeated_words(docs), suffix_dedup.drop_repeated_bytes(docs),
                  line_dedup.drop_shared_lines(docs), near_duplicates.near_duplicates(docs),
                  quality.judge(docs), decontaminate.find_passages(docs, items),
                  secrets_scan.find_secrets(docs)):
        assert found.count() == 0


def test_token_files_of_null_ids(spark):
    rows = [(None, "a b")] * 600 + [(5, None)]
    manifest = token_files.write_tokens(frame(spark, rows), fresh_folder(spark, "tokens"),
                                        tokens.tokenizer_file("byte_bpe_50k.json"), 0)
    assert Counter((r.doc_id, r.n_tokens) for r in token_files.read_tokens(manifest).collect()) == {
        (None, 3): 600, (5, 1): 1}
