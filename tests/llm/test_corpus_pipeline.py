"""All stages in order, on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(4)

    def text() -> str:
        return "\n".join(" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30)) for _ in range(4))

    notice = "this made-up notice stands below every one of these pages for all readers"
    clean = {i: text() for i in range(30)}
    item = " ".join(clean[3].split()[10:40])
    rows = [(i, f"{t}\n{notice}", "host", "en", 1) for i, t in clean.items()]
    rows += [(100 + i, f"{clean[7]} x{i}", "other", None, None) for i in range(3)]  # near copies, too few for their lines to go
    rows += [(200, "too short", "host", "en", 1), (201, None, None, None, None), (202, "", "host", "en", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    near = {7, *range(100, 103)}
    assert kept - near == set(clean) - near and len(kept & near) == 1
    lengths = {r.doc_id: r.doc_tokens for r in packed}
    # the benchmark's passage is gone, and nothing of the other texts
    assert lengths[3] < 0.9 * min(n for i, n in lengths.items() if i != 3)
    windows = {}
    for r in packed:
        windows[r.sequence_id] = windows.get(r.sequence_id, 0) + r.length
    assert max(windows.values()) <= 2048


def test_an_empty_corpus_gives_no_windows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
