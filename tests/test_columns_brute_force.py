"""Column functions against plain-Python versions over generated odd strings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillsync.functions.columns import (blank_to_null, is_ten_digit_mobile, seq_of, seq_text_of,
                                        series_of, store_of, strip_edges)

WS = " \t\n\r\x0b\x0c"
ALPHABET = ["/", "/", "0", "1", "7", "9", "A", "s", "S", "R", " ", "\t", "\n", "-", "+",
            "०", "é", " "]


def _strings(n: int, seed: int = 7) -> list[str | None]:
    rnd = random.Random(seed)
    out: list[str | None] = [None, "", " ", "\t\n", "FYR/S/25/1041", "DJV/S/25/681A",
                             "X/S/99999999999999999999", "X/S/9223372036854775807",
                             "X/S/9223372036854775808", "7000012345", " 7000012345\n",
                             "07000012345", "+91 7000012345", "7000-012345", "/", "a/", "/7"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 16))))
    return out


def _series(s):
    return s[: s.rfind("/") + 1] if s is not None and "/" in s else None


def _seq_text(s):
    return None if s is None else s[s.rfind("/") + 1:]


def _seq(t):
    if t is None or not t or any(c not in "0123456789" for c in t):
        return None
    v = int(t)
    return v if v < 2 ** 63 else None


def _ten(s):
    return s is not None and len(s) == 10 and all(c in "0123456789" for c in s)


def test_column_functions_match_python(spark):
    values = _strings(3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = df.select("i", strip_edges("s").alias("strip"), blank_to_null("s").alias("blank"),
                    series_of("s").alias("series"), seq_text_of("s").alias("seq_text"),
                    seq_of(seq_text_of("s")).alias("seq"),
                    is_ten_digit_mobile(blank_to_null("s")).alias("ten"),
                    store_of("s").alias("store")).collect()
    for row in got:
        s = values[row.i]
        stripped = None if s is None else s.strip(WS)
        assert row.strip == stripped, repr(s)
        assert row.blank == (stripped or None), repr(s)
        assert row.series == _series(s), repr(s)
        assert row.seq_text == _seq_text(s), repr(s)
        assert row.seq == _seq(_seq_text(s)), repr(s)
        assert row.ten == _ten(stripped or None), repr(s)
        assert row.store == (None if s is None else s.split("/")[0]), repr(s)
