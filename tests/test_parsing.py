"""Strict number parsing of timing text, against the plain-number grammar written as a regex."""

from __future__ import annotations

import re

from lapline.functions import parse_decimal, positive_number_text

PLAIN = re.compile(r"^[ \t\n\r\f]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f]*$")

# Made-up timing texts, valid and dirty.
TEXTS = ["1", " 2.5 ", "\t3\n", ".5", "5.", "+.5e-3", "+0.5e-3", "1e", "--", "-", "+", ".", "1.2.3", "e5", "1-2",
         "1 2", "1d", "2f", "0x1p3", "NaN", "nan", "inf", "-inf", "Infinity", "1e400", "-1e400", "1,5", "1:23.4",
         "", "  ", "abc", "DNF", "7.0", "-0", "00.5", "1E+05", "1.e5", "1_0", None, "+-1", "1e+", "1e-5", "83.111",
         "-78.935", "0", "0.0", " 1", "1.5e3", " -2 ", "5.5.", "3..4", "..5"]


def expected(text):
    if text is None:
        return None
    m = PLAIN.match(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if abs(v) != float("inf") else None


def test_parse_matches_grammar(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = df.select("s", parse_decimal("s").alias("v"), positive_number_text("s").alias("p")).collect()
    for row in got:
        want = expected(row["s"])
        assert row["v"] == want, (row["s"], row["v"], want)
        assert bool(row["p"]) == (want is not None and want > 0), row["s"]
