"""Find secrets in texts: by their form, and by how random a string looks.

Passwords beside their names, access keys and long hexadecimal strings have
forms of their own. Any other long string without spaces is tested. The
narrowest encoding that has all its characters gives each one a value, and
three tests ask whether chance could have written them: a chi-squared test
whether all values are equally common, a runs test and a serial correlation
whether neighbours depend on each other.

A short ordinary string can pass by luck. Each one that passes is therefore
given the probability that ordinary text of its length uses its characters as
evenly. Among all different strings of a length in all texts, only so many are
reported that few of them are expected to be ordinary.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lapline.session import work_dir

#: The form of each kind. What is found last, the secret itself, has to have the length in ``LEAST``.
FORMS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile("(AKIA[A-Z0-9]+)"),
    "hex": re.compile("([0-9a-f]{24,})"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Kind of the strings that only look random.
RANDOM = "random"
#: Strings to test.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Encodings from the narrowest on, with the sums of squares and cubes of the shares that characters have in ordinary
#: strings: decimal digits for hexadecimal ones, else English letters, the most even ones of several languages.
_DIGITS, _LETTERS = (0.1, 0.01), (0.0655, 0.0054)
ENCODINGS = [
    ("0123456789abcdef", _DIGITS),
    ("0123456789ABCDEF", _DIGITS),
    (string.ascii_uppercase + "234567", _LETTERS),
    (string.digits + string.ascii_lowercase, _LETTERS),
    (string.digits + string.ascii_uppercase, _LETTERS),
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", _LETTERS),
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_", _LETTERS),
]
#: A string whose order or evenness is less likely than this, by any test, was not written by chance.
SIGNIFICANCE = 0.001
#: Expected share of ordinary strings among those reported.
FALSE_SHARE = 0.01
#: Steps of a tenfold probability, and the last step that is told apart.
STEPS, LAST_STEP = 10, 300


def _tail(z: float) -> float:
    """Probability that a normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def evenness(counts: list[int], size: int) -> float:
    """Chi-squared test: how likely chance is to use ``size`` values at least as unevenly."""
    n, degrees = sum(counts), size - 1
    statistic = size * sum(c * c for c in counts) / n - n
    spread = 2 / (9 * degrees)
    return _tail(((statistic / degrees) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def runs(values: list[int], size: int) -> float:
    """Runs test: how likely chance is to change as often, or as seldom, between low and high values."""
    high = [2 * v >= size for v in values]
    n, above = len(high), sum(high)
    pairs = 2 * above * (n - above)
    if pairs <= n:
        return 0.0
    changes = 1 + sum(a != b for a, b in zip(high, high[1:]))
    return 2 * _tail(abs(changes - pairs / n - 1) / math.sqrt(pairs * (pairs - n) / (n * n * (n - 1))))


def serial_correlation(values: list[int]) -> float:
    """How likely chance is to relate each value as closely to the next one."""
    n = len(values)
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    if not spread:
        return 0.0
    related = sum((a - mean) * (b - mean) for a, b in zip(values, [*values[1:], values[0]])) / spread
    return 2 * _tail(abs(related + 1 / (n - 1)) * math.sqrt(n))


def ordinary(text: str) -> float:
    """How likely an ordinary string of this length is to look as random as this one; 1 if a test finds order in it.

    Digits alone are always ordinary, as any number may be as even as a secret.
    """
    found = Counter(text)
    fit = next((e for e in ENCODINGS if found.keys() <= set(e[0])), None)
    if fit is None or text.isdigit():
        return 1.0
    alphabet, (squares, cubes) = fit
    values = [alphabet.index(c) for c in text]
    if min(evenness(list(found.values()), len(alphabet)), runs(values, len(alphabet)), serial_correlation(values)) < SIGNIFICANCE:
        return 1.0
    n = len(text)
    pairs = n * (n - 1)
    equal = sum(c * (c - 1) for c in found.values()) / pairs
    spread = 2 * (squares + 2 * (n - 2) * cubes - (2 * n - 3) * squares**2) / pairs
    return _tail((squares - equal) / math.sqrt(spread))


def length_class(length: int) -> int:
    """Strings of similar length are judged together; lengths double every two classes."""
    return int(2 * math.log2(length))


_FOUND = """struct<by_form: array<struct<start: int, place: int, end: int, kind: string>>,
    tested: array<struct<start: int, end: int, name: long, length: int, step: int>>>"""


def scan(text: str) -> dict[str, list[dict]]:
    """Secrets that their form shows, and other long strings with how random they look."""
    shown = [
        {"start": m.start(), "place": place, "end": m.end(), "kind": kind}
        for place, (kind, form) in enumerate(FORMS.items())
        for m in form.finditer(text)
        if len(m[1]) >= LEAST[kind]
    ]
    tested = []
    for m in _LONG.finditer(text):
        step = min(int(-STEPS * math.log10(max(ordinary(m[0]), 1e-99))), LAST_STEP)
        name = xxh3_64_intdigest(m[0]) - 2**63
        tested.append({"start": m.start(), "end": m.end(), "name": name, "length": length_class(len(m[0])), "step": step})
    return {"by_form": sorted(shown, key=lambda s: (s["start"], s["place"])), "tested": tested}


def _scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    test = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("name", pa.int64()), ("length", pa.int32()), ("step", pa.int32())])
    for batch in batches:
        yield pa.array([scan(text.as_py()) for text in batch], pa.struct([("by_form", pa.list_(span)), ("tested", pa.list_(test))]))


def least_steps(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each length class the step from which strings are reported; classes without such a step are missing.

    ``tested`` has ``name``, ``length`` and ``step`` of each string; equal
    strings count once. If the strings at or beyond a step were all ordinary,
    their number would be the step's probability times that of all strings. The
    step is the first where this is at most ``false_share`` of what is there.
    """
    counts = tested.distinct().groupBy("length", "step").agg(F.count("*").alias("n"))
    beyond = Window.partitionBy("length").orderBy(F.desc("step"))
    ranked = counts.select("length", "step", F.sum("n").over(beyond).alias("found"), F.sum("n").over(Window.partitionBy("length")).alias("all"))
    kept = ranked.where(F.pow(F.lit(10.0), -F.col("step") / STEPS) * F.col("all") <= F.lit(false_share) * F.col("found"))
    return {r["length"]: r["step"] for r in kept.groupBy("length").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` of every row of ``docs``.

    A span has ``start``, ``place`` (of its kind: those in ``FORMS``, then
    random strings), ``end`` and ``kind``. Positions count characters from 0;
    the end is the first one after. Spans of different forms may overlap;
    random strings overlap no other span. NULL and empty texts have no spans,
    ids may be NULL, repeated rows are all returned, and an empty table gives
    no rows. What counts as random depends on all texts of the table.
    """
    path = work_dir(docs.sparkSession, "secrets")
    scanned = F.arrow_udf(_scanned, _FOUND)
    docs.select(F.col(id_col), scanned(F.coalesce(text_col, F.lit(""))).alias("_found")).select(id_col, "_found.*").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    steps = least_steps(found.select(F.explode("tested").alias("t")).select("t.name", "t.length", "t.step"))

    def random(t: Column) -> Column:
        enough = [(t["length"] == length) & (t["step"] >= step) for length, step in steps.items()]
        clear = ~F.exists("by_form", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
        return clear & F.lit(False) if not enough else clear & F.array_contains(F.array(*enough), True)

    as_span = lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMS)).alias("place"), t["end"].alias("end"), F.lit(RANDOM).alias("kind"))
    added = F.transform(F.filter("tested", random), as_span)
    return found.select(id_col, F.sort_array(F.concat("by_form", added)).alias("spans"))
