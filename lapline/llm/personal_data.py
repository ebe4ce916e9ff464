"""Find personal data by its form, then by the words that lead up to it.

E-mail and IP addresses, card and phone numbers have forms of their own, and
those found by form are the seeds if their digits hold, too. The words before a seed make a pattern. A
pattern that mostly leads to seeds of one kind is trusted; what else it leads to
then counts, in part, as that kind too and lends trust to further patterns.
After a few rounds the trusted patterns name identifiers that no form would
catch, such as a phone number in a national style after "call me on".

All of it is DataFrame work: texts are cut at matches, the pieces' lengths give
the positions, and the graph of patterns and instances is joined and summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapline.session import work_dir

#: A match may start where the last one ended or after a character that cannot be part of it.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
#: The form of each kind. Possessive quantifiers keep the search linear in any text.
FORMS = {
    "email": _LOCAL + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: A word of digits alone, whose groups may be joined by brackets, dots, slashes or hyphens.
_DIGITS = r"[0-9]++(?:[()./-]{1,3}+[0-9]++)*+(?=[^\s\p{L}\p{N}]*+(?!\S))"
#: Such words in a row may be one identifier, such as a phone number written with spaces; so may any other word with a digit in it.
_OTHER = rf"(?<!\S)[^\s0-9]*+(?:(?<!\p{{L}}){_DIGITS}(?:\)?\x20\(?{_DIGITS})*+\S*+|[0-9]\S*+)"
#: Marks the ends of matches while a text is cut; texts have it replaced by its neighbour.
_MARK, _NOT_MARK = "\x01", "\x02"
#: Characters before a match in which the words of a pattern are sought.
REACH = 60

#: A pattern is trusted from this share of its instances, and this many of them, being of one kind.
TRUST, SUPPORT = 0.8, 5
ROUNDS = 3


def _cut(text: Column, form: str) -> Column:
    """The text in pieces: those at odd places match the form, those at even places lie between."""
    marked = F.regexp_replace(F.translate(text, _MARK, _NOT_MARK), F.lit(form), F.lit(f"{_MARK}$0{_MARK}"))
    return F.split(marked, _MARK, -1)


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's form also has values that such a number can have."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(kind: str, pieces: Column) -> Column:
    """Each match with its number and the text before it, back to the match before."""
    odd = F.when(F.size(pieces) > 1, F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        odd,
        lambda i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(F.get(pieces, i - 1)).alias("gap"),
            F.right(F.get(pieces, i - 1), F.lit(REACH)).alias("before"),
            F.get(pieces, i).alias("match"),
        ),
    )


def _spans(docs: DataFrame) -> DataFrame:
    """All matches of all forms, and other words with digits, by document and position.

    A document is known by its id and a hash of its text.
    """
    # A card number is a row of digit groups, so the last form has it whole.
    forms = FORMS | {"other": "|".join([*(form for kind, form in FORMS.items() if kind != "card"), _OTHER])}
    pieces = docs.select("doc_id", "text_hash", *(_cut(F.col("text"), form).alias(kind) for kind, form in forms.items()))
    found = pieces.select("doc_id", "text_hash", F.inline(F.concat(*(_matches(kind, F.col(kind)) for kind in forms))))
    # A document's repeated rows are one document here.
    found = found.distinct()
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _patterns(before: Column) -> Column:
    """The last word and the last two words before a match, in lower case."""
    words = F.regexp_extract_all(F.lower(before), F.lit(r"\S+"), F.lit(0))
    return F.when(F.size(words) > 1, F.array(F.element_at(words, -1), F.array_join(F.slice(words, -2, 2), " "))).otherwise(words)


def _trusted_patterns(links: DataFrame) -> DataFrame:
    """Patterns that lead to one kind of identifier, with that ``kind`` and their ``trust``.

    ``links`` has each distinct ``pattern`` and ``instance`` once, with the
    instance's kind if its form shows one. A pattern's trust in a kind is the
    mean score of its instances; an instance's score is the chance that at
    least one of its trusted patterns is right.
    """
    seeds = links.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("instances"))
    scores = seeds
    for step in range(ROUNDS):
        of_kind = links.select("pattern", "instance").join(scores, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
        trust = of_kind.join(sizes, "pattern").withColumn("trust", F.col("sum") / F.col("instances"))
        trusted = trust.where((F.col("sum") >= SUPPORT) & (F.col("trust") >= TRUST)).select("pattern", "kind", "trust")
        if step < ROUNDS - 1:
            unseen = links.where("kind is null").select("pattern", "instance").join(trusted, "pattern")
            doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
            scores = seeds.unionByName(unseen.groupBy("instance", "kind").agg((1 - doubt).alias("score")))
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with personal data: ``doc_id``, ``text_hash`` and ``spans``.

    A span has ``start``, ``place`` (of its kind in ``FORMS``), ``end``,
    ``kind`` and ``by_form``: whether its form shows the kind or only the words
    before it. Positions count characters from 0; the end is the first one
    after. Spans are in order. By-form spans are found for each kind on its
    own, so spans of two kinds may overlap, but one that was found by its
    context never overlaps another.

    A NULL text holds nothing, repeated rows give one row, and documents
    without findings none. Join on the id and ``xxhash64`` of the text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    spans = _spans(texts.where("text is not null"))
    known = F.coalesce(*(F.when((F.col("kind") == k) & _holds(k, F.col("match")), k) for k in FORMS))
    # A phone number with its plus sign may look like a card number, too.
    first = lambda kind: F.regexp_extract("match", FORMS[kind], 0)
    shown = F.coalesce(*(F.when((first(k) != "") & _holds(k, first(k)), k) for k in ("email", "ip", "phone", "card")))
    trimmed = F.regexp_replace("match", r"[^\p{L}\p{N}]+$", "")
    other = F.col("kind") == "other"
    rows = spans.select(
        "doc_id",
        "text_hash",
        "start",
        F.when(other, F.col("start") + F.length(trimmed)).otherwise(F.col("end")).alias("end"),
        F.when(other, shown).otherwise(known).alias("kind"),
        (~other).alias("by_form"),
        F.when(other, _patterns(F.col("before"))).alias("patterns"),
        F.when(other, F.xxhash64(F.lower(trimmed))).alias("instance"),
    ).where("not by_form or kind is not null")
    folder = work_dir(spark, "personal-data")
    rows.write.parquet(f"{folder}/spans")
    rows = spark.read.parquet(f"{folder}/spans")

    words = rows.where("not by_form").select("*", F.explode("patterns").alias("pattern"))
    links = words.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    # A pattern without a seed may still come to be trusted for instances that it shares with others.
    enough = links.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT)
    links.join(enough.select("pattern"), "pattern").write.parquet(f"{folder}/links")
    trusted = _trusted_patterns(spark.read.parquet(f"{folder}/links"))

    span = lambda kind: F.struct("start", F.array_position(F.array(*map(F.lit, FORMS)), kind).alias("place"), "end", kind.alias("kind"), "by_form")
    by_context = words.where("kind is null").drop("kind").join(trusted, "pattern").groupBy("doc_id", "text_hash", "start", "end", "by_form")
    best = by_context.agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    every = rows.where("by_form").select("doc_id", "text_hash", span(F.col("kind")).alias("span")).unionByName(best.select("doc_id", "text_hash", span(F.col("kind")).alias("span")))
    grouped = every.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    shows = F.filter("spans", lambda s: s["by_form"])
    clear = lambda s: s["by_form"] | ~F.exists(shows, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return grouped.withColumn("spans", F.filter("spans", clear))


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` and their ``spans``, as ``find_personal_data`` gives them; empty where there are none."""
    found = find_personal_data(docs, id_col, text_col).select(F.col("doc_id").alias("_found_id"), F.col("text_hash").alias("_found_hash"), "spans")
    same = F.col(id_col).eqNullSafe(F.col("_found_id")) & (F.xxhash64(text_col) == F.col("_found_hash"))
    none = F.array().cast(found.schema["spans"].dataType)
    return docs.drop("spans").join(found, same, "left").withColumn("spans", F.coalesce("spans", none)).drop("_found_id", "_found_hash")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first one is named."""
    ends = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"])), F.lit(0))
    part = lambda s, i: F.when(
        s["start"] >= ends(i), F.concat(F.substring(text, ends(i) + 1, s["start"] - ends(i)), F.lit("<"), s["kind"], F.lit(">"))
    ).otherwise("")
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    rest = F.substring(text, last + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, part), ""), rest)).otherwise(text)
