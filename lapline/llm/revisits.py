"""Give web-archive revisit records the response that they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
What the page held then is the latest earlier full response of the same URL,
if its validators agree, with the headers that such an answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may send to renew a stored response (RFC 9110, 15.4.5).
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Seconds in a slice of a URL's history. Slices are joined up by one row each.
SLICE = 3600


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a closing
    slash go; the host is in lower case and parameters are in order.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    address, query = F.split_part(plain, F.lit("?"), F.lit(1)), F.regexp_extract(plain, r"\?(.*)$", 1)
    host = F.regexp_replace(F.lower(F.split_part(address, F.lit("/"), F.lit(1))), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, "^[^/]*(/.*)$", 1), "/+$", "")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|ref|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last counts, and NULL gives none."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    none = F.create_map().cast("map<string,string>")
    return F.coalesce(F.map_from_arrays(names, F.transform(names, last)), none)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` and ``headers`` (a map).
    A full response has status 200. Of responses at the same moment the one
    with the greatest id counts, and only strictly earlier ones do.

    Returns ``record_id``, ``canonical_url``, ``captured_at``, ``outcome``,
    ``response_id`` and ``headers``. The outcome is ``resolved``, ``changed``
    (the validators disagree), ``unchecked`` (no validator on both sides) or
    ``no response``. Unless it is ``resolved``, ``response_id`` is NULL and the
    headers are the record's own. Records without URL or time are
    ``no response``. Repeated revisit records are all returned.
    """
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "kind", "status", _lowered(F.col("headers")).alias("headers")
    )
    at = F.unix_micros("captured_at")
    rows = rows.withColumn("at", at).withColumn("slice", F.floor(F.col("at") / (SLICE * 1_000_000)))
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("canonical_url").isNotNull() & F.col("at").isNotNull()
    known = F.struct("at", "record_id", "headers")
    rows = rows.withColumn("response", F.when(full, known))

    # The last response of each slice opens the next one, so that no window holds a busy URL's whole history.
    order = F.struct(F.col("response.at"), F.col("response.record_id"))
    latest = rows.where(full).groupBy("canonical_url", "slice").agg(F.max_by("response", order).alias("response"))
    used = rows.where("kind = 'revisit' and at is not null").select("canonical_url", "slice").distinct()
    history = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    both = latest.unionByName(used, allowMissingColumns=True).groupBy("canonical_url", "slice").agg(F.first("response", ignorenulls=True).alias("response"))
    opening = both.withColumn("response", F.last("response", ignorenulls=True).over(history)).where("response is not null")
    opening = opening.withColumn("at", F.col("slice") * (SLICE * 1_000_000) - 1)

    earlier = Window.partitionBy("canonical_url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    timed = rows.where(full | (F.col("kind") == "revisit")).unionByName(opening, allowMissingColumns=True)
    found = timed.withColumn("found", F.max_by("response", order).over(earlier)).where("kind = 'revisit'")

    own, theirs = F.col("headers"), F.col("found.headers")
    tags = [(F.regexp_replace(own[h], "^W/", ""), F.regexp_replace(theirs[h], "^W/", "")) for h in ("etag", "last-modified")]
    (etag, old_etag), (modified, old_modified) = tags
    agrees = F.coalesce(etag == old_etag, modified == old_modified)
    missing = F.col("found").isNull() | F.col("canonical_url").isNull() | F.col("at").isNull()
    outcome = F.when(missing, "no response").when(agrees, "resolved").when(~agrees, "changed").otherwise("unchecked")
    renewed = F.map_filter(own, lambda name, _: name.isin(RENEWED))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "canonical_url",
        "captured_at",
        "outcome",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(own).alias("headers"),
    )
