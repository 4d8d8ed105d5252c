"""Web archive captures that say "not modified", resolved to the response they stand for.

A 304 capture holds no page.  It refers to the latest full response of the
same canonical URL before it, when their validators agree; its own headers
then replace those of the response that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may bring up to date.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Query parameters that say where a visit came from, not what it shows.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, port, fragment, tracking parameter or last slash; host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(f"^({TRACKING})(=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header_map(block: Column) -> Column:
    """The fields of an HTTP header block by name in lower case; values of a repeated name are joined by commas."""
    pairs = F.filter(F.split(block, "\r?\n"), lambda x: x.rlike("^[^:\\s]+:"))
    pairs = F.transform(pairs, lambda x: F.struct(F.lower(F.substring_index(x, ":", 1)).alias("k"), F.trim(F.regexp_replace(x, "^[^:]*:", "")).alias("v")))
    names = F.array_distinct(F.transform(pairs, lambda x: x["k"]))
    values = F.transform(names, lambda name: F.array_join(F.transform(F.filter(pairs, lambda x: x["k"] == name), lambda x: x["v"]), ", "))
    return F.map_from_arrays(names, values)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Rows (record_id, url_key, captured_at, refers_to, outcome, headers), one per 304 capture.

    captures has record_id, url, captured_at, status and http_headers (the
    header block as text); status 200 marks full responses.  refers_to is the
    record of the latest full response strictly before the capture, the
    greatest record_id among those of one instant.  outcome is

    - resolved: their entity tags agree (weak ones too), or without a tag on
      both sides their Last-Modified;
    - unverified: nothing can be compared;
    - changed: the validators differ, so the response is not the right one;
    - missing: there is no earlier response, or no URL or time to look by.

    headers are those of the response, updated by the capture, when it is
    resolved or unverified, and else the capture's own.  A URL may have any
    share of the captures: rows are ordered within an hour of a URL, and
    between hours only the last response of each is carried on.
    """
    light = captures.select(
        "record_id", "captured_at", "status", "http_headers", canonical_url(F.col("url")).alias("url_key"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("t"),
    ).where("status in (200, 304)")
    light = light.withColumn("group", F.coalesce("url_key", F.concat(F.lit(" "), F.col("record_id").cast("string"))))
    light = light.withColumn("hour", F.floor(F.col("t") / 3_600_000_000))
    full = F.when((F.col("status") == 200) & F.col("t").isNotNull() & F.col("url_key").isNotNull(), F.struct("t", "record_id", "http_headers"))
    within = Window.partitionBy("group", "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    near = light.withColumn("near", F.max(full).over(within)).where("status = 304")
    hours = light.groupBy("group", "hour").agg(F.max(full).alias("latest"))
    before = Window.partitionBy("group").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("carried", F.last("latest", ignorenulls=True).over(before)).where("carried is not null").select("group", "hour", "carried")
    found = near.join(hours, ["group", "hour"], "left").withColumn("origin", F.when(F.col("t").isNotNull(), F.coalesce("near", "carried")))
    found = found.withColumn("own", F.coalesce(header_map(F.col("http_headers")), F.create_map().cast("map<string,string>")))
    found = found.withColumn("old", F.coalesce(header_map(F.col("origin.http_headers")), F.create_map().cast("map<string,string>")))
    tag = lambda side: F.regexp_replace(F.col(side)["etag"], "^W/", "")
    same = F.coalesce(tag("own") == tag("old"), F.col("own")["last-modified"] == F.col("old")["last-modified"])
    outcome = F.when(F.col("origin").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    updates = F.map_filter("own", lambda k, _: k.isin(PERMITTED))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.map_contains_key(F.col("updates"), k)), F.col("updates"))
    found = found.withColumn("outcome", outcome).withColumn("updates", updates)
    headers = F.when(F.col("outcome").isin("resolved", "unverified"), merged).otherwise(F.col("own"))
    return found.select("record_id", "url_key", "captured_at", F.col("origin.record_id").alias("refers_to"), "outcome", headers.alias("headers"))
