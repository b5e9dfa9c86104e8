"""Resolving not-modified revisits of a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without the
page. Its content is that of the latest earlier full response for the same
address, provided the validators agree. The result is the record the crawler
would have stored had the server sent the page again.

The as-of search runs in steps, so that an address with very many captures is
never one task: by a window within an address and minute, then through one
summary row a minute within the day, and one row a day for the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that describe the stored content; those of a revisit don't replace them.
CONTENT_FIELDS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
ADDRESS = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column) -> Column:
    """One spelling of an address: no scheme, fragment, ``www.`` or default port; host in
    lower case; query fields in order. Text that is no address stays as it is, trimmed."""
    part = lambda k: F.regexp_extract(url, ADDRESS, k)
    host = F.regexp_replace(F.regexp_replace(F.lower(part(2)), r"^(?:[^@]*@)?(?:www\.)?", ""), r":(?:80|443)?$", "")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    fields = F.array_sort(F.filter(F.split(F.substring(part(4), 2, 1 << 30), "&"), lambda x: x != ""))
    query = F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise("")
    return F.when(part(2) != "", F.concat(host, path, query)).otherwise(F.trim(url))


def field(headers: Column, name: str) -> Column:
    """The first value of a header field, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored fields, with those the revisit may update replaced by its own."""
    names = lambda headers: F.transform(headers, lambda h: F.lower(h["name"]))
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*CONTENT_FIELDS))
    kept = F.filter(stored, lambda h: ~F.array_contains(names(allowed), F.lower(h["name"])))
    return F.concat(kept, allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every revisit to the latest earlier full response for its canonical address.

    ``records`` has ``record_id``, ``warc_type``, ``target_uri``,
    ``captured_at`` (timestamp), ``status``, ``headers`` (array of name and
    value) and ``payload``. Full responses are those of type ``response`` with
    status 200. Returns one row a revisit: ``record_id, url, captured_at,
    original_id, outcome, headers, payload``. The outcome is ``resolved``;
    ``changed`` if both have an entity tag, or else both a modification date,
    and these differ; or ``no_original``. Headers and payload are set for
    resolved revisits only. Captures at the same moment count as not earlier;
    of several responses at one moment the largest ``record_id`` is taken.
    Revisits without address or time have no original. Revisits that share a
    ``record_id`` each give a row; of responses that share one, any may stand
    for it. Other columns are ignored.
    """
    url = canonical_url(F.col("target_uri"))
    full = (F.col("warc_type") == "response") & (F.col("status") == 200)
    rows = records.select(
        "record_id", url.alias("url"), "captured_at", F.to_date("captured_at").alias("day"), F.date_trunc("minute", "captured_at").alias("minute"),
        F.coalesce(full, F.lit(False)).alias("full"), (F.col("warc_type") == "revisit").alias("revisit"),
        F.when(F.col("warc_type") == "revisit", F.col("headers")).alias("fresh"),
    ).filter("full or revisit")
    placed = rows.filter("url is not null and captured_at is not null")
    response = F.when(F.col("full"), F.struct("captured_at", "record_id"))

    before = lambda *keys: Window.partitionBy("url", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    minutes = placed.groupBy("url", "day", "minute").agg(F.max(response).alias("newest"))
    days = minutes.groupBy("url", "day").agg(F.max("newest").alias("newest")).select("url", "day", F.max("newest").over(before("day")).alias("earlier_day"))
    minutes = minutes.select("url", "day", "minute", F.max("newest").over(before("day", "minute")).alias("earlier_minute"))
    same_minute = Window.partitionBy("url", "minute").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("same_minute", F.max(response).over(same_minute)).filter("revisit")
        .join(minutes.join(days, ["url", "day"]).drop("day"), ["url", "minute"])
        .withColumn("original_id", F.coalesce("same_minute.record_id", "earlier_minute.record_id", "earlier_day.record_id"))
    )
    columns = ["record_id", "url", "captured_at", "fresh", "original_id"]
    nowhere = rows.filter("revisit and (url is null or captured_at is null)").withColumn("original_id", F.lit(None).cast(records.schema["record_id"].dataType))
    revisits = found.select(*columns).unionByName(nowhere.select(*columns))

    originals = records.filter(full).select(
        F.col("record_id").alias("original_id"), F.coalesce("headers", F.expr("array()")).alias("stored"), F.col("payload").alias("stored_payload")).dropDuplicates(["original_id"])
    fresh = F.coalesce("fresh", F.expr("array()"))
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = weak(field(F.col("stored"), "etag")) == weak(field(fresh, "etag"))
    dates = field(F.col("stored"), "last-modified") == field(fresh, "last-modified")
    outcome = (
        F.when(F.col("original_id").isNull(), "no_original")
        .when(F.coalesce(tags, dates, F.lit(True)), "resolved").otherwise("changed")
    )
    joined = revisits.join(originals, "original_id", "left").withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return joined.select(
        "record_id", "url", "captured_at", "original_id", "outcome",
        F.when(resolved, merged_headers(F.col("stored"), fresh)).alias("headers"),
        F.when(resolved, F.col("stored_payload")).alias("payload"),
    )
