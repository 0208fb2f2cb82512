"""Web-archive records of unchanged pages, completed from the capture they refer to.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its page is the latest earlier full response of the same canonical URL, if the
validators agree; the revisit's own headers replace those that such an answer
may change. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body, which an answer without one can't change.
FIXED = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "connection"]
#: Query parameters that don't change a page.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&#]*&?"


def canonical_url(url: Column) -> Column:
    """Lower-case host without scheme, "www." and default port; no fragment, tracking parameters or last slash."""
    out = F.regexp_replace(F.trim(url), r"#.*$", "")
    out = F.regexp_replace(out, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(out, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(out, r"^[^/?]*(.*)$", 1), TRACKING, "")
    return F.concat(host, F.regexp_replace(path, r"[?&/]+$", ""))


def header_map(block: Column) -> Column:
    """Names in lower case to values of a header block; repeated ones are joined by a comma."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    pairs = F.transform(lines, lambda x: F.struct(F.lower(F.substring_index(x, ":", 1)).alias("name"),
                                                  F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_join(
        F.transform(F.filter(pairs, lambda p: p["name"] == n), lambda p: p["value"]), ", ")))


def latest_response(records: DataFrame) -> DataFrame:
    """Each revisit with ``source``, the latest earlier full response of its URL.

    The timeline of a URL is cut into days: within a day by a window, and for
    revisits before a day's first response by the last one of an earlier day.
    So a URL with very many captures is spread over as many groups as days.
    """
    day = records.withColumn("day", F.to_date("date"))
    response = F.when(F.col("type") == "response", F.struct("date", "record_id"))
    # At the same time, a response counts as earlier than a revisit.
    order = Window.partitionBy("url", "day").orderBy("date", F.col("type") != "response", "record_id")
    placed = day.withColumn("source", F.last(response, ignorenulls=True).over(order)).where("type = 'revisit'")
    ends = day.where("type = 'response'").groupBy("url", "day").agg(F.max(F.struct("date", "record_id")).alias("end"))
    days = ends.unionByName(placed.where("source is null").select("url", "day").distinct()
                            .withColumn("end", F.lit(None).cast(ends.schema["end"].dataType)))
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("url", "day").agg(F.max("end").alias("end"))
    days = days.select("url", "day", F.last("end", ignorenulls=True).over(before).alias("earlier"))
    return placed.join(days, ["url", "day"], "left").withColumn(
        "source_id", F.coalesce("source.record_id", "earlier.record_id")).drop("source", "earlier", "day")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, url, date, status, source_id, headers, body) for every revisit in ``records``.

    records has record_id, type ("response" or "revisit"), url, date, headers
    (a block of lines) and body; other types and columns are ignored. status is
    "resolved", "changed" if an ETag or else a Last-Modified date differs, or
    "missing" if no earlier response exists; only resolved ones have a body. Of
    responses at the same time, the largest record_id counts. Revisits without
    a url or date are missing. Responses of the same record_id are copies; repeated
    revisits each get a row.
    """
    rows = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", canonical_url(F.col("url")).alias("url"), "date",
        F.when(F.col("type") == "revisit", F.col("headers")).alias("headers"))
    usable = F.col("url").isNotNull() & F.col("date").isNotNull()
    found = latest_response(rows.where(usable | (F.col("type") == "revisit")))
    found = found.withColumn("source_id", F.when(usable, F.col("source_id")))
    # The join brings the copies of a response together anyway; one of them stands for all.
    sources = records.where("type = 'response'").groupBy(F.col("record_id").alias("source_id")).agg(
        F.first("headers").alias("stored"), F.first("body").alias("body"))
    # Kept out of the join, revisits without a source don't meet in one task.
    alone = found.where("source_id is null").withColumns({"stored": F.lit(None).cast("string"),
                                                          "body": F.lit(None).cast("string")})
    both = found.join(sources, "source_id").unionByName(alone).withColumns(
        {"own": header_map(F.col("headers")), "full": header_map(F.col("stored"))})

    def differs(name: str) -> Column:
        # An answer without a body compares weakly: W/"1" and "1" are the same.
        own, full = (F.regexp_replace(F.col(side)[name], "^W/", "") for side in ("own", "full"))
        return own != full

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    status = F.when(F.col("source_id").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    updates = F.map_filter("own", lambda k, v: ~k.isin(FIXED))
    merged = F.map_concat(F.map_filter("full", lambda k, v: ~F.map_contains_key(updates, k)), updates)
    resolved = F.col("status") == "resolved"
    return both.withColumn("status", status).select(
        "record_id", "url", "date", "status", "source_id", F.when(resolved, merged).otherwise(F.col("own")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"))
