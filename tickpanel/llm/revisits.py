"""Resolve not-modified captures of a web crawl to the page they stand for.

A crawler that is told "not modified" stores no page. Each such revisit gets the latest earlier full response of its canonical URL, if the
validators agree, with the headers that a not-modified answer may change brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored page or one connection, and stay as they were in the full response.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "connection", "keep-alive", "trailer", "upgrade")
#: Microseconds of a block of captures. Responses pass from block to block as one row each, so a URL with very many captures isn't sorted in one task.
BLOCK = 24 * 3600 * 1_000_000


def canonical_url(url: str | Column) -> Column:
    """Host in lower case without ``www.`` and default port, path without closing slashes, and the sorted query; no scheme and no fragment."""
    column = F.trim(F.col(url) if isinstance(url, str) else url)
    bare = F.regexp_replace(F.regexp_replace(column, r"(?i)^[a-z][a-z0-9+.-]*://", ""), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/++$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: x != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: str) -> Column:
    """Headers with names in lower case; of names that become equal the last counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e.key)))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e.key) == n), -1).value))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit: record_id, url_key, outcome, response_id, headers, payload.

    ``captures`` has record_id, url, captured_at (timestamp), is_revisit, headers (map of strings) and payload; other columns are ignored.
    The outcome is ``resolved``, ``changed`` if the validators of the latest earlier response differ, or ``unknown`` if there is none (also for
    a null URL or time). Only resolved revisits have a payload; the others keep their own headers. An ETag decides before
    Last-Modified, a revisit without either is trusted. Repeated responses count once, repeated revisits each.
    """
    rows = captures.select("record_id", canonical_url("url").alias("url_key"), F.unix_micros("captured_at").alias("at"), F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), _lower_names("headers").alias("headers"))
    validators = [F.regexp_replace(F.col("headers")["etag"], "^W/", "").alias("etag"), F.col("headers")["last-modified"].alias("modified")]
    response = F.when(~F.col("is_revisit") & F.col("at").isNotNull(), F.struct("at", F.col("record_id").alias("id"), *validators))
    rows = rows.select("*", *validators, F.floor(F.col("at") / BLOCK).alias("block"), response.alias("response"),
                       F.coalesce("url_key", F.concat(F.lit(" "), F.xxhash64("record_id", "at").cast("string"))).alias("page"))

    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rangeBetween(Window.unboundedPreceding, -1)
    blocks = rows.where("response is not null or is_revisit").groupBy("page", "block").agg(F.max("response").alias("last"))
    blocks = blocks.select("page", "block", F.max("last").over(earlier("page", "block")).alias("carried"))
    seen = (rows.select("*", F.max("response").over(earlier("page", "block", "at")).alias("within")).where("is_revisit").drop("response")
            .join(blocks, ["page", "block"], "left").withColumn("found", F.coalesce("within", "carried")))
    agrees = F.when(F.col("etag").isNotNull(), F.col("etag").eqNullSafe(F.col("found.etag"))).when(F.col("modified").isNotNull(), F.col("modified").eqNullSafe(F.col("found.modified"))).otherwise(True)
    seen = seen.withColumn("outcome", F.when(F.col("url_key").isNull() | F.col("found").isNull(), "unknown").when(agrees, "resolved").otherwise("changed"))

    full = (captures.where(~F.coalesce("is_revisit", F.lit(False))).select(F.col("record_id").alias("response_id"), _lower_names("headers").alias("stored"), "payload")
            .dropDuplicates(["response_id"]))
    joined = seen.withColumn("response_id", F.col("found.id")).join(full, "response_id", "left")
    update = F.map_filter("headers", lambda k, _: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(update, k)), update)
    resolved = F.col("outcome") == "resolved"
    return joined.select("record_id", "url_key", "outcome", F.when(resolved, F.col("response_id")).alias("response_id"),
                         F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"))
