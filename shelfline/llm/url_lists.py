"""URL filtering by lists that change over time.

A capture is judged by the list as it stood when the page was fetched. Dated entries become intervals
of validity, and each capture finds, for its host and every parent domain, the interval of its moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and final dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, verdict, since, until`` from dated changes ``host, verdict, changed_at``.

    An entry holds until the next change for its host; the last one has no end. Of changes at one moment
    the alphabetically last verdict holds. Rows without a host or a moment are void.
    """
    changes = entries.where("host IS NOT NULL AND changed_at IS NOT NULL").groupBy(
        F.lower("host").alias("host"), F.col("changed_at").alias("since")).agg(F.max("verdict").alias("verdict"))
    later = Window.partitionBy("host").orderBy("since")
    return changes.withColumn("until", F.lead("since").over(later)).select("host", "verdict", "since", "until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, host, listed_host, verdict, since, allowed`` for every capture.

    Verdicts are ``block`` and ``allow``, or null where an entry was withdrawn. The entry of the longest
    domain decides, so a subdomain can be allowed on a blocked domain. A capture without an entry, a host
    or a fetch time is allowed.
    """
    # A host's history is short, so it travels as one row and a capture meets one row for each of its domains.
    history = validity_intervals(entries).where("verdict IS NOT NULL").groupBy("host").agg(
        F.collect_list(F.struct("since", "until", "verdict")).alias("history"))
    seen = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    # Pages share hosts, and each host is looked up once.
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = (seen.where("host IS NOT NULL").select("host").distinct()
              .select(F.col("host").alias("seen_host"), F.explode(domains).alias("host")).join(history, "host")
              .select("seen_host", F.length("host").alias("length"), F.col("host").alias("listed_host"),
                      F.explode("history").alias("h"))
              .groupBy("seen_host").agg(F.sort_array(F.collect_list(F.struct(
                  "length", "listed_host", F.col("h.since").alias("since"), F.col("h.until").alias("until"),
                  F.col("h.verdict").alias("verdict"))), asc=False).alias("entries")))
    valid = F.filter("entries", lambda e: (e["since"] <= F.col("fetched_at")) & (
        e["until"].isNull() | (F.col("fetched_at") < e["until"])))
    found = seen.join(listed, seen["host"] == listed["seen_host"], "left").withColumn("entry", F.get(valid, F.lit(0)))
    return found.select("page_id", "url", "fetched_at", "host", "entry.listed_host", "entry.verdict", "entry.since",
                        F.coalesce(F.col("entry.verdict") != "block", F.lit(True)).alias("allowed"))
