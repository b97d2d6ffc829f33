"""URL filters by lists that change over time.

A list is a log of dated entries: on some day a host was put on the list with an
action, or taken off it.  Entries of one host become intervals of validity.  Every capture is then judged by the entries that were valid when
it was fetched, so a filter run today agrees with the lists of that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labels of the longest host name that DNS allows, so no listed host has more.
MAX_LABELS = 127


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    found = F.regexp_replace(found, r"\.+$", "")
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """``key, action, valid_from, valid_to`` for every stretch in which a host was listed.

    ``entries`` has ``key`` (a host; it covers the hosts below it), ``action``
    (for instance ``block``; null takes the host off the list) and
    ``listed_at``.  An entry holds until the next one for its host; of several
    at one time the greatest action counts, and null only if alone.  Rows
    without host or time are ignored.
    """
    dated = entries.where("key is not null and listed_at is not null")
    dated = dated.groupBy(F.lower("key").alias("key"), F.col("listed_at").alias("valid_from")).agg(F.max("action").alias("action"))
    later = F.lead("valid_from").over(Window.partitionBy("key").orderBy("valid_from"))
    return dated.withColumn("valid_to", later).where("action is not null")


def judge(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with the entry that was in force when each was fetched.

    Adds ``listed_host`` and ``action``, null where no entry was valid.  The
    entry closest to the capture's own host wins, so a host can be allowed below
    a blocked domain.  Hosts longer than DNS allows are judged by the domains above
    them.  Captures without time or readable host match nothing;
    repeated captures are judged alike.

    Each pair of host and time is looked up once.  The join is on the listed
    host, with the interval as a further condition; intervals of one host do not
    overlap, so a lookup meets one entry per domain at most.
    """
    seen = captures.select(host(F.col(url_column)).alias("host"), F.col(time_column).alias("at"))
    seen = seen.where("host is not null and at is not null").distinct()
    labels = F.split("host", r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - MAX_LABELS + 1)
    above = F.transform(F.sequence(first, F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    lookups = seen.select("host", "at", F.posexplode(above).alias("distance", "domain"))
    found = lookups.join(
        validity(entries), F.expr("domain = key and at >= valid_from and (valid_to is null or at < valid_to)")
    )
    nearest = found.groupBy("host", "at").agg(F.min(F.struct("distance", "key", "action")).alias("entry"))
    nearest = nearest.select(F.col("host").alias("_host"), F.col("at").alias("_at"), F.col("entry.key").alias("listed_host"), "entry.action")
    same = (host(captures[url_column]) == nearest["_host"]) & (captures[time_column] == nearest["_at"])
    kept = [captures[c] for c in captures.columns if c not in ("listed_host", "action")]
    return captures.join(nearest, same, "left").select(*kept, nearest["listed_host"], nearest["action"])
