"""Temporal URL lists: every capture is judged by the entries in force when it was fetched.

A list changes over time. A dated entry for a pattern holds until the next entry for the
same pattern, so entries become validity intervals; an as-of join finds, for each capture,
the entries whose interval holds its fetch time. The most specific pattern decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the captures of one pattern are dealt, so that a host with a third of all captures is not one task.
PARTS = 16


def _host(url: Column) -> Column:
    authority = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\s]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|\.?(:\d*)?$", ""))


def _patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and its host with each leading directory."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"//[^/?#\s]*/([^?#\s]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda x: x != "")
    depths = F.when(F.size(folders) > 0, F.sequence(F.lit(1), F.size(folders))).otherwise(F.array().cast("array<int>"))
    below = F.transform(depths, lambda i: F.concat(_host(url), F.lit("/"), F.array_join(F.slice(folders, 1, i), "/")))
    return F.array_distinct(F.concat(domains, below))


def _listed(pattern: Column) -> Column:
    """A pattern as URLs are compared with it: the host in lower case, the folders as written."""
    written = F.trim(pattern)
    host = F.substring_index(written, "/", 1)
    return F.concat(F.lower(host), written.substr(F.length(host) + 1, F.length(written)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (pattern, listed_at, action) into pattern, action, valid_from, valid_to.

    The last interval of a pattern is open (null ``valid_to``). Of entries for one pattern
    and time, ``block`` wins over ``allow``. Entries with a null are left out.
    """
    dated = (
        entries.select(_listed(F.col("pattern")).alias("pattern"), "listed_at", "action").dropna()
        .groupBy("pattern", F.col("listed_at").alias("valid_from")).agg(F.max("action").alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return dated.select("pattern", "action", "valid_from", following.alias("valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Whether each capture was allowed when it was fetched.

    ``entries`` has pattern (``example.org``, which covers the hosts below it, or
    ``example.org/folder``, whose case counts in the folder only), listed_at, and action (``block`` or ``allow``). Returns the id,
    the URL, the fetch time, ``allowed``, and the ``pattern`` that decided with the time since
    when it held (null if none did). Captures without a URL or time match nothing and are
    allowed. Rows that repeat id, URL and time are one capture.
    """
    kept = captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).alias("at"))
    part = F.pmod(F.xxhash64("id", "url", "at"), F.lit(PARTS))
    patterns = F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), _patterns(F.col("url")))
    asked = kept.select("*", part.alias("part"), F.explode_outer(patterns).alias("covers"))
    lists = validity_intervals(entries).withColumn("of_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    holds = (
        (F.col("covers") == F.col("pattern")) & (F.col("part") == F.col("of_part"))
        & (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    )
    found = F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("size"), "pattern", "action", "valid_from"))
    judged = asked.join(lists, holds, "left").groupBy("id", "url", "at").agg(F.max(found).alias("by"))
    return judged.select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), F.col("at").alias(time_column),
        (F.coalesce("by.action", F.lit("allow")) != "block").alias("allowed"), "by.pattern", F.col("by.valid_from").alias("listed_at"),
    )
