"""URL filters as lists stood when a page was fetched.

A list changes over time: an entry is added on one day and may be taken off on
another. Its events become intervals during which it held, and every capture is
judged by the entries that held at its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Before this time nothing is listed, after it everything that was not taken off is.
_FOREVER = "9999-12-31 00:00:00"


def url_keys(url: Column, deepest: int | None = None) -> Column:
    """What a list entry may name to cover a URL: its host, each parent domain, and each leading part of its path.

    ``http://a.b.com/x/y?q`` gives a.b.com, b.com, com, a.b.com/x and a.b.com/x/y. Parts of the path
    with more than ``deepest`` steps are left out, for lists whose entries have no more.
    Hosts are compared in lower case without user, port or final dot.
    """
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://|^//", "")
    rest = F.regexp_replace(rest, r"[?#][\s\S]*$", "")
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/@]*@)?(\[[^\]]*\]|[^/:]*)", 1))
    host = F.regexp_replace(host, r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(rest, r"^[^/]*/([\s\S]*)$", 1), "/"), lambda s: s != "")
    if deepest is not None:
        steps = F.slice(steps, F.lit(1), deepest)
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws(
        "/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(events: DataFrame) -> DataFrame:
    """Times during which each entry held: columns ``entry``, ``since`` (included) and ``until`` (not included).

    ``events`` has columns ``entry``, ``at`` and ``listed`` (true: added, false: taken off). Of
    events of an entry at the same time an addition wins; repeats do not matter, and rows with a null are left out.
    """
    changes = events.where("entry IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL").groupBy("entry", "at").agg(
        F.bool_or("listed").alias("listed"))
    changes = changes.groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("at", "listed"))).alias("log"))
    until = lambda log, i: F.coalesce(F.get(log, i + 1)["at"], F.lit(_FOREVER).cast("timestamp"))
    spans = F.filter(F.transform("log", lambda e, i: F.struct(
        e["at"].alias("since"), until(F.col("log"), i).alias("until"), e["listed"].alias("listed"))), lambda s: s["listed"])
    return changes.select("entry", F.explode(spans).alias("s")).select("entry", "s.since", "s.until")


def judge_captures(captures: DataFrame, events: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Verdict on every capture: columns ``key``, ``fetched_at``, ``blocked`` and ``entries``, those that held and covered it.

    Captures without a URL or a fetch time are not blocked. Every row gives one verdict, also if its key is null or repeated.
    """
    # Without this bound, the keys of a URL would grow with the square of its depth.
    deepest = events.select(F.coalesce(F.max(F.size(F.split("entry", "/")) - 1), F.lit(0))).first()[0]
    seen = captures.select(F.col(key).alias(key), F.col(url).alias("_url"), F.col(fetched_at).alias("fetched_at"),
                           F.monotonically_increasing_id().alias("_row"))
    named = seen.select("_row", key, "fetched_at", F.explode_outer(url_keys(F.col("_url"), deepest)).alias("_key"))
    held = validity_intervals(events)
    joined = named.join(held, (F.col("_key") == F.col("entry")) & (F.col("fetched_at") >= F.col("since"))
                        & (F.col("fetched_at") < F.col("until")), "left")
    return joined.groupBy("_row", key, "fetched_at").agg(F.sort_array(F.collect_set("entry")).alias("entries")).select(
        key, "fetched_at", (F.size("entries") > 0).alias("blocked"), "entries")
