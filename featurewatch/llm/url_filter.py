"""Judge URLs by host and path rules and by a list of blocked addresses.

Rules decide first. Other URLs are blocked if their canonical form is listed: a
blocked Bloom filter passes the few possible hits on to an exact hash join, which
removes its false positives. All of it is DataFrame work.

Null URLs and those without ``://`` have an empty host and path, fit no rule, are on
no list and are allowed. Repeated rows are judged alike; repeated list entries count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of 64 bits. The filter has at most this many rows, so it can always be broadcast;
# a longer list only lets more false positives through to the exact join.
BLOCKS = 1 << 16
BITS_SET = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query without tracking parameters."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[^&=]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    query = F.regexp_replace(query, r"^&+", "")
    address = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/+$", ""))
    return F.when(host_of(url) != "", F.when(query != "", F.concat(address, F.lit("?"), query)).otherwise(address))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _bloom(address: str) -> dict[str, Column]:
    """The block of an address and the bits that it sets there."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({address}), {6 * k}) & 63 as int))" for k in range(BITS_SET))
    return {"block": F.expr(f"shiftrightunsigned(xxhash64({address}), 40) % {BLOCKS}"), "bits": F.expr(bits)}


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; ``listed`` has a ``url`` column of blocked addresses."""
    blocked = listed.select(canonical(F.col("url")).alias("address")).where("address is not null").distinct()
    filter_rows = blocked.select(_bloom("address")["block"].alias("block"), _bloom("address")["bits"].alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filter"))

    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = ruled.select("page_id", "host", "path", "_rule.rule", "_rule.verdict", F.when(F.col("_rule").isNull(), canonical(F.col("url"))).alias("address"))
    probed = known.withColumns(_bloom("address")).join(F.broadcast(filter_rows), "block", "left")
    possible = F.coalesce(F.col("address").isNotNull() & (F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")), F.lit(False))
    columns = ["page_id", "host", "path", "rule"]
    clear = probed.where(~possible).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    hits = probed.where(possible).join(blocked.withColumn("_listed", F.lit(True)), "address", "left")
    return clear.unionByName(hits.select(*columns, F.when(F.col("_listed"), "block").otherwise("allow").alias("verdict")))
