"""Judge pages by their URL: explicit rules first, then a list of blocked pages.

The list may be far longer than what fits a broadcast, and most URLs aren't on it.  A blocked Bloom filter
of bounded size lets only possible hits through to an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, path and verdict of each rule.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: The filter has one row of 64 bits for this many URLs, up to a million rows (16 MB).
URLS_PER_BLOCK = 5
MOST_BLOCKS = 1 << 20
BITS_PER_URL = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty for a null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for all addresses of a page; null where there is no host.

    Scheme, ``www.`` and ``m.``, fragment, closing slash, ``.html`` and tracking parameters go; the other
    parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?|/)?$", "")
    query = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda x: ~x.rlike("^(?:utm_[^=]*|ref)(?:=|$)|^$"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule (``rule``, ``verdict``) that fits; null if none does."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def _bits(key: str) -> Column:
    """The few bits of one URL in its block."""
    places = (f"shiftleft(1L, cast(shiftright(xxhash64({key}, 1), {6 * i}) & 63 as int))" for i in range(BITS_PER_URL))
    return F.expr(" | ".join(places))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter: for each used ``block`` the ``bits`` of all URLs in it.  ``listed`` has column ``page``."""
    return listed.select(_block(F.col("page"), blocks), _bits("page").alias("own")).groupBy("block").agg(
        F.bit_or("own").alias("bits")
    )


def filter_urls(
    pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``blocked`` lists addresses in column ``url``, in any form and any number of times.  A page that no rule
    fits is blocked if its canonical address is listed and allowed otherwise, also when it has no address.
    """
    listed = blocked.select(canonical_url(F.col("url")).alias("page")).where("page is not null").distinct()
    blocks = min(listed.count() // URLS_PER_BLOCK + 1, MOST_BLOCKS)
    # At most MOST_BLOCKS rows of two longs.
    bloom = F.broadcast(bloom_blocks(listed, blocks))

    url = F.col("url")
    judged = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", "found.verdict",
        F.when(F.col("found").isNull(), canonical_url(url)).alias("page"),
    )
    possible = (
        judged.withColumn("block", _block(F.col("page"), blocks)).join(bloom, "block", "left")
        .withColumn("possible", F.col("page").isNotNull() & F.coalesce(
            _bits("page").bitwiseAND(F.col("bits")) == _bits("page"), F.lit(False)
        ))
    )
    columns = ("page_id", "host", "path", "rule")
    passed = possible.where(~F.col("possible")).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = possible.where("possible").join(listed.withColumn("listed", F.lit(True)), "page", "left")
    return passed.union(
        checked.select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"))
    )
