"""Allow or block pages by their URL.

Two filters work together. Rules name a host and the start of a path; the longest rule
that fits decides. Pages without a rule are looked up, by canonical URL, in a list of
blocked URLs that may be far larger than memory: a blocked Bloom filter of fixed size
lets nearly all unlisted pages pass without a shuffle, and an exact join of the few
possible hits with the list removes the false ones. A fuller filter only sends more
pages to that join.

A NULL URL, or one without ``://``, has an empty host and path: no rule fits it and it is
allowed. Listed URLs that are NULL are ignored and repeated ones count once. An empty
list blocks nothing. Other columns stay; ``host``, ``path``, ``rule`` and ``verdict``
replace columns of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 256 bits in the Bloom filter: 2 MB, about 1.5 million URLs at 10 bits each.
FILTER_BLOCKS = 1 << 16
WORDS = 4

#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)=[^&]*"


class UrlRule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains, and paths with a given start."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: str | Column) -> Column:
    """One spelling for addresses of the same page; NULL where there is no host.

    Scheme, ``www.`` and ``m.``, fragments, tracking parameters, a closing slash and a
    ``.html`` ending make no difference.
    """
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/|\.html?)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(?<![^&]){TRACKING}", ""), "&+", "&")
    query = F.regexp_replace(query, "^&|&$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL for none."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first], F.lit(None).cast("struct<rule: string, verdict: string>"))


def _bits(url: str) -> list[Column]:
    """The bits of a URL in its block: two in each of the block's words."""
    bits = F.xxhash64(F.lit("bits"), url)

    def one(shift: int) -> Column:
        place = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [one(12 * k).bitwiseOR(one(12 * k + 6)) for k in range(WORDS)]


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def bloom_filter(urls: DataFrame, column: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The filled blocks of a Bloom filter: at most ``blocks`` rows, however long the list."""
    return urls.where(F.col(column).isNotNull()) \
        .select(_block(column, blocks).alias("_block"), *[b.alias(f"_w{k}") for k, b in enumerate(_bits(column))]) \
        .groupBy("_block").agg(*[F.bit_or(f"_w{k}").alias(f"_w{k}") for k in range(WORDS)])


def judge_urls(pages: DataFrame, rules: list[UrlRule], listed: DataFrame, url: str = "url",
               blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; ``listed`` has one column, canonical URLs."""
    listed = listed.toDF("_url")
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url), "_url": canonical_url(url)})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("rule", F.col("_rule.rule"))
    bits = F.lit(True)
    for k, wanted in enumerate(_bits("_url")):
        bits &= F.coalesce(F.col(f"_w{k}"), F.lit(0)).bitwiseAND(wanted) == wanted
    tested = judged.withColumn("_block", _block("_url", blocks)) \
        .join(F.broadcast(bloom_filter(listed, "_url", blocks)), "_block", "left") \
        .withColumn("_possible", F.col("rule").isNull() & F.col("_url").isNotNull() & bits)
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    columns = [*columns, "host", "path", "rule"]
    clear = tested.where(~F.col("_possible")).select(
        *columns, F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"))
    hits = tested.where("_possible").join(
        listed.where("_url IS NOT NULL").distinct().withColumn("_listed", F.lit(True)), "_url", "left")
    return clear.unionByName(hits.select(
        *columns, F.when(F.col("_listed"), "block").otherwise("allow").alias("verdict")))
