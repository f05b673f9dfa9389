"""Verdicts on URLs from a list of canonical URLs, through a blocked Bloom filter.

A URL is looked up under every entry that could fit it: each of its host's parent domains
with each listed path prefix, and the URL itself. The filter holds one 512-bit block for
each hash range, as rows of a table; it lets all listed keys and few others pass. These
possible hits meet the list in an exact join, which removes the false ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): allowed and blocked parts of the web.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Words in host names of sites that no text corpus wants.
UNWANTED = r"(?:^|[.-])(?:adult|casino|pills|porn|viagra|xxx)(?:[.-]|$)"
WORDS = 8
KEYS_PER_BLOCK = 32


def with_canonical(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``, without query and fragment.

    Both are empty for a null URL and for one without ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return pages.withColumns({
        "host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})


def _masks(key: str) -> list[Column]:
    """One bit in each word of a key's block."""
    bits = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * w).bitwiseAND(63).cast("int")) for w in range(WORDS)]


def bloom_blocks(keys: DataFrame) -> tuple[DataFrame, int]:
    """The filter's blocks (``block``, ``w0``..``w7``) for a column ``key``, and how many there can be."""
    blocks = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    words = keys.select(_block("key", blocks), *(m.alias(f"w{w}") for w, m in enumerate(_masks("key"))))
    return words.groupBy("block").agg(*(F.bit_or(f"w{w}").alias(f"w{w}") for w in range(WORDS))), blocks


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def possible_hits(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` the Bloom filter of ``keys`` lets pass."""
    filter_rows, blocks = bloom_blocks(keys)
    passed = reduce(lambda a, b: a & b, (F.col(f"w{w}").bitwiseAND(m) == m for w, m in enumerate(_masks("key"))))
    return candidates.withColumn("block", _block("key", blocks)).join(filter_rows, "block").where(passed).select(candidates.columns)


def url_verdicts(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` (verdict, host, path) fit a host and its subdomains where the path starts
    with theirs; the longest wins, and ``rule`` names it. Other URLs are blocked if their
    canonical form is in ``listed`` (host, path), else allowed. The distinct path lengths
    of the rules reach the driver. Repeated and null URLs are judged row by row. Columns that
    ``pages`` has under these names are replaced.
    """
    pages = with_canonical(pages.drop("rule", "verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    keys = rules.select("verdict", F.concat("host", "path").alias("key"), F.concat("host", "path").alias("rule")).unionAll(
        listed.distinct().select(F.lit("block"), F.concat(F.lit("="), "host", "path"), F.lit(None).cast("string"))).dropDuplicates(["key"])
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)) if lengths
                        else F.array().cast("array<string>"), lambda p: p.isNotNull())
    fitting = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    urls = pages.select("host", "path").distinct()
    candidates = urls.select("host", "path", F.explode(F.array_append(fitting, F.concat(F.lit("="), "host", "path"))).alias("key"))
    hits = possible_hits(candidates, keys.select("key")).join(keys, "key")
    order = F.struct(F.coalesce(F.length("rule"), F.lit(-1)), "rule", "verdict")
    best = hits.groupBy("host", "path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; listed are the URLs found on unwanted hosts."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    listed = with_canonical(pages).where(F.col("host").rlike(UNWANTED)).select("host", "path")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return url_verdicts(pages, rules, listed).select("page_id", "host", "path", "rule", "verdict")
