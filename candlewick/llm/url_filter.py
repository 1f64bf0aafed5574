"""Allow and block rules on URLs, looked up through a blocked Bloom filter.

A rule lists a canonical URL: lower-case host and path, such as
``example.com/en/``. It applies to its host and all subdomains where the URL's
path starts with the rule's; the longest rule that applies decides, and a URL that
no rule lists is allowed. Every URL therefore has a few candidate keys (a host
suffix and a path prefix). The filter holds all rules in blocks of 256 bits: a key
sets and tests bits of one block only. Keys that the filter lets through go to an
exact join with the rules, which removes false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16  # 32 bytes each: the broadcast filter never exceeds a few MB
LANES = ["lane0", "lane1", "lane2", "lane3"]

# What judge_urls returns, as DuckDB SQL over tables `pages` and `rules`
# (host, path, verdict).
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, any_value(p.host) AS host, any_value(p.path) AS path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path)
GROUP BY page_id
"""


def _mask(key: str, lane: int) -> Column:
    """The two bits of a lane that a key sets."""
    return F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}, {lane}), 64) AS int))"
                  f" | shiftleft(1L, cast(pmod(xxhash64({key}, {lane + 4}), 64) AS int))")


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))


def bloom_filter(keys: DataFrame) -> DataFrame:
    """(block, lane0..lane3) of the filter that holds the column ``key`` of ``keys``."""
    return keys.groupBy(_block("key").alias("block")).agg(
        *[F.bit_or(_mask("key", i)).alias(lane) for i, lane in enumerate(LANES)])


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, its letters A to Z lower-cased, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    rest = F.coalesce(F.regexp_extract(rest, "^[^?#]*", 0), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.substr(rest, F.length(host) + F.lit(1)))


def candidate_keys(urls: DataFrame, path_lengths: list[int], longest_host: int) -> DataFrame:
    """(host, path, key): each key that a rule on the URL could have."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in path_lengths])
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    return (urls.withColumn("suffix", F.explode(F.filter(suffixes, lambda s: F.length(s) <= longest_host)))
            .withColumn("prefix", F.explode(prefixes))
            .select("host", "path", F.concat("suffix", "prefix").alias("key"),
                    F.length("suffix").alias("host_length")))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host (lower case), path and verdict (``allow`` or ``block``); of
    rules that repeat a host and path one with ``block`` counts. A null URL, or one
    without ``://``, has an empty host and path. Without a rule, ``rule`` is null and
    the verdict is ``allow``. Each distinct host and path is judged once.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = rules.groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length")).agg(
        F.max("verdict").alias("verdict"))
    shape = rules.agg(F.collect_set(F.length("path")), F.max(F.length("host"))).first()  # bounded by URL length
    urls = parts.select("host", "path").distinct()
    tests = [F.col(lane).bitwiseAND(_mask("key", i)) == _mask("key", i) for i, lane in enumerate(LANES)]
    possible = (candidate_keys(urls, sorted(shape[0]) or [0], shape[1] or 0)
                .withColumn("block", _block("key"))
                .join(F.broadcast(bloom_filter(listed)), "block")  # at most FILTER_BLOCKS rows
                .where(reduce(Column.__and__, tests)).select("host", "path", "key", "host_length"))
    decided = (possible.join(listed, ["key", "host_length"]).groupBy("host", "path")
               .agg(F.max(F.struct(F.length("key").alias("n"), "host_length", "key", "verdict")).alias("best")))
    return (parts.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
