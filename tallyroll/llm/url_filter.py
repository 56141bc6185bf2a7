"""Allowing and blocking web addresses by a list of canonical URLs.

A listed entry is a host and the beginning of a path; it fits that host, its subdomains and
every path that starts alike.  Each address is cut into the entries that could fit it, a
blocked Bloom filter of the list drops nearly all of them where they stand, and an exact hash
join with the list settles the rest, so false positives of the filter never decide anything.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.bloom import build_filter, may_contain
from tallyroll.llm.tables import read_table

CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the rule that decides, and the verdict.

    ``rules`` has host, path and verdict.  Of the rules that fit, the longest decides; where a
    rule is listed with both verdicts, ``block`` does.  A page that no rule fits is allowed,
    with a null rule.  A null URL, or one without ``://``, has an empty host and path and fits
    no rule.  Repeated pages are judged one by one; other columns of ``pages`` are not read.
    """
    listed = (
        rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .select(
            F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict",
        )
        .groupBy(F.concat("host", "path").alias("rule"))
        .agg(F.max("verdict").alias("listed_verdict"), F.first("host").alias("rule_host"), F.first("path").alias("rule_path"))
    )
    # Labels in the host and characters in the path: only such parts of an address can be listed.
    shapes = [
        (r.labels, r.chars)
        for r in listed.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()
    ]
    found = F.coalesce(F.col(url_column), F.lit(""))
    addresses = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(found, _ADDRESS, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(found, _ADDRESS, 2).alias("path"),
    )
    if not shapes:
        return addresses.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))

    blocks = build_filter(listed.select(F.xxhash64("rule").alias("key")), "key")

    @F.arrow_udf("array<boolean>")
    def may_be_listed(keys: pa.Array) -> pa.Array:
        hits = may_contain(blocks, keys.flatten().to_numpy(zero_copy_only=False))
        lengths = keys.value_lengths().to_numpy(zero_copy_only=False)
        offsets = pa.array([0, *lengths.cumsum()], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(hits))

    all_shapes = F.array(*(F.struct(F.lit(n).alias("labels"), F.lit(c).alias("chars")) for n, c in sorted(shapes)))
    labels = F.size(F.split("host", r"\."))
    fitting = F.filter(all_shapes, lambda s: (s["labels"] <= labels) & (s["chars"] <= F.length("path")) & (F.col("host") != ""))
    candidates = (
        addresses.select("host", "path")
        .distinct()
        .withColumn("entries", F.transform(fitting, lambda s: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.col("path").substr(F.lit(1), s["chars"]))))
        .withColumn("may", may_be_listed(F.transform("entries", lambda e: F.xxhash64(e))))
        .select("host", "path", F.explode(F.filter("entries", lambda e, i: F.col("may")[i])).alias("rule"))
    )
    decided = (
        candidates.join(listed.select("rule", "listed_verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("chars"), "rule", "listed_verdict")).alias("longest"))
    )
    return addresses.join(decided, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("longest.rule").alias("rule"),
        F.coalesce("longest.listed_verdict", F.lit("allow")).alias("verdict"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page by the crawl's rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
