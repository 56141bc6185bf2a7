"""Matching staged sales lines to editions.

In order: a loose SKU match sets the UPC (even to NULL), a bundle-number match overrides it,
album lines still without a UPC are matched by release title and medium, and finally the SKU
is canonicalised to the edition owning the UPC.  Each step is a left lookup against a table
unique on its key, so no line is added or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.text import sku_key
from tallyroll.operators.common import left_lookup, smallest_per_key
from tallyroll.operators.dimensions import (
    MasterData,
    bundles_by_sku_key,
    version_per_upc,
    versions_by_sku_key,
)
from tallyroll.sources.schemas import STAGED_SALES_COLUMNS

# Columns that, with the row's values, make a deterministic salt for NULL join keys.
ROW_SALT = ["distributor", "statement", "order_id", "date", "amount"]


def title_lookup(md: MasterData) -> DataFrame:
    """(lower release title, edition format) -> UPC of the smallest SKU."""
    titled = md.catalogs.select("catalog_number", F.lower("catalog_name").alias("title_key")).distinct()
    joined = titled.join(md.versions.where(F.col("format").isNotNull()), "catalog_number").select(
        "title_key", "format", "version_number", "upc"
    )
    best = smallest_per_key(joined, ["title_key", "format"], ["version_number"])
    return best.select(
        F.concat_ws("\u0002", "title_key", "format").alias("title_format"),
        F.col("upc").alias("title_upc"),
        F.lit(True).alias("title_hit"),
    )


def match_staged_sales(staged: DataFrame, md: MasterData) -> DataFrame:
    """Resolve each staged line's edition; same rows, same columns."""
    sku_lookup = versions_by_sku_key(md.versions).join(bundles_by_sku_key(md.bundles), "sku_key", "full")
    step1 = left_lookup(staged, sku_lookup, sku_key(F.col("version_number")), "sku_key", ROW_SALT)
    step1 = step1.withColumn(
        "upc_id",
        F.when(F.col("bundle_hit"), F.col("bundle_upc"))
        .when(F.col("version_hit"), F.col("version_upc"))
        .otherwise(F.col("upc_id")),
    ).drop("bundle_hit", "bundle_upc", "version_hit", "version_upc")

    # Few lines need their title looked up; the others are not shuffled for it.
    needs_title = (F.col("type") == "album") & F.col("upc_id").isNull() & F.col("album_name").isNotNull() & F.col("medium").isNotNull()
    title_key = F.concat_ws("\u0002", F.lower("album_name"), F.col("medium"))
    titled = left_lookup(step1.where(needs_title), title_lookup(md), title_key, "title_format", ROW_SALT)
    titled = titled.withColumn("upc_id", F.col("title_upc")).drop("title_hit", "title_upc")
    step3 = step1.where(~F.coalesce(needs_title, F.lit(False))).unionByName(titled)

    by_upc = version_per_upc(md.versions).select(
        F.col("upc").alias("canon_upc"), F.col("version_number").alias("canon_sku")
    )
    step4 = left_lookup(step3, by_upc, F.col("upc_id"), "canon_upc", ROW_SALT)
    return step4.withColumn(
        "version_number", F.coalesce(F.col("canon_sku"), F.col("version_number"))
    ).select(*STAGED_SALES_COLUMNS)
