"""Review queues: staged lines and expenses that will not reach an artist as they stand.

Sales lines are flagged in one pass (three lookups and one grouped count), and each queue is
a filter of the flagged lines, so the per-import summary, the check before posting a batch,
is a single aggregation rather than three scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import as_cents
from tallyroll.operators.common import spread_key
from tallyroll.operators.dimensions import MasterData
from tallyroll.operators.matching import ROW_SALT
from tallyroll.sources.schemas import STAGED_EXPENSE_COLUMNS


def _known_keys(values: DataFrame, name: str) -> DataFrame:
    return values.where(F.col(name).isNotNull()).select(F.col(name).alias("_known")).distinct().withColumn("_hit", F.lit(True))


def _flag(df: DataFrame, known: DataFrame, key: F.Column, flag: str) -> DataFrame:
    keyed = df.withColumn("_k", spread_key(key, *ROW_SALT))
    out = keyed.join(known, keyed["_k"] == known["_known"], "left")
    return out.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_known", "_hit")


def unpriced_order_keys(staged: DataFrame) -> DataFrame:
    """Orders (distributor, order_id) having a line without an amount."""
    return (
        staged.where(F.col("amount").isNull() & F.col("order_id").isNotNull())
        .select(F.concat_ws("\u0002", "distributor", "order_id").alias("_known"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )


def flag_sales(matched: DataFrame, md: MasterData) -> DataFrame:
    """Add ``album_error``, ``track_error`` and ``unpriced`` to matched staged lines."""
    upcs = _known_keys(
        md.versions.select("upc").unionByName(md.bundles.select("upc")), "upc"
    )
    isrcs = _known_keys(md.tracks.select("isrc"), "isrc")
    album_key = F.when((F.col("type") == "album") & (F.col("upc_id") != ""), F.col("upc_id"))
    out = _flag(matched, upcs, album_key, "_upc_known")
    track_key = F.when(F.col("type") != "album", F.col("isrc_id"))
    out = _flag(out, isrcs, track_key, "_isrc_known")
    order_key = F.when(F.col("order_id").isNotNull(), F.concat_ws("\u0002", "distributor", "order_id"))
    out = _flag(out, unpriced_order_keys(matched), order_key, "unpriced")
    return (
        out.withColumn("album_error", F.coalesce(F.col("type") == "album", F.lit(False)) & ~F.col("_upc_known"))
        .withColumn("track_error", F.coalesce(F.col("type") != "album", F.lit(False)) & ~F.col("_isrc_known"))
        .drop("_upc_known", "_isrc_known")
    )


def unmatched_albums(flagged: DataFrame) -> DataFrame:
    return flagged.where("album_error").select(
        "distributor", "statement", "order_id", "version_number", "album_name", "upc_id",
        "medium", "description", as_cents(F.col("amount")).alias("amount"),
    )


def unmatched_tracks(flagged: DataFrame) -> DataFrame:
    return flagged.where("track_error").select(
        "distributor", "statement", "order_id", "isrc_id", "track_name", "medium",
        as_cents(F.col("amount")).alias("amount"),
    )


def unpriced_orders(staged: DataFrame) -> DataFrame:
    """Every line of every order with a line lacking an amount (an unresolved refund)."""
    keyed = staged.withColumn(
        "_k", spread_key(F.when(F.col("order_id").isNotNull(), F.concat_ws("\u0002", "distributor", "order_id")), *ROW_SALT)
    )
    bad = unpriced_order_keys(staged)
    return keyed.join(bad, keyed["_k"] == bad["_known"], "left_semi").select(
        "distributor", "statement", "order_id", "version_number", "album_name", "medium", "quantity", "amount"
    )


def unmatched_sales_summary(flagged: DataFrame) -> DataFrame:
    """Per import: the sizes of the three sales queues and the rounded amount in error."""
    err = F.col("album_error") | F.col("track_error")
    return flagged.groupBy("distributor", "statement").agg(
        F.count_if("album_error").alias("album_errors"),
        F.count_if("track_error").alias("track_errors"),
        F.count_if("unpriced").alias("unpriced"),
        as_cents(F.coalesce(F.sum(F.when(err, F.col("amount"))), F.lit(0))).alias("amount"),
    )


# Expense queues ---------------------------------------------------------------------------

EXPENSE_TYPES = ("advance", "recoupable")


def flag_expenses(staged: DataFrame, md: MasterData) -> DataFrame:
    """Add ``artist_known``, ``catalog_known`` and ``type_known`` to staged expenses."""
    artists = md.artists.select(F.col("artist_name").alias("_artist_known_name"), F.lit(True).alias("artist_known"))
    numbers = (
        md.catalogs.select(F.col("catalog_number").alias("_catalog_known_number"))
        .distinct()
        .withColumn("catalog_known", F.lit(True))
    )
    out = staged.join(artists, staged["artist_name"] == artists["_artist_known_name"], "left")
    out = out.join(numbers, out["catalog_number"] == numbers["_catalog_known_number"], "left")
    out = out.drop("_artist_known_name", "_catalog_known_number")
    return (
        out.withColumn("artist_known", F.coalesce("artist_known", F.lit(False)))
        .withColumn("catalog_known", F.coalesce("catalog_known", F.lit(False)))
        .withColumn("type_known", F.coalesce(F.lower("expense_type").isin(*EXPENSE_TYPES), F.lit(False)))
    )


def unmatched_expense_artists(flagged: DataFrame) -> DataFrame:
    """No catalog, and an artist name that is missing or unregistered."""
    return flagged.where(F.col("catalog_number").isNull() & ~F.col("artist_known")).select(*STAGED_EXPENSE_COLUMNS)


def unmatched_expense_catalogs(flagged: DataFrame) -> DataFrame:
    """No artist, and a catalog number that is missing or unknown."""
    return flagged.where(F.col("artist_name").isNull() & ~F.col("catalog_known")).select(*STAGED_EXPENSE_COLUMNS)


def unmatched_expense_types(flagged: DataFrame) -> DataFrame:
    """A type that is neither advance nor recoupable in any case, or missing."""
    return flagged.where(~F.col("type_known")).select(*STAGED_EXPENSE_COLUMNS)


def unmatched_expenses(flagged: DataFrame) -> DataFrame:
    """Either expense queue, each distinct row once."""
    either = (F.col("catalog_number").isNull() & ~F.col("artist_known")) | (
        F.col("artist_name").isNull() & ~F.col("catalog_known")
    )
    return flagged.where(either).select(*STAGED_EXPENSE_COLUMNS).distinct()


def unmatched_opening_balances(opening: DataFrame, md: MasterData) -> DataFrame:
    """Opening balances naming no registered artist exactly."""
    return opening.join(md.artists, "artist_name", "left_anti").select("artist_name", "balance_forward")
