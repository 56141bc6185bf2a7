"""Sharing a period's income and expenses out to artists.

Album income of a release is shared by its artists' track counts; a release without tracks
pays its own artist in full.  Track and master income goes wholly to the track's artist.
Release expenses are shared like album income (a trackless release's expenses vanish);
expenses naming no release go to their artist.  All money stays exact to 18 places.

Every operator carries ``period_no``, so one pass allocates any number of periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import AMOUNT, SHARE
from tallyroll.operators.common import spread_key
from tallyroll.operators.dimensions import MasterData
from tallyroll.operators.matching import ROW_SALT


def period_rows(ledger: DataFrame, start: date | None, end: date | None, period_no: int = 1) -> DataFrame:
    """Ledger rows dated within [start, end] (both inclusive; an open end is unbounded),
    tagged with ``period_no``.  Undated rows belong to no period."""
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return ledger.where(cond).withColumn("period_no", F.lit(period_no))


def tag_periods(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Tag ledger rows with the period (period_no, start, end) containing their date.

    ``periods`` is a short parameter list (non-overlapping), so it is broadcast: its size is
    bounded by the caller, not by the data.
    """
    p = F.broadcast(periods.select("period_no", F.col("start").alias("_ps"), F.col("end").alias("_pe")))
    return ledger.join(p, (F.col("date") >= F.col("_ps")) & (F.col("date") <= F.col("_pe")), "inner").drop("_ps", "_pe")


def split_bundles(income: DataFrame, bundle_links: DataFrame) -> DataFrame:
    """A bundle sale becomes one line per member edition with the net divided equally (to 18
    places); quantity is not divided.  A bundle without members loses its line."""
    links = bundle_links.select(
        F.col("bundle_number").alias("_bundle"), F.col("version_number").alias("_member"), "member_count"
    )
    keyed = income.withColumn("_bk", spread_key(F.col("bundle_number"), *ROW_SALT))
    joined = keyed.join(links, keyed["_bk"] == links["_bundle"], "left")
    is_bundle = F.col("bundle_number").isNotNull()
    return (
        joined.where(~is_bundle | F.col("_member").isNotNull())
        .withColumn("version_number", F.when(is_bundle, F.col("_member")).otherwise(F.col("version_number")))
        .withColumn(
            "label_net",
            F.when(
                is_bundle,
                F.round(F.col("label_net") / F.col("member_count").cast("decimal(20,0)"), 18),
            )
            .otherwise(F.col("label_net"))
            .cast(AMOUNT),
        )
        .drop("_bk", "_bundle", "_member", "member_count")
    )


def shares_with_fallback(md: MasterData) -> DataFrame:
    """Artist shares, plus share 1 to the release's own artist for releases without tracks."""
    trackless = md.catalog_per_number.join(
        md.shares.select("catalog_number").distinct(), "catalog_number", "left_anti"
    ).select("catalog_number", "artist_name", F.lit(1).cast(SHARE).alias("share"))
    return md.shares.unionByName(trackless)


def allocate_album_income(split: DataFrame, md: MasterData) -> DataFrame:
    """Album income (not master) of known editions, one row per contributing artist."""
    albums = split.where((F.col("type") == "album") & (F.col("medium") != "master"))
    versions = md.versions.select("version_number", "catalog_number")
    with_catalog = albums.join(versions, "version_number")
    shared = with_catalog.join(shares_with_fallback(md), "catalog_number")
    return shared.withColumn(
        "artist_net", (F.col("label_net") * F.col("share")).cast(AMOUNT)
    ).withColumn("transaction_type", F.lit("income"))


def allocate_track_income(income: DataFrame) -> DataFrame:
    """Single-track income (not album, not master) wholly to the track's artist."""
    return (
        income.where((F.col("type") != "album") & (F.col("medium") != "master") & F.col("isrc").isNotNull())
        .withColumn("artist_name", F.col("track_artist"))
        .withColumn("artist_net", F.col("label_net"))
        .withColumn("transaction_type", F.lit("income"))
    )


def allocate_master_income(income: DataFrame) -> DataFrame:
    """Master licence income wholly to the licensed track's artist; unknown ISRCs drop out."""
    return (
        income.where((F.col("medium") == "master") & F.col("isrc").isNotNull())
        .withColumn("artist_name", F.col("track_artist"))
        .withColumn("artist_net", F.col("label_net"))
        .withColumn("transaction_type", F.lit("income"))
    )


EXPENSE_LINE = [
    "period_no", "artist_name", "catalog_number", "date", "customer", "description",
    "item_type", "expense_type", "artist_net", "transaction_type",
]


def allocate_catalog_expenses(expenses: DataFrame, md: MasterData) -> DataFrame:
    """Release expenses shared by the release's artist shares (no trackless fallback)."""
    rows = expenses.where(F.col("catalog_number").isNotNull()).drop("artist_name")
    shared = rows.join(md.shares, "catalog_number")
    return shared.select(
        "period_no", "artist_name", "catalog_number", "date",
        F.col("vendor").alias("customer"), "description", "item_type", "expense_type",
        (F.col("net") * F.col("share")).cast(AMOUNT).alias("artist_net"),
        F.lit("expense").alias("transaction_type"),
    )


def direct_artist_expenses(expenses: DataFrame) -> DataFrame:
    """Expenses naming no resolved release, wholly to their (resolved or NULL) artist."""
    return expenses.where(F.col("catalog_number").isNull()).select(
        "period_no", "artist_name", "catalog_number", "date",
        F.col("vendor").alias("customer"), "description", "item_type", "expense_type",
        F.col("net").cast(AMOUNT).alias("artist_net"),
        F.lit("expense").alias("transaction_type"),
    )


def artist_expenses(expenses: DataFrame, md: MasterData, distinct: bool = True) -> DataFrame:
    """A period's expense lines per artist; identical lines are counted once unless
    ``distinct`` is False."""
    both = allocate_catalog_expenses(expenses, md).unionByName(direct_artist_expenses(expenses))
    return both.distinct() if distinct else both


def allocation_targets(md: MasterData) -> DataFrame:
    """Where album income goes, per edition and per bundle: one row per (member edition,
    contributing artist) with the artist's share and the bundle's member count.

    Built from master data only (its size is bounded by the catalog, not by sales), so the
    income lines need a single fan-out join to be shared out.
    """
    shares = shares_with_fallback(md)
    per_version = md.versions.select("version_number", "catalog_number").join(shares, "catalog_number")
    by_version = per_version.select(
        F.concat(F.lit("v\u0002"), F.col("version_number")).alias("_target"),
        F.col("version_number").alias("_member"),
        F.col("artist_name").alias("_artist"),
        "share",
        F.lit(None).cast("bigint").alias("_members"),
    )
    by_bundle = md.bundle_links.join(per_version, "version_number").select(
        F.concat(F.lit("b\u0002"), F.col("bundle_number")).alias("_target"),
        F.col("version_number").alias("_member"),
        F.col("artist_name").alias("_artist"),
        "share",
        F.col("member_count").cast("bigint").alias("_members"),
    )
    return by_version.unionByName(by_bundle)


def allocate_income(income: DataFrame, md: MasterData, stored: bool = False) -> DataFrame:
    """All of a period's income allocations in one pass over the ledger.

    Album lines (not master) fan out to their edition's artists, bundle lines first to their
    member editions (net divided equally to 18 places, quantity kept); single-track and
    master lines go wholly to the track's artist.  Lines that reach no artist (unknown
    edition, memberless bundle, unknown ISRC) drop out.  ``stored`` lines are cheap to read, so
    they are read twice, and only those of albums are shuffled.
    """
    album = (F.col("type") == "album") & (F.col("medium") != "master")
    target = F.when(album & F.col("bundle_number").isNotNull(), F.concat(F.lit("b\u0002"), F.col("bundle_number"))).when(
        album, F.concat(F.lit("v\u0002"), F.col("version_number"))
    )
    targets = allocation_targets(md)
    shared = income.where(album) if stored else income
    keyed = shared.withColumn("_tk", spread_key(target, *ROW_SALT))
    joined = keyed.join(targets, keyed["_tk"] == targets["_target"], "left")
    if stored:
        joined = joined.unionByName(income.where(~F.coalesce(album, F.lit(False))), allowMissingColumns=True)
    is_album = F.coalesce(album, F.lit(False))
    track = (F.col("type") != "album") & (F.col("medium") != "master") & F.col("isrc").isNotNull()
    master = (F.col("medium") == "master") & F.col("isrc").isNotNull()
    keep = (is_album & F.col("_target").isNotNull()) | F.coalesce(track, F.lit(False)) | F.coalesce(master, F.lit(False))
    split_net = F.when(
        F.col("_members").isNotNull(),
        F.round(F.col("label_net") / F.col("_members").cast("decimal(20,0)"), 18),
    ).otherwise(F.col("label_net")).cast(AMOUNT)
    return (
        joined.where(keep)
        .withColumns(
            {
                "version_number": F.when(is_album, F.col("_member")).otherwise(F.col("version_number")),
                "artist_name": F.when(is_album, F.col("_artist")).otherwise(F.col("track_artist")),
                "artist_net": F.when(is_album, (split_net * F.col("share")).cast(AMOUNT)).otherwise(F.col("label_net")),
                "transaction_type": F.lit("income"),
            }
        )
        .drop("_tk", "_target", "_member", "_artist", "_members")
    )


def allocate_expenses(expenses: DataFrame, md: MasterData, distinct: bool = True) -> DataFrame:
    """All of a period's expense lines per artist in one pass: release expenses shared by
    the release's artists (none for a release without tracks), the rest to their artist;
    identical lines counted once unless ``distinct`` is False."""
    shares = md.shares.select(F.col("catalog_number").alias("_cat"), F.col("artist_name").alias("_artist"), "share")
    keyed = expenses.withColumn("_ck", spread_key(F.col("catalog_number"), "statement", "date", "net", "description"))
    joined = keyed.join(shares, keyed["_ck"] == shares["_cat"], "left")
    on_release = F.col("catalog_number").isNotNull()
    out = joined.where(~on_release | F.col("_cat").isNotNull()).select(
        "period_no",
        F.when(on_release, F.col("_artist")).otherwise(F.col("artist_name")).alias("artist_name"),
        "catalog_number",
        "date",
        F.col("vendor").alias("customer"),
        "description",
        "item_type",
        "expense_type",
        F.when(on_release, F.col("net") * F.col("share")).otherwise(F.col("net")).cast(AMOUNT).alias("artist_net"),
        F.lit("expense").alias("transaction_type"),
    )
    return out.distinct() if distinct else out
