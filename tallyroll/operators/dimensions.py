"""Master data: artists, releases (catalogs), editions (versions), tracks, bundles, and the
links between them, loaded from the sheets a label keeps.

Sheets are dirty: repeated rows, literal ``NULL`` text, names in odd case, keys that are not
unique.  Loads are repeatable: loading the same sheet twice gives the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyroll.functions.money import SHARE
from tallyroll.functions.text import clean_artist_name, null_literal, sku_key
from tallyroll.operators.common import smallest_per_key


def register_artists(catalog_feed: DataFrame, track_feed: DataFrame) -> DataFrame:
    """Every cleaned, title-cased artist name of the catalog and track sheets, once."""
    names = catalog_feed.select(F.col("catalog_artist").alias("name")).unionByName(
        track_feed.select(F.col("track_artist").alias("name"))
    )
    return artist_names(names, "name")


def artist_names(sheet: DataFrame, column: str) -> DataFrame:
    """The cleaned, title-cased artist names in one column of a sheet, once; NULL is skipped."""
    return sheet.where(F.col(column).isNotNull()).select(clean_artist_name(F.col(column)).alias("artist_name")).distinct()


def append_new_artists(registered: DataFrame, candidates: DataFrame) -> DataFrame:
    """Names of ``candidates`` not yet registered, to be appended to the artist list."""
    return candidates.join(registered, "artist_name", "left_anti").distinct()


def load_catalogs(catalog_feed: DataFrame) -> DataFrame:
    """Releases with their cleaned artist; rows without an artist are dropped."""
    return (
        catalog_feed.where(F.col("catalog_artist").isNotNull())
        .select(
            "catalog_number",
            "catalog_name",
            clean_artist_name(F.col("catalog_artist")).alias("artist_name"),
        )
        .distinct()
    )


def catalog_per_number(catalogs: DataFrame) -> DataFrame:
    """One release row per catalog number (the smallest name, then artist, on duplicates),
    used wherever a number is looked up so that a duplicated number never multiplies rows."""
    return smallest_per_key(catalogs, ["catalog_number"], ["catalog_name", "artist_name"])


def load_versions(version_feed: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Sellable editions: literal ``NULL`` read as missing, unknown catalogs dropped, one row
    per SKU (smallest UPC as text, then name, then format; NULL last).  UPCs stay text."""
    cleaned = version_feed.select(
        *[null_literal(F.col(c)).alias(c) for c in version_feed.columns]
    )
    known = cleaned.join(catalogs.select("catalog_number").distinct(), "catalog_number", "left_semi")
    return smallest_per_key(
        known, ["version_number"], ["upc", "version_name", "format"]
    ).select("version_number", "version_name", "upc", "format", "catalog_number")


def load_tracks(track_feed: DataFrame) -> DataFrame:
    """Recordings distinct on ISRC, name, number and cleaned artist.  Never deduplicated by
    ISRC alone: one ISRC may be several tracks."""
    return track_feed.select(
        "isrc",
        "track_name",
        "track_number",
        clean_artist_name(F.col("track_artist")).alias("artist_name"),
    ).distinct()


TRACK_KEY = ["isrc", "track_name", "track_number", "artist_name"]


def link_tracks(track_feed: DataFrame, catalogs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Track-to-release links: each track of an ISRC is linked to every known catalog that
    lists that ISRC.  Tracks of unknown catalogs stay unlinked."""
    listed = (
        track_feed.where(F.col("isrc").isNotNull())
        .select("isrc", "catalog_number")
        .distinct()
        .join(catalogs.select("catalog_number").distinct(), "catalog_number", "left_semi")
    )
    return (
        tracks.where(F.col("isrc").isNotNull())
        .join(listed, "isrc")
        .select(*TRACK_KEY, "catalog_number")
        .distinct()
    )


def load_bundles(bundle_feed: DataFrame) -> DataFrame:
    """Bundles, distinct on number, name and UPC (NULLs compared as equal)."""
    return bundle_feed.select("bundle_number", "bundle_name", "upc").distinct()


def link_bundles(bundle_feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Bundle members by exact SKU, with the member count that divides a bundle sale.
    Unknown and repeated members drop out."""
    members = (
        bundle_feed.select("bundle_number", "version_number")
        .distinct()
        .join(versions.select("version_number"), "version_number", "left_semi")
    )
    counts = members.groupBy("bundle_number").agg(F.count(F.lit(1)).alias("member_count"))
    return members.join(counts, "bundle_number").select("bundle_number", "version_number", "member_count")


def artist_shares(track_links: DataFrame) -> DataFrame:
    """Each contributing artist's share of a release: their track links over all its links,
    rounded half away from zero to four places.  A NULL artist is a group of its own."""
    per_artist = track_links.groupBy("catalog_number", "artist_name").agg(
        F.count(F.lit(1)).alias("artist_links")
    )
    per_catalog = per_artist.groupBy("catalog_number").agg(F.sum("artist_links").alias("all_links"))
    ratio = F.col("artist_links").cast("decimal(20,0)") / F.col("all_links").cast("decimal(20,0)")
    return per_artist.join(per_catalog, "catalog_number").select(
        "catalog_number", "artist_name", F.round(ratio, 4).cast(SHARE).alias("share")
    )


def key_violations(
    catalogs: DataFrame, versions: DataFrame, bundles: DataFrame, fee_settings: DataFrame
) -> DataFrame:
    """Breaches of the declared unique keys, which Parquet does not enforce: one row per
    (check, value) occurring more than once, with its number of rows."""

    def dupes(df: DataFrame, column: str, check: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast(StringType()).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(check).alias("check"), "key_value", "rows")
        )

    parts = [
        dupes(catalogs, "catalog_number", "catalog_number"),
        dupes(catalogs, "catalog_name", "catalog_name"),
        dupes(versions, "upc", "version_upc"),
        dupes(bundles, "bundle_number", "bundle_number"),
        dupes(bundles, "upc", "bundle_upc"),
        dupes(fee_settings, "distributor_name", "distributor_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def versions_by_sku_key(versions: DataFrame) -> DataFrame:
    """Loose SKU key -> UPC of the smallest matching SKU (the UPC may be NULL)."""
    keyed = versions.select(sku_key(F.col("version_number")).alias("sku_key"), "version_number", "upc")
    return smallest_per_key(keyed, ["sku_key"], ["version_number"]).select(
        "sku_key", F.col("upc").alias("version_upc"), F.lit(True).alias("version_hit")
    )


def bundles_by_sku_key(bundles: DataFrame) -> DataFrame:
    """Loose bundle-number key -> UPC of the smallest matching bundle number."""
    keyed = bundles.select(sku_key(F.col("bundle_number")).alias("sku_key"), "bundle_number", "upc")
    return smallest_per_key(keyed, ["sku_key"], ["bundle_number", "upc"]).select(
        "sku_key", F.col("upc").alias("bundle_upc"), F.lit(True).alias("bundle_hit")
    )


def version_per_upc(versions: DataFrame) -> DataFrame:
    """UPC -> the smallest SKU carrying it."""
    return smallest_per_key(
        versions.where(F.col("upc").isNotNull()).select("upc", "version_number"), ["upc"], ["version_number"]
    )


def bundle_per_upc(bundles: DataFrame) -> DataFrame:
    """UPC -> the smallest bundle number carrying it."""
    return smallest_per_key(
        bundles.where(F.col("upc").isNotNull()).select("upc", "bundle_number"), ["upc"], ["bundle_number"]
    )


def track_per_isrc(tracks: DataFrame) -> DataFrame:
    """ISRC -> its track with the smallest (artist, name, number): a deterministic pick where
    one ISRC names several tracks."""
    return smallest_per_key(
        tracks.where(F.col("isrc").isNotNull()),
        ["isrc"],
        ["artist_name", "track_name", "track_number"],
    )


def track_name_per_isrc_artist(tracks: DataFrame) -> DataFrame:
    """(ISRC, artist) -> the track name reports show (smallest name, then number)."""
    return smallest_per_key(
        tracks.where(F.col("isrc").isNotNull()).select("isrc", "artist_name", "track_name", "track_number"),
        ["isrc", "artist_name"],
        ["track_name", "track_number"],
        nulls_last=True,
    ).select("isrc", "artist_name", "track_name")


class MasterData:
    """The loaded master data of one set of sheets, each table built lazily once."""

    def __init__(
        self,
        catalog_feed: DataFrame,
        version_feed: DataFrame,
        track_feed: DataFrame,
        bundle_feed: DataFrame,
        materialize=None,
    ):
        self.catalog_feed = catalog_feed
        self.version_feed = version_feed
        self.track_feed = track_feed
        self.bundle_feed = bundle_feed
        # Optional DataFrame -> DataFrame applied to each loaded table when first built,
        # e.g. a checkpoint, so a job that uses a table many times computes it once.
        self._materialize = materialize or (lambda df: df)

    @classmethod
    def from_feeds(cls, feeds, materialize=None) -> "MasterData":
        return cls(feeds.catalog_feed, feeds.version_feed, feeds.track_feed, feeds.bundle_feed, materialize)

    @classmethod
    def of_tables(cls, **tables: DataFrame) -> "MasterData":
        """Master data whose loaded tables are given (for example, read back from storage);
        tables not given are derived from the given ones."""
        md = cls(None, None, None, None)
        md.__dict__.update(tables)
        return md

    TABLES = ("artists", "catalogs", "versions", "tracks", "track_links", "bundles", "bundle_links")

    @cached_property
    def artists(self) -> DataFrame:
        return self._materialize(register_artists(self.catalog_feed, self.track_feed))

    @cached_property
    def catalogs(self) -> DataFrame:
        return self._materialize(load_catalogs(self.catalog_feed))

    @cached_property
    def catalog_per_number(self) -> DataFrame:
        return self._materialize(catalog_per_number(self.catalogs))

    @cached_property
    def versions(self) -> DataFrame:
        return self._materialize(load_versions(self.version_feed, self.catalogs))

    @cached_property
    def tracks(self) -> DataFrame:
        return self._materialize(load_tracks(self.track_feed))

    @cached_property
    def track_links(self) -> DataFrame:
        return self._materialize(link_tracks(self.track_feed, self.catalogs, self.tracks))

    @cached_property
    def bundles(self) -> DataFrame:
        return self._materialize(load_bundles(self.bundle_feed))

    @cached_property
    def bundle_links(self) -> DataFrame:
        return self._materialize(link_bundles(self.bundle_feed, self.versions))

    @cached_property
    def shares(self) -> DataFrame:
        return self._materialize(artist_shares(self.track_links))
