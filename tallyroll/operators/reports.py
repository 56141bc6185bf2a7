"""Reports over a statement's detail and over posted imports, for all artists at once.

Each report is one grouped aggregate (or a filter) keyed by artist or import; a single
artist's or import's report is the same DataFrame filtered, which Catalyst pushes down.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.money import AMOUNT, WIDE_SUM, as_cents
from tallyroll.operators.common import left_lookup, null_safe_on, spread_key
from tallyroll.operators.dimensions import TRACK_KEY, MasterData, track_name_per_isrc_artist
from tallyroll.operators.matching import ROW_SALT

def _income() -> F.Column:
    return F.col("transaction_type") == "income"


def _expense() -> F.Column:
    return F.col("transaction_type") == "expense"


def _quantity_sum() -> F.Column:
    """Sum of quantities, NULL when every quantity is NULL."""
    return F.sum(F.col("quantity").cast("bigint")).alias("quantity")


def edition_names(md: MasterData) -> DataFrame:
    """SKU -> format, catalog number and release name (one release row per number)."""
    return md.versions.select("version_number", "format", "catalog_number").join(
        md.catalog_per_number.select("catalog_number", "catalog_name"), "catalog_number", "left"
    )


def with_track_names(lines: DataFrame, md: MasterData, artist_col: str = "artist_name") -> DataFrame:
    """Add ``track_name``: the name of the track with the line's ISRC and artist."""
    names = track_name_per_isrc_artist(md.tracks).select(
        F.col("isrc").alias("_tn_isrc"), F.col("artist_name").alias("_tn_artist"), "track_name"
    )
    keyed = lines.withColumn("_tn_key", spread_key(F.col("isrc"), *[c for c in ROW_SALT if c in lines.columns] or ["artist_net"]))
    joined = keyed.join(
        names,
        (keyed["_tn_key"] == names["_tn_isrc"]) & keyed[artist_col].eqNullSafe(names["_tn_artist"]),
        "left",
    )
    return joined.drop("_tn_key", "_tn_isrc", "_tn_artist")


def artist_income_by_catalog(detail: DataFrame, md: MasterData) -> DataFrame:
    """Per artist and release name: digital, physical, master and combined income.

    A line reaches releases by its edition and, through its ISRC, by every release linking a
    track of that ISRC and artist; both ways count.  Each figure is rounded on its own.
    """
    income = detail.where(_income())
    by_version = income.where(F.col("version_number").isNotNull()).join(
        edition_names(md).select("version_number", "catalog_name"), "version_number"
    ).select("artist_name", "catalog_name", "medium", "artist_net")
    linked = (
        md.track_links.select("isrc", "artist_name", "catalog_number")
        .distinct()
        .join(md.catalog_per_number.select("catalog_number", "catalog_name"), "catalog_number")
        .select(F.col("isrc").alias("_l_isrc"), F.col("artist_name").alias("_l_artist"), "catalog_name")
    )
    with_isrc = income.where(F.col("isrc").isNotNull())
    by_track = with_isrc.join(
        linked,
        (with_isrc["isrc"] == linked["_l_isrc"]) & with_isrc["artist_name"].eqNullSafe(linked["_l_artist"]),
    ).select("artist_name", "catalog_name", "medium", "artist_net")
    reached = by_version.unionByName(by_track)

    def medium_sum(m: str) -> F.Column:
        return as_cents(F.coalesce(F.sum(F.when(F.col("medium") == m, F.col("artist_net"))), F.lit(0))).alias(m)

    return reached.groupBy("artist_name", "catalog_name").agg(
        medium_sum("digital"),
        medium_sum("physical"),
        medium_sum("master"),
        as_cents(F.coalesce(F.sum("artist_net"), F.lit(0))).alias("combined"),
    )


def artist_album_sales(detail: DataFrame, md: MasterData) -> DataFrame:
    """Per artist: income of each edition with its release name and format."""
    rows = detail.where(_income() & F.col("version_number").isNotNull()).join(
        edition_names(md).select("version_number", "catalog_name", "format"), "version_number", "left"
    )
    return rows.groupBy("artist_name", "catalog_name", "version_number", "format").agg(
        as_cents(F.sum("artist_net")).alias("net"), _quantity_sum()
    )


def artist_track_sales(detail: DataFrame, md: MasterData) -> DataFrame:
    """Per artist: single-track income by track name (namesakes merge)."""
    rows = detail.where(_income() & F.col("isrc").isNotNull() & F.coalesce(F.col("medium") != "master", F.lit(True)))
    named = with_track_names(rows, md)
    return named.groupBy("artist_name", "track_name").agg(as_cents(F.sum("artist_net")).alias("net"), _quantity_sum())


def artist_master_sales(detail: DataFrame, md: MasterData) -> DataFrame:
    """Per artist: every master licence line with track name, notes and rounded net."""
    rows = detail.where(_income() & (F.col("medium") == "master"))
    return with_track_names(rows, md).select(
        "artist_name", "track_name", "notes", as_cents(F.col("artist_net")).alias("net")
    )


def _expense_lines(detail: DataFrame, kind: str) -> DataFrame:
    return detail.where(_expense() & (F.col("expense_type") == kind)).select(
        "artist_name", "date", "item_type", F.col("customer").alias("vendor"), "description",
        as_cents(F.col("artist_net")).alias("amount"),
    )


def artist_recoupable_lines(detail: DataFrame) -> DataFrame:
    """Per artist: every recoupable expense line; list them by date, NULL last."""
    return _expense_lines(detail, "recoupable")


def artist_advance_lines(detail: DataFrame) -> DataFrame:
    """Per artist: every advance line."""
    return _expense_lines(detail, "advance")


def statement_versions(detail: DataFrame, md: MasterData) -> DataFrame:
    """Distinct editions that earned income, with format and release name."""
    skus = detail.where(_income() & F.col("version_number").isNotNull()).select("version_number").distinct()
    return skus.join(edition_names(md).select("version_number", "format", "catalog_name"), "version_number", "left")


def export_lines(detail: DataFrame, md: MasterData) -> DataFrame:
    """Each artist's income lines in the 14 export columns, net unrounded."""
    rows = detail.where(_income() & F.col("artist_name").isNotNull() & F.col("distributor").isNotNull())
    rows = rows.join(
        edition_names(md).select("version_number", "catalog_number", "catalog_name").withColumnRenamed("catalog_number", "_cat"),
        "version_number",
        "left",
    )
    named = with_track_names(rows, md)
    return named.select(
        "artist_name", "date", "distributor", F.col("_cat").alias("catalog_number"), "catalog_name",
        "version_number", "track_name", "quantity", F.col("artist_net").alias("net"), "customer",
        "city", "region", "country", "type", "medium",
    )


# Import reports ---------------------------------------------------------------------------

def import_sales_by_version(ledger: DataFrame) -> DataFrame:
    rows = ledger.where(F.col("version_number").isNotNull() & F.col("medium").isin("physical", "digital"))
    return rows.groupBy("distributor", "statement", "medium", "version_number").agg(
        F.sum("amount").cast(WIDE_SUM).alias("amount"), _quantity_sum()
    )


def import_sales_by_track(ledger: DataFrame, md: MasterData) -> DataFrame:
    rows = ledger.where(F.col("isrc").isNotNull())
    named = with_track_names(rows, md, artist_col="track_artist")
    return named.groupBy("distributor", "statement", "track_name").agg(
        F.sum("amount").cast(WIDE_SUM).alias("amount"), _quantity_sum()
    )


def import_sales_by_bundle(ledger: DataFrame) -> DataFrame:
    rows = ledger.where(F.col("bundle_number").isNotNull())
    return rows.groupBy("distributor", "statement", "bundle_number").agg(
        F.sum("amount").cast(WIDE_SUM).alias("amount"), _quantity_sum()
    )


def import_totals(ledger: DataFrame) -> DataFrame:
    """Per import: line count and rounded totals of amount, fee and net."""
    return ledger.groupBy("distributor", "statement").agg(
        F.count(F.lit(1)).alias("rows"),
        as_cents(F.sum("amount")).alias("amount"),
        as_cents(F.sum("label_fee")).alias("label_fee"),
        as_cents(F.sum("label_net")).alias("label_net"),
    )


def reconcile_income(posted: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per distributor and medium: posted income against what reaches artists.

    ``allocated`` are the artists' shares of the ``posted`` lines.  ``unpaid`` may be negative,
    as when a release is listed under two artists.
    """
    by = ["distributor", "medium"]
    sides = posted.select(*by, F.lit(1).alias("_line"), F.col("label_net").alias("_posted"), F.lit(None).cast("decimal(30,18)").alias("_paid"))
    shares = allocated.where(F.col("artist_name").isNotNull()).select(
        *by, F.lit(0).alias("_line"), F.lit(None).cast("decimal(30,18)").alias("_posted"), F.col("artist_net").alias("_paid")
    )
    total = lambda c: as_cents(F.coalesce(F.sum(c), F.lit(0)))
    return (
        sides.unionByName(shares)
        .groupBy(*by)
        .agg(F.sum("_line").alias("lines"), total("_posted").alias("posted"), total("_paid").alias("allocated"))
        .withColumn("unpaid", (F.col("posted") - F.col("allocated")).cast("decimal(18,2)"))
    )


def income_rollup(ledger: DataFrame) -> DataFrame:
    """Posted income by month, distributor, medium and country, with subtotals.

    ``level`` counts the columns in use, from 0 (everything) to 4; it tells a subtotal's NULL
    from a missing value.  Amounts are rounded after summing.  The ledger is summed once, at the
    finest level, and the subtotals are taken from those sums.
    """
    by = ["month", "distributor", "medium", "country"]
    sums = ["quantity", "amount", "label_net"]
    finest = (
        ledger.withColumn("month", F.trunc("date", "month"))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in sums])
    )
    return (
        finest.rollup(*by)
        .agg((F.lit(4) - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in sums])
        .select("level", *by, "lines", "quantity", as_cents(F.col("amount")).alias("amount"), as_cents(F.col("label_net")).alias("label_net"))
    )


def import_income_lines(ledger: DataFrame, distributor: str, statement: str) -> DataFrame:
    """The posted lines of one import; on a ledger partitioned by import this reads only
    that import's partition."""
    return ledger.where((F.col("distributor") == distributor) & (F.col("statement") == statement)).select(
        "distributor", "statement", "date", "order_id", "upc", "isrc", "version_number", "quantity",
        "amount", "label_fee", "label_net", "medium", "type",
    )


def import_expense_lines(expense_ledger: DataFrame, md: MasterData, statement: str) -> DataFrame:
    """The posted lines of one expense file with release names and the file's line count."""
    rows = expense_ledger.where(F.col("statement") == statement)
    named = rows.join(md.catalog_per_number.select("catalog_number", "catalog_name"), "catalog_number", "left")
    counts = rows.groupBy("statement").agg(F.count(F.lit(1)).alias("rows"))
    return named.join(counts, "statement").select(
        "statement", "date", "artist_name", "catalog_number", "catalog_name", "vendor",
        "expense_type", "description", "net", "item_type", "rows",
    )


def _import_struct() -> F.Column:
    return F.struct("statement", "start_date", "end_date")


def imports_by_distributor(registry: DataFrame, distributors: DataFrame) -> DataFrame:
    """Income imports nested under every known distributor (empty list when none).

    The list per distributor holds one small entry per file; it grows with the number of
    files, not with their rows.
    """
    income = registry.where(F.col("kind") == "income").groupBy(F.col("source").alias("distributor")).agg(
        F.sort_array(F.collect_list(_import_struct())).alias("imports")
    )
    empty = F.array().cast("array<struct<statement:string,start_date:date,end_date:date>>")
    return distributors.select("distributor").join(income, "distributor", "left").select(
        "distributor", F.coalesce("imports", empty).alias("imports")
    )


def expense_imports_by_year(registry: DataFrame) -> DataFrame:
    """Expense imports nested under the year of their first date."""
    return (
        registry.where(F.col("kind") == "expense")
        .groupBy(F.year("start_date").alias("year"))
        .agg(F.sort_array(F.collect_list(_import_struct())).alias("imports"))
    )


def artist_catalogs(md: MasterData, artist_name: str) -> DataFrame:
    """One artist's releases with their editions, and their tracks on no such release."""
    releases = md.catalogs.where(F.col("artist_name") == artist_name)
    with_versions = releases.join(
        md.versions.select("catalog_number", "version_number", "format"), "catalog_number", "left"
    ).select(
        "artist_name", "catalog_number", "catalog_name", "version_number", "format",
        F.lit(None).cast("string").alias("isrc"), F.lit(None).cast("string").alias("track_name"),
    )
    own_links = md.track_links.join(releases.select("catalog_number").distinct(), "catalog_number", "left_semi")
    mine = md.tracks.where(F.col("artist_name") == artist_name)
    linked = own_links.select(*TRACK_KEY).distinct()
    loose = (
        mine.join(linked, null_safe_on(mine, linked, TRACK_KEY), "left_anti")
        .select(
            "artist_name", F.lit(None).cast("string").alias("catalog_number"),
            F.lit(None).cast("string").alias("catalog_name"), F.lit(None).cast("string").alias("version_number"),
            F.lit(None).cast("string").alias("format"), "isrc", "track_name",
        )
    )
    return with_versions.unionByName(loose)


def find_products(md: MasterData, codes: DataFrame | None = None) -> DataFrame:
    """Every edition, bundle and recording by each code it carries (SKU, UPC, ISRC or bundle number),
    with the releases it belongs to.  ``codes`` (code) limits the search; codes compare exactly.
    Items that share a code each have a row."""
    def items(rows: DataFrame, kind: str, name: str, catalogs: Column, **columns: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.col(c).alias("code"), F.lit(t).alias("code_type")) for t, c in columns.items()])
        return rows.select(F.explode(pairs).alias("c"), F.lit(kind).alias("kind"), F.col(name).alias("name"), catalogs.alias("catalogs")).select(
            "c.code", "c.code_type", "kind", "name", "catalogs"
        ).where(F.col("code").isNotNull())

    none = F.array().cast("array<string>")
    held = F.coalesce("_catalogs", none)
    in_bundles = md.bundle_links.join(md.versions.select("version_number", "catalog_number"), "version_number")
    releases = in_bundles.groupBy("bundle_number").agg(F.sort_array(F.collect_set("catalog_number")).alias("_catalogs"))
    links = md.track_links.groupBy(*[F.col(c).alias(f"_{c}") for c in TRACK_KEY]).agg(F.sort_array(F.collect_set("catalog_number")).alias("_catalogs"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRACK_KEY])
    tracks = md.tracks.join(links, same, "left")
    found = (
        items(md.versions, "version", "version_name", F.array("catalog_number"), sku="version_number", upc="upc")
        .unionByName(items(md.bundles.join(releases, "bundle_number", "left"), "bundle", "bundle_name", held, bundle="bundle_number", upc="upc"))
        .unionByName(items(tracks, "track", "track_name", held, isrc="isrc"))
    )
    return found if codes is None else found.join(codes.select("code").distinct(), "code", "left_semi").select(*found.columns)


def release_break_even(income: DataFrame, expenses: DataFrame, md: MasterData) -> DataFrame:
    """Per release: income, recoupable costs, where it stands, and since when its income has covered
    its costs without a break.

    ``income`` are dated lines whose bundles are split.  Money is summed per release and day first,
    so the running total of a release goes over days, however many lines a hit has.
    """
    zero = F.lit(0).cast(AMOUNT)
    owners = md.versions.select(F.col("version_number").alias("_sku"), "catalog_number")
    earned = left_lookup(income, owners, F.col("version_number"), "_sku", ROW_SALT).where(F.col("catalog_number").isNotNull())
    spent = expenses.where((F.col("expense_type") == "recoupable") & F.col("date").isNotNull() & F.col("catalog_number").isNotNull())
    booked = earned.select("catalog_number", "date", F.coalesce("label_net", zero).alias("income"), zero.alias("cost")).unionByName(
        spent.select("catalog_number", "date", zero.alias("income"), F.coalesce(F.col("net").cast(AMOUNT), zero).alias("cost"))
    )
    days = booked.groupBy("catalog_number", "date").agg(F.sum("income").cast(AMOUNT).alias("income"), F.sum("cost").cast(AMOUNT).alias("cost"))
    days = days.join(md.catalogs.select("catalog_number").distinct(), "catalog_number", "left_semi")
    by_day = Window.partitionBy("catalog_number").orderBy("date")
    standing = days.withColumns({
        "_standing": F.sum(F.col("income") - F.col("cost")).over(by_day), "_next": F.lead("date").over(by_day),
    })
    below = F.when(F.col("_standing") < 0, F.col("date"))
    return standing.groupBy("catalog_number").agg(
        as_cents(F.sum("income")).alias("income"), as_cents(F.sum("cost")).alias("costs"),
        as_cents(F.sum(F.col("income") - F.col("cost"))).alias("standing"),
        # The day after the last one below zero; the first day if there is none.
        F.when(F.max(below).isNull(), F.min("date")).otherwise(F.max_by("_next", below)).alias("covered_since"),
    )
