"""Normalising each distributor's sales layout to the canonical staged row.

Every normaliser takes the raw rows of one layout (snake_case source headers, as the feed
tables and ``read_sales_csv`` give them) and returns the canonical columns of
``STAGED_SALES`` plus ``date_text``, the date as the file wrote it.  ``staged_rows`` keeps
rows whose date parsed (or was absent) and ``quarantined_rows`` the rest, so a malformed date
is reported instead of being posted undated.

All work is row-local except the web store's refund netting, which needs per-transaction and
per-file aggregates; those are pre-aggregated (map-side partial aggregation) and joined back,
never a window over a whole transaction, so one huge transaction cannot pin a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.dates import parse_date
from tallyroll.functions.text import no_spaces
from tallyroll.sources.schemas import STAGED_SALES, STAGED_SALES_COLUMNS

# Distributors in their fixed order; the position is the distributor id of the ledger.
DISTRIBUTORS = ["bandcamp", "shopify", "sdphysical", "sddigital", "quickbooks", "sds", "master"]


def _null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


LINE_ID = "line_id"


def with_line_ids(raw: DataFrame) -> DataFrame:
    """Give every row read from files a stable id: a hash of its file's path and its row
    index in that file.  Deterministic (a recomputed task gives the same ids) and unique,
    so user corrections can name single rows, including one of several identical rows."""
    return raw.withColumn(
        LINE_ID,
        F.concat_ws("#", F.hex(F.xxhash64(F.col("_metadata.file_path"))), F.col("_metadata.row_index").cast("string")),
    )


def _canonical(df: DataFrame, date_text: Column, **cols: Column) -> DataFrame:
    """Project ``df`` to the canonical columns; the ones not given are NULL."""
    out = []
    for field in STAGED_SALES.fields:
        value = cols.get(field.name)
        out.append((value if value is not None else _null()).cast(field.dataType).alias(field.name))
    out.append(date_text.cast("string").alias("date_text"))
    if LINE_ID in df.columns:
        out.append(F.col(LINE_ID))
    return df.select(*out)


def _not_equal(col: Column, *values: str) -> Column:
    """Row filter that drops the given values and keeps NULL."""
    cond = F.lit(True)
    for v in values:
        cond = cond & ~col.eqNullSafe(v)
    return cond


def normalize_digital(raw: DataFrame) -> DataFrame:
    """Digital distributor statement lines (streams and downloads).

    The UPC loses every ``SCDD`` prefix plus the character after it; a line with a product id
    (its ISRC) is a track sale, otherwise an album sale.
    """
    return _canonical(
        raw,
        F.col("date_paid_last"),
        distributor=F.lit("sddigital"),
        statement=F.col("source_file"),
        date=parse_date(F.col("date_paid_last"), "M/d/yyyy"),
        order_id=F.col("internal_invoice_number"),
        upc_id=F.regexp_replace("upc", "SCDD.", ""),
        isrc_id=F.col("product_id"),
        track_name=F.col("product_title"),
        quantity=F.col("quantity"),
        amount=F.col("label_net_total"),
        customer=F.col("customer"),
        country=F.col("country_code"),
        description=F.col("title_description"),
        type=F.when(F.col("product_id").isNotNull(), "track").otherwise("album"),
        medium=F.lit("digital"),
    )


def store_refund_marks(raw: DataFrame) -> DataFrame:
    """Per (file, transaction) with refund rows: the refunded revenue share and whether the
    transaction is the file's first third-party refund (share 0, smallest id as text).

    Only refund rows are aggregated, and partial aggregation collapses them per map task
    before the shuffle.
    """
    refunds = (
        raw.where(F.col("item_type") == "refund")
        .groupBy("source_file", "bandcamp_transaction_id")
        .agg(F.sum(F.coalesce("assessed_revenue_share", F.lit(0))).alias("refund_share"))
    )
    first_zero = (
        refunds.where(F.col("refund_share") == 0)
        .groupBy("source_file")
        .agg(F.min("bandcamp_transaction_id").alias("first_zero_refund"))
    )
    return refunds.join(first_zero, "source_file", "left").select(
        "source_file",
        "bandcamp_transaction_id",
        "refund_share",
        (F.col("bandcamp_transaction_id") == F.col("first_zero_refund")).alias("zero_refund"),
    )


def recomputed_net() -> Column:
    """A reversal's or refunded sale's net: sub total less revenue share and transaction fee,
    a missing deduction counting as 0."""
    return (
        F.col("sub_total")
        - F.coalesce("assessed_revenue_share", F.lit(0))
        - F.coalesce("transaction_fee", F.lit(0))
    )


def normalize_store(raw: DataFrame) -> DataFrame:
    """Web-store export: several rows per transaction, with refunds and reversals.

    Payout and adjustment rows are dropped.  A transaction whose refund rows carry revenue
    share is netted line by line; the file's first transaction refunded by a third party
    (revenue share 0) is zeroed; reversals are netted; other lines keep the export's net.
    """
    kept = raw.where(_not_equal(F.col("item_type"), "payout", "adjustment"))
    marks = store_refund_marks(raw)
    rows = kept.join(marks, ["source_file", "bandcamp_transaction_id"], "left")
    has_refund = F.col("refund_share").isNotNull()
    amount = (
        F.when(has_refund & F.coalesce(F.col("zero_refund"), F.lit(False)), F.lit(0))
        .when(has_refund & (F.col("refund_share") != 0), recomputed_net())
        .when(F.col("item_type") == "reversal", recomputed_net())
        .otherwise(F.col("net_amount"))
    )
    item = F.col("item_type")
    medium = (
        F.when(item.isin("album", "track"), "digital")
        .when(item == "package", "physical")
        .otherwise(item)
    )
    return _canonical(
        rows,
        F.col("date"),
        distributor=F.lit("bandcamp"),
        statement=F.col("source_file"),
        date=parse_date(F.substring_index("date", " ", 1), "M/d/yy"),
        order_id=F.col("bandcamp_transaction_id"),
        upc_id=F.when(medium == "physical", F.lit("")).otherwise(no_spaces(F.col("upc"))),
        isrc_id=F.col("isrc"),
        version_number=F.col("sku"),
        catalog_id=no_spaces(F.col("catalog_number")),
        album_name=F.col("item_name"),
        track_name=F.col("item_name"),
        quantity=F.col("quantity"),
        amount=amount,
        city=F.col("city"),
        region=F.col("region_state"),
        country=F.col("country_code"),
        type=F.when(item == "track", "track").otherwise("album"),
        medium=medium,
        description=F.col("package"),
    )


def normalize_shop(raw: DataFrame) -> DataFrame:
    """Shop order export: shipping lines dropped, the shop-local day kept (the first ten
    characters of the timestamp, never shifted to another zone)."""
    kept = raw.where(_not_equal(F.col("transaction_type"), "shipping"))
    return _canonical(
        kept,
        F.col("date"),
        distributor=F.lit("shopify"),
        statement=F.col("source_file"),
        date=parse_date(F.substring("date", 1, 10), "yyyy-MM-dd"),
        order_id=F.col("order_id").cast("string"),
        version_number=F.col("variant_sku"),
        album_name=F.col("product"),
        quantity=F.col("net_quantity"),
        amount=F.col("total_sales"),
        city=F.col("shipping_city"),
        region=F.col("shipping_region"),
        country=F.col("shipping_country"),
        description=F.col("variant"),
        type=F.lit("album"),
        medium=F.lit("physical"),
    )


def normalize_physical(raw: DataFrame) -> DataFrame:
    """Physical distributor statement lines.  A label credit (artist containing ``Label
    Credit``) has no catalog number; its SKU is the description's first word."""
    credit = F.coalesce(F.col("artist").contains("Label Credit"), F.lit(False))
    return _canonical(
        raw,
        F.col("date_paid_last"),
        distributor=F.lit("sdphysical"),
        statement=F.col("source_file"),
        date=parse_date(F.col("date_paid_last"), "M/d/yyyy"),
        order_id=F.col("internal_invoice_number"),
        upc_id=F.col("upc"),
        version_number=F.when(credit, F.split_part("title_description", F.lit(" "), F.lit(1)))
        .otherwise(F.col("catalog_number")),
        artist_name=F.col("artist"),
        quantity=F.col("signed_quantity"),
        amount=F.col("label_net_total"),
        customer=F.col("customer"),
        country=F.col("country_code"),
        description=F.col("title_description"),
        type=F.lit("album"),
        medium=F.lit("physical"),
    )


def normalize_master(raw: DataFrame) -> DataFrame:
    """Master licences: income for the use of a recording, a track sale of medium master."""
    return _canonical(
        raw,
        F.col("date"),
        distributor=F.lit("master"),
        statement=F.col("source_file"),
        date=parse_date(F.col("date"), "yyyy-MM-dd"),
        order_id=F.col("order_id"),
        isrc_id=F.col("isrc_id"),
        quantity=F.col("quantity"),
        amount=F.col("amount"),
        customer=F.col("customer"),
        notes=F.col("notes"),
        type=F.lit("track"),
        medium=F.lit("master"),
    )


def normalize_sds(raw: DataFrame) -> DataFrame:
    """Second digital distributor's monthly layout.

    Columns: source_file, period, retailer, territory, product_catalog, upc_ean, isrc, album,
    song, asset_type, sales_description, quantity_net and usd_after_fees (or
    amount_after_fees).  The ``Totals`` row is dropped.  ``period`` codes the month in
    characters 2-3 and the two-digit year in 5-6; the line is dated the 1st of that month.
    The SKU is the catalog number without spaces plus ``digi``.
    """
    kept = raw.where(_not_equal(F.col("period"), "Totals"))
    amount_col = "usd_after_fees" if "usd_after_fees" in raw.columns else "amount_after_fees"
    period = F.col("period")
    coded = F.concat(F.lit("20"), F.substring(period, 5, 2), F.lit("-"), F.substring(period, 2, 2), F.lit("-01"))
    return _canonical(
        kept,
        period,
        distributor=F.lit("sds"),
        statement=F.col("source_file"),
        date=parse_date(coded, "yyyy-MM-dd"),
        upc_id=F.col("upc_ean"),
        isrc_id=F.col("isrc"),
        version_number=F.concat(no_spaces(F.col("product_catalog")), F.lit("digi")),
        album_name=F.col("album"),
        track_name=F.col("song"),
        quantity=F.col("quantity_net"),
        amount=F.col(amount_col),
        customer=F.col("retailer"),
        country=F.col("territory"),
        description=F.col("sales_description"),
        type=F.when(F.col("isrc").isNull(), "album").otherwise(F.lower("asset_type")),
        medium=F.lit("digital"),
    )


def normalize_bookkeeping(raw: DataFrame) -> DataFrame:
    """Sales exported from the bookkeeping system, already under canonical column names (any
    subset, ``date`` as ISO text or a date).  Every line is a physical album sale."""
    present = set(raw.columns)
    cols = {
        name: F.col(name)
        for name in STAGED_SALES_COLUMNS
        if name in present and name not in ("distributor", "statement", "date", "type", "medium")
    }
    date_text = F.col("date").cast("string") if "date" in present else _null()
    return _canonical(
        raw,
        date_text,
        distributor=F.lit("quickbooks"),
        statement=F.col("source_file"),
        date=parse_date(date_text, "yyyy-MM-dd"),
        type=F.lit("album"),
        medium=F.lit("physical"),
        **cols,
    )


# Source layout name -> (feed table holding that layout, normaliser).
SALES_LAYOUTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "sddigital": ("dist_digital", normalize_digital),
    "bandcamp": ("store_sales", normalize_store),
    "shopify": ("shop_sales", normalize_shop),
    "sdphysical": ("dist_physical", normalize_physical),
    "master": ("master_licences", normalize_master),
}


def is_readable() -> Column:
    """Whether the date of a normalised row parsed or was absent."""
    return F.col("date_text").isNull() | F.col("date").isNotNull()


def staged_rows(normalized: DataFrame) -> DataFrame:
    """Rows whose date parsed or was absent, in canonical columns."""
    keep = STAGED_SALES_COLUMNS + ([LINE_ID] if LINE_ID in normalized.columns else [])
    return normalized.where(is_readable()).select(*keep)


QUARANTINE_COLUMNS = ["distributor", "statement", "date_text", "order_id", "amount"]


def quarantined_rows(normalized: DataFrame) -> DataFrame:
    """Rows whose date text did not parse: kept aside and reported, never staged."""
    return normalized.where(~is_readable()).select(*QUARANTINE_COLUMNS)
