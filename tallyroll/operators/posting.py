"""Posting staged lines to the ledgers, the import registry, and retracting imports.

Posting never drops a line: unmatched lines are posted too and simply reach no artist later.
An import is identified by its source (the distributor, or ``expense``) and file name, so
posting a file again replaces it instead of counting it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.common import left_lookup
from tallyroll.operators.dimensions import MasterData, bundle_per_upc, track_per_isrc, version_per_upc
from tallyroll.operators.fees import allocate_order_fees
from tallyroll.operators.matching import ROW_SALT, match_staged_sales
from tallyroll.operators.review import EXPENSE_TYPES
from tallyroll.sources.sales import DISTRIBUTORS
from tallyroll.sources.schemas import EXPENSE_LEDGER_COLUMNS, INCOME_LEDGER_COLUMNS, STAGED_SALES


def resolve_income_keys(lines: DataFrame, md: MasterData) -> DataFrame:
    """Exact lookups whatever the line's type: UPC to edition and bundle, ISRC to track."""
    versions = version_per_upc(md.versions).select(
        F.col("upc").alias("_v_upc"), F.col("version_number").alias("_posted_sku")
    )
    bundles = bundle_per_upc(md.bundles).select(F.col("upc").alias("_b_upc"), "bundle_number")
    tracks = track_per_isrc(md.tracks).select(
        F.col("isrc").alias("_t_isrc"), F.col("artist_name").alias("track_artist"), F.lit(True).alias("_track_hit")
    )
    out = left_lookup(lines, versions, F.col("upc_id"), "_v_upc", ROW_SALT)
    out = left_lookup(out, bundles, F.col("upc_id"), "_b_upc", ROW_SALT)
    out = left_lookup(out, tracks, F.col("isrc_id"), "_t_isrc", ROW_SALT)
    return (
        out.withColumn("version_number", F.col("_posted_sku"))
        .withColumn("isrc", F.when(F.col("_track_hit"), F.col("isrc_id")))
        .withColumnRenamed("upc_id", "upc")
        .drop("_posted_sku", "_track_hit")
    )


def post_income(
    matched: DataFrame, md: MasterData, fee_settings: DataFrame, staged: DataFrame | None = None,
    marks: list[str] = (), totals: DataFrame | None = None,
) -> DataFrame:
    """The income ledger rows of matched staged lines: keys resolved, fees applied.  When the
    staged lines or the orders' ``totals`` are given, per-order fee sums are taken from them (see
    ``allocate_order_fees``).  ``marks`` are further columns of the lines to keep."""
    with_fees = allocate_order_fees(matched, fee_settings, staged, totals)
    resolved = resolve_income_keys(with_fees, md)
    return resolved.withColumn("transaction_type", F.lit("income")).select(*INCOME_LEDGER_COLUMNS, *marks)


def sold_versions(staged: DataFrame, md: MasterData) -> DataFrame:
    """The version numbers that the staged lines are posted under, once each.

    Only few columns decide on them.  Lines alike in these are looked up once, so that the many
    lines of a hit neither cross the network nor meet in one task.
    """
    keys = ["type", "medium", "version_number", "upc_id", "album_name"]
    alike = staged.select(*keys).distinct()
    # Lookups spread lines without a key by other columns, here by the order id.
    spread = {"order_id": F.xxhash64(*keys).cast("string")}
    lines = alike.select(*[
        F.col(f.name) if f.name in keys else spread.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STAGED_SALES.fields
    ])
    return resolve_income_keys(match_staged_sales(lines, md), md).select("version_number").distinct()


def charge_fees_again(ledger: DataFrame, fee_settings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Posted lines with the fees of other settings or of changed orders.  The ledger keeps all that
    fees depend on, so the lines need no second matching."""
    charged = allocate_order_fees(ledger.drop("label_fee", "label_net"), fee_settings, totals=totals)
    return charged.select(*ledger.columns)


def post_expenses(staged: DataFrame, md: MasterData, marks: list[str] = ()) -> DataFrame:
    """The expense ledger rows: artist, catalog and type kept only where they resolve.  ``marks`` are
    further columns of the lines to keep."""
    artists = md.artists.select(F.col("artist_name").alias("_a"), F.lit(True).alias("_artist_ok"))
    numbers = md.catalogs.select(F.col("catalog_number").alias("_c")).distinct().withColumn("_catalog_ok", F.lit(True))
    out = staged.join(artists, staged["artist_name"] == artists["_a"], "left")
    out = out.join(numbers, out["catalog_number"] == numbers["_c"], "left")
    kind = F.lower("expense_type")
    return (
        out.withColumn("artist_name", F.when(F.col("_artist_ok"), F.col("artist_name")))
        .withColumn("catalog_number", F.when(F.col("_catalog_ok"), F.col("catalog_number")))
        .withColumn("expense_type", F.when(kind.isin(*EXPENSE_TYPES), kind))
        .withColumn("transaction_type", F.lit("expense"))
        .select(*EXPENSE_LEDGER_COLUMNS, *marks)
    )


def register_imports(staged_sales: DataFrame, staged_expenses: DataFrame) -> DataFrame:
    """One row per uploaded file with its source, kind, first and last date and row count."""
    income = staged_sales.groupBy(F.col("distributor").alias("source"), "statement").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
    ).select("source", "statement", F.lit("income").alias("kind"), "start_date", "end_date", "rows")
    expense = staged_expenses.groupBy("statement").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        F.lit("expense").alias("source"), "statement", F.lit("expense").alias("kind"),
        "start_date", "end_date", "rows",
    )
    return income.unionByName(expense)


def pending_imports(staged_sales: DataFrame, staged_expenses: DataFrame) -> DataFrame:
    """Files staged and not yet posted, with their source."""
    return (
        staged_sales.select(F.col("distributor").alias("source"), "statement")
        .unionByName(staged_expenses.select(F.lit("expense").alias("source"), "statement"))
        .distinct()
    )


def imports_frame(spark, imports: list[tuple[str, str]]) -> DataFrame:
    """A parameter list of (distributor, statement) imports as a DataFrame."""
    return spark.createDataFrame(imports, "distributor string, statement string")


def discard_imports(rows: DataFrame, imports: DataFrame) -> DataFrame:
    """Rows of every import not in ``imports``; an import is its distributor and file name.  The list
    is broadcast: it has one row per file, and a shuffle would bring each file's lines to one task."""
    return rows.join(F.broadcast(imports), ["distributor", "statement"], "left_anti")


def distributor_list(spark) -> DataFrame:
    """The fixed distributor list with its ids (1-based position)."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(DISTRIBUTORS)], "distributor_id int, distributor string"
    )
