"""Entry points: one function per job or report, each taking (spark, feeds_dir).

``feeds_dir`` is a folder of feed tables (see ``tallyroll.sources.schemas``).  Reports over a
period cover every dated line unless a period is given.  Jobs that keep books (staging,
posting, statements, edits) write to the workspace of ``feeds_dir`` under the session's
``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import allocation, corrections, reports, review
from tallyroll.operators.dimensions import MasterData, artist_names, key_violations
from tallyroll.operators.fees import allocate_order_fees as _allocate_order_fees
from tallyroll.operators.fees import fee_settings_known
from tallyroll.operators.posting import distributor_list, pending_imports as _pending_imports, sold_versions
from tallyroll.operators.posting import register_imports as _register_imports
from tallyroll.operators.statements import (
    advances_by_artist as _advances,
    previous_balances as _previous,
    recoupables_by_artist as _recoupables,
    sales_by_artist as _sales,
    settle,
    statement_summary as _summary,
    statement_total as _total,
)
from tallyroll.plans import jobs
from tallyroll.plans.books import Books, load_opening_balances as _load_opening
from tallyroll.plans.workspace import Workspace
from tallyroll.session import session_setting
from tallyroll.sources.schemas import FEE_SETTINGS as FEES
from tallyroll.sources.schemas import FEEDS, SETTLED_COLUMNS, STATEMENT_DETAIL_COLUMNS
from tallyroll.sources.schemas import STAGED_SALES_COLUMNS as SALES_COLUMNS


def _books(spark: SparkSession, feeds_dir: str, start: date | None = None, end: date | None = None) -> Books:
    return Books(spark, feeds_dir, start, end)


def _checked(recon: DataFrame, what: str) -> None:
    """Fail the job when a file's staged rows differ from its cleaned rows."""
    bad = recon.where(~F.col("ok")).count()
    if bad:
        raise RuntimeError(f"{what}: {bad} file(s) staged a different number of rows than cleaning kept")


# Master data -------------------------------------------------------------------------------

def register_artists(spark, feeds_dir):
    """The artist list: the names of the catalog sheet, then those that only the track sheet has."""
    feeds = _books(spark, feeds_dir).feeds
    ws = Workspace.for_run(spark, feeds_dir)
    jobs.add_artists(ws, artist_names(feeds.catalog_feed, "catalog_artist"))
    return jobs.add_artists(ws, artist_names(feeds.track_feed, "track_artist"))


def load_catalogs(spark, feeds_dir):
    return _books(spark, feeds_dir).md.catalogs


def load_versions(spark, feeds_dir):
    return _books(spark, feeds_dir).md.versions


def load_tracks(spark, feeds_dir):
    return _books(spark, feeds_dir).md.tracks


def merge_track_edits(spark, feeds_dir):
    """Rewrite the recordings with the requested edits and return them as stored."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    return jobs.edit_tracks(ws, b.md, b.feeds.track_edits)


def link_tracks(spark, feeds_dir):
    return _books(spark, feeds_dir).md.track_links


def load_bundles(spark, feeds_dir):
    return _books(spark, feeds_dir).md.bundles


def link_bundles(spark, feeds_dir):
    return _books(spark, feeds_dir).md.bundle_links


def artist_shares(spark, feeds_dir):
    return _books(spark, feeds_dir).md.shares


def key_violations_report(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return key_violations(b.md.catalogs, b.md.versions, b.md.bundles, b.feeds.fee_settings)


def fee_schedule(spark, feeds_dir):
    return fee_settings_known(_books(spark, feeds_dir).feeds.fee_settings)


def load_opening_balances(spark, feeds_dir):
    """Replace the stored opening balances with the sheet, resolving names exactly."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    return ws.replace("opening_balances", _load_opening(b.feeds.opening_feed, b.md))


# Intake --------------------------------------------------------------------------------------

def _ingest(spark, feeds_dir, layout: str) -> DataFrame:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b, [layout]), f"staging {layout}")
    return jobs.staged_sales(ws).where(F.col("distributor") == layout).select(*SALES_COLUMNS)


def ingest_digital_statements(spark, feeds_dir):
    return _ingest(spark, feeds_dir, "sddigital")


def ingest_store_sales(spark, feeds_dir):
    return _ingest(spark, feeds_dir, "bandcamp")


def ingest_shop_orders(spark, feeds_dir):
    return _ingest(spark, feeds_dir, "shopify")


def ingest_physical_statements(spark, feeds_dir):
    return _ingest(spark, feeds_dir, "sdphysical")


def ingest_master_licences(spark, feeds_dir):
    return _ingest(spark, feeds_dir, "master")


def ingest_layout(spark, feeds_dir, raw: DataFrame, normalize, distributor: str) -> DataFrame:
    """Stage rows of any supported layout given as a raw DataFrame with ``source_file``,
    in a workspace of their own (keyed by the feeds folder and the distributor)."""
    ws = Workspace.for_run(spark, f"{feeds_dir.rstrip('/')}#{distributor}")
    files = raw.select(F.lit(distributor).alias("distributor"), F.col("source_file").alias("statement")).distinct()
    _checked(jobs.stage_normalized(ws, normalize(raw), files), f"staging {distributor}")
    return jobs.staged_sales(ws).where(F.col("distributor") == distributor).select(*SALES_COLUMNS)


def ingest_sales_csv(spark, feeds_dir):
    """Stage the uploaded sales files of every layout, each in its last version."""
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_uploads(ws, _books(spark, feeds_dir).feeds.csv_uploads), "staging uploads")
    return jobs.staged_sales(ws)


def ingest_expenses(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    return jobs.staged_expenses(ws)


def reconcile_imports(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return jobs.stage_sales(Workspace.for_run(spark, feeds_dir), b)


def register_imports(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return _register_imports(b.staged_sales, b.staged_expenses)


def pending_imports(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return _pending_imports(b.staged_sales, b.staged_expenses)


def unpriced_orders(spark, feeds_dir):
    return review.unpriced_orders(_books(spark, feeds_dir).staged_sales)


def match_staged_sales(spark, feeds_dir):
    """Stage every sales feed, match, and rewrite the staged table with the matched lines."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    return jobs.match_stored(ws, b.md).select(*SALES_COLUMNS)


def unmatched_albums(spark, feeds_dir):
    return review.unmatched_albums(_books(spark, feeds_dir).flagged_sales)


def unmatched_tracks(spark, feeds_dir):
    return review.unmatched_tracks(_books(spark, feeds_dir).flagged_sales)


def unmatched_sales_summary(spark, feeds_dir):
    return review.unmatched_sales_summary(_books(spark, feeds_dir).flagged_sales)


def unmatched_expense_artists(spark, feeds_dir):
    return review.unmatched_expense_artists(_books(spark, feeds_dir).flagged_expenses)


def unmatched_expense_catalogs(spark, feeds_dir):
    return review.unmatched_expense_catalogs(_books(spark, feeds_dir).flagged_expenses)


def unmatched_expense_types(spark, feeds_dir):
    return review.unmatched_expense_types(_books(spark, feeds_dir).flagged_expenses)


def unmatched_expenses(spark, feeds_dir):
    return review.unmatched_expenses(_books(spark, feeds_dir).flagged_expenses)


def unmatched_opening_balances(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return review.unmatched_opening_balances(b.feeds.opening_feed, b.md)


def allocate_order_fees(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return _allocate_order_fees(b.matched, b.feeds.fee_settings).select(
        "distributor", "statement", "order_id", "medium", "amount", "label_fee", "label_net"
    )


def prorate_reversals(spark, feeds_dir):
    return corrections.prorate_reversals(_books(spark, feeds_dir).feeds.store_sales)


def split_pending_bundles(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return corrections.split_pending_bundles(b.matched, b.md).select(
        "distributor", "statement", "date", "order_id", "upc_id", "isrc_id", "version_number",
        "album_name", "track_name", "quantity", "amount", "type", "medium",
    )


# Posting ------------------------------------------------------------------------------------

def post_all(spark, feeds_dir) -> Workspace:
    """Stage, match and post every sales and expense file of ``feeds_dir``."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, match=True)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    jobs.post_staged_expenses(ws, b.md)
    return ws


def post_income(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    return jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, match=True)


def post_expenses(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    return jobs.post_staged_expenses(ws, b.md)


def import_totals(spark, feeds_dir):
    return reports.import_totals(_books(spark, feeds_dir).income_ledger)


def income_rollup(spark, feeds_dir):
    return reports.income_rollup(_books(spark, feeds_dir).income_ledger)


def import_sales_by_version(spark, feeds_dir):
    return reports.import_sales_by_version(_books(spark, feeds_dir).income_ledger)


def import_sales_by_track(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    return reports.import_sales_by_track(b.income_ledger, b.md)


def import_sales_by_bundle(spark, feeds_dir):
    return reports.import_sales_by_bundle(_books(spark, feeds_dir).income_ledger)


def imports_by_distributor(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    registry = _register_imports(b.staged_sales, b.staged_expenses)
    return reports.imports_by_distributor(registry, distributor_list(spark))


def expense_imports_by_year(spark, feeds_dir):
    b = _books(spark, feeds_dir)
    registry = _register_imports(b.staged_sales, b.staged_expenses)
    return reports.expense_imports_by_year(registry)


# Statements over a period ---------------------------------------------------------------------

def split_bundles(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.split_bundles(b.period_income, b.md.bundle_links).select(
        "distributor", "statement", "date", "order_id", "upc", "version_number", "bundle_number",
        "quantity", "label_net", "type", "medium",
    )


def allocate_album_income(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    split = allocation.split_bundles(b.period_income, b.md.bundle_links)
    return allocation.allocate_album_income(split, b.md).select(
        "artist_name", "catalog_number", "version_number", "date", "distributor", "medium",
        "quantity", "share", "artist_net", "transaction_type",
    )


def allocate_track_income(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.allocate_track_income(b.period_income).select(
        "artist_name", "isrc", "date", "distributor", "medium", "quantity", "artist_net", "transaction_type"
    )


def allocate_master_income(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.allocate_master_income(b.period_income).select(
        "artist_name", "isrc", "date", "customer", "notes", "quantity", "artist_net", "transaction_type"
    )


def allocate_catalog_expenses(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.allocate_catalog_expenses(b.period_expenses, b.md).drop("period_no")


def direct_artist_expenses(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.direct_artist_expenses(b.period_expenses).drop("period_no", "catalog_number")


def artist_expenses(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return allocation.artist_expenses(b.period_expenses, b.md).drop("period_no")


def statement_detail(spark, feeds_dir, start=None, end=None):
    """The statement detail of a period, as a plan (nothing stored)."""
    return _books(spark, feeds_dir, start, end).detail.select(*STATEMENT_DETAIL_COLUMNS)


def generate_statement(spark, feeds_dir, start=None, end=None):
    """Post everything, then build and store the period's statement detail."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    if start is None or end is None:
        first, last = jobs.posted_span(ws)
        start, end = start or first, end or last
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known")
    jobs.store_statements(ws, b.md, [(1, start, end)], opening)
    return jobs.read_statement(ws, start, end)


def previous_balances(spark, feeds_dir, predecessor: DataFrame | None = None):
    """Balances brought forward from the settled rows of a predecessor, by default from the
    opening balances."""
    return _books(spark, feeds_dir).previous if predecessor is None else _previous(predecessor)


def sales_by_artist(spark, feeds_dir, start=None, end=None):
    return _sales(_books(spark, feeds_dir, start, end).detail)


def advances_by_artist(spark, feeds_dir, start=None, end=None):
    return _advances(_books(spark, feeds_dir, start, end).detail)


def recoupables_by_artist(spark, feeds_dir, start=None, end=None):
    return _recoupables(_books(spark, feeds_dir, start, end).detail)


def statement_summary(spark, feeds_dir, start=None, end=None, predecessor: DataFrame | None = None):
    b = _books(spark, feeds_dir, start, end)
    return _summary(b.detail, previous_balances(spark, feeds_dir, predecessor), b.md.artists).drop("period_no")


def settle_statement(spark, feeds_dir, start=None, end=None):
    """Post everything, store the period's statement, summary and balances."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    if start is None or end is None:
        first, last = jobs.posted_span(ws)
        start, end = start or first, end or last
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known")
    return jobs.store_statements(ws, b.md, [(1, start, end)], opening).select(*SETTLED_COLUMNS)


def statement_total(spark, feeds_dir, start=None, end=None):
    return _total(_books(spark, feeds_dir, start, end).settled)


def quarters(first: date, last: date) -> list[tuple[int, date, date]]:
    """Calendar quarters from the one holding ``first`` to the one holding ``last``."""
    out = []
    y, q = first.year, (first.month - 1) // 3
    while (y, q) <= (last.year, (last.month - 1) // 3):
        start = date(y, 3 * q + 1, 1)
        end = date(y + (q == 3), (3 * q + 3) % 12 + 1, 1)
        out.append((len(out) + 1, start, date.fromordinal(end.toordinal() - 1)))
        y, q = (y + 1, 0) if q == 3 else (y, q + 1)
    return out


def carry_forward_balances(spark, feeds_dir, periods=None):
    """Post everything and close consecutive periods (by default every calendar quarter of
    the posted lines), each opening with the previous period's balances."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    if periods is None:
        periods = quarters(*jobs.posted_span(ws))
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known")
    return jobs.store_statements(ws, b.md, periods, opening).select(
        "period_no", "artist_name", "previous_balance", "sales", "advances", "recoupables", "split", "balance_forward"
    )


def close_period(spark, feeds_dir, start=None, end=None):
    """End to end: load and store master data, stage, match, report review-queue sizes,
    post, generate and store the statement, settle it against the opening balances."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    md = jobs.store_master_data(ws, b.md)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    jobs.match_stored(ws, md)
    jobs.review_summary(ws, md)
    jobs.post_staged_income(ws, md, b.feeds.fee_settings)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    jobs.post_staged_expenses(ws, md)
    if start is None or end is None:
        first, last = jobs.posted_span(ws)
        start, end = start or first, end or last
    opening = _load_opening(b.feeds.opening_feed, md).where("known")
    return jobs.store_statements(ws, md, [(1, start, end)], opening).select(*SETTLED_COLUMNS)


def statement_registry(spark, feeds_dir):
    """Close every calendar quarter of the posted lines, then list the generated statements
    with their periods and predecessors, and every balance source a new statement may open
    from: the opening balances and each stored statement."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    opening_rows = _load_opening(b.feeds.opening_feed, b.md).where("known")
    jobs.store_statements(ws, b.md, quarters(*jobs.posted_span(ws)), opening_rows)
    registry = ws.read("statement_registry", jobs.STATEMENT_REGISTRY)
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known").agg(
        F.count(F.lit(1)).alias("artists"), F.sum("balance_forward").cast("decimal(18,2)").alias("total_balance")
    ).select(
        F.lit("opening_balance").alias("source_id"), F.lit("opening_balance").alias("kind"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("string").alias("previous_statement_id"), "artists", "total_balance",
    )
    balances = ws.read("statement_balances").groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("artists"), F.sum("balance_forward").cast("decimal(18,2)").alias("total_balance")
    )
    stmts = registry.join(balances, "statement_id", "left").select(
        F.col("statement_id").alias("source_id"), F.lit("statement").alias("kind"), "start_date", "end_date",
        "previous_statement_id", F.coalesce("artists", F.lit(0)).alias("artists"), "total_balance",
    )
    return opening.unionByName(stmts)


# Statement reports ----------------------------------------------------------------------------

def artist_income_by_catalog(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return reports.artist_income_by_catalog(b.detail, b.md)


def artist_album_sales(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return reports.artist_album_sales(b.detail, b.md)


def artist_track_sales(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return reports.artist_track_sales(b.detail, b.md)


def artist_master_sales(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return reports.artist_master_sales(b.detail, b.md)


def artist_recoupable_lines(spark, feeds_dir, start=None, end=None):
    return reports.artist_recoupable_lines(_books(spark, feeds_dir, start, end).detail)


def artist_advance_lines(spark, feeds_dir, start=None, end=None):
    return reports.artist_advance_lines(_books(spark, feeds_dir, start, end).detail)


def statement_versions(spark, feeds_dir, start=None, end=None):
    b = _books(spark, feeds_dir, start, end)
    return reports.statement_versions(b.detail, b.md)


def export_artist_lines(spark, feeds_dir, start=None, end=None):
    """Write each artist's income lines as one CSV file per artist, in date order.  The lines are
    stored first, so that the files and the returned rows are computed once."""
    b = _books(spark, feeds_dir, start, end)
    ws = Workspace.for_run(spark, feeds_dir)
    lines = ws.replace("exported_lines", reports.export_lines(b.detail, b.md))
    path = ws.new_folder("artist_exports")
    (
        lines.withColumn("net", F.col("net").cast("string"))
        .repartition("artist_name")
        .sortWithinPartitions("artist_name", F.col("date").asc_nulls_last())
        .write.mode("errorifexists")
        .partitionBy("artist_name")
        .option("header", True)
        .csv(path)
    )
    return lines


# Corrections and edits (parameters are DataFrames or short lists) ----------------------------

def _stage_and_match(spark, feeds_dir) -> tuple[Books, Workspace, DataFrame]:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    return b, ws, jobs.match_stored(ws, b.md)


def _fix_by_rule(spark, feeds_dir, rules, apply, columns) -> DataFrame:
    b, ws, matched = _stage_and_match(spark, feeds_dir)
    rule_list = corrections.rules_from_frame(rules) if isinstance(rules, DataFrame) else list(rules)
    fixed = apply(review.flag_sales(matched, b.md), rule_list)
    stored = jobs.rewrite_staged_sales(ws, fixed, ["updated"])
    jobs.report_marked(ws, "fixed_lines", stored, "updated")
    return stored.select(*columns)


def fix_upc_by_rule(spark, feeds_dir, rules) -> DataFrame:
    """Apply UPC rules to the unmatched album lines of the matched staged sales; rewrite the
    staged table; ``updated`` marks (and counting it reports) the lines fixed."""
    return _fix_by_rule(
        spark, feeds_dir, rules, corrections.fix_upc_by_rule,
        ["distributor", "statement", "order_id", "upc_id", "version_number", "album_name", "medium",
         "description", "type", "amount", "updated"],
    )


def fix_isrc_by_rule(spark, feeds_dir, rules) -> DataFrame:
    """Apply ISRC rules to the unmatched track lines; rewrite the staged table."""
    return _fix_by_rule(
        spark, feeds_dir, rules, corrections.fix_isrc_by_rule,
        ["distributor", "statement", "order_id", "isrc_id", "track_name", "medium", "type", "amount", "updated"],
    )


def fix_expenses_by_rule(spark, feeds_dir, artist_map, catalog_map, type_map) -> DataFrame:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    flagged = review.flag_expenses(jobs.staged_expenses(ws), b.md)
    return jobs.rewrite_staged_expenses(ws, corrections.fix_expenses_by_rule(flagged, artist_map, catalog_map, type_map))


PATCHABLE_SALES_FIELDS = ["upc_id", "isrc_id", "amount", "version_number"]
PATCHABLE_EXPENSE_FIELDS = ["artist_name", "expense_type", "catalog_number"]


def _patched(lines: DataFrame, patches: DataFrame, patchable: list[str]) -> DataFrame:
    """Apply ``patches`` by ``line_id``; ``patched`` marks the lines that they name."""
    named = patches.select("line_id").distinct().withColumn("patched", F.lit(True))
    out = corrections.patch_rows(lines, patches, "line_id", [f for f in patchable if f in patches.columns])
    return out.join(named, "line_id", "left").withColumn("patched", F.coalesce("patched", F.lit(False)))


def patch_staged_lines(spark, feeds_dir, patches: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Overwrite UPC, ISRC, amount or SKU of single staged lines named by ``line_id`` and rewrite the
    staged table of ``ws`` (a fresh one by default), from which lines are matched and posted.
    Returns every staged line with ``line_id`` and ``patched``."""
    b = _books(spark, feeds_dir)
    ws = ws or Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    lines = jobs.union_all([b.staged_with_ids(layout) for layout in jobs.SALES_LAYOUTS])
    return jobs.rewrite_staged_sales(ws, _patched(lines, patches, PATCHABLE_SALES_FIELDS), ["line_id", "patched"])


def patch_staged_expenses(spark, feeds_dir, patches: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Overwrite artist, type or catalog of single staged expenses named by ``line_id`` and rewrite
    the staged table of ``ws`` (a fresh one by default), from which expenses are posted."""
    from tallyroll.sources.expenses import conform_expenses
    from tallyroll.sources.sales import with_line_ids

    ws = ws or Workspace.for_run(spark, feeds_dir)
    lines = conform_expenses(with_line_ids(_books(spark, feeds_dir).feeds.expense_feed))
    return jobs.rewrite_staged_expenses(ws, _patched(lines, patches, PATCHABLE_EXPENSE_FIELDS), ["line_id", "patched"])


def discard_pending_imports(spark, feeds_dir, imports: DataFrame) -> DataFrame:
    """Stage every sales file, then drop the staged rows of the given imports."""
    from tallyroll.operators.posting import discard_imports

    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    kept = jobs.rewrite_staged_sales(ws, discard_imports(jobs.staged_sales(ws), imports))
    return kept.select("distributor", "statement", "date", "order_id", "upc_id", "version_number", "amount")


def retract_imports(spark, feeds_dir, imports: DataFrame) -> DataFrame:
    """Post everything, then delete the given imports from the ledger and the registry."""
    ws = post_all(spark, feeds_dir)
    jobs.retract_income(ws, imports)
    return jobs.income_ledger(ws).select(
        "distributor", "statement", "date", "order_id", "version_number", "amount", "label_net"
    )


def discard_pending_expenses(spark, feeds_dir, statements: list[str]) -> DataFrame:
    """Stage every expense sheet, then drop the staged rows of the named files."""
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, _books(spark, feeds_dir)), "staging expenses")
    return jobs.rewrite_staged_expenses(ws, jobs.staged_expenses(ws).where(~F.col("statement").isin(statements)))


def retract_expense_imports(spark, feeds_dir, statements: list[str]) -> DataFrame:
    """Post every expense sheet, then delete the named ones from the ledger and the registry."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    jobs.post_staged_expenses(ws, b.md)
    jobs.retract_expenses(ws, statements)
    return jobs.expense_ledger(ws)


def fix_opening_balances(spark, feeds_dir, fixes: DataFrame) -> DataFrame:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    fixed = corrections.fix_opening_balances(b.feeds.opening_feed, fixes, b.md)
    return ws.replace("opening_balances", fixed)


def merge_catalog_edits(spark, feeds_dir, edits: DataFrame) -> DataFrame:
    """Upsert release edits; the catalog table is written to a new version, then made
    current (readers of the old version are unaffected)."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    return ws.replace("md_catalogs", corrections.merge_catalog_edits(b.md.catalog_per_number, edits))


def merge_fee_settings(spark, feeds_dir, changes: DataFrame) -> DataFrame:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    return ws.replace("fee_settings", corrections.merge_fee_settings(b.feeds.fee_settings, changes))


def delete_artists(spark, feeds_dir, names: DataFrame) -> DataFrame:
    """Delete artists (with their tracks and links) unless a release names them; rewrite
    the artist, track and link tables; report per name."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    report, artists, tracks, links = corrections.delete_artists(b.md, names)
    with ws.together():
        for name, table in {"md_artists": artists, "md_tracks": tracks, "md_track_links": links}.items():
            ws.replace(name, table)
        return ws.replace("artist_deletions", report)


def replace_bundle_members(spark, feeds_dir, members: DataFrame) -> DataFrame:
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
        return ws.replace("md_bundle_links", corrections.replace_bundle_members(b.md.bundle_links, members, b.md.versions))


def exclude_versions(spark, feeds_dir, skus: DataFrame, start=None, end=None) -> DataFrame:
    """Store the period's statement, then remove the listed editions' income from it and settle
    it again; returns the detail that is left."""
    ws, b, period, opening = _closed(spark, feeds_dir, start, end)
    return jobs.exclude_from_statement(ws, b.md, period, skus, opening).select(
        "transaction_type", "artist_name", "date", "distributor", "version_number", "isrc", "medium",
        "quantity", "artist_net",
    )


def _closed(spark, feeds_dir, start=None, end=None) -> tuple[Workspace, Books, tuple[int, date, date], DataFrame]:
    """Post everything and store one period's statement."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    if start is None or end is None:
        first, last = jobs.posted_span(ws)
        start, end = start or first, end or last
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known")
    jobs.store_statements(ws, b.md, [(1, start, end)], opening)
    return ws, b, (1, start, end), opening


def read_statement(spark, feeds_dir, start: date, end: date, retracted: DataFrame) -> DataFrame:
    """Store a period's statement, delete imports from the ledger, and read the statement: it
    still holds their lines."""
    ws, *_ = _closed(spark, feeds_dir, start, end)
    jobs.retract_income(ws, retracted)
    return jobs.read_statement(ws, start, end)


def restate_period(spark, feeds_dir, start: date, end: date, fee_changes: DataFrame, retracted: DataFrame) -> DataFrame:
    """Close a period, then change fee settings and retract imports, settle it again as a second
    statement, and compare every artist's sales and balance."""
    ws, b, period, opening = _closed(spark, feeds_dir, start, end)
    ws.replace("fee_settings", corrections.merge_fee_settings(b.feeds.fee_settings, fee_changes))
    jobs.retract_income(ws, retracted, ws.read("fee_settings", FEES))
    jobs.store_statements(ws, b.md, [period], opening, edition="restated")
    balances = ws.read("statement_balances")

    def figures(edition: str, prefix: str) -> DataFrame:
        return balances.where(F.col("statement_id") == jobs.statement_id(start, end, edition)).select(
            "artist_name", F.col("sales").alias(f"{prefix}_sales"), F.col("balance_forward").alias(f"{prefix}_balance")
        )

    return figures("", "stored").join(figures("restated", "new"), "artist_name").select(
        "artist_name", "stored_sales", "new_sales", "stored_balance", "new_balance",
        (F.col("new_balance") - F.col("stored_balance")).cast("decimal(18,2)").alias("difference"),
    )


def _closed_periods(spark, feeds_dir, periods) -> tuple[Workspace, DataFrame]:
    """Post everything and store the statements of consecutive periods."""
    ws = post_all(spark, feeds_dir)
    b = _books(spark, feeds_dir)
    opening = _load_opening(b.feeds.opening_feed, b.md).where("known")
    jobs.store_statements(ws, b.md, periods, opening)
    return ws, opening


def revise_statements(spark, feeds_dir, periods, removed: list[int], predecessors: dict[int, int | None]) -> DataFrame:
    """Close consecutive periods, then remove some of their statements, change what others open
    from, and settle those concerned again.  Statements are named by their period numbers, the
    opening balances by 0."""
    ws, opening = _closed_periods(spark, feeds_dir, periods)
    ids = {None: None, 0: jobs.OPENING_ID} | {no: jobs.statement_id(start, end) for no, start, end in periods}
    revised = jobs.revise_statements(ws, opening, [ids[n] for n in removed], {ids[n]: ids[p] for n, p in predecessors.items()})
    numbers = F.create_map(*[F.lit(v) for no, sid in ids.items() if sid for v in (sid, no)])
    return revised.withColumn("predecessor_no", F.try_element_at(numbers, F.col("previous_statement_id"))).select(
        "period_no", "predecessor_no", "artist_name", "previous_balance", "sales", "advances", "recoupables",
        "split", "balance_forward",
    )


def artist_balance_history(spark, feeds_dir, periods) -> DataFrame:
    """Close consecutive periods and list every artist's stored balances in order."""
    ws, _ = _closed_periods(spark, feeds_dir, periods)
    return jobs.balance_history(ws)


def reconcile_statement_income(spark, feeds_dir, start: date, end: date) -> DataFrame:
    """Compare a period's posted income with what reaches artists.  The period's lines are stored
    first, as both sides read them."""
    b = _books(spark, feeds_dir, start, end)
    ws = Workspace.for_run(spark, feeds_dir)
    posted = ws.replace("period_income", b.period_income)
    return reports.reconcile_income(posted, allocation.allocate_income(posted, b.md))


def post_corrected_income(spark, feeds_dir, upc_rules: list[dict], isrc_rules: list[dict]) -> DataFrame:
    """Match the staged sales, correct unmatched lines by rules, and post all lines; ``corrected``
    marks those that a rule changed."""
    b, ws, _ = _stage_and_match(spark, feeds_dir)
    jobs.correct_staged_sales(ws, b.md, upc_rules, isrc_rules)
    return jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, marks=["corrected"])


def replace_versions(spark, feeds_dir) -> DataFrame:
    """Give the releases named in the edition edits their new lists of editions."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    edited = corrections.replace_versions(b.md, b.feeds.version_edits, sold_versions(b.staged_sales, b.md))
    return ws.replace("md_versions", edited)


def delete_products(spark, feeds_dir, releases: DataFrame | None = None, bundles: DataFrame | None = None) -> DataFrame:
    """Delete the given releases and bundles (by default all) that nothing refers to; rewrite the
    release, bundle and member tables; report per product."""
    b = _books(spark, feeds_dir)
    ws = Workspace.for_run(spark, feeds_dir)
    md = jobs.store_master_data(ws, b.md)
    releases = md.catalogs if releases is None else releases
    bundles = md.bundles if bundles is None else bundles
    sold = b.income_ledger.where(F.col("bundle_number").isNotNull())
    report = corrections.deletable_products(md, releases, bundles, sold, b.expense_ledger)
    stored = ws.replace("product_deletions", report)
    for name, table in corrections.delete_products(md, stored).items():
        ws.replace(f"md_{name}", table)
    return stored


def import_income_lines(spark, feeds_dir, distributor: str, statement: str) -> DataFrame:
    return reports.import_income_lines(_books(spark, feeds_dir).income_ledger, distributor, statement)


def import_expense_lines(spark, feeds_dir, statement: str) -> DataFrame:
    b = _books(spark, feeds_dir)
    return reports.import_expense_lines(b.expense_ledger, b.md, statement)


def artist_catalogs(spark, feeds_dir, artist_name: str) -> DataFrame:
    return reports.artist_catalogs(_books(spark, feeds_dir).md, artist_name)


def stream_sales_inbox(spark, feeds_dir, inbox_dir: str) -> DataFrame:
    """Post the sales files arriving in ``inbox_dir`` through the streaming job, matched
    against the master data of ``feeds_dir``.  Ledger and progress are kept for the inbox, so a
    later call posts only what has arrived since."""
    from tallyroll.streaming.inbox import stream_sales_inbox as _stream

    b = _books(spark, feeds_dir)
    ws = Workspace.for_feeds(spark, inbox_dir)
    return _stream(spark, inbox_dir, ws, b.md, b.feeds.fee_settings)
