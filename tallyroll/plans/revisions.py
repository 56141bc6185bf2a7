"""Entry points for books that change after a first pass: reviewers' corrections, files that arrive
late or again, and edits of the master data.  Each takes (spark, feeds_dir), as in ``queries``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import CENTS
from tallyroll.operators import corrections, people, reports
from tallyroll.operators.allocation import allocate_income, split_bundles, tag_periods
from tallyroll.operators.statements import period_figures, sales_by_artist
from tallyroll.plans import jobs
from tallyroll.plans.books import Books, load_opening_balances
from tallyroll.plans.queries import _checked, post_all, quarters
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.schemas import EXPENSE_LEDGER_COLUMNS, INCOME_LEDGER_COLUMNS
from tallyroll.streaming.inbox import stream_uploads

FIRST_QUARTER = date(2020, 1, 1), date(2020, 3, 31)
FOUR_YEARS = date(2019, 1, 1), date(2022, 12, 31)


def _opening(b: Books) -> DataFrame:
    return load_opening_balances(b.feeds.opening_feed, b.md).where("known")


# Reviewers' corrections --------------------------------------------------------------------

def post_reviewed_income(spark, feeds_dir):
    """Match the staged sales, apply reviewers' corrections and deletions of single lines, and post
    what remains; ``edited`` marks the lines that a correction names."""
    b, ws = Books(spark, feeds_dir), Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_sales(ws, b), "staging sales")
    jobs.keep_line_edits(ws, b.feeds.change_requests.where(F.col("subject") == "line"))
    jobs.match_stored(ws, b.md)
    return jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, marks=["edited"]).select(*INCOME_LEDGER_COLUMNS, "edited")


def post_reviewed_expenses(spark, feeds_dir):
    """Apply reviewers' corrections of artist, release and type to single expense lines, store them,
    and post all lines."""
    b, ws = Books(spark, feeds_dir), Workspace.for_run(spark, feeds_dir)
    _checked(jobs.stage_expenses(ws, b), "staging expenses")
    edits = b.feeds.change_requests.where(F.col("subject") == "expense")
    jobs.rewrite_staged_expenses(ws, corrections.apply_expense_edits(jobs.staged_expenses(ws), edits), ["edited"])
    return jobs.post_staged_expenses(ws, b.md, ["edited"]).select(*EXPENSE_LEDGER_COLUMNS, "edited")


# Files that arrive late or again -----------------------------------------------------------

def stream_csv_uploads(spark, feeds_dir):
    """Post uploaded sales files as a stream, each as it arrives."""
    b, ws = Books(spark, feeds_dir), Workspace.for_run(spark, feeds_dir)
    # A pattern, as a stream's path may name a single file only that way.
    return stream_uploads(spark, f"{feeds_dir.rstrip('/')}/csv_uploads.parquet*", ws, b.md, b.feeds.fee_settings)


def close_quarters_on_arrival(spark, feeds_dir, periods=None):
    """Close quarters in turn, each from the files that had arrived by its end, and show the income
    that came too late for its statement.

    What has arrived is known from the registry of imports, so all quarters are generated in one
    pass over the ledgers, each as it was at its own closing.
    """
    periods = periods or quarters(*FOUR_YEARS)
    ws, b = post_all(spark, feeds_dir), Books(spark, feeds_dir)
    income, expenses = jobs.ledger_lines(ws, periods[0][1], periods[-1][2])
    on_time, late = jobs.by_arrival(ws, income, periods)
    charged, _ = jobs.by_arrival(ws, expenses, periods, expenses=True)
    settled = jobs.store_statements(ws, b.md, periods, _opening(b), posted=(on_time, charged))
    missed = period_figures(allocate_income(tag_periods(late, jobs.periods_frame(spark, periods)), b.md).withColumn("expense_type", F.lit(None).cast("string")))
    missed = ws.replace("late_income", missed.select("period_no", "artist_name", F.col("sales").alias("late_sales")))
    return settled.join(missed, ["period_no", "artist_name"], "left").select(
        "period_no", "artist_name", "previous_balance", "sales", "advances", "recoupables", "split", "balance_forward",
        F.coalesce("late_sales", F.lit(0)).cast(CENTS).alias("late_sales"),
    )


def _compared(before: DataFrame, after: DataFrame, key: list[str], old: str, new: str) -> DataFrame:
    """Sales and balances of two settlements side by side, and what the balance gained."""
    def figures(settled: DataFrame, prefix: str) -> DataFrame:
        return settled.select(*key, F.col("sales").alias(f"{prefix}_sales"), F.col("balance_forward").alias(f"{prefix}_balance"))

    difference = (F.col(f"{new}_balance") - F.col(f"{old}_balance")).cast(CENTS)
    return figures(before, old).join(figures(after, new), key).select(
        *key, f"{old}_sales", f"{new}_sales", f"{old}_balance", f"{new}_balance", difference.alias("difference")
    )


def restate_with_uploads(spark, feeds_dir, periods=None):
    """Close quarters, post sales files uploaded since, settle the quarters again and carry each
    change through all later balances."""
    periods = periods or quarters(*FOUR_YEARS)
    ws, b = post_all(spark, feeds_dir), Books(spark, feeds_dir)
    opening = _opening(b)
    stored = jobs.store_statements(ws, b.md, periods, opening)
    _checked(jobs.stage_uploads(ws, b.feeds.csv_uploads), "staging uploads")
    jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, match=True)
    return _compared(stored, jobs.store_statements(ws, b.md, periods, opening), ["period_no", "artist_name"], "stored", "new")


def overpaid_repeats(spark, feeds_dir, start=FOUR_YEARS[0], end=FOUR_YEARS[1]):
    """What artists are credited too much because distributors delivered the same line twice: sales
    on all lines against sales on one line per line number, fees computed anew."""
    once = Books(spark, feeds_dir, start, end)
    for table, number in {"dist_digital": "internal_serial_number", "dist_physical": "internal_serial_number", "shop_sales": "sale_id"}.items():
        setattr(once.feeds, table, getattr(once.feeds, table).dropDuplicates([number]))
    ws = Workspace.for_run(spark, feeds_dir)
    credited = ws.replace("credited", sales_by_artist(Books(spark, feeds_dir, start, end).detail))
    due = ws.replace("credited_once", sales_by_artist(once.detail)).withColumnRenamed("sales", "sales_once")
    sales_once = F.coalesce("sales_once", F.lit(0)).cast(CENTS)
    return credited.join(due, "artist_name", "left").select(
        "artist_name", "sales", sales_once.alias("sales_once"), (F.col("sales") - sales_once).cast(CENTS).alias("overpaid")
    )


# Edits of the master data ------------------------------------------------------------------

def post_uploads_after_edits(spark, feeds_dir):
    """Apply pending edits of editions and recordings to the stored master data, then post newly
    uploaded sales against it."""
    b, ws = Books(spark, feeds_dir), Workspace.for_run(spark, feeds_dir)
    stored = jobs.store_master_data(ws, b.md)
    sold = b.income_ledger.select("version_number").distinct()
    with ws.together():
        ws.replace("md_versions", corrections.replace_versions(stored, b.feeds.version_edits, sold).drop("refused"))
        jobs.edit_tracks(ws, stored, b.feeds.track_edits)
    _checked(jobs.stage_uploads(ws, b.feeds.csv_uploads), "staging uploads")
    return jobs.post_staged_income(ws, jobs.master_data(ws, b.md), b.feeds.fee_settings, match=True)


def settle_after_track_edits(spark, feeds_dir, start=FIRST_QUARTER[0], end=FIRST_QUARTER[1]):
    """Settle a period before and after edits of its recordings, from the same posted lines, and show
    what moves from artist to artist."""
    ws, b = post_all(spark, feeds_dir), Books(spark, feeds_dir)
    md, opening, period = jobs.store_master_data(ws, b.md), _opening(b), [(1, start, end)]
    before = jobs.store_statements(ws, md, period, opening)
    jobs.edit_tracks(ws, md, b.feeds.track_edits)
    income, expenses = jobs.ledger_lines(ws, start, end)
    moved = corrections.follow_track_edits(income, md.tracks, b.feeds.track_edits)
    after = jobs.store_statements(ws, jobs.master_data(ws, b.md), period, opening, edition="edited", posted=(moved, expenses))
    return _compared(before, after, ["artist_name"], "old", "new")


def _edited_artists(ws: Workspace, b: Books) -> DataFrame:
    """Store the artists with their edits, and the releases and recordings under their new names."""
    with ws.together():
        artists = ws.replace("artists", people.merge_artist_edits(b.md.artists, b.feeds.change_requests))
        names = artists.select("artist_name", "new_name")
        for table in ("catalogs", "tracks"):
            ws.replace(f"{table}_shown", getattr(b.md, table).join(names, "artist_name", "left"))
    return artists


def merge_artist_edits(spark, feeds_dir):
    """Apply edits of artists and show the new names on their releases and recordings."""
    return _edited_artists(Workspace.for_run(spark, feeds_dir), Books(spark, feeds_dir))


def merge_bundle_edits(spark, feeds_dir):
    """Apply edits of bundles; rewrite the bundle and bundle-member tables."""
    b, ws = Books(spark, feeds_dir), Workspace.for_run(spark, feeds_dir)
    with ws.together():
        edited = ws.replace("edited_bundles", corrections.merge_bundle_edits(b.md, b.feeds.change_requests))
        ws.replace("md_bundles", edited.select("bundle_number", "bundle_name", "upc").distinct())
        pairs = edited.select("bundle_number", F.explode("members").alias("version_number")).distinct()
        counts = pairs.groupBy("bundle_number").agg(F.count(F.lit(1)).alias("member_count"))
        ws.replace("md_bundle_links", pairs.join(counts, "bundle_number"))
    return edited


def payment_list(spark, feeds_dir, start=FIRST_QUARTER[0], end=FIRST_QUARTER[1]):
    """Close a period and list what each contact is owed for all their artists."""
    ws, b = post_all(spark, feeds_dir), Books(spark, feeds_dir)
    settled = jobs.store_statements(ws, b.md, [(1, start, end)], _opening(b))
    contacts = ws.replace("contacts", people.contacts(b.feeds.change_requests))
    return people.payment_list(settled, _edited_artists(ws, b), contacts)


# Lookups and reports -------------------------------------------------------------------------

def find_products(spark, feeds_dir, codes: DataFrame | None = None):
    return reports.find_products(Books(spark, feeds_dir).md, codes)


def release_break_even(spark, feeds_dir):
    b = Books(spark, feeds_dir)
    return reports.release_break_even(split_bundles(b.period_income, b.md.bundle_links), b.expense_ledger, b.md)
