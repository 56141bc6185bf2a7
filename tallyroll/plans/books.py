"""The books of a label as one lazily composed plan.

``Books`` wires the operators together: feeds -> staged sales and expenses -> matched lines
-> ledgers -> statement detail -> summary -> settlement.  Nothing runs until an action, and
each attribute is a DataFrame, so any stage can be queried on its own and Catalyst plans
only what that query needs (unused feeds and columns are never read).
"""

from __future__ import annotations

from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import review
from tallyroll.operators.allocation import period_rows
from tallyroll.operators.dimensions import MasterData
from tallyroll.operators.matching import match_staged_sales
from tallyroll.operators.posting import post_expenses, post_income
from tallyroll.operators.statements import (
    generate_statement,
    previous_balances,
    settle,
    statement_summary,
)
from tallyroll.sources.expenses import conform_expenses
from tallyroll.plans.workspace import checkpoint_root
from tallyroll.sources.feeds import Feeds
from tallyroll.sources.sales import SALES_LAYOUTS, quarantined_rows, staged_rows, with_line_ids


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_opening_balances(opening_feed: DataFrame, md: MasterData) -> DataFrame:
    """Opening balances with ``known`` set where the name is a registered artist exactly."""
    known = md.artists.select("artist_name", F.lit(True).alias("known"))
    return opening_feed.join(known, "artist_name", "left").select(
        "artist_name", "balance_forward", F.coalesce("known", F.lit(False)).alias("known")
    )


class Books:
    """Every stage of the accounts of one feed folder, built on demand."""

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str,
        start: date | None = None,
        end: date | None = None,
        checkpoints: bool = True,
    ):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_dir)
        self.start = start
        self.end = end
        self.checkpoints = checkpoints

    def materialize(self, df: DataFrame) -> DataFrame:
        """Cut the lineage at a stage used more than once downstream: a reliable checkpoint
        to the session's checkpoint folder (shared storage on a cluster), so later stages
        read it instead of recomputing it, and a lost executor never replays the feeds."""
        if not self.checkpoints:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def md(self) -> MasterData:
        """Master data, derived from the sheets within each plan that uses it.  (Keeping the
        tables in memory measured no faster here and would hold memory after the job; jobs
        that reuse master data across steps store it, see ``jobs.store_master_data``.)"""
        return MasterData.from_feeds(self.feeds)

    # Intake ---------------------------------------------------------------------------------

    def normalized(self, layout: str) -> DataFrame:
        table, normalize = SALES_LAYOUTS[layout]
        return normalize(getattr(self.feeds, table))

    def staged_with_ids(self, layout: str) -> DataFrame:
        """Staged rows of one layout carrying ``line_id`` for row-level corrections."""
        table, normalize = SALES_LAYOUTS[layout]
        return staged_rows(normalize(with_line_ids(getattr(self.feeds, table))))

    def staged(self, layout: str) -> DataFrame:
        return staged_rows(self.normalized(layout))

    def quarantined(self, layout: str) -> DataFrame:
        return quarantined_rows(self.normalized(layout))

    @cached_property
    def staged_sales(self) -> DataFrame:
        return union_all([self.staged(layout) for layout in SALES_LAYOUTS])

    @cached_property
    def staged_expenses(self) -> DataFrame:
        return conform_expenses(self.feeds.expense_feed)

    @cached_property
    def matched(self) -> DataFrame:
        return match_staged_sales(self.staged_sales, self.md)

    @cached_property
    def flagged_sales(self) -> DataFrame:
        return review.flag_sales(self.matched, self.md)

    @cached_property
    def flagged_expenses(self) -> DataFrame:
        return review.flag_expenses(self.staged_expenses, self.md)

    # Ledgers --------------------------------------------------------------------------------

    @cached_property
    def income_ledger(self) -> DataFrame:
        return post_income(self.matched, self.md, self.feeds.fee_settings, self.staged_sales)

    @cached_property
    def expense_ledger(self) -> DataFrame:
        return post_expenses(self.staged_expenses, self.md)

    @cached_property
    def opening(self) -> DataFrame:
        return load_opening_balances(self.feeds.opening_feed, self.md)

    # Statement of the period [start, end] ----------------------------------------------------

    @cached_property
    def period_income(self) -> DataFrame:
        return period_rows(self.income_ledger, self.start, self.end)

    @cached_property
    def period_expenses(self) -> DataFrame:
        return period_rows(self.expense_ledger, self.start, self.end)

    @cached_property
    def detail(self) -> DataFrame:
        return generate_statement(self.period_income, self.period_expenses, self.md)

    @cached_property
    def shared_detail(self) -> DataFrame:
        """The detail checkpointed, for jobs that read it many times (statement documents)."""
        return self.materialize(self.detail)

    @cached_property
    def previous(self) -> DataFrame:
        return previous_balances(self.opening.where("known"))

    @cached_property
    def summary(self) -> DataFrame:
        return statement_summary(self.detail, self.previous, self.md.artists)

    @cached_property
    def settled(self) -> DataFrame:
        return settle(self.summary)
