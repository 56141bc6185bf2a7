"""The sales inbox stream posts each file once and ends equal to batch posting."""

from pyspark.sql import functions as F

from tallyroll.plans.books import Books
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.feeds import read_feed
from tallyroll.sources.sales import SALES_LAYOUTS
from tallyroll.streaming.inbox import stream_sales_inbox
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _deliver(spark, feeds, inbox, wave):
    """Copy the files of one wave (even or odd position in name order) into the inbox."""
    for table, _ in SALES_LAYOUTS.values():
        raw = read_feed(spark, feeds, table)
        names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
        chosen = names[wave::2]
        raw.where(F.col("source_file").isin(chosen)).write.mode("append").partitionBy("source_file").parquet(f"{inbox}/{table}")


def test_stream_in_two_waves_equals_batch(spark, tmp_path):
    feeds = data_dir("sf0.001")
    inbox = str(tmp_path / "inbox")
    books = Books(spark, feeds)
    ws = Workspace(spark, str(tmp_path / "books"))
    _deliver(spark, feeds, inbox, 0)
    first = stream_sales_inbox(spark, inbox, ws, books.md, books.feeds.fee_settings).count()
    _deliver(spark, feeds, inbox, 1)
    stream_sales_inbox(spark, inbox, ws, books.md, books.feeds.fee_settings)
    # A run with nothing new posts nothing twice.
    streamed = stream_sales_inbox(spark, inbox, ws, books.md, books.feeds.fee_settings)
    batch = books.income_ledger
    assert 0 < first < batch.count()
    assert rows_of_spark(streamed) == rows_of_spark(batch)
