"""Uploaded files posted as a stream: what arrives last of each file counts, and orders are charged
over all their lines.  All files are made up for the test."""

from decimal import Decimal as D

from tallyroll.plans import jobs
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.schemas import CSV_UPLOADS, FEE_SETTINGS
from tallyroll.streaming.inbox import stream_uploads
from tests.test_rules import master_data

HEADER = "date,order id,variant sku,total sales\n"


def test_order_fees_span_files_and_batches(spark, tmp_path):
    md = master_data(spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1")])
    fees = spark.createDataFrame([("shopify", D("0.1"), D("1.00"), None)], FEE_SETTINGS)
    ws = Workspace(spark, str(tmp_path / "books"))
    inbox = str(tmp_path / "inbox")

    def post(*uploads):
        rows = [(i, source, name, (HEADER + "".join(f"2020-01-0{i},{o},C1lp,{a}\n" for o, a in lines)).encode()) for i, source, name, lines in uploads]
        spark.createDataFrame(rows, CSV_UPLOADS).coalesce(1).write.mode("append").parquet(inbox)
        ledger = stream_uploads(spark, inbox, ws, md, fees).collect()
        return sorted((r.statement, r.order_id, r.amount, r.label_fee) for r in ledger)

    assert post((1, "shopify", "a", [("7", 10), ("8", 20)]), (2, "expense", "a", [])) == [("a", "7", 10, D("2.00")), ("a", "8", 20, D("3.00"))]
    # The rest of order 7 comes in another file: (10 + 30) x 0.1 + 1 over two lines.
    assert post((3, "shopify", "b", [("7", 30)])) == [("a", "7", 10, D("2.50")), ("a", "8", 20, D("3.00")), ("b", "7", 30, D("2.50"))]
    # An older version that arrives late changes nothing.
    assert post((2, "shopify", "b", [("7", 99)])) == [("a", "7", 10, D("2.50")), ("a", "8", 20, D("3.00")), ("b", "7", 30, D("2.50"))]
    # Sent again without lines: its old ones go, and the order shrinks.
    assert post((4, "shopify", "b", [])) == [("a", "7", 10, D("2.00")), ("a", "8", 20, D("3.00"))]
    assert post() == [("a", "7", 10, D("2.00")), ("a", "8", 20, D("3.00"))]
    assert [r.statement for r in jobs.import_registry(ws).collect()] == ["a"]
