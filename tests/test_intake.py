"""Staging files that are sent again, and corrections that must lose nothing.  All rows are made
up for the tests."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyroll.operators import corrections, reports
from tallyroll.plans import jobs
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.schemas import INCOME_LEDGER, STORE_SALES, TRACK_EDITS
from tests.test_rules import master_data


def normalized(spark, rows):
    """Normalised sales rows of (file, date text, order)."""
    from tallyroll.sources.sales import normalize_master
    from tallyroll.sources.schemas import MASTER_LICENCES

    values = [{"source_file": f, "date": d, "order_id": o, "isrc_id": "I1", "amount": D("1.00")} for f, d, o in rows]
    raw = spark.createDataFrame([tuple(v.get(c.name) for c in MASTER_LICENCES.fields) for v in values], MASTER_LICENCES)
    return normalize_master(raw)


def test_files_replace_only_their_own_rows(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    files = lambda *names: spark.createDataFrame([("master", n) for n in names], "distributor string, statement string")
    stage = lambda rows, *names: jobs.stage_normalized(ws, normalized(spark, rows), files(*names)).collect()
    held = lambda rows: sorted(r.statement + r.order_id for r in rows.collect())
    both = lambda: (held(jobs.staged_sales(ws)), held(jobs.quarantine(ws)))

    stage([("a", "2020-01-01", "1"), ("a", "pending", "2")], "a")
    stage([("b", "2020-01-01", "3"), ("b", "soon", "4")], "b")
    assert both() == (["a1", "b3"], ["a2", "b4"])
    # Sent again with the bad line mended, then with nothing at all.
    assert all(r.ok for r in stage([("a", "2020-01-01", "1"), ("a", "2020-01-02", "2")], "a"))
    assert both() == (["a1", "a2", "b3"], ["b4"])
    assert all(r.ok for r in stage([], "a"))
    assert both() == (["b3"], ["b4"])


def test_all_patches_of_a_row_apply(spark):
    rows = spark.createDataFrame([("r1", D("1.00"), "u"), ("r2", D("2.00"), "u")], "id string, amount decimal(18,2), upc string")
    patches = spark.createDataFrame([("r1", D("5.00"), None), ("r1", None, "v")], "id string, amount decimal(18,2), upc string")
    got = corrections.patch_rows(rows, patches, "id", ["amount", "upc"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [("r1", D("5.00"), "v"), ("r2", D("2.00"), "u")]


def test_reversals_are_prorated_exactly(spark):
    lines = [("1", "3.00", "-10.00"), ("1", "-4.00", None), ("1", "8.00", "0.01"), ("2", "9999999999.99", "-8888888888.88"), ("2", "1.23", "7.77"), ("3", "1.00", "1.00"), ("3", "-1.00", None)]
    rows = [tuple({"source_file": "f", "item_type": "reversal", "bandcamp_transaction_id": t, "item_total": D(i), "change_to_payout_balance": c and D(c)}.get(f.name) for f in STORE_SALES.fields) for t, i, c in lines]
    got = corrections.prorate_reversals(spark.createDataFrame(rows, STORE_SALES)).collect()
    from decimal import ROUND_HALF_UP, localcontext

    with localcontext() as exact:
        exact.prec = 80
        expected = []
        for t, i, _ in lines:
            whole = sum(D(x) for u, x, _ in lines if u == t)
            change = sum(D(c) for u, _, c in lines if u == t and c)
            expected.append((t, D(i), (D(i) * change / whole).quantize(D(1).scaleb(-18), ROUND_HALF_UP) if whole else None))
        assert sorted((r.bandcamp_transaction_id, r.item_total, r.new_net) for r in got if r.new_net is not None) == sorted(e for e in expected if e[2] is not None)
    assert sum(r.new_net is None for r in got) == 2


def test_track_edits_keep_links(spark):
    md = master_data(
        spark, catalogs=[("C1", "Album", "Lead"), ("C2", "Other", "Lead")],
        tracks=[("I1", "lead", "Song", 1, "C1"), ("I1", "lead", "Song", 1, "C2"), ("I2", "lead", "Tune", 2, "C1"), ("I3", "lead", "Air", None, "C9")],
    )
    edits = [(1, "I1", "Song", "X", "Y", 9, "Z"), (2, "I1", "Song", "I2", "Tune", None, "New"), (3, "I2", "tune", "no", "no", 0, "no"), (4, "I9", "Song", "no", "no", 0, "no")]
    got = sorted(tuple(r) for r in corrections.merge_track_edits(md, spark.createDataFrame(edits, TRACK_EDITS)).select("artist_name", "isrc", "track_name", "track_number", "edited", "catalogs").collect())
    assert got == [
        ("Lead", "I2", "Tune", 2, False, ["C1"]),
        ("Lead", "I3", "Air", None, False, []),
        ("New", "I2", "Tune", None, True, ["C1", "C2"]),
    ]


def test_rollup_levels_add_up(spark):
    def line(**values):
        return tuple(values.get(f.name) for f in INCOME_LEDGER.fields)

    ledger = spark.createDataFrame([
        line(distributor="a", date=date(2020, 1, 5), medium="digital", country="US", quantity=1, amount=D("1.004"), label_net=D("1")),
        line(distributor="a", date=date(2020, 1, 9), medium="digital", country=None, quantity=None, amount=D("1.004"), label_net=None),
        line(distributor="b", date=None, medium="digital", country="US", quantity=2, amount=None, label_net=D("2")),
    ], INCOME_LEDGER)
    rows = reports.income_rollup(ledger).collect()
    assert {level: sum(r.lines for r in rows if r.level == level) for level in range(5)} == dict.fromkeys(range(5), 3)
    assert [(r.quantity, r.amount, r.label_net) for r in rows if r.level == 0] == [(3, D("2.01"), D("3.00"))]
    assert [(r.month, r.lines, r.amount) for r in rows if r.level == 1 and r.month] == [(date(2020, 1, 1), 2, D("2.01"))]
    assert [r.label_net for r in rows if r.level == 4 and r.distributor == "a" and r.country is None] == [None]


def test_expense_files_are_discarded_and_retracted(spark):
    from tallyroll.plans import queries
    from tests.conftest import data_dir

    feeds = data_dir("sf0.001")
    everything = queries.ingest_expenses(spark, feeds).groupBy("statement").count()
    sizes = {r.statement: r["count"] for r in everything.collect()}
    gone = sorted(sizes)[:2]
    left = {name: n for name, n in sizes.items() if name not in gone}
    for job in (queries.discard_pending_expenses, queries.retract_expense_imports):
        rows = job(spark, feeds, [*gone, "unknown"]).groupBy("statement").count().collect()
        assert {r.statement: r["count"] for r in rows} == left


def test_the_last_patch_of_a_field_wins(spark):
    rows = spark.createDataFrame([("r1", D("1.00"))], "id string, amount decimal(18,2)")
    patches = spark.createDataFrame([("r1", D("9.00"), 1), ("r1", D("5.00"), 2), ("r1", None, 3)], "id string, amount decimal(18,2), patch_no int")
    assert [tuple(r) for r in corrections.patch_rows(rows, patches, "id", ["amount"]).collect()] == [("r1", D("5.00"))]


def test_only_new_artists_are_registered(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    names = lambda *given: spark.createDataFrame([(n,) for n in given], "artist_name string")
    held = lambda rows: sorted(r.artist_name for r in rows.collect())
    assert held(jobs.add_artists(ws, names("Ann", "Bo"))) == ["Ann", "Bo"]
    assert held(jobs.add_artists(ws, names("Bo", "Cy"))) == ["Ann", "Bo", "Cy"]
    assert held(jobs.add_artists(ws, names("Ann"))) == ["Ann", "Bo", "Cy"]


def test_patched_lines_are_posted_as_patched(spark, tmp_path):
    from tallyroll.plans import queries
    from tallyroll.plans.books import Books
    from tests.conftest import data_dir

    feeds = data_dir("sf0.001")
    b, ws = Books(spark, feeds), Workspace(spark, str(tmp_path))
    line = b.staged_with_ids("master").where("amount is not null").orderBy("line_id").first()
    patches = spark.createDataFrame([(line.line_id, D("123456.00"))], "line_id string, amount decimal(18,2)")
    stored = queries.patch_staged_lines(spark, feeds, patches, ws)
    assert [(r.line_id, r.amount) for r in stored.where("patched").collect()] == [(line.line_id, D("123456"))]
    ledger = jobs.post_staged_income(ws, b.md, b.feeds.fee_settings, match=True)
    found = ledger.where(F.col("amount") == 123456).collect()
    assert [(r.distributor, r.statement, r.date) for r in found] == [("master", line.statement, line.date)]
