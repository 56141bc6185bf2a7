"""Stored statements: reading, revising and correcting them on a few rows made up for the tests."""

from datetime import date
from decimal import Decimal as D
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyroll.operators import corrections, reports
from tallyroll.operators.allocation import allocate_income, period_rows
from tallyroll.operators.posting import charge_fees_again, post_income, register_imports
from tallyroll.plans import jobs
from tallyroll.plans.queries import quarters
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.schemas import EXPENSE_LEDGER, FEE_SETTINGS, INCOME_LEDGER, STAGED_EXPENSES, STAGED_SALES, VERSION_EDITS
from tests.test_rules import master_data, staged_row

YEAR = quarters(date(2020, 1, 1), date(2020, 12, 31))


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def sale(day, net, sku="C1lp", distributor="shopify", upc="1", **more):
    return {"distributor": distributor, "statement": f"{distributor}.csv", "date": day, "version_number": sku, "upc": upc,
            "label_net": D(net), "amount": D(net), "type": "album", "medium": "physical", "transaction_type": "income"} | more


@pytest.fixture
def books(spark, tmp_path):
    """A workspace with the statements of four quarters; sales of 10, 20, 40 and 80."""
    md = master_data(
        spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1"), ("C1cd", "CD", "2", "cd", "C1")],
    )
    ws = Workspace(spark, str(tmp_path))
    ledger = rows(
        spark, INCOME_LEDGER, sale(date(2020, 1, 1), "10"), sale(date(2020, 4, 1), "15"),
        sale(date(2020, 6, 30), "5", "C1cd", "bandcamp", "2"), sale(date(2020, 7, 1), "40"), sale(date(2020, 12, 31), "80"), sale(None, "7"),
    )
    ws.replace("income_ledger", ledger, jobs.IMPORT_KEY)
    ws.replace("expense_ledger", rows(spark, EXPENSE_LEDGER), ["statement"])
    ws.replace("import_registry", register_imports(ledger, rows(spark, STAGED_EXPENSES)))
    opening = spark.createDataFrame([("Lead", D("100.00"))], "artist_name string, balance_forward decimal(18,2)")
    jobs.store_statements(ws, md, YEAR, opening)
    return ws, md, opening


def test_history_follows_the_quarters(books):
    history = jobs.balance_history(books[0]).collect()
    assert [(r.start_date.month, r.previous_balance, r.balance_forward) for r in history] == [
        (1, D("100.00"), D("105.00")), (4, D("105.00"), D("115.00")), (7, D("115.00"), D("135.00")), (10, D("135.00"), D("175.00")),
    ]


def test_statements_are_removed_and_relinked(books):
    ws, _, opening = books
    ids = {0: jobs.OPENING_ID, None: None} | {no: jobs.statement_id(start, end) for no, start, end in YEAR}
    number = {sid: no for no, sid in ids.items()}

    def settled(removed, predecessors):
        revised = jobs.revise_statements(ws, opening, [ids[n] for n in removed], {ids[n]: ids[p] for n, p in predecessors.items()})
        return [(r.period_no, number[r.previous_statement_id], r.previous_balance, r.balance_forward) for r in revised.orderBy("period_no").collect()]

    with pytest.raises(ValueError, match="cannot open from statement 2020-04-01"):
        settled([2], {})
    with pytest.raises(ValueError, match="from itself"):
        settled([], {1: 2})
    assert settled(removed=[2], predecessors={3: 1}) == [
        (1, 0, D("100.00"), D("105.00")), (3, 1, D("105.00"), D("125.00")), (4, 3, D("125.00"), D("165.00")),
    ]
    assert jobs.read_statement(ws, *YEAR[1][1:]).count() == 0
    assert settled(removed=[1], predecessors={3: None, 4: 0}) == [(3, None, D("0.00"), D("20.00")), (4, 0, D("100.00"), D("140.00"))]


def test_separate_closings_chain_and_follow_a_change(spark, books):
    """Quarters closed one by one equal those closed together; a later change of the first one
    reaches the last."""
    ws, md, opening = books
    together = sorted(map(str, jobs.balance_history(ws).collect()))
    previous = jobs.OPENING_ID
    for no, start, end in YEAR:
        jobs.store_statements(ws, md, [(1, start, end)], opening, previous=previous)
        previous = jobs.statement_id(start, end)
    assert sorted(map(str, jobs.balance_history(ws).collect())) == together
    jobs.retract_income(ws, spark.createDataFrame([("shopify", "shopify.csv")], "distributor string, statement string"))
    jobs.store_statements(ws, md, [(1, *YEAR[0][1:])], opening)
    assert [r.balance_forward for r in jobs.balance_history(ws).collect()] == [D("100.00"), D("110.00"), D("130.00"), D("170.00")]


def test_closing_again_leaves_no_old_line(spark, books):
    ws, md, opening = books
    imports = [("shopify", "shopify.csv"), ("bandcamp", "bandcamp.csv")]
    jobs.retract_income(ws, spark.createDataFrame(imports, "distributor string, statement string"))
    settled = jobs.store_statements(ws, md, YEAR, opening).collect()
    assert {(r.sales, r.balance_forward) for r in settled} == {(D("0.00"), D("100.00"))}
    assert jobs.read_statement(ws, *YEAR[0][1:]).count() == 0


def test_a_statement_opens_only_the_imports_of_its_time(spark, books):
    """An import outside the period may even be unreadable: its file is overwritten with junk here."""
    ws, md, opening = books
    path = next(r.path for r in ws.read("income_ledger").where("distributor = 'bandcamp'").select(F.input_file_name().alias("path")).collect())
    with open(urlparse(path).path, "wb") as file:
        file.write(b"junk")
    assert jobs.store_statements(ws, md, [(1, *YEAR[0][1:])], opening).where("period_no = 1").first().sales == D("10.00")


def test_statements_outlive_retracted_imports(spark, books):
    ws = books[0]
    jobs.retract_income(ws, spark.createDataFrame([("bandcamp", "bandcamp.csv")], "distributor string, statement string"))
    assert jobs.income_ledger(ws).where("distributor = 'bandcamp'").count() == 0
    assert sorted(r.artist_net for r in jobs.read_statement(ws, *YEAR[1][1:]).collect()) == [D(5), D(15)]
    assert jobs.read_statement(ws, date(2019, 1, 1), date(2019, 3, 31)).count() == 0


def test_excluded_editions_leave_one_statement(spark, books):
    ws, md, opening = books
    left = jobs.exclude_from_statement(ws, md, YEAR[1], spark.createDataFrame([("C1lp",)], "version_number string"), opening)
    assert [r.artist_net for r in left.collect()] == [D(5)]
    assert jobs.read_statement(ws, *YEAR[0][1:]).count() == 1
    balances = ws.read("statement_balances")
    assert sorted((r.period_no, r.sales) for r in balances.collect()) == [(1, D("10.00")), (2, D("5.00")), (3, D("40.00")), (4, D("80.00"))]


def test_unpaid_income_is_found(spark):
    md = master_data(spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1")])
    day = date(2020, 1, 1)
    ledger = rows(spark, INCOME_LEDGER, sale(day, "1.004"), sale(day, "1.004"), sale(day, "3", None), sale(day, "9", distributor=None, label_net=None), sale(None, "50"))
    posted = period_rows(ledger, day, day)
    got = reports.reconcile_income(posted, allocate_income(posted, md)).collect()
    assert {r.distributor: (r.lines, r.posted, r.allocated, r.unpaid) for r in got} == {
        "shopify": (3, D("5.01"), D("2.01"), D("3.00")), None: (1, D("0.00"), D("0.00"), D("0.00")),
    }


def test_posted_lines_are_charged_like_new_ones(spark):
    md = master_data(spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1")])
    lines = [("1", "physical", "10"), ("1", "physical", "2"), ("1", "digital", "5"), (None, "physical", "8"), ("2", "physical", None)]
    staged = spark.createDataFrame(
        [staged_row(distributor="shopify", statement="f", order_id=o, medium=m, type="album", upc_id="1", amount=a and D(a)) for o, m, a in lines], STAGED_SALES
    )
    fees = lambda percent, flat, limit: spark.createDataFrame([("shopify", D(percent), D(flat), D(limit))], FEE_SETTINGS)
    again = charge_fees_again(post_income(staged, md, fees("0.5", "3", "7")), fees("0.1", "1", "0"))
    key = lambda df: sorted(map(str, df.collect()))
    assert key(again) == key(post_income(staged, md, fees("0.1", "1", "0")))


def test_rules_mark_the_lines_they_correct(spark, tmp_path):
    md = master_data(
        spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1")], tracks=[("I1", "lead", "Song", 1, "C1")],
    )
    staged = [("a", "album", "1", None), ("b", "album", "9", None), ("c", "track", None, "I9"), ("d", "track", None, "I1"), ("e", None, None, None)]
    ws = Workspace(spark, str(tmp_path))
    jobs.rewrite_staged_sales(ws, spark.createDataFrame(
        [staged_row(distributor="shopify", statement="f", order_id=o, type=t, upc_id=u, isrc_id=i, medium="physical", amount=D(1)) for o, t, u, i in staged], STAGED_SALES
    ))
    jobs.correct_staged_sales(ws, md, [{"rule_no": 1, "new_upc": "1"}], [{"rule_no": 1, "new_isrc": "I1"}])
    posted = jobs.post_staged_income(ws, md, spark.createDataFrame([], FEE_SETTINGS), marks=["corrected"])
    assert sorted((r.order_id, r.version_number, r.isrc, r.corrected) for r in posted.collect()) == [
        ("a", "C1lp", None, False), ("b", "C1lp", None, True), ("c", None, "I1", True), ("d", None, "I1", False), ("e", None, None, False),
    ]
    assert [r["rows"] for r in ws.read("corrected_lines").collect()] == [2]
    assert jobs.staged_sales(ws).count() == 0


def test_editions_in_use_keep_their_release(spark):
    md = master_data(
        spark, catalogs=[(f"C{i}", f"Album {i}", "Lead") for i in range(1, 5)],
        versions=[("C1lp", "LP", "1", "lp", "C1"), ("C1cd", "CD", "2", "cd", "C1"), ("C2lp", "LP", "3", "lp", "C2"), ("C3lp", "LP", "4", "lp", "C3"), ("C4lp", "LP", "5", "lp", "C4")],
        bundles=[("B", "C3lp", "9", "Box")],
    )
    edits = [
        (1, "C1", "C1lp", "no", "no", "no"), (2, "C1", "C1lp", "Vinyl", None, "lp"), (3, "C1", "C1new", "Tape", "7", "cass"),
        (4, "C2", "C2cd", "CD", "8", "cd"), (5, "C3", "C3cd", "CD", "8", "cd"), (6, "C9", "C9lp", "LP", "8", "lp"), (7, "C4", "C1cd", "CD", "8", "cd"),
    ]
    sold = spark.createDataFrame([("C2lp",), (None,)], "version_number string")
    got = corrections.replace_versions(md, spark.createDataFrame(edits, VERSION_EDITS), sold).collect()
    assert sorted((r.version_number, r.version_name, r.upc, r.refused) for r in got) == [
        ("C1lp", "Vinyl", None, False), ("C1new", "Tape", "7", False), ("C2lp", "LP", "3", True), ("C3lp", "LP", "4", True), ("C4lp", "LP", "5", False),
    ]


def test_products_in_use_stay(spark):
    md = master_data(
        spark, catalogs=[("C1", "Album", "Lead"), ("C1", "Twin", "Lead"), ("C2", "Album", "Lead"), ("C3", "Album", "Lead")],
        versions=[("C1lp", "LP", "1", "lp", "C1")], bundles=[("B1", "C1lp", "9", "Box"), ("B2", "C1lp", "8", "Pair")],
    )
    income = rows(spark, INCOME_LEDGER, {"bundle_number": "B1"}, {"bundle_number": "B1"}, {})
    expenses = rows(spark, EXPENSE_LEDGER, {"catalog_number": "C3"}, {})
    asked = spark.createDataFrame([("C1",), ("C2",), ("C2",), ("C3",), ("C9",)], "catalog_number string")
    report = corrections.deletable_products(md, asked, md.bundles, income, expenses)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("bundle", "B1", 2, False, 0), ("bundle", "B2", 0, True, 1), ("release", "C1", 1, False, 0), ("release", "C2", 0, True, 0), ("release", "C3", 1, False, 0),
    ]
    left = corrections.delete_products(md, report)
    assert sorted(r.catalog_number for r in left["catalogs"].collect()) == ["C1", "C1", "C3"]
    assert [r.bundle_number for r in left["bundles"].collect()] == [r.bundle_number for r in left["bundle_links"].collect()] == ["B1"]
