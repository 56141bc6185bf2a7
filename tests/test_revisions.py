"""Edits of lines, artists, bundles and recordings, late imports, and reports on releases, on a few
rows made up for the tests."""

from datetime import date
from decimal import Decimal as D

import pytest

from tallyroll.operators import corrections, people, reports
from tallyroll.operators.posting import register_imports
from tallyroll.plans import jobs
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.schemas import CHANGE_REQUESTS, EXPENSE_LEDGER, INCOME_LEDGER, STAGED_EXPENSES, STAGED_SALES, TRACK_EDITS
from tests.test_rules import master_data, staged_row
from tests.test_stored_statements import rows, sale


def requests(spark, *values):
    numbered = [{"edit_no": i} | v for i, v in enumerate(values, start=1)]
    return rows(spark, CHANGE_REQUESTS, *numbered)


def test_line_edits_name_exact_lines_and_the_last_wins(spark):
    lines = [("a", "1", "LP", "1"), ("a", "1", None, "2"), ("a", None, "LP", "3"), ("b", "1", "LP", "4"), ("a", "2", "LP", "5"), ("a", "1", "LP", "1")]
    staged = spark.createDataFrame(
        [staged_row(distributor="shopify", statement=s, order_id=o, description=d, amount=D(a), upc_id="u") for s, o, d, a in lines], STAGED_SALES
    )
    name = {"subject": "line", "distributor": "shopify", "statement": "a", "order_id": "1"}
    edits = requests(
        spark, name | {"description": "LP", "action": "upc", "new_code": "x"}, name | {"description": "LP", "action": "upc", "new_code": None},
        name | {"description": "LP", "action": "refund", "new_amount": D("7.00")}, name | {"description": None, "action": "upc", "new_code": "u"},
        name | {"order_id": "2", "description": "LP", "action": "delete"}, name | {"order_id": "2", "description": "LP", "action": "upc", "new_code": "y"},
        name | {"order_id": None, "description": "LP", "action": "upc", "new_code": "y"}, name | {"description": "LP", "action": "paint", "new_code": "y"},
    )
    got = corrections.apply_line_edits(staged, edits).collect()
    assert sorted((r.statement, str(r.order_id), str(r.description), int(r.amount), str(r.upc_id), r.edited) for r in got) == [
        ("a", "1", "LP", 7, "None", True), ("a", "1", "LP", 7, "None", True), ("a", "1", "None", 2, "u", True),
        ("a", "None", "LP", 3, "u", False), ("b", "1", "LP", 4, "u", False),
    ]


def test_corrections_outlive_another_matching(spark, tmp_path):
    md = master_data(spark, catalogs=[("C1", "Album", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1"), ("C1cd", "CD", "2", "cd", "C1")])
    ws = Workspace(spark, str(tmp_path))
    jobs.rewrite_staged_sales(ws, spark.createDataFrame(
        [staged_row(distributor="shopify", statement="f", order_id="1", description="LP", version_number="c1-lp", amount=D(1), type="album", medium="physical")], STAGED_SALES
    ))
    edit = {"subject": "line", "distributor": "shopify", "statement": "f", "order_id": "1", "description": "LP", "action": "upc", "new_code": "2"}
    jobs.keep_line_edits(ws, requests(spark, edit))
    assert [jobs.match_stored(ws, md).first().upc_id for _ in range(2)] == ["2", "2"]


def test_expense_edits_set_what_they_name(spark):
    lines = [("a", "x", "Lead", "advance"), ("a", None, "Lead", "advance"), ("b", "x", "Lead", "advance")]
    staged = rows(spark, STAGED_EXPENSES, *[{"statement": s, "description": d, "artist_name": a, "expense_type": t} for s, d, a, t in lines])
    name = {"subject": "expense", "statement": "a", "description": "x"}
    edits = requests(spark, name | {"action": "type", "new_value": "recoupable"}, name | {"action": "artist", "new_value": None}, name | {"description": None, "action": "artist", "new_value": "New"})
    got = corrections.apply_expense_edits(staged, edits).collect()
    assert sorted((r.statement, str(r.description), str(r.artist_name), r.expense_type, r.edited) for r in got) == [
        ("a", "None", "New", "advance", True), ("a", "x", "None", "recoupable", True), ("b", "x", "Lead", "advance", False),
    ]


def test_contacts_are_owed_for_all_their_artists(spark):
    artists = spark.createDataFrame([("Ann",), ("Bob",), ("Cat",), ("Dee",)], "artist_name string")
    edits = requests(
        spark, {"subject": "contact", "contact_no": 1, "prenom": "Old", "bban": "X1"}, {"subject": "contact", "contact_no": 1, "prenom": "New", "bban": ""},
        {"subject": "artist", "artist_name": "Ann", "contact_no": 1, "new_artist_name": "Anna"}, {"subject": "artist", "artist_name": "Ann", "new_artist_name": ""},
        {"subject": "artist", "artist_name": "Anna", "new_artist_name": "no"}, {"subject": "artist", "artist_name": "Bob", "contact_no": 1, "new_artist_name": "Anna"},
        {"subject": "artist", "artist_name": "Cat", "contact_no": 9, "new_artist_name": "refused"}, {"subject": "contact"},
    )
    edited = people.merge_artist_edits(artists, edits)
    assert sorted((r.artist_name, r.new_name, r.contact_no) for r in edited.collect()) == [("Ann", "Anna", 1), ("Bob", "Anna", 1), ("Cat", "Cat", None), ("Dee", "Dee", None)]
    balances = [("Ann", D("10.00")), ("Bob", D("-3.00")), ("Cat", D("5.00")), ("Dee", D("0.00"))]
    owed = people.payment_list(spark.createDataFrame(balances, "artist_name string, balance_forward decimal(18,2)"), edited, people.contacts(edits))
    assert {r.contact_no: (r.prenom, r.bban, r.artists, r.balance, r.payable) for r in owed.collect()} == {
        1: ("New", "X1", ["Anna", "Anna"], D("7.00"), True), None: (None, None, ["Cat", "Dee"], D("5.00"), False),
    }


@pytest.fixture
def catalog(spark):
    return master_data(
        spark, catalogs=[("C1", "Album", "Lead"), ("C2", "Other", "Lead")], versions=[("C1lp", "LP", "1", "lp", "C1"), ("C2lp", "LP", None, "lp", "C2")],
        tracks=[("I1", "lead", "Song", 1, "C1"), ("I1", "lead", "Song", 1, "C2")], bundles=[("B1", "C1lp", "9", "Box"), ("B1", "C2lp", "9", "Box"), ("B2", "C1lp", "1", "Pair")],
    )


def test_bundle_edits_overwrite_whole_bundles(spark, catalog):
    edits = requests(
        spark, {"subject": "bundle", "bundle_number": "B1", "new_bundle_number": "no"},
        {"subject": "bundle", "bundle_number": "B1", "new_bundle_number": "B3", "members": ["C2lp", "C2lp", None, "zz"]},
        {"subject": "bundle", "bundle_number": "B3", "new_bundle_number": "no"},
    )
    got = corrections.merge_bundle_edits(catalog, edits).collect()
    assert sorted(tuple(r) for r in got) == [("B1", "B3", None, None, ["C2lp"], True), ("B2", "B2", "Pair", "1", ["C1lp"], False)]


def test_codes_find_all_that_carry_them(spark, catalog):
    codes = spark.createDataFrame([("1",), ("I1",), ("B1",), ("x",)], "code string")
    assert sorted(tuple(r) for r in reports.find_products(catalog, codes).collect()) == [
        ("1", "upc", "bundle", "Pair", ["C1"]), ("1", "upc", "version", "LP", ["C1"]),
        ("B1", "bundle", "bundle", "Box", ["C1", "C2"]), ("I1", "isrc", "track", "Song", ["C1", "C2"]),
    ]


def test_break_even_is_the_day_after_the_last_loss(spark, catalog):
    day = lambda n: date(2020, 1, n)
    income = rows(spark, INCOME_LEDGER, sale(day(2), "10"), sale(day(4), "5"), sale(day(5), "1"), sale(day(1), "3", "C2lp"), sale(day(1), "9", None))
    spent = lambda d, net, catalog_number="C1", kind="recoupable": {"date": d, "net": D(net), "catalog_number": catalog_number, "expense_type": kind}
    expenses = rows(spark, EXPENSE_LEDGER, spent(day(1), "4"), spent(day(3), "9"), spent(day(6), "99", kind="advance"), spent(day(9), "3.01", "C2"), spent(None, "50"))
    got = {r.catalog_number: tuple(r)[1:] for r in reports.release_break_even(income, expenses, catalog).collect()}
    assert got == {"C1": (D("16.00"), D("13.00"), D("3.00"), day(4)), "C2": (D("3.00"), D("3.01"), D("-0.01"), None)}


def test_posted_lines_follow_their_recording(spark, catalog):
    edits = spark.createDataFrame([(1, "I1", "Song", "I9", "Tune", 1, "New")], TRACK_EDITS)
    ledger = rows(spark, INCOME_LEDGER, {"isrc": "I1", "track_artist": "Lead"}, {"isrc": "I2", "track_artist": "Lead"}, {"track_artist": None})
    got = corrections.follow_track_edits(ledger, catalog.tracks, edits).collect()
    assert sorted((str(r.isrc), str(r.track_artist)) for r in got) == [("I1", "New"), ("I2", "Lead"), ("None", "None")]


def test_imports_arrive_with_their_last_line(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ledger = rows(spark, INCOME_LEDGER, sale(date(2020, 1, 5), "1"), sale(date(2020, 2, 5), "2"), sale(date(2020, 1, 6), "3", distributor="sds"), sale(date(2020, 2, 7), "4", distributor="master"), sale(date(2021, 2, 7), "5", distributor="master"))
    ws.replace("import_registry", register_imports(ledger, rows(spark, STAGED_EXPENSES)))
    months = [(1, date(2020, 1, 1), date(2020, 1, 31)), (2, date(2020, 2, 1), date(2020, 2, 29))]
    on_time, late = jobs.by_arrival(ws, ledger, months)
    assert sorted(int(r.amount) for r in on_time.collect()) == [2, 3] and sorted(int(r.amount) for r in late.collect()) == [1, 4]
