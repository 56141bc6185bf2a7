"""Bulk edits and corrections on small rows built here.  Names and codes are made up."""

from decimal import Decimal as D

from tallyroll.operators import corrections, review
from tallyroll.sources.schemas import FEE_SETTINGS, OPENING_FEED, STAGED_EXPENSES
from tests.test_rules import master_data


def test_catalog_edits_never_erase_with_empty_values(spark):
    existing = spark.createDataFrame(
        [("C1", "Old One", "A"), ("C2", "Old Two", "B")], "catalog_number string, catalog_name string, artist_name string"
    )
    edits = spark.createDataFrame(
        [("C1", "New One", ""), ("C2", None, "Z"), ("C3", "Three", None)],
        "catalog_number string, catalog_name string, artist_name string",
    )
    got = sorted(tuple(r) for r in corrections.merge_catalog_edits(existing, edits).collect())
    assert got == [("C1", "New One", "A"), ("C2", "Old Two", "Z"), ("C3", "Three", None)]


def test_fee_changes_overwrite_all_three_values(spark):
    settings = spark.createDataFrame(
        [("shopify", D("0.05"), D("3.00"), D("7.00")), ("bandcamp", D("0"), D("0"), D("0"))], FEE_SETTINGS
    )
    changes = spark.createDataFrame([("shopify", D("0.06"), None, D("8.00")), ("sds", D("0"), D("1.00"), D("0"))], FEE_SETTINGS)
    got = sorted(tuple(r) for r in corrections.merge_fee_settings(settings, changes).collect())
    assert got == [
        ("bandcamp", D("0.000000"), D("0.00"), D("0.00")),
        ("sds", D("0.000000"), D("1.00"), D("0.00")),
        ("shopify", D("0.060000"), None, D("8.00")),
    ]


def test_deleting_artists_is_blocked_by_releases(spark):
    md = master_data(
        spark,
        catalogs=[("C1", "Album", "Lead")],
        tracks=[("I1", "lead", "t1", 1, "C1"), ("I2", "guest", "t2", 2, "C1"), ("I3", "guest", "t3", 1, None)],
    )
    names = spark.createDataFrame([("Lead",), ("Guest",), ("Nobody",)], "artist_name string")
    report, artists, tracks, links = corrections.delete_artists(md, names)
    assert sorted(tuple(r) for r in report.collect()) == [("Guest", False, True, 2), ("Lead", True, False, 0)]
    assert sorted(r[0] for r in artists.collect()) == ["Lead"]
    assert sorted(r["isrc"] for r in tracks.collect()) == ["I1"]
    assert sorted(r["isrc"] for r in links.collect()) == ["I1"]


def test_replacing_members_leaves_other_bundles(spark):
    md = master_data(
        spark,
        catalogs=[("C1", "Album", "A")],
        versions=[("C1lp", "LP", "1", "lp", "C1"), ("C1cd", "CD", "2", "cd", "C1"), ("C1digi", "Digital", "3", "digital", "C1")],
        bundles=[("B1", "C1lp", "9", "Box"), ("B1", "C1cd", "9", "Box"), ("B2", "C1lp", "8", "Pair"), ("B2", "C1cd", "8", "Pair")],
    )
    new = spark.createDataFrame([("B1", "C1digi"), ("B1", "C1digi"), ("B1", "unknown"), ("B3", "unknown")], "bundle_number string, version_number string")
    got = sorted(tuple(r) for r in corrections.replace_bundle_members(md.bundle_links, new, md.versions).collect())
    assert got == [("B1", "C1digi", 1), ("B2", "C1cd", 2), ("B2", "C1lp", 2)]


def test_opening_fixes_only_to_registered_names(spark):
    md = master_data(spark, catalogs=[("C1", "Album", "Real Name")])
    opening = spark.createDataFrame([("Reel Name", D("5.00")), ("Reel Name", D("1.00")), ("Ghost", D("2.00"))], OPENING_FEED)
    fixes = spark.createDataFrame([("Reel Name", "Real Name"), ("Ghost", "Not Registered")], "written_name string, artist_name string")
    got = sorted(tuple(r) for r in corrections.fix_opening_balances(opening, fixes, md).collect())
    assert got == [("Ghost", D("2.00"), False), ("Real Name", D("1.00"), True), ("Real Name", D("5.00"), True)]


def test_expense_maps_apply_only_inside_their_queue(spark):
    md = master_data(spark, catalogs=[("C1", "Album", "Real Name")])
    rows = [
        ("f", None, "REAL NAME", None, "v", "advance", "d", D("1.00"), "x"),
        ("f", None, "REAL NAME", "C1", "v", "advance", "d", D("2.00"), "x"),
        ("f", None, None, "c-1", "v", "Recoupable ", "d", D("3.00"), "x"),
    ]
    staged = spark.createDataFrame(rows, STAGED_EXPENSES)
    flagged = review.flag_expenses(staged, md)
    artist_map = spark.createDataFrame([("REAL NAME", "Real Name")], "old string, new string")
    catalog_map = spark.createDataFrame([("c-1", "C1")], "old string, new string")
    type_map = spark.createDataFrame([("Recoupable ", "recoupable")], "old string, new string")
    got = sorted(
        (r["net"], r["artist_name"], r["catalog_number"], r["expense_type"])
        for r in corrections.fix_expenses_by_rule(flagged, artist_map, catalog_map, type_map).collect()
    )
    # The second row names a catalog, so it is in no artist queue and keeps its written name.
    assert got == [
        (D("1.00"), "Real Name", None, "advance"),
        (D("2.00"), "REAL NAME", "C1", "advance"),
        (D("3.00"), None, "C1", "recoupable"),
    ]


def test_artist_lookup_lists_releases_editions_and_loose_tracks(spark):
    from tallyroll.operators.reports import artist_catalogs

    md = master_data(
        spark,
        catalogs=[("C1", "Album", "Lead"), ("C2", "Merch", "Lead"), ("C3", "Other", "Someone")],
        versions=[("C1lp", "LP", "1", "lp", "C1"), ("C1cd", "CD", "2", "cd", "C1")],
        tracks=[("I1", "lead", "On Album", 1, "C1"), ("I2", "lead", "Guest Spot", 1, "C3"), ("I3", "lead", None, None, None)],
    )
    def key(t):
        return tuple("" if v is None else v for v in t)

    got = sorted((tuple(r) for r in artist_catalogs(md, "Lead").collect()), key=key)
    assert got == sorted([
        ("Lead", "C1", "Album", "C1cd", "cd", None, None),
        ("Lead", "C1", "Album", "C1lp", "lp", None, None),
        ("Lead", "C2", "Merch", None, None, None, None),
        ("Lead", None, None, None, None, "I2", "Guest Spot"),
        ("Lead", None, None, None, None, "I3", None),
    ], key=key)
    assert artist_catalogs(md, "Nobody").count() == 0
