"""Operators without SQL statements, checked against brute-force Python over the same rows
or by exact round trips."""

import collections
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyroll.operators import corrections
from tallyroll.plans.books import Books
from tallyroll.sources.feeds import read_feed
from tests.conftest import data_dir


def test_prorate_reversals_matches_python(spark):
    feeds = data_dir("odd")
    raw = read_feed(spark, feeds, "store_sales")
    got = collections.Counter(tuple(r) for r in corrections.prorate_reversals(raw).collect())
    rows = [r for r in raw.collect() if r["item_type"] == "reversal"]
    sums = collections.defaultdict(lambda: [None, None])
    for r in rows:
        k = (r["source_file"], r["bandcamp_transaction_id"])
        for i, c in enumerate(["item_total", "change_to_payout_balance"]):
            if r[c] is not None:
                sums[k][i] = (sums[k][i] or 0) + r[c]
    want = collections.Counter()
    q = Decimal("1e-18")
    for r in rows:
        t, c = sums[(r["source_file"], r["bandcamp_transaction_id"])]
        if t in (None, 0) or c is None or r["item_total"] is None:
            new = None
        else:
            new = (r["item_total"] * c / t).quantize(q, rounding=ROUND_HALF_UP)
        want[(r["source_file"], r["bandcamp_transaction_id"], r["item_total"], new)] += 1
    assert got == want


def test_bundle_split_conserves_net(spark):
    b = Books(spark, data_dir("odd"))
    from tallyroll.operators.allocation import split_bundles

    ledger = b.period_income
    split = split_bundles(ledger, b.md.bundle_links)
    with_members = ledger.join(b.md.bundle_links.select("bundle_number").distinct(), "bundle_number", "left_semi")
    before = with_members.agg(F.sum("label_net")).first()[0] or 0
    after = split.where(F.col("bundle_number").isNotNull()).agg(F.sum("label_net")).first()[0] or 0
    lines = with_members.count()
    assert abs(before - after) <= Decimal("1e-18") * lines


def test_rules_first_match_wins_and_empty_rule_matches_all(spark):
    b = Books(spark, data_dir("odd"))
    flagged = b.flagged_sales
    rules = [
        {"rule_no": 2, "distributor": "shopify", "new_upc": "SECOND"},
        {"rule_no": 1, "distributor": "shopify", "medium": "physical", "new_upc": "FIRST"},
        {"rule_no": 3, "new_upc": "ANY"},
    ]
    fixed = corrections.fix_upc_by_rule(flagged, rules)
    assert fixed.count() == flagged.count()
    got = collections.Counter((r["distributor"], r["medium"], r["upc_id"]) for r in fixed.where("updated").collect())
    errors = flagged.where("album_error").collect()
    want = collections.Counter()
    for r in errors:
        if r["distributor"] == "shopify" and r["medium"] == "physical":
            new = "FIRST"
        elif r["distributor"] == "shopify":
            new = "SECOND"
        else:
            new = "ANY"
        want[(r["distributor"], r["medium"], new)] += 1
    assert got == want
    assert fixed.where("not updated").count() == flagged.count() - len(errors)


def test_line_ids_are_unique_and_stable(spark):
    b = Books(spark, data_dir("odd"))
    a = b.staged_with_ids("sddigital").select("line_id")
    assert a.count() == a.distinct().count()
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.staged_with_ids("sddigital").select("line_id").collect())
