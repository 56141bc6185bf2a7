"""Business rules on small rows built here, including odd ones (NULLs, copies, ties).

Names, codes and amounts below are made up for the tests.
"""

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyroll.functions.text import clean_artist_name, sku_key
from tallyroll.operators.dimensions import MasterData
from tallyroll.operators.fees import allocate_order_fees
from tallyroll.operators.matching import match_staged_sales
from tallyroll.operators.statements import carry_forward, settle
from tallyroll.sources.schemas import (
    BUNDLE_FEED,
    CATALOG_FEED,
    FEE_SETTINGS,
    STAGED_SALES,
    TRACK_FEED,
    VERSION_FEED,
)


def staged_row(**values):
    row = {f.name: None for f in STAGED_SALES.fields}
    row.update(values)
    return tuple(row[f.name] for f in STAGED_SALES.fields)


def master_data(spark, catalogs=(), versions=(), tracks=(), bundles=()):
    return MasterData(
        spark.createDataFrame(list(catalogs), CATALOG_FEED),
        spark.createDataFrame(list(versions), VERSION_FEED),
        spark.createDataFrame(list(tracks), TRACK_FEED),
        spark.createDataFrame(list(bundles), BUNDLE_FEED),
    )


def test_title_case_splits_on_runs_of_letters(spark):
    df = spark.createDataFrame([("o'neil jean-luc",), ("o’brien",), ("ÉLAN  du",), (None,), ("",)], "n string")
    got = [r[0] for r in df.select(clean_artist_name(F.col("n"))).collect()]
    assert got == ["O'Neil Jean-Luc", "O'Brien", "Élan  Du", None, ""]


def test_sku_key_ignores_case_and_hyphens(spark):
    df = spark.createDataFrame([("TeSt01lP",), ("TEST01LP",), ("TEST-01-lp",)], "s string")
    assert {r[0] for r in df.select(sku_key(F.col("s"))).collect()} == {"test01lp"}


def test_loose_skus_resolve_to_one_edition(spark):
    md = master_data(
        spark,
        catalogs=[("TEST-01", "Test Album", "Some Artist")],
        versions=[("TEST-01lp", "Test LP", "123456789012", "lp", "TEST-01")],
    )
    staged = spark.createDataFrame(
        [
            staged_row(distributor="sdphysical", statement="f", version_number="TeSt01lP", upc_id=None, type="album", medium="physical", amount=D("1")),
            staged_row(distributor="sdphysical", statement="f", version_number="TEST01LP", upc_id="", type="album", medium="physical", amount=D("1")),
            staged_row(distributor="sdphysical", statement="f", version_number="TEST-01-lp", upc_id="999", type="album", medium="physical", amount=D("1")),
            staged_row(distributor="sdphysical", statement="f", version_number=None, upc_id=None, type="album", medium="lp", album_name="TEST album", amount=D("1")),
        ],
        STAGED_SALES,
    )
    got = match_staged_sales(staged, md).select("version_number", "upc_id").collect()
    assert [tuple(r) for r in got] == [("TEST-01lp", "123456789012")] * 4


def _fees(spark, amount, pct, flat, limit, medium="physical", order_id="o1"):
    lines = spark.createDataFrame(
        [staged_row(distributor="shopify", statement="f", order_id=order_id, medium=medium, type="album", amount=D(amount))],
        STAGED_SALES,
    )
    settings = spark.createDataFrame([("shopify", D(pct), D(flat), D(limit))], FEE_SETTINGS)
    r = allocate_order_fees(lines, settings).select("label_fee", "label_net").first()
    return r["label_fee"], r["label_net"]


def test_order_fee_examples(spark):
    assert _fees(spark, "10.15", "0", "3", "0") == (D("3.00"), D("7.15"))
    assert _fees(spark, "10.15", "0.05", "0", "0") == (D("0.51"), D("9.64"))
    assert _fees(spark, "6.26", "0", "3", "7") == (D("0.00"), D("6.26"))
    assert _fees(spark, "6.26", "0.01", "2", "5") == (D("2.06"), D("4.20"))
    assert _fees(spark, "6.26", "0.01", "2", "5", order_id=None) == (D("2.06"), D("4.20"))
    assert _fees(spark, "6.26", "0.01", "2", "5", medium="digital") == (D("0.00"), D("6.26"))


def test_order_fee_is_shared_equally_over_physical_lines(spark):
    lines = spark.createDataFrame(
        [
            staged_row(distributor="shopify", statement="f", order_id="o", medium="physical", amount=D("10.00")),
            staged_row(distributor="shopify", statement="f", order_id="o", medium="physical", amount=D("20.00")),
            staged_row(distributor="shopify", statement="f", order_id="o", medium="refund", amount=D("-5.00")),
            staged_row(distributor="bandcamp", statement="f", order_id="o", medium="physical", amount=D("1.00")),
        ],
        STAGED_SALES,
    )
    settings = spark.createDataFrame([("shopify", D("0.1"), D("3"), D("0")), ("bandcamp", D("0"), D("0"), D("0"))], FEE_SETTINGS)
    got = sorted((r["distributor"], r["medium"], r["label_fee"]) for r in allocate_order_fees(lines, settings).collect())
    # (30 x 0.1 + 3) / 2 physical lines = 3.00 on every line of the order, except the refund,
    # whose -5.00 is below the limit of 0; another distributor's order with the same id is a
    # different order.
    assert got == [("bandcamp", "physical", D("0.00")), ("shopify", "physical", D("3.00")), ("shopify", "physical", D("3.00")), ("shopify", "refund", D("0.00"))]


def _settle(spark, previous, sales, advances="0", recoupables="0"):
    df = spark.createDataFrame(
        [(1, "A", D(previous), D(sales), D(advances), D(recoupables))],
        "period_no int, artist_name string, previous_balance decimal(18,2), sales decimal(18,2), advances decimal(18,2), recoupables decimal(18,2)",
    )
    return settle(df).first()


def test_settlement_rounds_the_balance_not_the_half(spark):
    r = _settle(spark, "100", "100")
    assert (r["split"], r["balance_forward"]) == (D("50.00"), D("150.00"))
    r = _settle(spark, "-10.00", "0.01")
    assert (r["split"], r["balance_forward"]) == (D("0.01"), D("-10.00"))


def test_carry_forward_folds_rounded_balances(spark):
    rows = [(p, "A", D("0"), D("0.01"), D("0"), D("0")) for p in (1, 2, 3)]
    summary = spark.createDataFrame(
        rows,
        "period_no int, artist_name string, previous_balance decimal(18,2), sales decimal(18,2), advances decimal(18,2), recoupables decimal(18,2)",
    )
    got = sorted((r["period_no"], r["previous_balance"], r["balance_forward"]) for r in carry_forward(summary).collect())
    assert got == [(1, D("0.00"), D("0.01")), (2, D("0.01"), D("0.02")), (3, D("0.02"), D("0.03"))]


def test_three_equal_artists_get_a_third_each(spark):
    md = master_data(
        spark,
        catalogs=[("C1", "Comp", "Various Artists")],
        tracks=[("I1", "a", "t1", 1, "C1"), ("I2", "b", "t2", 2, "C1"), ("I3", "c", "t3", 3, "C1")],
    )
    got = sorted((r["artist_name"], r["share"]) for r in md.shares.collect())
    assert got == [("A", D("0.3333")), ("B", D("0.3333")), ("C", D("0.3333"))]


def test_sales_rounded_after_summing(spark):
    from tallyroll.operators.statements import sales_by_artist

    nets = ["0.01093420044805"] * 3 + ["0.02186840089695"] * 2
    detail = spark.createDataFrame(
        [(1, "income", "A", D(n)) for n in nets],
        "period_no int, transaction_type string, artist_name string, artist_net decimal(30,18)",
    ).withColumn("expense_type", F.lit(None).cast("string"))
    assert sales_by_artist(detail).first()["sales"] == D("0.08")
