"""Per-order distributor fees and each line's net after fees.

An order is (distributor, order_id); a line without an order id is an order of its own.  The
fee of an order with physical lines is ``(sum of physical amounts x percentage + flat fee)``
shared equally over its physical-line count and rounded to cents, then written to every line
of the order.  Digital and master lines, and lines below the distributor's limit, pay none.

The per-order sums are a grouped aggregate over physical lines only (partially aggregated
before the shuffle) joined back to the lines.  Digital and master lines, the bulk of the
volume, never take part in the join key, so a digital invoice of millions of lines costs
nothing here; a huge physical order is one aggregated row, and its lines on the probe side
are split by adaptive skew handling if the join is not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import AMOUNT, CENTS
from tallyroll.operators.common import spread_key
from tallyroll.operators.matching import ROW_SALT
from tallyroll.sources.sales import DISTRIBUTORS

NO_FEE_MEDIA = ("digital", "master")


def fee_settings_known(fee_settings: DataFrame) -> DataFrame:
    """Fee settings of the known distributors: at most one row per distributor of the fixed
    list, a size bound that makes broadcasting it safe at any data volume."""
    return fee_settings.where(F.col("distributor_name").isin(DISTRIBUTORS)).dropDuplicates(["distributor_name"])


def _order_key() -> F.Column:
    """Order key of lines that can carry a fee: NULL for digital and master lines and for
    lines without an order id (those are spread by ``spread_key``)."""
    fee_bearing = ~F.coalesce(F.col("medium").isin(*NO_FEE_MEDIA), F.lit(False))
    return F.when(
        fee_bearing & F.col("order_id").isNotNull(),
        F.concat_ws("\u0002", "distributor", "order_id"),
    )


def physical_sums(lines: DataFrame, *by: str) -> DataFrame:
    """What an order's fee is computed from: the sum and number of its physical lines, as
    ``order_key``, ``physical_sum`` and ``physical_lines``, further divided ``by`` columns."""
    keyed = lines.withColumn("order_key", _order_key()).where((F.col("medium") == "physical") & F.col("order_key").isNotNull())
    return keyed.groupBy(*by, "order_key").agg(
        F.sum("amount").cast(AMOUNT).alias("physical_sum"), F.count(F.lit(1)).alias("physical_lines")
    )


def order_totals(sums: DataFrame) -> DataFrame:
    """Add up partial ``physical_sums`` of the same order."""
    return sums.groupBy("order_key").agg(
        F.sum("physical_sum").cast(AMOUNT).alias("physical_sum"), F.sum("physical_lines").alias("physical_lines")
    )


def allocate_order_fees(
    lines: DataFrame, fee_settings: DataFrame, order_lines: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Add ``label_fee`` (cents) and ``label_net`` (amount less fee, rounded to 8 places).

    ``order_lines`` (default ``lines``) are the lines the per-order sums are taken from.
    Matching changes neither distributor, order id, medium nor amount, so the sums can come
    from the staged lines and ``lines`` (the matched ones) is then read only once.  Sums that are
    known already are given as ``totals`` (see ``order_totals``).
    """
    settings = F.broadcast(
        fee_settings_known(fee_settings).select(
            F.col("distributor_name").alias("_fee_distributor"),
            "order_percentage",
            "order_fee",
            "order_limit",
        )
    )
    keyed = lines.withColumn("_order", _order_key())
    physical = F.col("medium") == "physical"
    if totals is None:
        totals = physical_sums(lines if order_lines is None else order_lines)
    orders = totals.toDF("_order_join", "_phys_sum", "_phys_lines")
    joined = (
        keyed.withColumn("_order_join", spread_key(F.col("_order"), *ROW_SALT))
        .join(orders, "_order_join", "left")
        .join(settings, F.col("distributor") == F.col("_fee_distributor"), "left")
    )
    # A physical line without an order id is its own one-line order.
    own_order = physical & F.col("order_id").isNull()
    phys_sum = F.when(own_order, F.col("amount").cast(AMOUNT)).otherwise(F.col("_phys_sum"))
    phys_lines = F.when(own_order, F.lit(1)).otherwise(F.col("_phys_lines"))
    raw_fee = (phys_sum * F.col("order_percentage") + F.col("order_fee")) / phys_lines.cast("decimal(20,0)")
    fee = F.round(raw_fee, 2).cast(CENTS)
    waived = F.coalesce(F.col("medium").isin(*NO_FEE_MEDIA), F.lit(False)) | F.coalesce(
        F.col("amount") < F.col("order_limit"), F.lit(False)
    )
    label_fee = F.when(waived, F.lit(0).cast(CENTS)).otherwise(fee)
    out = joined.withColumn("label_fee", label_fee)
    out = out.withColumn("label_net", F.round(F.col("amount") - F.col("label_fee"), 8).cast(AMOUNT))
    return out.drop(
        "_order", "_order_join", "_phys_sum", "_phys_lines", "_fee_distributor",
        "order_percentage", "order_fee", "order_limit",
    )
