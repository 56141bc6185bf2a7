"""Period statements: detail, per-artist summary, settlement and carried-forward balances.

    balance_forward = round2(previous_balance + (sales - recoupables) / 2 - advances)

Sales, advances and recoupables are each rounded to cents first; the half is not rounded
before the balance is.  Because every period's balance is rounded, a chain of periods is a
fold per artist, not a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, StructField, StructType

from tallyroll.functions.money import CENTS, as_cents
from tallyroll.operators.allocation import allocate_expenses, allocate_income
from tallyroll.operators.dimensions import MasterData
from tallyroll.sources.schemas import SETTLED_COLUMNS, STATEMENT_DETAIL, STATEMENT_DETAIL_COLUMNS

# The stored detail keeps, besides its published columns, the period and the posted UPC (so
# editions can later be excluded by UPC).
DETAIL_COLUMNS = ["period_no"] + STATEMENT_DETAIL_COLUMNS + ["upc"]


def _fit(df: DataFrame) -> DataFrame:
    """Project a part of the statement to the detail columns, NULL where it has none."""
    types = {f.name: f.dataType for f in STATEMENT_DETAIL.fields}
    types["period_no"] = IntegerType()
    types["upc"] = STATEMENT_DETAIL["isrc"].dataType
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
            for c in DETAIL_COLUMNS
        ]
    )


def generate_statement(income: DataFrame, expenses: DataFrame, md: MasterData, stored: bool = False) -> DataFrame:
    """Every artist's allocated income and expense lines of the tagged period(s).

    ``income`` and ``expenses`` are ledger rows already tagged with ``period_no``; ``stored`` says
    that they are read from tables (see ``allocate_income``).
    """
    return _fit(allocate_income(income, md, stored)).unionByName(_fit(allocate_expenses(expenses, md)))


def period_figures(detail: DataFrame) -> DataFrame:
    """Per (period, artist): sales, advances and recoupables, each rounded to cents.  One
    conditional aggregate instead of three scans; rows of no known artist are left out."""
    income = F.col("transaction_type") == "income"
    expense = F.col("transaction_type") == "expense"
    return (
        detail.where(F.col("artist_name").isNotNull())
        .groupBy("period_no", "artist_name")
        .agg(
            as_cents(F.sum(F.when(income, F.col("artist_net")))).alias("sales"),
            as_cents(F.sum(F.when(expense & (F.col("expense_type") == "advance"), F.col("artist_net")))).alias("advances"),
            as_cents(F.sum(F.when(expense & (F.col("expense_type") == "recoupable"), F.col("artist_net")))).alias("recoupables"),
            F.count_if(income).alias("_income_rows"),
            F.count_if(expense & (F.col("expense_type") == "advance")).alias("_advance_rows"),
            F.count_if(expense & (F.col("expense_type") == "recoupable")).alias("_recoupable_rows"),
        )
    )


def sales_by_artist(detail: DataFrame) -> DataFrame:
    return period_figures(detail).where("_income_rows > 0").select("artist_name", "sales")


def advances_by_artist(detail: DataFrame) -> DataFrame:
    return period_figures(detail).where("_advance_rows > 0").select("artist_name", "advances")


def recoupables_by_artist(detail: DataFrame) -> DataFrame:
    return period_figures(detail).where("_recoupable_rows > 0").select("artist_name", "recoupables")


def previous_balances(predecessor: DataFrame) -> DataFrame:
    """Balance brought forward per artist: the predecessor's balances summed (repeated rows
    add up) and rounded to cents."""
    return predecessor.groupBy("artist_name").agg(as_cents(F.sum("balance_forward")).alias("previous_balance"))


def _each_period(artists: DataFrame, period_nos: list[int]) -> DataFrame:
    """Every artist once per period; the period list is a short parameter, expanded in place
    rather than cross-joined."""
    return artists.select(
        "artist_name", F.explode(F.array(*[F.lit(p) for p in period_nos])).alias("period_no")
    )


def statement_summary(
    detail: DataFrame, previous: DataFrame, artists: DataFrame, period_nos: list[int] = (1,)
) -> DataFrame:
    """Previous balance, sales, advances and recoupables for every registered artist and
    period, 0 where absent."""
    base = _each_period(artists, list(period_nos))
    figures = period_figures(detail).select("period_no", "artist_name", "sales", "advances", "recoupables")
    out = base.join(figures, ["period_no", "artist_name"], "left").join(previous, "artist_name", "left")
    zero = F.lit(0).cast(CENTS)
    return out.select(
        "period_no",
        "artist_name",
        F.coalesce("previous_balance", zero).cast(CENTS).alias("previous_balance"),
        F.coalesce("sales", zero).alias("sales"),
        F.coalesce("advances", zero).alias("advances"),
        F.coalesce("recoupables", zero).alias("recoupables"),
    )


def _half(total: Column) -> Column:
    return total / F.lit(2)


def settle(summary: DataFrame) -> DataFrame:
    """The period close: half of sales less recoupables to the artist, and the balance."""
    total = F.col("sales") - F.col("recoupables")
    return summary.select(
        *[c for c in summary.columns if c not in SETTLED_COLUMNS],
        *SETTLED_COLUMNS[:5],
        total.cast(CENTS).alias("total_to_split"),
        as_cents(_half(total)).alias("split"),
        as_cents(F.col("previous_balance") + _half(total) - F.col("advances")).alias("balance_forward"),
    )


def statement_total(settled: DataFrame) -> DataFrame:
    """Sum of all balances carried forward, negatives included; 0 when there are none."""
    return settled.agg(F.coalesce(F.sum("balance_forward"), F.lit(0)).cast(CENTS).alias("total"))


_PERIOD = StructType(
    [
        StructField("period_no", IntegerType()),
        StructField("previous_balance", CENTS),
        StructField("sales", CENTS),
        StructField("advances", CENTS),
        StructField("recoupables", CENTS),
        StructField("total_to_split", CENTS),
        StructField("split", CENTS),
        StructField("balance_forward", CENTS),
    ]
)


OPENING_BALANCES = 0  # the period number that stands for the opening balances


def period_lookup(predecessors: dict[int, int | None], period_no: Column) -> Column:
    """The predecessor of a period by a short list of them; NULL for none."""
    pairs = [F.lit(v).cast("int") for pair in predecessors.items() for v in pair]
    return F.try_element_at(F.create_map(*pairs).cast("map<int,int>"), period_no)


def carry_forward(summary: DataFrame, predecessors: dict[int, int | None] | None = None) -> DataFrame:
    """Chain periods per artist: each opens with its predecessor's rounded balance.

    ``predecessors`` names an earlier period for each, ``OPENING_BALANCES``, or None to open
    from nothing; without it, periods follow one another and the first opens from the opening
    balances, which are the ``previous_balance`` of the summary's first period.

    Each artist's periods (a bounded list, one entry per period) are folded in order with
    the SQL ``aggregate`` function, so the whole chain runs in one JVM-side pass.
    """
    per_artist = summary.groupBy("artist_name").agg(
        F.sort_array(
            F.collect_list(F.struct("period_no", "previous_balance", "sales", "advances", "recoupables"))
        ).alias("periods")
    )
    init = F.struct(
        F.create_map(F.lit(OPENING_BALANCES), F.col("periods")[0]["previous_balance"].cast(CENTS)).alias("balances"),
        F.array().cast(ArrayType(_PERIOD)).alias("rows"),
    )

    def step(acc: Column, p: Column) -> Column:
        if predecessors is None:
            previous = F.array_max(F.map_keys(acc["balances"]))
        else:
            previous = period_lookup(predecessors, p["period_no"])
        opening = F.coalesce(F.try_element_at(acc["balances"], previous), F.lit(0)).cast(CENTS)
        total = (p["sales"] - p["recoupables"]).cast(DecimalType(19, 2))
        balance = F.round(opening + total / F.lit(2) - p["advances"], 2).cast(CENTS)
        row = F.struct(
            p["period_no"].alias("period_no"),
            opening.alias("previous_balance"),
            p["sales"].alias("sales"),
            p["advances"].alias("advances"),
            p["recoupables"].alias("recoupables"),
            total.cast(CENTS).alias("total_to_split"),
            F.round(total / F.lit(2), 2).cast(CENTS).alias("split"),
            balance.alias("balance_forward"),
        )
        settled = F.map_concat(acc["balances"], F.create_map(p["period_no"], balance))
        return F.struct(settled.alias("balances"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    folded = per_artist.select("artist_name", F.aggregate("periods", init, step)["rows"].alias("rows"))
    return folded.select("artist_name", F.explode("rows").alias("p")).select(
        F.col("p.period_no").alias("period_no"), "artist_name", *[F.col(f"p.{c}").alias(c) for c in SETTLED_COLUMNS[1:]]
    )


def exclude_versions(detail: DataFrame, excluded: DataFrame, md: MasterData) -> DataFrame:
    """Statement lines without the income of the given editions (by SKU, or by the UPC of a
    listed SKU).  Lines without an edition, and expense lines, stay.  A left anti join, not
    ``NOT IN``, so NULL SKUs are kept."""
    skus = excluded.select(F.col("version_number").alias("_x_sku")).distinct()
    upcs = (
        md.versions.join(excluded.select("version_number").distinct(), "version_number", "left_semi")
        .where(F.col("upc").isNotNull())
        .select(F.col("upc").alias("_x_upc"))
        .distinct()
    )
    income = F.col("transaction_type") == "income"
    by_sku = detail.join(
        skus, income & (detail["version_number"] == skus["_x_sku"]), "left_anti"
    )
    return by_sku.join(upcs, income & (by_sku["upc"] == upcs["_x_upc"]), "left_anti")
