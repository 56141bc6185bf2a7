"""Small relational helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_per_key(df: DataFrame, keys: list[str], order: list[Column | str], nulls_last: bool = True) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (then by every other column).

    Written as ``min(struct(...))`` grouped by key rather than ``row_number`` over a window:
    the aggregate is partially computed before the shuffle, so a key held by a third of all
    rows still reaches its reducer as one row per map task.  With ``nulls_last`` each order
    column is preceded by its NULL flag, so NULL sorts after every value.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    fields = []
    for i, c in enumerate(order_cols):
        if nulls_last:
            fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in rest])


def empty_array_if_null(col: Column) -> Column:
    return F.coalesce(col, F.array())


def spread_key(key: Column, *salt: Column | str) -> Column:
    """Join key for a left lookup whose left side has many rows without a key.

    A NULL key can never match, but a shuffle would still send every such row to the one
    reducer that NULL hashes to.  Replacing it with a distinct non-matching value (a control
    character, which no real key holds, plus a hash of the row's own columns) spreads those
    rows evenly and leaves the result unchanged.  The hash is deterministic, so a recomputed
    task after an executor loss shuffles its rows exactly as before.
    """
    salt_cols = [F.col(s) if isinstance(s, str) else s for s in salt]
    filler = F.concat(F.lit("\u0001"), F.xxhash64(*salt_cols).cast("string"))
    return F.coalesce(key.cast("string"), filler)


def left_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: Column,
    lookup_key: str,
    salt: list[str],
) -> DataFrame:
    """Left join ``fact`` to ``lookup`` (unique on ``lookup_key``) on ``fact_key``.

    The lookup never adds rows.  NULL fact keys are spread with ``spread_key``.  Whether the
    lookup is broadcast is left to adaptive execution, which measures it at run time.
    """
    keyed = fact.withColumn("_lookup_key", spread_key(fact_key, *salt))
    return keyed.join(lookup, keyed["_lookup_key"] == lookup[lookup_key], "left").drop(
        "_lookup_key", lookup[lookup_key]
    )


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equal on every column, NULLs compared as equal."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond
