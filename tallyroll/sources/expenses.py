"""Expense sheets: any subset of the expense columns, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.sources.schemas import STAGED_EXPENSES


def conform_expenses(raw: DataFrame) -> DataFrame:
    """Stamp each row with its file name and keep the expense columns, NULL where a sheet
    lacks one.  Values are copied unchanged: no trimming or case change, '' stays ''."""
    present = set(raw.columns)
    out = []
    for field in STAGED_EXPENSES.fields:
        source = "source_file" if field.name == "statement" else field.name
        value = F.col(source) if source in present else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    if "line_id" in present:
        out.append(F.col("line_id"))
    return raw.select(*out)
