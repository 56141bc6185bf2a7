"""Text keys and name cleaning, all as built-in Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name is split into maximal runs of letters (any script) and runs of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Runs of letters are maximal, so ``o'neil jean-luc`` becomes ``O'Neil Jean-Luc``;
    Spark's ``initcap`` splits on spaces only and would give ``O'neil Jean-luc``.
    Runs of non-letters are kept as they are.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_artist_name(col: Column) -> Column:
    """Artist names as the catalog and track sheets register them: typographic apostrophe
    replaced by a plain one, then title-cased.  Spaces are kept."""
    return title_case(F.replace(col, F.lit("’"), F.lit("'")))


def sku_key(col: Column) -> Column:
    """Loose SKU key: lower case, hyphens removed, so ``TEST-01-lp`` meets ``test01lp``."""
    return F.lower(F.replace(col, F.lit("-"), F.lit("")))


def null_literal(col: Column) -> Column:
    """Master-data sheets write a missing value as the text ``NULL``."""
    return F.when(col == F.lit("NULL"), F.lit(None).cast("string")).otherwise(col)


def no_spaces(col: Column) -> Column:
    """Remove every space, as distributors pad UPCs and catalog numbers."""
    return F.replace(col, F.lit(" "), F.lit(""))
