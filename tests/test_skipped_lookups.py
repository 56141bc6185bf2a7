"""Lines that a lookup cannot concern never enter its join, so they are not shuffled for it."""

from pyspark.sql import functions as F

from tallyroll.operators.allocation import allocate_income
from tallyroll.operators.matching import match_staged_sales
from tallyroll.operators.posting import sold_versions
from tallyroll.plans.books import Books
from tallyroll.sources.schemas import INCOME_LEDGER, STAGED_SALES
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _one_line(spark, schema, **values):
    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_titles_are_looked_up_only_for_lines_with_one(spark):
    md = Books(spark, data_dir("sf0.001")).md
    untitled = _one_line(spark, STAGED_SALES, type="album", medium="digital", amount=1)
    titled = _one_line(spark, STAGED_SALES, type="album", medium="digital", amount=1, album_name="x")
    assert "title_key" not in _plan(match_staged_sales(untitled, md))
    assert "title_key" in _plan(match_staged_sales(titled, md))
    assert match_staged_sales(untitled.unionByName(titled), md).count() == 2


def test_stored_track_income_is_not_joined_to_the_artists_of_releases(spark):
    md = Books(spark, data_dir("sf0.001")).md
    line = _one_line(spark, INCOME_LEDGER, type="track", medium="digital", isrc="i", track_artist="A", label_net=2)
    shared = allocate_income(line.withColumn("period_no", F.lit(1)), md, stored=True)
    assert "_target" not in _plan(shared)
    assert [(r.artist_name, r.artist_net) for r in shared.collect()] == [("A", 2)]


def test_lines_alike_are_looked_up_once_for_the_versions_sold(spark):
    for feeds in ("sf0.001", "odd"):
        books = Books(spark, data_dir(feeds))
        posted = {r[0] for r in books.income_ledger.select("version_number").distinct().collect()}
        sold = [r[0] for r in sold_versions(books.staged_sales, books.md).collect()]
        assert len(sold) == len(posted) and set(sold) == posted
    line = _one_line(spark, STAGED_SALES, type="album", medium="digital").drop("version_number")
    lines = line.crossJoin(spark.range(1000).select((F.col("id") % 2).cast("string").alias("version_number")))
    looked_up = _plan(sold_versions(lines, books.md)).split("Range (0, 1000")[0].splitlines()
    # Read upwards from the lines: they are reduced before they meet a lookup.
    steps = [step for step in reversed(looked_up) if "Aggregate" in step or "Join LeftOuter" in step]
    assert "Aggregate" in steps[0]
