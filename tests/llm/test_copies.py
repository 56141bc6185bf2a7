"""Dropping copies moves only the texts that may be copies."""

from pyspark.sql import functions as F

from tallyroll.llm.tables import may_be_among, without_copies


def test_few_other_marks_pass_for_listed_ones(spark):
    marks = spark.range(1000).select(F.xxhash64("id").alias("mark"))
    tested = spark.range(20000).select("id", may_be_among(marks)(F.xxhash64("id")).alias("may"))
    found = {r.id for r in tested.where("may").collect()}
    assert set(range(1000)) <= found and len(found) < 1200


def test_named_rows_go_and_repeated_ones_stay_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "c"), (None, "d"), (4, None)], "doc_id long, text string")
    named = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, mark string")
    mark = F.coalesce("text", F.lit(""))
    left = lambda repeated: sorted(map(str, map(tuple, without_copies(docs, mark, named((1, "a"), (None, "d")), repeated).collect())))
    assert left(named((3, "c"))) == ["(1, 'b')", "(2, 'a')", "(3, 'c')", "(4, None)"]
    assert left(named()) == ["(1, 'b')", "(2, 'a')", "(3, 'c')", "(3, 'c')", "(4, None)"]
