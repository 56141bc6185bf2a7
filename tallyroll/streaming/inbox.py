"""Arriving sales files as Structured Streaming jobs.

``stream_sales_inbox`` reads a folder per distributor, one file per statement; ``stream_uploads``
reads uploaded CSV files, one per row.  ``foreachBatch`` hands each micro-batch to the same staging
and posting jobs that a scheduled run uses, so the ledger ends the same.

* Exactly once: progress is kept in a checkpoint, so a restart resumes with the files not yet
  committed.  A batch that is replayed after a failure takes the place of the same imports, and
  all tables of a batch change at once, so a file is never posted twice or in part.
* An order's fee counts all its lines, in whatever files and batches they came: the ledger's jobs
  keep what each import adds to an order and charge again only the imports that share one.
* No watermark and no lateness limit: a line dated before earlier files is posted under its
  own date and never dropped; statements generated afterwards include it.
* ``trigger(availableNow=True)`` processes everything present and stops, which suits a
  scheduled run; a long-running trigger works the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.dimensions import MasterData
from tallyroll.plans import jobs
from tallyroll.plans.workspace import Workspace
from tallyroll.sources.csv import LAYOUTS
from tallyroll.sources.sales import SALES_LAYOUTS
from tallyroll.sources.schemas import CSV_UPLOADS, FEEDS
from tallyroll.sources.uploads import latest_uploads


def _process(stream: DataFrame, post: Callable[[DataFrame, int], None], progress: str) -> None:
    query = (
        stream.writeStream.foreachBatch(post)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_sales_inbox(
    spark: SparkSession,
    inbox_dir: str,
    ws: Workspace,
    md: MasterData,
    fee_settings: DataFrame,
    layouts: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Post every file waiting in the inbox (``<inbox_dir>/<feed table>/``, files possibly
    under ``source_file=...`` folders) and return the income ledger of the workspace.

    A file is read whole within one micro-batch, so the per-transaction refund netting of a file
    needs no streaming state.
    """
    def post(layout: str, normalize) -> Callable[[DataFrame, int], None]:
        def run(batch: DataFrame, batch_id: int) -> None:
            files = batch.select(F.lit(layout).alias("distributor"), F.col("source_file").alias("statement")).distinct()
            with ws.together():
                jobs.stage_normalized(ws, normalize(batch), files)
                jobs.post_staged_income(ws, md, fee_settings, match=True)

        return run

    for layout in layouts or list(SALES_LAYOUTS):
        table, normalize = SALES_LAYOUTS[layout]
        stream = _source(spark, FEEDS[table], f"{inbox_dir.rstrip('/')}/{table}", max_files_per_trigger)
        _process(stream, post(layout, normalize), f"{ws.root}/stream_progress/{layout}")
    return jobs.income_ledger(ws)


def stream_uploads(
    spark: SparkSession,
    uploads_path: str,
    ws: Workspace,
    md: MasterData,
    fee_settings: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Post the sales files among the uploads arriving at ``uploads_path`` (Parquet, one uploaded CSV
    file per row) and return the income ledger of the workspace.

    A file sent again takes the place of its earlier version, also if it has no line left.  The
    version posted is kept for each file, so an older one that arrives late changes nothing.
    """
    key = ["source", "file_name"]

    def post(batch: DataFrame, batch_id: int) -> None:
        newest = latest_uploads(batch.where(F.col("source").isin(list(LAYOUTS))))
        posted = ws.read("upload_versions", CSV_UPLOADS).select(*key, F.col("upload_id").alias("posted_id"))
        fresh = newest.join(posted, key, "left").where(F.col("posted_id").isNull() | (F.col("upload_id") >= F.col("posted_id")))
        with ws.together():
            versions = ws.replace("arriving_versions", fresh.select(*key, "upload_id"))
            jobs.stage_uploads(ws, batch.join(versions, [*key, "upload_id"], "left_semi"), fresh=False)
            jobs.post_staged_income(ws, md, fee_settings, match=True)
            ws.merge("upload_versions", versions, versions.select(*key))

    _process(_source(spark, CSV_UPLOADS, uploads_path, max_files_per_trigger), post, f"{ws.root}/stream_progress/uploads")
    return jobs.income_ledger(ws)
