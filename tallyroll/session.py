"""A SparkSession configured for these jobs.

On a cluster the session comes from the platform and only the SQL settings below matter;
``local_session`` is for running the jobs on one machine and for tests.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from real sizes
# (broadcasting a side only when it is measured small), splits skewed join partitions, and
# coalesces small shuffle partitions; ANSI mode makes a malformed value an error.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A union of two children hash-partitioned alike, coalesced differently by adaptive
    # execution, can fail to zip its inputs; planning the union without a shared output
    # partitioning avoids it.
    "spark.sql.unionOutputPartitioning": "false",
}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Run a block with one SQL setting changed, restoring it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tallyroll") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        # Checkpoint files of lineage cuts are removed once nothing references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
