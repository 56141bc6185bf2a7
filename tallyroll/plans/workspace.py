"""Where jobs keep the tables they write.

A workspace is a folder on shared storage: by default under the session's
``spark.checkpoint.dir``, which a cluster points at storage every executor reaches.  Tables
are Parquet.  Every write goes to a folder of its own and nothing is ever overwritten, so a
job may rewrite a table that its plan is reading.  A short list says which writes make up each
table and which keys (an import, a statement) each write took over from the earlier ones, also
keys for which it brought no row.  Tables written within ``together`` change at once when the
block ends; a job that dies half-way leaves all of them as they were.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The folder level, read back as a column, that tells the writes of a table apart.
WRITTEN = "written"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (shared storage every executor reaches); jobs never invent
    a machine-local folder there.  In local mode, where the driver's disk is the only
    storage, an unset folder is replaced by a fresh temporary one for the session's lifetime.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at shared storage for the job's tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyroll-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def among(columns: list[str], keys: list[list]) -> Column:
    """Rows whose ``columns`` hold one of ``keys``; NULL and empty text, which folder names cannot
    tell apart, count as equal.  Over partition columns this chooses folders."""
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    return text.isin(["\u0001".join("" if v is None else str(v) for v in key) for key in keys])


class Workspace:
    """Tables of one set of books under ``root``, written by one job at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._number, self._tables = self._published()
        self._open = False
        self._listed: dict[str, tuple] = {}

    @classmethod
    def for_feeds(cls, spark: SparkSession, feeds_dir: str) -> "Workspace":
        """The lasting workspace of the books kept from ``feeds_dir``: imports staged and
        posted in one run are there for the next."""
        key = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{checkpoint_root(spark)}/tallyroll/{key}/books")

    @classmethod
    def for_run(cls, spark: SparkSession, feeds_dir: str) -> "Workspace":
        """A fresh workspace for one run over ``feeds_dir``: its tables hold exactly what
        this run wrote, so the run's results never depend on earlier runs."""
        key = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
        run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{checkpoint_root(spark)}/tallyroll/{key}/{run}")

    # The list of tables --------------------------------------------------------------------

    def _files(self):
        folder = self._hadoop_path(f"{self.root}/_tables")
        return folder.getFileSystem(self._conf), folder

    def _published(self) -> tuple[int, dict]:
        """The newest list of tables and its number."""
        fs, folder = self._files()
        if not fs.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return 0, {}
        stream = fs.open(self._hadoop_path(folder, newest))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(newest.removesuffix(".json")), json.loads(text)

    def _publish(self) -> None:
        fs, folder = self._files()
        draft = self._hadoop_path(folder, f"{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(self._tables).encode()))
        stream.close()
        number = self._number + 1
        target = self._hadoop_path(folder, f"{number:012d}.json")
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job changed the tables in {self.root} meanwhile")
        self._number = number

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish all tables written in the block at its end, or none if it fails.  Within the
        block, reads see what was written.  A block within another one belongs to that."""
        if self._open:
            yield
            return
        before = dict(self._tables)
        self._open = True
        try:
            yield
            if self._tables != before:
                self._publish()
        except BaseException:
            self._tables = before
            raise
        finally:
            self._open = False

    # Tables -----------------------------------------------------------------------------------

    def holds(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A table as it is now, with the columns of ``schema`` if given; an empty table of that
        schema if there is none."""
        table = self._tables.get(name)
        if table is None:
            if schema is None:
                raise KeyError(f"no table {name} in {self.root}")
            return self.spark.createDataFrame([], schema)
        stored = StructType.fromJson(table["schema"])
        rows = self._rows(name, table["writes"], stored)
        for write in table["writes"]:
            if write["keys"]:
                rows = rows.where((F.col(WRITTEN) >= write["id"]) | ~among(write["on"], write["keys"]))
        held = set(stored.fieldNames())
        # Aliases make the columns new ones, so that a table can be joined to itself.
        return rows.select(*[
            (F.col(f.name) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema or stored
        ])

    def _rows(self, name: str, writes: list[dict], schema: StructType) -> DataFrame:
        """All rows of a table's writes.  Their files never change, so they are listed once."""
        schema = StructType([*schema.fields, StructField(WRITTEN, StringType())])
        paths = tuple(f"{self.root}/{name}/{WRITTEN}={w['id']}" for w in writes if w["rows"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        if self._listed.get(name, ((), None, None))[:2] != (paths, schema):
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
            self._listed[name] = (paths, schema, rows)
        return self._listed[name][2]

    @staticmethod
    def _next_write() -> str:
        return f"w{time.time_ns():020d}"

    def _write(self, name: str, df: DataFrame, partition_by: list[str]) -> str:
        write = self._next_write()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{WRITTEN}={write}")
        return write

    def replace(self, name: str, df: DataFrame, partition_by: list[str] = ()) -> DataFrame:
        """Make ``df`` the whole table; returns it as stored."""
        write = self._write(name, df, partition_by)
        with self.together():
            self._tables[name] = {"schema": df.schema.jsonValue(), "writes": [{"id": write, "on": [], "keys": [], "rows": True}]}
        return self.read(name)

    def clear(self, name: str) -> None:
        """Make the table one that was never written."""
        with self.together():
            self._tables.pop(name, None)

    def remove(self, name: str, keys: DataFrame) -> None:
        """Take all rows that have one of ``keys`` out of a table; nothing is written anew."""
        if self.holds(name):
            self._take_over(name, keys, None, StructType.fromJson(self._tables[name]["schema"]))

    def merge(self, name: str, df: DataFrame, keys: DataFrame, partition_by: list[str] = ()) -> DataFrame:
        """Put ``df`` in place of all rows that have one of ``keys`` (a row per import or statement
        that the write is responsible for, with or without new rows)."""
        if not self.holds(name):
            return self.replace(name, df, partition_by)
        self._take_over(name, keys, self._write(name, df, partition_by), df.schema)
        return self.read(name)

    def _take_over(self, name: str, keys: DataFrame, write: str | None, schema: StructType) -> None:
        """List a write (None: of no rows) with its keys, which pass through the driver as the names
        of the files and folders they stand for do."""
        on = keys.columns
        rows = keys.select([F.coalesce(F.col(c).cast("string"), F.lit("")) for c in on]).distinct().collect()
        taken = [list(r) for r in rows]
        old = self._tables[name]
        # A key that is taken over again need not be listed for the earlier write.
        again = set(map(tuple, taken))
        writes = [
            w | {"keys": [k for k in w["keys"] if tuple(k) not in again]} if w["on"] == on else w for w in old["writes"]
        ]
        names = schema.fieldNames()
        kept = [f for f in StructType.fromJson(old["schema"]).fields if f.name not in names]
        new = {"id": write or self._next_write(), "on": on, "keys": taken, "rows": write is not None}
        with self.together():
            self._tables[name] = {"schema": StructType([*schema.fields, *kept]).jsonValue(), "writes": [*writes, new]}

    def new_folder(self, name: str) -> str:
        """A fresh folder for files that are not a table, such as exports."""
        return f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
