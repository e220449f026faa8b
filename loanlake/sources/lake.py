"""Path-based Parquet table store for the load's bronze, silver and gold tables.

Tables live under one root folder on any Hadoop-compatible file system.  The
root comes from the session's ``spark.checkpoint.dir`` (the shared folder the
cluster names for checkpoints), so every executor and a restarted driver see
the same tables; no machine-local folder is used.

Parquet has no row-level MERGE or UPDATE, so a table changes in one of two
ways:

* ``overwrite`` writes the next *version* of the table into a new folder
  ``<table>/v<number>-<id>``.  Readers take the newest version whose write
  completed (it has a ``_SUCCESS`` marker), so a job may rewrite a table it is
  reading (an upsert reads the current version), and a crash mid-write leaves
  the previous version in force.  Old versions are kept, as a table history;
  nothing is deleted.
* ``append_batch`` writes a load batch into its own partition with dynamic
  partition overwrite.  A retry of the same batch replaces its own partial
  output, so a job that dies between the write and its bookmark update can
  simply run again without duplicating rows.
* ``write_partitions`` replaces only the partitions (e.g. snapshot months)
  present in the DataFrame, so an upsert that touches one month rewrites one
  month, not the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "load_batch"
# Every load writes each loan several times over; zstd takes less room than Spark's default.
CODEC = "zstd"
# Partitions that one task writes side by side; an open file holds a few MB at most.
OPEN_PARTITIONS = 50
_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for tables and streaming checkpoints.

    Read from ``spark.checkpoint.dir`` (or the checkpoint directory set on the
    SparkContext).  There is no local fallback: on a cluster it must be a
    shared file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for tables")
    return root.rstrip("/")


def new_path(df: DataFrame, name: str) -> str:
    """A path no other run uses, under the workspace root."""
    return f"{workspace_root(df.sparkSession)}/loanlake/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back, which cuts its lineage."""
    path = new_path(df, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partitions_side_by_side(df: DataFrame) -> Iterator[None]:
    """Partitioned writes of ``df`` in this block need not hold and sort their rows first.

    Each task keeps one file open per partition it meets instead; only one that
    meets more than ``OPEN_PARTITIONS`` sorts the rest of its rows.  Spark has
    this as a setting of the session, not of a single write.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_PARTITIONS)
    try:
        yield
    finally:
        conf.set(key, before)


class Lake:
    """A folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Lake:
        """A new, empty store under the session's workspace root."""
        return cls(spark, f"{workspace_root(spark)}/loanlake/{name}-{uuid.uuid4().hex[:12]}")

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- tables ------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """Version folders of a table, oldest first (complete or not)."""
        found = []
        for child in self._children(self.path(name)):
            m = _VERSION.match(child)
            if m:
                found.append((int(m.group(1)), child))
        return [c for _, c in sorted(found)]

    def _latest_version(self, name: str) -> str | None:
        """The newest complete version folder: walk back from the newest to the first with a marker."""
        for child in reversed(self._versions(name)):
            if self._exists(f"{self.path(name)}/{child}/_SUCCESS"):
                return child
        return None

    def _current(self, name: str) -> str | None:
        latest = self._latest_version(name)
        if latest:
            return f"{self.path(name)}/{latest}"
        if any("=" in c for c in self._children(self.path(name))):
            return self.path(name)
        return None

    def _data_files(self, name: str) -> list:
        """File statuses of a partitioned table's data files."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        root = fs.makeQualified(p).toString().rstrip("/")
        out = []
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            path = st.getPath().toString()
            relative = path[len(root):] if path.startswith(root) else path
            if "=" in relative and not relative.rsplit("/", 1)[-1].startswith(("_", ".")):
                out.append(st)
        return out

    def exists(self, name: str) -> bool:
        """True once a complete version (or batch) of the table has been written."""
        return self._current(name) is not None

    def updated_at(self, name: str) -> int | None:
        """When the table last changed (ms since the epoch), or None if it has no data.

        Taken from files, not folders (object stores keep no folder times):
        the ``_SUCCESS`` marker of the current version, or the newest data
        file of an append table's batches.
        """
        latest = self._latest_version(name)
        if latest:
            fs, marker = self._fs(f"{self.path(name)}/{latest}/_SUCCESS")
            return int(fs.getFileStatus(marker).getModificationTime())
        times = [int(st.getModificationTime()) for st in self._data_files(name)]
        return max(times) if times else None

    def pinned(self, name: str) -> DataFrame:
        """The table as it stands now, unaffected by later writes.

        A version folder is never changed once complete, so the current one is
        read by its own path; an append table is read from the data files it
        has now, so batches added later are not seen.  Nothing is copied.
        """
        latest = self._latest_version(name)
        if latest:
            return self.spark.read.parquet(f"{self.path(name)}/{latest}")
        paths = [st.getPath().toString() for st in self._data_files(name)]
        if not paths:
            raise FileNotFoundError(f"table {name} has no data under {self.root}")
        df = self.spark.read.option("basePath", self.path(name)).parquet(*paths)
        return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df

    def read(self, name: str) -> DataFrame:
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        df = self.spark.read.parquet(current)
        return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the table's next version (``df`` may read the table itself)."""
        versions = self._versions(name)
        number = int(_VERSION.match(versions[-1]).group(1)) + 1 if versions else 1
        df.write.option("compression", CODEC).parquet(f"{self.path(name)}/v{number:08d}-{uuid.uuid4().hex[:8]}")

    def create_or_merge(self, name: str, source: DataFrame,
                        merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write ``source`` as the table if it does not exist, else ``merge(current, source)``."""
        self.overwrite(name, merge(self.read(name), source) if self.exists(name) else source)

    def append_batch(self, name: str, df: DataFrame, batch: str) -> None:
        """Write ``df`` as load batch ``batch``; rewriting the same batch replaces it."""
        (df.withColumn(BATCH_COLUMN, F.lit(batch))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
           .partitionBy(BATCH_COLUMN)
           .parquet(self.path(name)))

    def write_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Replace the partitions of ``column`` that ``df`` holds; other partitions stay."""
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
           .partitionBy(column)
           .parquet(self.path(name)))

    def read_batch(self, name: str, batch: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)

    def checkpoint_dir(self, name: str) -> str:
        """Folder for a streaming query's checkpoint."""
        return f"{self.root}/_checkpoints/{name}"
