"""Reading raw tables and storing job outputs on shared storage.

Outputs are Parquet folders below a *warehouse* folder.  A stored table is
versioned: each write lands in a fresh folder and becomes visible only when
one row is appended to the table's commit log.  Readers always follow the
last logged version, so

* a failed or crashed write leaves the previous version readable,
* a job may read a table and write its next version in the same plan,
* a committed version records what it was built from (merged batches, ...).

One writer per table at a time is assumed, as with any scheduled job.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.sources.schemas import RAW_TABLES


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    ``root`` is a folder of Parquet tables, or ``table:`` and a catalog schema
    such as ``table:main.raw``, whose table ``name`` is read.
    """
    if root.startswith("table:"):
        fields = RAW_TABLES[name].fields
        stored = spark.table(f"{root.removeprefix('table:')}.{name}")
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in fields])
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return configured.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/gatehouse/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    folder = f"{shared_dir(spark)}/gatehouse/rdd-checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used where a plan consumes one expensive intermediate twice: Spark would
    otherwise compute it once per consumer.  Reading it back from Parquet cuts
    the lineage, survives lost executors, and lets each consumer read only the
    columns it needs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _raise_unless_absent(error: AnalysisException) -> None:
    """Let every error through but those that say that nothing was written yet."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


_COMMIT_LOG = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class VersionedTable:
    """A Parquet table whose writes become visible atomically.

    Data of version *n* lives in ``<path>/<location>/<part>`` where ``part``
    is ``data`` for the rows and may name side tables stored with them, such
    as the list of batches already merged.  ``<path>/_commits`` is the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    def head(self):
        """The last commit row, or None before the first commit."""
        try:
            log = self.spark.read.schema(_COMMIT_LOG).parquet(self._log_path)
        except AnalysisException as error:
            _raise_unless_absent(error)
            return None
        return log.orderBy(F.desc("version")).first()

    def exists(self) -> bool:
        return self.head() is not None

    def read(self, part: str = "data", schema: T.StructType | None = None) -> DataFrame | None:
        """Rows of ``part`` in the last committed version, or None if it has none."""
        head = self.head()
        if head is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(f"{self.path}/{head.location}/{part}")
        except AnalysisException as error:
            if part == "data":  # a committed version always has its rows
                raise
            _raise_unless_absent(error)
            return None

    def new_location(self) -> str:
        """A fresh folder name for the next version's files."""
        return f"v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def location_path(self, location: str) -> str:
        return f"{self.path}/{location}"

    def stage(self, parts: dict[str, DataFrame], location: str | None = None) -> str:
        """Write ``parts`` into a new, not yet visible, version folder."""
        location = location or self.new_location()
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{location}/{part}")
        return location

    def read_staged(self, location: str, part: str = "data") -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{location}/{part}")

    def publish(self, location: str, note: str = "") -> int:
        """Make a staged folder the current version with one log append."""
        head = self.head()
        version = 1 if head is None else head.version + 1
        row = [(version, location, note, datetime.now(timezone.utc))]
        entry = self.spark.createDataFrame(row, _COMMIT_LOG).coalesce(1)
        entry.write.mode("append").parquet(self._log_path)
        return version

    def commit(self, parts: dict[str, DataFrame] | DataFrame, note: str = "") -> int:
        """Stage and publish in one call; returns the new version number."""
        if isinstance(parts, DataFrame):
            parts = {"data": parts}
        return self.publish(self.stage(parts), note)

    def history(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_LOG).parquet(self._log_path)
        except AnalysisException as error:
            _raise_unless_absent(error)
            return None


class Clustering(NamedTuple):
    """How a table is laid out that is joined or grouped by ``key`` again and again.

    Spark deals its rows into ``buckets`` files by ``key`` when it writes them, and does not
    shuffle them when it reads them.
    """

    schema: str
    partition: str
    key: str
    buckets: int


class Warehouse:
    """A folder of versioned tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Reset table ``name`` to empty with a declared schema (a new version)."""
        return self.overwrite(name, self.spark.createDataFrame([], schema), note="created empty")

    def overwrite(self, name: str, df: DataFrame, note: str = "") -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name)
        location = table.stage({"data": df})
        table.publish(location, note)
        return table.read_staged(location)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the append-only table ``name``; returns all its rows.

        Append-only tables are plain Parquet folders: new files become visible
        together when the write job commits, and nothing is rewritten.
        """
        path = self.path(name)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def read_appended(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            _raise_unless_absent(error)
            return None

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()

    def clustered(self, name: str, by: Clustering) -> str:
        """Name in the catalog of the clustered table ``name``; Spark keeps buckets only for named tables."""
        path = self.path(name)
        known = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(known):
            quoted = path.replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {known} ({by.schema}) USING parquet "
                f"PARTITIONED BY ({by.partition}) CLUSTERED BY ({by.key}) INTO {by.buckets} BUCKETS LOCATION '{quoted}'"
            )
            if self.spark.conf.get("spark.sql.catalogImplementation") == "hive":
                self.spark.catalog.recoverPartitions(known)
        self.spark.catalog.refreshTable(known)
        return known

    def write_partitions(self, name: str, df: DataFrame, partition_col: str | Clustering) -> DataFrame:
        """Replace only the partitions of ``partition_col`` present in ``df``; rows of a clustered table are added."""
        path = self.path(name)
        if isinstance(partition_col, Clustering):
            known = self.clustered(name, partition_col)
            df.select(self.spark.table(known).columns).write.insertInto(known)
            return self.spark.table(known)
        # Rebalancing on the partition column lets adaptive execution split a
        # large partition value over several files and merge small ones.
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
        return self.spark.read.parquet(path)

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a stream micro-batch as partition ``batch_id`` of table ``name``.

        A replayed batch overwrites its own partition and nothing else, which
        makes a ``foreachBatch`` sink exactly-once.
        """
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def read_batches(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of a batch-partitioned table, optionally of batches before ``before``."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            _raise_unless_absent(error)
            return None
        if before is not None:
            df = df.filter(F.col("batch_id") < F.lit(int(before)))
        return df
