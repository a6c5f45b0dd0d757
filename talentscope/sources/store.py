"""Output store: versioned Parquet tables, saved models and the checkpoint folder.

A job never overwrites the folder it reads from. Each write goes to a version folder
of its own, and a small append-only log names the current version, so a replaced table
is swapped in only after its files are fully committed; a job that dies half way
leaves the previous version current, and neither its files nor another job that writes
the same table at the same time stand in the way. Old versions are kept; pruning them is a
retention decision for whoever runs the store.

The root comes from the session: ``spark.talentscope.store`` when set, else a
``talentscope`` folder under ``spark.sql.warehouse.dir``. On a cluster both name a
shared file system, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_CONF = "spark.talentscope.store"

# Buckets of a table that is refreshed in part. Changing the number needs a rewrite of such tables.
BUCKETS = 256
BUCKET = "_bucket"
NO_BUCKET = -1

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _namespace_for(source: str) -> str:
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def bucket_of(key: Column) -> Column:
    """The bucket that rows with this key are stored in."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class Store:
    """A folder of versioned tables and models for one input dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, source: str | None = None) -> "Store":
        """The store of this session, with one sub-folder per input dataset."""
        root = spark.conf.get(STORE_CONF, None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/talentscope"
        if source:
            root = f"{root.rstrip('/')}/{_namespace_for(source)}"
        return cls(spark, root)

    # ---- tables -------------------------------------------------------------------

    def _table_root(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _log_path(self, name: str) -> str:
        return f"{self._table_root(name)}/_versions"

    def _log(self, name: str) -> DataFrame | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True)
            return log.parquet(self._log_path(name))
        except AnalysisException:
            return None

    def current_path(self, name: str) -> str | None:
        log = self._log(name)
        if log is None:
            return None
        row = log.orderBy(F.desc("version"), F.desc("committed_at"), "path").select("path").first()
        return row[0] if row else None

    def has_table(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read_table(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has not been written to {self.root}")
        return self.spark.read.parquet(path)

    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back."""
        log = self._log(name)
        last = None if log is None else log.agg(F.max("version")).first()[0]
        version = 1 if last is None else int(last) + 1
        writer_id = uuid.uuid4().hex
        path = f"{self._table_root(name)}/v{version:06d}-{writer_id}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, _dt.datetime.now(_dt.timezone.utc))], _LOG_SCHEMA
        )
        # A folder per entry: writers that append to one folder remove each other's unfinished files.
        entry.coalesce(1).write.parquet(f"{self._log_path(name)}/{writer_id}")
        return self.spark.read.parquet(path)

    # ---- tables in buckets ----------------------------------------------------------

    def bucket_paths(self, name: str) -> dict[int, str]:
        """Folder of each bucket of ``name`` that holds rows; NO_BUCKET's holds only the columns."""
        return {row.bucket: row.path for row in self.read_table(f"{name}_buckets").collect()}

    def read_buckets(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """The rows of ``name``, or of some of its buckets only; columns that a bucket lacks are NULL."""
        paths = self.bucket_paths(name)
        wanted = [path for bucket, path in paths.items() if buckets is None or bucket in buckets or bucket == NO_BUCKET]
        return self.spark.read.option("mergeSchema", True).parquet(*wanted)

    def write_buckets(self, df: DataFrame, name: str, key: str, replaced: Collection[int] | None = None) -> DataFrame:
        """Write ``df`` into buckets by ``key`` (see ``bucket_of``) and return the whole table read back.

        With ``replaced``, ``df`` holds all rows of those buckets only; the files of every other
        bucket stay as they are. The new list of folders becomes current once all are written.
        """
        path = f"{self._table_root(name)}/{uuid.uuid4().hex}"
        df.limit(0).write.parquet(f"{path}/columns")
        placed = df.withColumn(BUCKET, bucket_of(F.col(key)))
        placed.repartition(BUCKETS, BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows")
        kept = {} if replaced is None else {b: p for b, p in self.bucket_paths(name).items() if b not in replaced}
        rows = self.spark.read.schema(T.StructType([T.StructField(BUCKET, T.IntegerType())])).parquet(f"{path}/rows")
        written = {row[BUCKET]: f"{path}/rows/{BUCKET}={row[BUCKET]}" for row in rows.distinct().collect()}
        current = kept | written | {NO_BUCKET: f"{path}/columns"}
        self.write_table(self.spark.createDataFrame(list(current.items()), "bucket int, path string"), f"{name}_buckets")
        return self.read_buckets(name)

    # ---- append-only batch tables ---------------------------------------------------

    def _batch_root(self, name: str) -> str:
        return f"{self.root}/batches/{name}"

    def batch_paths(self, name: str) -> list[str]:
        """Folders of the committed batches of ``name``, oldest first."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self._batch_root(name)}/_log")
        except AnalysisException:
            return []
        return [r.path for r in log.orderBy("version").select("path").collect()]

    def append_batch(self, name: str, parts: dict[str, tuple[DataFrame, list[str] | None]]) -> str:
        """Write one batch of ``name`` (several named parts, each optionally partitioned)
        and commit it by appending its folder to the batch log.

        A batch whose job dies before the commit is never read, so a rerun cannot
        double-count it.
        """
        version = len(self.batch_paths(name)) + 1
        stamp = _dt.datetime.now(_dt.timezone.utc)
        path = f"{self._batch_root(name)}/b{version:06d}-{stamp.strftime('%Y%m%d%H%M%S%f')}"
        for part, (df, partition_by) in parts.items():
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{path}/{part}")
        entry = self.spark.createDataFrame([(version, path, stamp)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self._batch_root(name)}/_log")
        return path

    def read_batches(self, name: str, part: str, schema: T.StructType) -> DataFrame:
        """All committed batches' ``part`` as one DataFrame (empty with ``schema`` if none)."""
        paths = [f"{p}/{part}" for p in self.batch_paths(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ---- models, checkpoints, streaming state -------------------------------------

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream_path(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def checkpoint_dir(self) -> str:
        """The session's checkpoint folder; a store sub-folder only if none is set."""
        sc = self.spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = self.spark.conf.get("spark.checkpoint.dir", None)
        target = configured or f"{self.root}/_checkpoints"
        sc.setCheckpointDir(target)
        return sc.getCheckpointDir() or target
