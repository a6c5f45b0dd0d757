"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame


def checkpoint_folder(table: DataFrame) -> str:
    """The session's shared folder, from spark.checkpoint.dir.

    Only a session that names no such folder, as on a single machine, gets a temporary one.
    """
    context = table.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(table: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder."""
    checkpoint_folder(table)
    return table.checkpoint()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table of this run's own in the shared checkpoint folder."""

    path: str
    rows: DataFrame

    def discard(self) -> None:
        """Delete the table's files; nothing may read it afterwards."""
        context = self.rows.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored(table: DataFrame) -> StoredTable:
    """Write a table once, column by column, where all executors can read it."""
    path = f"{checkpoint_folder(table)}/table-{uuid.uuid4()}"
    table.write.parquet(path)
    return StoredTable(path, table.sparkSession.read.schema(table.schema).parquet(path))
