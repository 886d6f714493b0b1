"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartmill.errors import StorageError
from cartmill.storage.folders import Folder, TemporaryFolder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the `output_dir` folder, defaulting to a session-scoped temporary one for trial runs."""
    if output_dir is None:
        return TemporaryFolder(_shared_folder(spark))
    return Folder(spark, output_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table to truncate lineage and get accurate size statistics."""
    return _write_and_read_back(
        TemporaryFolder(_shared_folder(rows.sparkSession)), rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a scratch table and delete it on exit, so long-running streams do not leak files."""
    with TemporaryFolder(_shared_folder(rows.sparkSession)) as folder:
        yield _write_and_read_back(folder, rows)


class IterationMaterializer:
    """Materializes each iteration's result, then deletes the previous one."""

    def __init__(self) -> None:
        self._held = ExitStack()

    def store(self, rows: DataFrame) -> DataFrame:
        folder = TemporaryFolder(_shared_folder(rows.sparkSession))
        materialized_df = _write_and_read_back(folder, rows)
        self._held.close()
        self._held.enter_context(folder)
        return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(rows.sparkSession).path)
    return rows.checkpoint()


def _write_and_read_back(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


def _shared_folder(spark: SparkSession) -> Folder:
    """The folder that `spark.checkpoint.dir` names; a temporary one will do on a single machine."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartmill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)
