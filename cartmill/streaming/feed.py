"""Stream files from a source directory into warehouse tables with exactly-once semantics.

On restart, Spark replays any unfinished micro-batch. To make writes idempotent, batch `n` is
committed as version `n + 1` of its table, and versions that are already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from cartmill.incremental.totals import AggregatedTable
from cartmill.incremental.upserts import KeyedTable
from cartmill.schemas import Table
from cartmill.session import session_settings
from cartmill.sources.tables import resolve_parquet_path
from cartmill.storage.folders import Folder
from cartmill.storage.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]
VersionWriter = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
# State grows with the number of carts, so keep it off-heap unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost a lookup before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without `poll_seconds`, the query processes available data and stops."""

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamRunner:
    """Runs streaming queries from tables in `source_dir` to tables in `output_dir`.

    Each checkpoint is stored in its target table's directory, so rerunning a job with the same
    `output_dir` resumes it. All write methods block until the query has stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self.source = Folder(spark, source_dir)
        self.warehouse = Warehouse.at(spark, output_dir)
        self.pace = pace

    def read(self, table: Table) -> DataFrame:
        """Read the table's Parquet files as a stream with its declared schema."""
        source_path = resolve_parquet_path(self.source, table)
        # The file source requires a directory or a glob, so match a single file with a glob.
        single_file_glob = f"{self.source.pattern}/{{{table.name}}}.parquet"
        reader = self.source.spark.readStream.schema(table.schema)
        reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        return reader.parquet(
            single_file_glob if source_path.is_file() else source_path.pattern
        )

    def append(
        self, table: Table, stream: DataFrame, transform: Transform
    ) -> DataFrame:
        """Apply `transform` to each micro-batch of a stateless stream and append the result."""
        self.once_per_batch(
            table,
            stream,
            lambda batch_df, version: self.warehouse.append(
                table, transform(batch_df), version
            ),
        )
        return self.appended(table)

    def upsert(self, table: Table, agg_stream: DataFrame) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into the table."""
        target = KeyedTable(self.warehouse, table)
        self._run(
            table,
            agg_stream,
            "update",
            _make_idempotent(target.upsert, lambda: target.version),
        )
        return target.read()

    def total(
        self,
        details: Table,
        agg_stream: DataFrame,
        totals: Table,
        compute_totals: Transform,
    ) -> DataFrame:
        """Upsert `agg_stream` into `details` and update `totals` using `compute_totals`."""
        target = AggregatedTable(
            KeyedTable(self.warehouse, details),
            KeyedTable(self.warehouse, totals),
            compute_totals,
        )
        target.catch_up()
        write_batch = _make_idempotent(target.upsert, lambda: target.details.version)
        self._run(details, agg_stream, "update", write_batch)
        return target.totals.read()

    def once_per_batch(
        self, table: Table, stream: DataFrame, write_batch: VersionWriter
    ) -> None:
        """Call `write_batch` for each uncommitted micro-batch. It must write `table` last."""
        self._run(
            table,
            stream,
            "append",
            _make_idempotent(write_batch, lambda: self.warehouse.version(table)),
        )

    def appended(self, table: Table) -> DataFrame:
        """Return all appended rows, or an empty DataFrame if no batch has been committed."""
        return self.warehouse.read_versions(table, self.warehouse.versions(table))

    def _run(
        self,
        table: Table,
        stream: DataFrame,
        output_mode: str,
        write_batch: VersionWriter,
    ) -> None:
        writer = stream.writeStream.outputMode(output_mode)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
        )
        if self.pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.pace.poll_seconds} seconds")
        spark = stream.sparkSession
        checkpoint = self.warehouse.folder / table.name / "_checkpoint"
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        with session_settings(spark, settings):
            query = writer.start(checkpointLocation=checkpoint.path)
        try:
            # Poll long-running queries from Python so that Ctrl-C can interrupt them cleanly.
            while self.pace.poll_seconds is not None and query.isActive:
                sleep(1)
            query.awaitTermination()
        finally:
            query.stop()


def _make_idempotent(
    write_batch: VersionWriter, get_committed_version: Callable[[], int]
) -> VersionWriter:
    def write_if_new(batch_df: DataFrame, version: int) -> None:
        if version > get_committed_version():
            write_batch(batch_df, version)
        else:
            # The batch is already committed, but it must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return write_if_new
