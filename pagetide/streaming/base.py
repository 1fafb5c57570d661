"""Base class and helpers for streaming jobs: table storage, checkpoints and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.session import session_settings
from pagetide.sources.versioned import AppendOnlyTable, KeyedTable
from pagetide.storage import Materialize, scratch

STREAM_SETTINGS = {
    # No job relies on a watermark to emit, so no-data micro-batches would only write empty commits.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # State never expires, so it must be stored on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that maintain tables in `folder` and resume from its checkpoints.

    Tables are versioned by batch id. Each micro-batch reads the previous snapshot of a table and
    writes to it at most once, so retries neither lose nor duplicate data. Tables are partitioned,
    and a micro-batch reads and writes only the affected partitions.
    """

    needs_load_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job. Keyword arguments configure the trigger, such as `availableNow=True`."""
        return self.start_narrowed(*map(self.narrow, streams), **trigger)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter and project a streaming or batch input to the rows and columns the job needs."""
        return df

    def start_narrowed(
        self, *streams: DataFrame, **trigger: object
    ) -> list[StreamingQuery]:
        """Start the job on streams already filtered and projected by `narrow`."""
        queries = []
        with session_settings(self.spark, STREAM_SETTINGS):
            for name, writer in self._writers(*streams).items():
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by query name, without starting them."""

    def _table(
        self, name: str, schema: str, keys: Sequence[str], partition_by: str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by
        )

    def _log(self, name: str, schema: str, partition_by: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by
        )

    def _set_aside(self, rejected_df: DataFrame) -> DataStreamWriter:
        """Build a writer that appends rows to the Parquet dead-letter table `folder/rejected`."""
        return rejected_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rejected"
        )


def foreach_batch_writer(
    stream_df: DataFrame, update_fn: Callable[[DataFrame, int, Materialize], None]
) -> DataStreamWriter:
    """Build a writer that calls `update_fn` for each micro-batch.

    The callback receives the batch, its id and a `materialize` function scoped to that batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            update_fn(batch_df, batch_id, materialize)

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the updated groups of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The state store only commits a retried batch once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
