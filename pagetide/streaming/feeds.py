"""Streaming sources for the input tables: live from a landing folder, or replayed from storage."""

from collections.abc import Callable
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.sources.tables import read_table, table_path
from pagetide.streaming.base import StreamJob

# Minimum number of batches per replay. More are used if a batch would exceed the row or file limit.
REPLAY_BATCHES = 3
BATCH_ROWS = 1_000_000_000
MAX_FILES_PER_TRIGGER = 2_000
# By default Spark's file source skips files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream an input table from the Parquet files that land in `folder` or its partitions.

    Files are processed regardless of their modification time. `options` are passed to Spark's file
    source, such as `maxFilesPerTrigger` to rate-limit a backlog.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.options(**options).parquet(folder)


class TableReplay:
    """Replay a stored table as a stream, one batch at a time, after applying `transform_fn`.

    Batches are ordered by `loaded_at` hour if the transformed table has that column, and otherwise
    by row index within the source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        deliveries: int = REPLAY_BATCHES,
    ):
        self._spark = spark
        self._folder = storage.create_temp_folder(spark, "replay")
        source_df = read_table(spark, data_dir, table)
        df = transform_fn(source_df)
        total_rows = source_df.count()
        deliveries = max(deliveries, -(-total_rows // BATCH_ROWS))
        if "loaded_at" in df.columns:
            load_hour = F.floor(F.unix_seconds("loaded_at") / 3600)
            staged_df = self._stage(
                df.withColumn("arrival", load_hour).hint("rebalance", "arrival")
            )
            self._waiting = _split_balanced_ranges(
                staged_df.groupBy("arrival").count().collect(), deliveries
            )
        else:
            batch_index = F.expr(
                f"_metadata.row_index * {deliveries} div {max(total_rows, 1)}"
            )
            self._stage(df.withColumn("arrival", batch_index))
            self._waiting = [[i] for i in range(deliveries)]
        landing_dir = storage.make_folder(spark, f"{self._folder}/landed")
        reader = spark.readStream.schema(df.schema).option("maxFileAge", MAX_FILE_AGE)
        self.stream = reader.parquet(landing_dir, recursiveFileLookup=True)

    def deliver(self) -> bool:
        """Atomically move the next batch into the landing folder. Return False if none remain."""
        if not self._waiting:
            return False
        arrival_keys = self._waiting.pop(0)
        batch_dir = storage.make_folder(self._spark, f"{self._folder}/parcel")
        pattern = f"{self._folder}/staged/arrival={{{','.join(map(str, arrival_keys))}}}/part-*"
        for i, file_path in enumerate(storage.glob(self._spark, pattern)):
            storage.move(self._spark, file_path, f"{batch_dir}/part-{i}.parquet")
        storage.move(
            self._spark, batch_dir, f"{self._folder}/landed/from-{arrival_keys[0]}"
        )
        return True

    def _stage(self, df: DataFrame) -> DataFrame:
        return storage.save(df, f"{self._folder}/staged", ["arrival"])


def replay(
    job: StreamJob, data_dir: str, *tables: str, deliveries: int = REPLAY_BATCHES
) -> DataFrame:
    """Run a streaming job to completion over stored input tables and return its result.

    Each table is streamed in place, with a limited number of files per trigger. The data the job
    needs is staged into batches only if the table has too few files or if load order matters.
    """
    streams, table_replays = [], []
    for table in tables:
        files_per_batch = (
            len(read_table(job.spark, data_dir, table).inputFiles()) // deliveries
        )
        if files_per_batch == 0 or job.needs_load_order:
            table_replays.append(
                TableReplay(job.spark, data_dir, table, job.narrow, deliveries)
            )
            streams.append(table_replays[-1].stream)
        else:
            options = {
                "maxFilesPerTrigger": min(files_per_batch, MAX_FILES_PER_TRIGGER)
            }
            stream_df = read_landing_stream(
                job.spark, table_path(data_dir, table), table, **options
            )
            streams.append(job.narrow(stream_df))
    queries = job.start_narrowed(*streams)
    try:
        delivered = True
        while delivered:
            delivered = sum(table_replay.deliver() for table_replay in table_replays)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return job.result()


def _split_balanced_ranges(
    counts: list[tuple[int, int]], num_ranges: int
) -> list[list[int]]:
    """Split the keys of (key, count) pairs into contiguous ranges with roughly equal counts."""
    counts, total = sorted(counts), sum(count for _, count in counts)
    with_offsets = zip(
        counts, accumulate((count for _, count in counts), initial=0), strict=False
    )
    by_range = groupby(with_offsets, lambda entry: entry[1] * num_ranges // total)
    return [[key for (key, _), _ in entries] for _, entries in by_range]
