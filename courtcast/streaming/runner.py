"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtcast.schemas import TABLES, ddl
from courtcast.sources import files
from courtcast.sources.inputs import SCORE_COLUMNS, require_columns
from courtcast.streaming.upsert_table import UpsertTable

# Late rows must never be dropped, so there is no watermark and state grows with the number of keys. Unless the
# session configures another state store, keep that state in RocksDB rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Approximate micro-batch size when processing a backlog. Limits how much is reprocessed after a failure.
BATCH_BYTES = 2**36


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in the directory `path`, using the declared schema of `table`.

    Each micro-batch is limited to `files_per_batch` files if set, otherwise to about `bytes_per_batch` bytes.
    If files already exist, their columns are validated.
    """
    if files.is_file(spark, path) or files.glob(spark, f"{path}/*.parquet"):
        require_columns(
            spark, path, table, needs=SCORE_COLUMNS if table == "result_updates" else ()
        )
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so express a single file as a glob.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return (
        spark.readStream.schema(ddl(TABLES[table])).options(**rate_limit).parquet(path)
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key`, keeping the first row received.

    Streaming deduplication has no map-side combine, so a heavily duplicated key would overload a single
    task. To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_query(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to `write_batch`.

    The query resumes from `checkpoint_dir`. With a trigger `interval` such as "5 minutes" it runs indefinitely;
    without one, it stops after processing all available data.
    """
    conf = df.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    unset_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
    try:
        # A query copies the session config when it starts, so the config can be restored right afterwards.
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONF[key])
        return writer.option("checkpointLocation", checkpoint_dir).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


@dataclass(frozen=True)
class StreamingJob:
    """The running queries of a streaming job and their output table."""

    queries: list[StreamingQuery]
    table: UpsertTable

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same directory resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def start_upsert_job(
    df: DataFrame, keys: list[str], folder: str, interval: str | None
) -> StreamingJob:
    """Start a job that upserts a stream with one row per key, such as an aggregate, into `<folder>/table`."""
    table = UpsertTable(df.sparkSession, f"{folder}/table", keys, ddl(dict(df.dtypes)))
    return StreamingJob(
        [start_query(df, table.upsert, f"{folder}/checkpoint", interval)], table
    )


def start_dedup_job(
    df: DataFrame, key: str, folder: str, interval: str | None
) -> StreamingJob:
    """Start a job that writes the first row received for each `key` to `<folder>/table`.

    The result matches `deduplicate_stream`, for rows of any width. Existing keys are looked up in the table itself,
    so no streaming state or Python workers are needed, and duplicates are combined before the shuffle. A replayed
    batch reads only the output of earlier batches.
    """
    table = UpsertTable(df.sparkSession, f"{folder}/table", [key], ddl(dict(df.dtypes)))

    def insert_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.dropDuplicates([key])
        existing_df = table.read(before=batch_id, keys=deduplicated_df.select(key))
        table.upsert(
            deduplicated_df.join(existing_df.select(key), key, "left_anti"), batch_id
        )

    return StreamingJob(
        [start_query(df, insert_new_rows, f"{folder}/checkpoint", interval)], table
    )
