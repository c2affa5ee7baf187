"""Read the feed as a stream and apply each micro-batch to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.runtime import SHUFFLE_PARTITIONS_SETTING, scratch_space
from hirelake.sources.store import DraftVersion, TableStore


def read_feed_stream(
    spark: SparkSession,
    path: str,
    table: str = "raw_postings",
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using a feed table's schema.

    ``partitions`` sets the number of shuffle and state partitions, defaulting to the session's. The
    state partition count is fixed at first start, and every batch writes files for each partition,
    so size it for the expected state. The caller's session is not modified.
    """
    if partitions is not None:
        spark = _session_with_shuffle_partitions(spark, partitions)
    reader = spark.readStream.schema(schemas.FEED_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _session_with_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> SparkSession:
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {SHUFFLE_PARTITIONS_SETTING: partitions}
    ).items():
        if new_session.conf.isModifiable(name) or name.startswith("spark.hirelake."):
            new_session.conf.set(name, value)
    return new_session


def apply_batches(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[DraftVersion, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Commit one version per micro-batch with the changes ``process_batch`` writes to its draft.

    The batch ID is committed with the data. If the stream stops before Spark checkpoints that
    batch, the replay is detected and leaves the store unchanged. Batches run at ``trigger_interval``,
    such as ``"1 minute"``; without one, the stream processes all available data and stops.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.latest().draft()
        if batch_id > draft.marks.get(last_batch_key, -1):
            with scratch_space(store.spark):
                process_batch(draft, batch)
            draft.marks[last_batch_key] = batch_id
            draft.publish()
        else:
            # A stateful stream only commits its state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.path(f"_streams/{stream_name}")
    ).start()
