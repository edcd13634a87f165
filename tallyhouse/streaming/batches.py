"""Read file streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import scratch
from tallyhouse.sources.saved_responses import JSON_OPTIONS, require_fetch_metadata
from tallyhouse.sources.tables import RESPONSES, InputTable
from tallyhouse.warehouse import Batch

# By default Spark ignores files modified more than a week before the newest one. Late files must
# always be read, so that limit is effectively disabled and each job tracks every file name.
_FILE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession,
    table: InputTable,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``table`` as a stream from the files that arrive anywhere under ``input_dir``.

    Weather responses arrive as JSON Lines and all other tables as Parquet. ``files_per_batch``
    splits a backlog into several commits; every file is still read before the job stops.
    """
    reader = spark.readStream.schema(table.schema).options(**_FILE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table == RESPONSES:
        return require_fetch_metadata(reader.options(**JSON_OPTIONS).json(input_dir))
    return reader.parquet(input_dir)


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch not yet committed to ``checkpoint``, then stop.

    A stateful stream uses one state store per shuffle partition, unless ``state_partitions``
    overrides that count.
    """
    sc = stream.sparkSession.sparkContext

    @scratch.cleanup()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts, like batch IDs.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, Batch(query_id, str(batch_id), in_order=True))

    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # The query copies the session configuration when it starts.
    with _override_shuffle_partitions(stream.sparkSession, state_partitions):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original)
