"""Shared streaming utilities: the file source, deduplication and exactly-once publishing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import deduplicate_rows
from shelfcast.operators.joins import split_by_candidate_keys
from shelfcast.session import session_settings, get_unset_defaults
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import staged
from shelfcast.sources.store import Commit, TableStore
from shelfcast.sources.tables import SourceTables

EVENT_TIME = "event_time"

_SECONDS_PER_DAY = 86_400
_BYTES_PER_CORE = 128 * 2**20
# State grows with the number of distinct rows, so store it in RocksDB rather than on the heap.
# These defaults apply only to settings that the session hasn't configured.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and watermark options for a streaming job.

    Without `trigger_interval`, the job stops after processing all available data. Batches are
    limited by `max_files_per_batch` if set, otherwise by `max_bytes_per_batch` (default 128 MB per
    core). `lateness` is the watermark delay (e.g. '30 days'): rows that far behind the latest day
    are dropped and their state is evicted. Without it, late rows are always processed.
    """

    trigger_interval: str | None = None
    max_bytes_per_batch: int | None = None
    max_files_per_batch: int | None = None
    lateness: str | None = None


def read_input_stream(
    tables: SourceTables, name: str, options: StreamOptions
) -> DataFrame:
    """Read an input table as a stream with a bounded micro-batch size."""
    if options.max_files_per_batch:
        return tables.stream(name, maxFilesPerTrigger=options.max_files_per_batch)
    default_max_bytes = _BYTES_PER_CORE * tables.spark.sparkContext.defaultParallelism
    return tables.stream(
        name, maxBytesPerTrigger=options.max_bytes_per_batch or default_max_bytes
    )


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], day: Column | str, options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream by key and add `EVENT_TIME`, the row's day at midnight UTC."""
    seconds = F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY
    events = _deduplicate_map_side(stream, key).withColumn(
        EVENT_TIME, F.timestamp_seconds(seconds)
    )
    if options.lateness is None:
        return events.dropDuplicates(list(key))
    return events.withWatermark(EVENT_TIME, options.lateness).dropDuplicates(
        [*key, EVENT_TIME]
    )


def filter_unpublished_rows(
    batch: DataFrame, store: TableStore, table: str
) -> DataFrame:
    """Return one row for each `id` in the batch that is not already in the table.

    For a stream that publishes every id, this replaces `deduplicate_stream` without needing a state
    entry per row. Only stored ids within the batch's id range are read.
    """
    if not store.has_table(table):
        return deduplicate_rows(batch, ["id"])
    id_col = F.col("id")
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    stored_ids = (
        store.read(table)
        .select("id")
        .where(id_col.between(min_id, max_id) | id_col.isNull())
    )
    is_above_max = F.coalesce(
        id_col > stored_ids.agg(F.max(id_col)).first()[0], id_col.isNotNull()
    )
    possible_duplicates = batch.where(~is_above_max)
    candidate_ids, _ = split_by_candidate_keys(stored_ids, id_col, possible_duplicates)
    unmatched_rows = possible_duplicates.dropDuplicates(["id"]).join(
        candidate_ids.toDF("_known"), id_col.eqNullSafe(F.col("_known")), "left_anti"
    )
    return deduplicate_rows(batch.where(is_above_max), ["id"]).union(unmatched_rows)


def has_state(store: TableStore, name: str) -> bool:
    """Return whether the checkpoint has state. If so, resuming requires its stateful operators."""
    return filesystem.exists(store.spark, f"{_checkpoint_path(store, name)}/state")


def event_day(event_time: Column | str) -> Column:
    """Return the UTC date of an `EVENT_TIME`, regardless of the session time zone."""
    return F.date_from_unix_date(
        (F.unix_seconds(event_time) / _SECONDS_PER_DAY).cast("int")
    )


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    publish: Callable[[DataFrame, Commit], object],
    options: StreamOptions,
    prepare: Callable[[], object] = lambda: None,
) -> None:
    """Run a stream, passing each batch's new and updated rows to `publish` with an open commit.

    The commit records the batch id, so a batch replayed after a restart is published only once.
    `prepare` is called before each commit.
    """
    spark = store.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch evaluates its stateful operators exactly once. Reading it back
        # outside the stream lets joins use adaptive query execution, which can split a skewed key.
        with staged(spark, batch) as rows:
            if store.progress(name) != batch_id:
                prepare()
                with store.commit(name, progress=batch_id) as commit:
                    publish(rows, commit)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", _checkpoint_path(store, name))
    if options.trigger_interval:
        writer = writer.trigger(processingTime=options.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with session_settings(spark, get_unset_defaults(spark, _STATE_SETTINGS)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.progress(name) is None:
        # No file has arrived yet. Publish an empty batch so that the tables exist for readers.
        process_batch(spark.createDataFrame([], stream.schema), -1)


def _checkpoint_path(store: TableStore, name: str) -> str:
    return f"{store.root}/_checkpoints/{name}"


def _deduplicate_map_side(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch of a task's input.

    Streaming `dropDuplicates` has no map-side step, so every copy of a heavily duplicated row would
    be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(list(key)).to_pandas(date_as_object=False).duplicated()
            )
            yield batch.filter(pa.array(~is_duplicate))

    return stream.mapInArrow(deduplicate_batches, stream.schema)
