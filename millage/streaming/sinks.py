"""Streaming query runners and sinks with exactly-once micro-batch writes.

State between batches is held in Spark's state store. Each batch is written to its own plain Parquet folder,
which is considered committed once Spark writes ``_SUCCESS``. After a restart Spark replays the last batch,
and a table that has already committed it skips the write.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millage.operators.ordered import top_k
from millage.sources.files import list_committed_folders
from millage.sources.tables import stream_files
from millage.sources.warehouse import Warehouse

# Batch ID reserved for a table's initial rows; Spark's batch IDs start at 0.
INITIAL_BATCH_ID = -1


class LiveTable:
    """An append-only table written per micro-batch. If ``keys`` are set, reads return the latest row per key."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = warehouse.spark
        self._folder = warehouse.path(name)
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return bool(
            list_committed_folders(self._spark, self._folder, f"batch_{batch_id}_*")
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Partial output from interrupted attempts is left in place."""
        if not self.has_batch(batch_id):
            batch_col = (
                F.lit(batch_id)
                .cast("long")
                .alias("_batch", metadata={"keys": self._keys})
            )
            folder = posixpath.join(
                self._folder, f"batch_{batch_id}_{uuid.uuid4().hex}"
            )
            df.select(*self._schema.names, batch_col).write.parquet(folder)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if no batch has been committed."""
        reader = self._spark.read.schema(
            StructType([*self._schema]).add("_batch", "long")
        )
        return _get_latest_rows(
            reader.parquet(
                *list_committed_folders(self._spark, self._folder, "batch_*")
            ),
            self._keys,
        )


def read_live_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current rows of a streaming job's table. Safe to call from any session while the job runs."""
    if not (
        folders := list_committed_folders(
            warehouse.spark, warehouse.path(name), "batch_*"
        )
    ):
        raise FileNotFoundError(f"no batch has been written to {warehouse.path(name)}")
    df = warehouse.spark.read.parquet(*folders)
    return _get_latest_rows(df, df.schema["_batch"].metadata["keys"])


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    poll_seconds: int | None = None,
    output_mode: str = "append",
    upstream_query: StreamingQuery | None = None,
) -> None:
    """Call ``batch_handler`` on each micro-batch until the stream catches up or, when polling, is stopped.

    A polling query also stops when ``upstream_query`` terminates, and propagates its failure.
    """
    query = _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(batch_handler),
        warehouse,
        name,
        poll_seconds,
    )
    try:
        while poll_seconds and upstream_query and query.isActive:
            if upstream_query.awaitTermination(poll_seconds):
                query.stop()
        query.awaitTermination()
    finally:
        query.stop()


def materialize_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    name: str,
    poll_seconds: int | None = None,
    upstream_query: StreamingQuery | None = None,
) -> DataFrame:
    """Run a streaming aggregation, append each batch's updated rows to a table, and return its current rows."""
    table = LiveTable(warehouse, name, aggregate_df.schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits aggregation state only if the batch is evaluated, so evaluate replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch_id)

    run_stream(
        aggregate_df,
        write_batch,
        warehouse,
        name,
        poll_seconds,
        "update",
        upstream_query,
    )
    return table.read()


@contextmanager
def landed(
    stream: DataFrame, warehouse: Warehouse, name: str, poll_seconds: int | None = None
) -> Iterator[tuple[DataFrame, StreamingQuery]]:
    """Stage a joined stream in Spark's exactly-once file sink; yield a stream of those files and the writing query.

    Spark splits skewed join keys only in stateless queries, and does not support update-mode aggregation in a query
    with a stream-stream join. The join and the downstream aggregation therefore run as separate queries.
    """
    folder = warehouse.path(name)
    upstream_query = _start_query(
        stream.writeStream.format("parquet").option("path", folder),
        warehouse,
        name,
        poll_seconds,
    )
    try:
        if not poll_seconds:
            upstream_query.awaitTermination()
        yield stream_files(warehouse.spark, folder, stream.schema), upstream_query
    finally:
        upstream_query.stop()


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, poll_seconds: int | None
) -> StreamingQuery:
    # Store the checkpoint in the warehouse, because it is only valid together with the tables there.
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
        .start()
    )


def _get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (top_k(df, keys, [F.desc("_batch")], 1, "_age") if keys else df).drop(
        "_batch", "_age"
    )
