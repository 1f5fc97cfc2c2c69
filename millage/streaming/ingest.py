"""Streaming ingestion of landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millage.config import DEFAULT_RUN, RunConfig
from millage.operators.joins import broadcast_if_small, lookup_join, union_all
from millage.plans.ingest.loading import QUARANTINE_TABLE, rejected_lines, with_outcome
from millage.sources.landed import (
    validate_lines,
    data_lines,
    get_header_lines,
    typed_records,
)
from millage.sources.schemas import DATASETS, SCHEMAS
from millage.sources.scratch import checkpoint
from millage.sources.tables import stream_table
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import LiveTable, run_stream

_LINES_SCHEMA = SCHEMAS["extract_lines"]
_REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, dataset string, reason string, line string"
)


class StreamingIngestSink:
    """Streaming sink that routes landed lines to their target tables.

    A file's lines may arrive out of order or across micro-batches. Lines that arrive before their header
    are buffered, and count as rejected until it arrives.
    """

    def __init__(self, warehouse: Warehouse, config: RunConfig = DEFAULT_RUN) -> None:
        self._config = config
        self._headers = LiveTable(warehouse, "live_headers", _LINES_SCHEMA)
        self._early = LiveTable(warehouse, "live_early_lines", _LINES_SCHEMA)
        self._files = LiveTable(
            warehouse, "live_files", "file_name string, dataset string, filtered bigint"
        )
        self._rejected = LiveTable(
            warehouse, f"live_{QUARANTINE_TABLE}", _REJECTED_LINES_SCHEMA
        )
        self._tables = {
            dataset: LiveTable(
                warehouse,
                f"live_{dataset}",
                StructType([*_LINES_SCHEMA[:2], *SCHEMAS[dataset]]),
            )
            for dataset in DATASETS
        }

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load new and buffered lines whose header is now available, and buffer the rest."""
        self._headers.add(get_header_lines(batch), batch_id)
        headers = self._headers.read()
        files_with_header = broadcast_if_small(headers.select("file_name"))
        files_with_new_header = broadcast_if_small(
            get_header_lines(batch).select("file_name")
        )
        unblocked_lines = self._early.read().join(
            files_with_new_header, "file_name", "semi"
        )
        ready_lines = batch.join(files_with_header, "file_name", "semi").unionByName(
            unblocked_lines
        )

        outcomes = checkpoint(
            with_outcome(validate_lines(ready_lines, headers), self._config)
        )
        for dataset, table in self._tables.items():
            table.add(
                typed_records(outcomes.filter("outcome = 'loaded'"), dataset), batch_id
            )
        self._rejected.add(rejected_lines(outcomes), batch_id)
        lines_by_file = union_all(
            [batch.select("file_name", "dataset"), outcomes]
        ).groupBy("file_name", "dataset")
        self._files.add(
            lines_by_file.agg(F.expr("count_if(outcome = 'filtered') AS filtered")),
            batch_id,
        )
        self._early.add(
            data_lines(batch).join(files_with_header, "file_name", "anti"), batch_id
        )

    def waiting_lines(self) -> DataFrame:
        """Return the buffered lines whose header has not arrived yet."""
        return lookup_join(
            self._early.read(),
            self._headers.read().select("file_name"),
            "file_name",
            "anti",
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their reasons, including lines still awaiting a header."""
        return self._rejected.read().unionByName(
            rejected_lines(validate_lines(self.waiting_lines()))
        )

    def file_report(self) -> DataFrame:
        """Return the loaded, rejected and filtered line counts for each file seen."""
        loaded = [
            table.read().selectExpr("file_name", f"'{name}' AS dataset", "1 AS loaded")
            for name, table in self._tables.items()
        ]
        rejected = [
            lines.selectExpr("file_name", "dataset", "1 AS rejected")
            for lines in (self._rejected.read(), self.waiting_lines())
        ]
        return (
            union_all([self._files.read(), *loaded, *rejected])
            .groupBy("file_name", "dataset")
            .agg(
                F.expr("count(loaded) AS loaded_rows"),
                F.expr("count(rejected) AS rejected_lines"),
                F.expr("sum(filtered) AS filtered_lines"),
            )
        )


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append landed lines exactly once to their target table or the quarantine, and return a per-file report."""
    warehouse = warehouse or Warehouse(spark)
    sink = StreamingIngestSink(warehouse, config)
    lines = stream_table(spark, data_dir, "extract_lines")
    run_stream(lines, sink.load_batch, warehouse, "live_delivery", poll_seconds)
    return sink.file_report()
