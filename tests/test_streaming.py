"""Test that each streaming job matches the batch result regardless of arrival order or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from millage.jobs import find_jobs
from millage.plain_sql import plain_sql
from millage.streaming.ingest import StreamingIngestSink, stream_extract_ingest
from millage.streaming.parcels import TOTALS_TABLE, stream_abatement_totals
from millage.streaming.searches import OUTCOMES_TABLE, stream_search_responses
from millage.streaming.sinks import LiveTable, read_live_table
from tests.awkward_city import generate_edge_case_tables
from tests.support import assert_matches_sql, rows, run_sql, write_tables

# (job name, streaming source tables, sink table after whose write a failure is injected)
STREAMING_CASES = [
    ("stream_extract_ingest", ["extract_lines"], "live_abatements"),
    ("stream_abatement_totals", ["abatements"], "live_abatement_totals"),
    ("stream_bill_updates", ["abatements"], "live_bills"),
    ("stream_latest_assessment", ["assessments"], "live_latest_assessments"),
    ("stream_property_views", ["permalinks"], "live_daily_views"),
    ("stream_search_sessions", ["address_queries"], "live_search_slots"),
    (
        "stream_search_responses",
        ["address_queries", "geocoder_responses"],
        "live_search_outcomes",
    ),
]


@pytest.mark.parametrize(("name", "streamed", "last_written"), STREAMING_CASES)
def test_recovers_from_failure_with_out_of_order_input(
    spark, tmp_path, warehouse, monkeypatch, name, streamed, last_written
):
    job = find_jobs()[name]
    tables = generate_edge_case_tables(seed=1)
    data_dir = write_tables(
        tmp_path,
        **{
            table: records for table, records in tables.items() if table not in streamed
        },
    )
    for table in streamed:
        Random(0).shuffle(tables[table])

    def write_input_batch(index):
        write_tables(tmp_path, **{table: tables[table][index::3] for table in streamed})

    original_add = LiveTable.add

    def add_then_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        if Path(table._folder).name == last_written and batch_id > 0:
            raise InterruptedError("stopped before the batch was acknowledged")

    write_input_batch(0)
    job(spark, data_dir, warehouse=warehouse)
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before the batch"
    ):
        patch.setattr(LiveTable, "add", add_then_fail)
        job(spark, data_dir, warehouse=warehouse)
    write_input_batch(2)

    assert_matches_sql(job(spark, data_dir, warehouse=warehouse), data_dir, name)


@pytest.mark.parametrize(("name", "streamed", "_"), STREAMING_CASES)
def test_handles_empty_source_directories(spark, tmp_path, name, streamed, _):
    data_dir = write_tables(
        tmp_path,
        **{
            table: records
            for table, records in generate_edge_case_tables().items()
            if table not in streamed
        },
    )
    for table in streamed:
        (tmp_path / f"{table}.parquet").mkdir()
    result_df = find_jobs()[name](spark, data_dir)
    assert_matches_sql(
        result_df, write_tables(tmp_path, **dict.fromkeys(streamed, ())), name
    )


def test_streaming_ingest_matches_batch_ingest(spark, awkward_dir, warehouse):
    stream_extract_ingest(spark, awkward_dir, warehouse=warehouse)
    sink = StreamingIngestSink(warehouse)
    assert_matches_sql(
        sink.quarantine().drop("line"), awkward_dir, "csv_rejected_lines"
    )
    expected_lots = run_sql(awkward_dir, plain_sql("lots_csv_ingest"))
    assert rows(
        read_live_table(warehouse, "live_lots").select(*expected_lots.column_names)
    ) == rows(expected_lots)


def test_polling_job_processes_new_files_until_stopped(spark, tmp_path, warehouse):
    abatements = generate_edge_case_tables()["abatements"]
    data_dir = write_tables(tmp_path, abatements=abatements[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_abatement_totals, spark, data_dir, warehouse, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(tmp_path, abatements=abatements[1::2])
            query.processAllAvailable()
            assert_matches_sql(
                read_live_table(warehouse, TOTALS_TABLE),
                data_dir,
                "stream_abatement_totals",
            )
        finally:
            query.stop()
    assert_matches_sql(future.result(), data_dir, "stream_abatement_totals")


def test_both_polling_queries_process_new_files_and_stop_on_failure(
    spark, tmp_path, warehouse
):
    searches, responses = (
        generate_edge_case_tables()[name]
        for name in ("address_queries", "geocoder_responses")
    )
    data_dir = write_tables(
        tmp_path, address_queries=searches[::2], geocoder_responses=responses
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_search_responses, spark, data_dir, warehouse, poll_seconds=1
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        try:
            write_tables(tmp_path, address_queries=searches[1::2])
            for query in 2 * spark.streams.active:
                query.processAllAvailable()
            assert_matches_sql(
                read_live_table(warehouse, OUTCOMES_TABLE),
                data_dir,
                "stream_search_responses",
            )
            # Simulate a corrupt input file.
            (tmp_path / "address_queries.parquet" / "damaged.parquet").write_text(
                "not Parquet at all"
            )
            assert (
                isinstance(future.exception(timeout=60), StreamingQueryException)
                and not spark.streams.active
            )
        finally:
            for query in spark.streams.active:
                query.stop()


def test_processes_files_with_old_modification_times(spark, tmp_path, warehouse):
    abatements = generate_edge_case_tables()["abatements"]
    data_dir = write_tables(tmp_path, abatements=abatements[::2])
    stream_abatement_totals(spark, data_dir, warehouse)
    write_tables(tmp_path, abatements=abatements[1::2])
    for path in tmp_path.glob("abatements.parquet/*"):
        os.utime(path, (0, 0))
    assert_matches_sql(
        stream_abatement_totals(spark, data_dir, warehouse),
        data_dir,
        "stream_abatement_totals",
    )
