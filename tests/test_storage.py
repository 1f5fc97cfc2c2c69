"""Stored tables, CSV files and scratch space."""

from datetime import UTC, datetime
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millage.sources.csv_files import read_csv, write_csv
from millage.sources.files import HadoopPath
from millage.sources.scratch import get_scratch_root
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import LiveTable, read_live_table
from tests.support import frame, rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate every string of up to four characters from those that CSV dialects handle differently.
    characters = 'a",\\ \t\n\r\0\x1f#é\xa0\ufeff🏠'
    fields = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ),
    ]
    source_df = frame(
        spark, "first string, last string", zip(fields, fields, strict=True)
    )
    write_csv(source_df, str(tmp_path / "out"))
    assert rows(read_csv(spark, str(tmp_path / "out"), source_df.schema)) == rows(
        source_df
    )


def test_csv_is_written_in_the_standard_dialect(spark, tmp_path):
    write_csv(
        frame(spark, "a string, b string, c string", [('x,"y"\\', None, "")]).coalesce(
            1
        ),
        str(tmp_path / "out"),
    )
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == [
        'a,b,c\n"x,""y""\\",,""\n'
    ]


def test_read_csv_infers_schema_and_line_endings_and_rejects_mismatched_header(
    spark, tmp_path
):
    lines = [
        "bbl,count,share,zipcode,code,name",
        '1000010010.00000000,1,0.5,10001,007,"a ""b"""',
        "7.5,,2,,12,",
    ]
    (tmp_path / "extract.csv").write_text("".join(f"{line}\r\n" for line in lines))
    inferred_df = read_csv(spark, str(tmp_path))
    expected_types = ["string", "bigint", "double", "string", "string", "string"]
    assert inferred_df.dtypes == list(
        zip(lines[0].split(","), expected_types, strict=True)
    )
    assert rows(inferred_df) == [
        ("1000010010", 1, 0.5, "10001", "007", 'a "b"'),
        ("7.5", None, 2.0, None, "12", None),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), inferred_df.withColumnRenamed("count", "total").schema
        ).collect()


def test_previous_export_is_preserved_on_failure_and_archived_on_success(
    spark, warehouse
):
    def read_export():
        return rows(spark.read.csv(warehouse.export_folder("numbers"), header=True))

    warehouse.export("numbers", spark.range(1), write_csv)
    with pytest.raises(Exception, match="halfway"):
        warehouse.export(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('halfway'))"),
            write_csv,
        )
    assert read_export() == [("0",)]
    warehouse.export("numbers", spark.range(5, 6), write_csv)
    assert read_export() == [("5",)]
    assert rows(spark.read.csv(warehouse.path("archive/numbers/*"), header=True)) == [
        ("0",)
    ]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        warehouse.replace(
            "numbers",
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id < 99, id, raise_error('halfway')) AS id"
            ),
        )
    assert (
        rows(warehouse.table("numbers").read())
        == rows(spark.table("millage.numbers"))
        == [(0,), (1,), (2,)]
    )


def test_table_can_be_overwritten_from_itself_and_reopened(spark, warehouse):
    table = warehouse.table("counter")
    assert not table.exists()
    table.replace(spark.range(1))
    first_version = table.read()
    for _ in range(6):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert rows(Warehouse(spark, warehouse.folder).table("counter").read()) == [(6,)]
    assert rows(first_version) == [(0,)]


def test_expiry_is_stored_in_table_properties(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder's name"), "elsewhere")
    warehouse.replace("numbers", spark.range(1), datetime(2026, 5, 27, tzinfo=UTC))
    assert (
        dict(rows(spark.sql("SHOW TBLPROPERTIES elsewhere.numbers")))["expires_at"]
        == "2026-05-27T00:00:00+00:00"
    )


def test_versions_are_parquet_directories_and_external_table_points_to_latest(
    spark, warehouse, tmp_path
):
    for size in (1, 2):
        warehouse.replace("numbers", spark.range(size))
    metadata = {
        name: value
        for name, value, _ in rows(spark.sql("DESCRIBE EXTENDED millage.numbers"))
    }
    assert (metadata["Type"], metadata["Location"]) == (
        "EXTERNAL",
        f"file:{tmp_path}/warehouse/numbers/v2",
    )
    assert [
        pq.read_table(tmp_path / f"warehouse/numbers/v{size}").num_rows
        for size in (1, 2)
    ] == [1, 2]


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.numbers")
    with pytest.raises(RuntimeError, match="not an external table"):
        Warehouse(spark, str(tmp_path), "taken").replace("numbers", spark.range(1))
    assert spark.table("taken.numbers").count() == 3


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = HadoopPath(spark, str(tmp_path / "1.json"))
    path.publish_text("first")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "first"


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    assert get_scratch_root(local_session) == get_scratch_root(local_session)


def test_keyed_table_returns_latest_row_per_key_and_ignores_replayed_batches(
    spark, warehouse
):
    schema = "key int, value string"
    table = LiveTable(warehouse, "keyed", schema, ["key"])
    assert rows(table.read()) == []

    table.add(frame(spark, schema, [(None, "a"), (1, "a"), (2, "a")]), 0)
    table.add(frame(spark, schema, [(1, "b")]), 1)
    table.add(frame(spark, schema, [(None, "c")]), 10)
    table.add(frame(spark, schema, [(1, "repeat")]), 10)
    assert (
        rows(table.read())
        == rows(read_live_table(warehouse, "keyed"))
        == [(None, "c"), (1, "b"), (2, "a")]
    )


def test_unkeyed_table_contains_each_committed_batch_exactly_once(
    spark, warehouse, tmp_path
):
    table = LiveTable(warehouse, "growing", "id bigint")
    uncommitted_dir = tmp_path / "warehouse" / "growing" / "batch_1_stopped"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [99], "_batch": [1]}), uncommitted_dir / "part-0.parquet"
    )
    for batch_id in (0, 1, 1, 2):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        rows(table.read())
        == rows(read_live_table(warehouse, "growing"))
        == rows(spark.range(3))
    )
