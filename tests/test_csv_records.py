"""Check block-based CSV reading against Python's csv module. All files, valid or malformed, are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from millage import DEFAULT_RUN, cli
from millage.plans.ingest.downloads import load_csv_file
from millage.sources.csv_files import read_csv
from millage.sources.csv_records import read_records, parse_records
from millage.sources.landed import validate_lines, read_landed_files, typed_records
from tests.support import LARGE_DATA_SETTINGS, rows, spark_settings

CSV_FRAGMENTS = [
    "a",
    "é🏠",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\nx,y,z\n",
    '\n"1","2","3"\n',
    "\n" * 3,
]


def override_max_partition_bytes(spark, max_bytes):
    return spark_settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.files.maxPartitionBytes": str(max_bytes)},
    )


@pytest.mark.parametrize(
    ("block_bytes", "line_end", "last_end"),
    [(97, "\n", True), (256, "\r\n", False), (10**6, "\r\n", True)],
)
def test_records_match_python_csv_reader_for_any_block_size(
    spark, tmp_path, block_bytes, line_end, last_end
):
    rng = Random(block_bytes)
    records = [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5))) for _ in "xyz"]
        for _ in range(200)
    ]
    # Add values that span entire blocks: one with no newline, and one that looks like multiple records.
    records[70][1], records[71][0] = "b" * 700, "1,2,3\n" * 150
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
        [list("xyz"), *records]
    )
    content = (
        buffer.getvalue() if last_end else buffer.getvalue().removesuffix(line_end)
    )
    (tmp_path / "download.csv").write_bytes(content.encode())

    with override_max_partition_bytes(spark, block_bytes):
        parsed_df = parse_records(read_records(spark, str(tmp_path / "download.csv")))
        actual = rows(
            parsed_df.selectExpr(
                "record_no", "row.x", "row.y", "row.z", "spark_partition_id()"
            )
        )
    expected = list(csv.reader(io.StringIO(content, newline="")))[1:]
    assert [row[:-1] for row in actual] == [
        (record_no, *record) for record_no, record in enumerate(expected, 1)
    ]
    assert len({row[-1] for row in actual}) >= (1 if block_bytes > len(content) else 6)


def test_split_read_matches_whole_file_read_for_nulls_types_blank_lines_and_gzip(
    spark, tmp_path
):
    content = (
        'bbl,count,note\n1000010010.00,1,""\n7.5,,\n\n8,"3","a\r\n""b"""\n'.encode(
            "utf-8-sig"
        )
    )
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    with override_max_partition_bytes(spark, 16):
        split_df = read_csv(spark, str(tmp_path), split_files=True)
    assert split_df.dtypes == [
        ("bbl", "string"),
        ("count", "bigint"),
        ("note", "string"),
    ]
    assert rows(split_df) == rows(read_csv(spark, str(tmp_path)))
    assert rows(split_df)[::2] == [
        ("1000010010", 1, ""),
        ("7.5", None, None),
        ("8", 3, 'a\r\n"b"'),
    ]


def test_load_writes_audit_row_and_malformed_file_leaves_table_unchanged(
    spark, tmp_path, warehouse
):
    path = tmp_path / "download.csv"
    schema = "name string, size bigint"
    path.write_text('name,size\n"a\nb",1\nc,""\n')
    command = [
        "load",
        str(path),
        "--columns",
        schema,
        "--name",
        "sizes",
        "--warehouse",
        warehouse.folder,
    ]
    cli.run_job(spark, cli.build_parser().parse_args(command))
    assert rows(warehouse.table("sizes_audit").read()) == [
        (str(path), 2, DEFAULT_RUN.expires_at)
    ]

    errors_by_content = {
        'name,size\na,1\n"cut\noff': "ends inside quotes",
        "size,name\n1,2\n": "has other columns",
        "name,size\na,1\nb,two\n": "record 2 of .* does not fit",
        "name,size\na,1,2\n": "record 1 of .* does not fit",
        'name,size\na"b"c,1\n': "record 1 of .* does not fit",
        "": "not a file with a header",
    }
    for content, expected_error in errors_by_content.items():
        path.write_text(content)
        with pytest.raises(Exception, match=expected_error):
            load_csv_file(spark, str(path), schema, "sizes", warehouse=warehouse)
    assert rows(spark.table("millage.sizes")) == rows(warehouse.table("sizes").read())
    assert rows(spark.table("millage.sizes")) == [(1, "a\nb", 1), (2, "c", None)]

    path.write_text("name,size")
    assert (
        rows(load_csv_file(spark, str(path), schema, "sizes", warehouse=warehouse))
        == []
    )


def test_schema_inference_scans_all_blocks_and_rejects_invalid_headers(
    spark, tmp_path, warehouse
):
    path = tmp_path / "download.csv"
    typical_record = '1000010010.00,1,2,7,"a\n9,9,9,9,9"\n'
    path.write_text(
        "bbl,units,floors,code,the.label\n"
        + typical_record * 60
        + "1000010011,,2.5,007,\n"
    )
    with override_max_partition_bytes(spark, 200):
        loaded_df = cli.run_job(
            spark,
            cli.build_parser().parse_args(
                ["load", str(path), "--warehouse", warehouse.folder]
            ),
        )
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert rows(loaded_df)[59:] == [
        (60, "1000010010.00", 1, 2.0, "7", "a\n9,9,9,9,9"),
        (61, "1000010011", None, 2.5, "007", None),
    ]

    errors_by_header = {
        "a,A": "must differ",
        "a,record_no": "must differ",
        "a,": "without a name",
        'a,b""': "out of place",
    }
    for header, expected_error in errors_by_header.items():
        path.write_text(f"{header}\n1,2\n")
        with pytest.raises(ValueError, match=expected_error):
            load_csv_file(spark, str(path), warehouse=warehouse)


def test_load_quarantines_bad_records_and_fails_over_limit_or_on_unescaped_quote(
    spark, tmp_path, warehouse
):
    def load(schema, max_bad_records):
        return rows(
            load_csv_file(
                spark,
                str(path),
                schema,
                "sizes",
                warehouse=warehouse,
                max_bad_records=max_bad_records,
            )
        )

    path = tmp_path / "download.csv"
    path.write_text('name,size\na,1\n"b\nc",two\nd,x,y\n\ne,5\n')
    assert load(None, 1) == [(1, "a", "1"), (2, "b\nc", "two"), (5, "e", "5")]
    assert load("name string, size int", 2) == [(1, "a", 1), (5, "e", 5)]
    quarantine_df = warehouse.table("sizes_quarantine").read()
    assert rows(quarantine_df) == [
        (2, "bad_value", '"b\nc",two'),
        (3, "field_count", "d,x,y"),
    ]

    with pytest.raises(ValueError, match="2 records of .* do not fit"):
        load("name string, size int", 1)
    path.write_text('name,size\n3" pipe,1\nsound,2\n4" pipe,3\n')
    with pytest.raises(Exception, match="record 1 of .* does not fit"):
        load("name string, size int", 9)
    assert rows(warehouse.table("sizes").read()) == [(1, "a", 1), (5, "e", 5)]


def test_landed_files_support_quoted_newlines(spark, tmp_path):
    (tmp_path / "lots.csv").write_bytes(
        b'bbl,ownername\r\n1.0,"Ash\nbbl,ownername\r\nLLC"\r\n2,"Elm",3\r\n3,Fir\r\n'
    )
    with override_max_partition_bytes(spark, 16):
        validated_df = validate_lines(
            read_landed_files(spark, str(tmp_path), quoted_line_ends=True)
        )
    assert rows(validated_df.select("line_no", "reason")) == [
        (2, None),
        (3, "field_count"),
        (4, None),
    ]
    lots_df = typed_records(validated_df.filter("reason IS NULL"), "lots").select(
        "file_name", "bbl", "ownername"
    )
    assert rows(lots_df) == [
        ("lots.csv", "1", "Ash\nbbl,ownername\r\nLLC"),
        ("lots.csv", "3", "Fir"),
    ]
