"""Readers for source tables, each stored as a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millage.sources.files import HadoopPath
from millage.sources.schemas import SCHEMAS

_STREAM_OPTIONS = {
    # Split a large backlog into micro-batches so the stream can resume partway through.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default Spark ignores a new file whose modification time is a week older than the latest it has seen.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def compute_files_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> str | None:
    """Hash a table's file paths, sizes and mtimes without opening the files. Return None if the table is missing."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    if not HadoopPath(spark, path).exists():
        return None
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a source table's existing and new files with its declared schema."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    if not HadoopPath(spark, path).is_folder():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = posixpath.join(data_dir, f"{{{name}}}.parquet")
    return stream_files(spark, path, SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files from ``path``."""
    return spark.readStream.schema(schema).options(**_STREAM_OPTIONS).parquet(path)
