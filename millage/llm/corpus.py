"""Corpus tables, each stored in the data directory as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "pages": "page_id long, url string, html string",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        posixpath.join(data_dir, f"{table_name}.parquet")
    )


def select_ids_and_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns for processing in Python workers.

    Null texts become empty strings, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.select(
        "doc_id",
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        *extra_columns,
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one.

    Spark's default buffers tens of megabytes in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def build_schema_with_id(
    df: DataFrame, fields_ddl: str, id_column: str = "doc_id"
) -> StructType:
    """Build a nullable schema from the ID column of ``df``, preserving its type, followed by ``fields_ddl``."""
    return StructType(
        [df.schema[id_column], *StructType.fromDDL(fields_ddl)]
    ).toNullable()
