"""Load a single downloaded CSV file of any size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.times import timestamp_literal
from millage.sources.csv_files import infer_schema
from millage.sources.csv_records import (
    validate_records,
    schema_from_header,
    read_records,
    parse_records,
)
from millage.sources.files import HadoopPath
from millage.sources.scratch import store
from millage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_csv_file(
    spark: SparkSession,
    path: str,
    columns: str | None = None,
    name: str = "download",
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    max_bad_records: int = 0,
) -> DataFrame:
    """Overwrite a table from one CSV file, reading it in parallel even if it contains multiline values.

    ``columns`` is a DDL schema matching the header, such as ``bbl string, latitude double``. If omitted, types are
    inferred from all records. Values are preserved as written, and ``record_no`` is a row's position in the file.
    The table uses the run's expiry, and its row count is recorded in ``<name>_audit``.

    If the file is empty, has an unclosed or misplaced quote, or exceeds ``max_bad_records``, the job fails and the
    existing table is left unchanged. If bad records are allowed, they are all written to ``<name>_quarantine``.
    """
    if HadoopPath(spark, path).is_folder() or spark.read.text(path).isEmpty():
        raise ValueError(f"{path} is not a file with a header")
    warehouse = warehouse or Warehouse(spark)
    records = read_records(spark, path)
    if max_bad_records or not columns:
        # Quarantining and schema inference need extra passes, so materialize the records to avoid reassembling them.
        records = store(records)
    schema = StructType.fromDDL(columns) if columns else schema_from_header(records)
    if not schema:
        raise ValueError(f"the header of {path} has a quote out of place")
    if len({column.lower() for column in ("record_no", *schema.names)}) <= len(schema):
        raise ValueError(
            f"the columns of {path} must differ from each other and from record_no"
        )
    if not columns:
        schema = infer_schema(
            validate_records(records, schema).filter("reason IS NULL").select("row.*")
        )

    if max_bad_records:
        validated = validate_records(records, schema)
        rejected = validated.filter("reason IS NOT NULL").select(
            "record_no", "reason", "record"
        )
        if (
            bad_count := warehouse.replace(
                f"{name}_quarantine", rejected, config.expires_at
            ).count()
        ) > max_bad_records:
            raise ValueError(
                f"{bad_count} records of {path} do not fit the columns; see {name}_quarantine"
            )
        rows = validated.filter("reason IS NULL")
    else:
        rows = parse_records(records, schema)
    table = warehouse.replace(
        name, rows.select("record_no", "row.*"), config.expires_at
    )
    load_stats = table.select(
        F.lit(path).alias("path"), F.count("*").alias("row_count")
    )
    audit = load_stats.withColumn(
        "expires_at", timestamp_literal(warehouse.expires_at(name))
    )
    logger.info(
        "%s has %d rows",
        name,
        warehouse.replace(f"{name}_audit", audit, config.expires_at).first().row_count,
    )
    return table
