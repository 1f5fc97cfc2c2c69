"""Atomic writes for versioned tables and exports.

Spark's overwrite mode clears a directory before writing, so a job that fails midway leaves nothing
usable. Instead, each table version is written to its own plain Parquet directory. The current version is
the latest with a ``_SUCCESS`` marker, and a catalog table points to it. Exports are read by external
tools, so a completed export is moved to a fixed path and the previous version is archived.
No data is ever deleted.
"""

from __future__ import annotations

import json
import logging
import posixpath
import threading
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millage.sources.files import HadoopPath, list_committed_folders
from millage.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "millage"
SCRATCH_NAMESPACE = "millage_scratch"
EXPIRY_PROPERTY = "expires_at"
RUN_PROPERTY = "run"
BUCKET_COLUMN_PROPERTY = "bucket_column"
BUCKETS_PROPERTY = "buckets"
ORIGIN_PROPERTY = "origin"

_RUN_FILE = "_RUN"

# Replacing a catalog entry takes a DROP and a CREATE, which must not interleave across threads.
_CATALOG_LOCK = threading.Lock()

# Writes a DataFrame to a directory that does not exist yet.
Writer = Callable[[DataFrame, str], None]


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write ``df`` as plain Parquet. This is the default ``Writer``."""
    df.write.parquet(folder)


class VersionedTable:
    """A table whose versions are stored in Parquet directories ``v1``, ``v2`` and so on.

    The catalog may not persist across sessions, so ``v1.json`` stores the schema and properties to register ``v1``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(list_committed_folders(self.spark, self.folder, "v*"))

    def location(self) -> str:
        """Return the directory of the latest committed version."""
        if not (versions := list_committed_folders(self.spark, self.folder, "v*")):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return max(versions, key=_parse_version_number)

    def properties(self) -> dict[str, str]:
        """Return the current version's properties, or an empty dict if no version is committed."""
        return self.definition()[2] if self.exists() else {}

    def definition(self) -> tuple[str, StructType, dict[str, str]]:
        """Return the current version's location, schema and properties."""
        location = self.location()
        metadata = json.loads(HadoopPath(self.spark, f"{location}.json").read_text())
        return location, StructType.fromJson(metadata["schema"]), metadata["properties"]

    def read(self) -> DataFrame:
        """Read the current version as a snapshot that later writes do not affect."""
        location, schema, _ = self.definition()
        return self.spark.read.schema(schema).parquet(location)

    def replace(
        self,
        df: DataFrame,
        properties: Mapping[str, str] | None = None,
        write: Writer = write_parquet,
    ) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        metadata_paths = HadoopPath(
            self.spark, posixpath.join(self.folder, "v*.json")
        ).matches()
        location = posixpath.join(
            self.folder,
            f"v{max(map(_parse_version_number, metadata_paths), default=0) + 1}",
        )
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "properties": dict(properties or {}),
        }
        HadoopPath(self.spark, f"{location}.json").publish_text(json.dumps(metadata))
        write(df, location)
        logger.info("wrote %s", location)


class Warehouse:
    """A directory of tables and exports. Tables are registered in one catalog namespace for SQL access."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        namespace: str | None = None,
    ) -> None:
        """Open the warehouse at ``folder``, or a new, empty one in scratch storage if omitted."""
        self.spark = spark
        self.folder = HadoopPath(spark, folder or new_scratch_path(spark)).qualified()
        self.namespace = namespace or (
            DEFAULT_NAMESPACE if folder else SCRATCH_NAMESPACE
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return posixpath.join(self.folder, name)

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which need not exist yet."""
        return VersionedTable(self.spark, self.path(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        expires_at: datetime | None = None,
        run_id: str | None = None,
        write: Writer = write_parquet,
    ) -> DataFrame:
        """Create or replace a table, record its expiry and run ID as properties, and return the stored rows."""
        self.table(name).replace(df, _build_table_properties(expires_at, run_id), write)
        return self.register(name)

    def replace_bucketed(
        self,
        name: str,
        df: DataFrame,
        column: str,
        num_buckets: int,
        expires_at: datetime,
        run_id: str,
        origin: str = "",
    ) -> DataFrame:
        """Like ``replace``, but bucket the table by ``column``, with one sorted file per bucket.

        Tables with the same bucket count can be joined and grouped on that column without a shuffle. ``origin`` is
        stored as a table property and identifies the source data.
        """

        def write(table_df: DataFrame, folder: str) -> None:
            # Spark only supports bucketed writes to catalog tables, so register a staging table during the write.
            staging_table = self._catalog_name(f"draft_{uuid.uuid4().hex}")
            writer = (
                table_df.repartition(num_buckets, column)
                .write.bucketBy(num_buckets, column)
                .sortBy(column)
            )
            writer.saveAsTable(staging_table, "parquet", path=folder)
            self._forget(staging_table)

        properties = {
            BUCKET_COLUMN_PROPERTY: column,
            BUCKETS_PROPERTY: str(num_buckets),
            ORIGIN_PROPERTY: origin,
        }
        self.table(name).replace(
            df, _build_table_properties(expires_at, run_id) | properties, write
        )
        return self.register(name)

    def replace_once(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        run_id: str,
        expires_at: datetime,
    ) -> DataFrame:
        """Like ``replace``, but idempotent per ``run_id``: a restarted run reuses the table it already wrote."""
        if self.written_by(name) == run_id:
            return self.register(name)
        return self.replace(name, compute(), expires_at, run_id)

    def written_by(self, name: str) -> str | None:
        """Return the ID of the run that wrote a table's current version, if recorded."""
        return self.table(name).properties().get(RUN_PROPERTY)

    def expires_at(self, name: str) -> datetime:
        """Return the expiry time from a table's properties."""
        return datetime.fromisoformat(self.table(name).properties()[EXPIRY_PROPERTY])

    def register(self, name: str) -> DataFrame:
        """Register the current version as the external table ``<namespace>.<name>`` and return its rows."""
        location, schema, properties = self.table(name).definition()
        clauses = [
            f"({schema.toDDL()}) USING parquet LOCATION {_quote_literal(location)}"
        ]
        if BUCKETS_PROPERTY in properties:
            column = _quote_identifier(properties[BUCKET_COLUMN_PROPERTY])
            num_buckets = int(properties[BUCKETS_PROPERTY])
            clauses.append(
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
            )
        if pairs := ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        ):
            clauses.append(f"TBLPROPERTIES ({pairs})")
        with _CATALOG_LOCK:
            qualified_name = self._catalog_name(name)
            self._forget(qualified_name)
            self.spark.sql(f"CREATE TABLE {qualified_name} {' '.join(clauses)}")
            return self.spark.table(qualified_name)

    def export(
        self, name: str, df: DataFrame, write: Writer, run_id: str | None = None
    ) -> str:
        """Replace an export with the output of ``write`` and return its directory. Idempotent per ``run_id``."""
        folder = self.export_folder(name)
        run_marker = HadoopPath(self.spark, posixpath.join(folder, _RUN_FILE))
        if (
            run_id is not None
            and run_marker.exists()
            and run_marker.read_text() == run_id
        ):
            return folder
        version_id = uuid.uuid4().hex
        staging_path = self.path(f"drafts/{name}/{version_id}")
        export_path = HadoopPath(self.spark, folder)
        write(df, staging_path)
        if run_id is not None:
            HadoopPath(
                self.spark, posixpath.join(staging_path, _RUN_FILE)
            ).publish_text(run_id)
        if export_path.exists():
            export_path.move_to(
                HadoopPath(self.spark, self.path(f"archive/{name}/{version_id}"))
            )
        HadoopPath(self.spark, staging_path).move_to(export_path)
        logger.info("published %s", folder)
        return folder

    def export_folder(self, name: str) -> str:
        """Return the directory containing only an export's current files. The path is fixed for a given name."""
        return self.path(f"exports/{name}")

    def _catalog_name(self, name: str) -> str:
        """Return a table's qualified name, creating the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)}"
        )
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def _forget(self, qualified_name: str) -> None:
        """Drop an external table, leaving its files intact. Raise for a managed table, as DROP would delete its data."""
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise RuntimeError(
                    f"{qualified_name} is not an external table; drop it or choose another namespace"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")


def _build_table_properties(
    expires_at: datetime | None, run_id: str | None
) -> dict[str, str]:
    properties = {
        EXPIRY_PROPERTY: expires_at and expires_at.isoformat(),
        RUN_PROPERTY: run_id,
    }
    return {key: value for key, value in properties.items() if value}


def _parse_version_number(path: str) -> int:
    return int(posixpath.basename(path).removeprefix("v").removesuffix(".json"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
