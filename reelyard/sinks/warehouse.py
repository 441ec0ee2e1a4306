"""Versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes to readers, cannot span several tables, and
cannot read from the table being overwritten. Instead, every write goes to a new directory, and a
small numbered commit file then lists the current directories::

    <root>/<namespace>/<table>/<version>/part-*.parquet
    <root>/<namespace>/_commits/<number>.json

An uncommitted directory, such as one left by an interrupted job, is never read. This module
deletes nothing; :meth:`Warehouse.unused_folders` lists the candidates for a retention job to remove.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reelyard.filesystem import HadoopFolder
from reelyard.scratch import ROW_GROUP_BYTES, new_output_location
from reelyard.session import map_concurrently

_COMMIT_LOCK = threading.Lock()
_VERSION_DIR_GLOB = "{*,*/*}/" + "[0-9a-f]" * 32


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot: its data directories, schema, row count and the run that wrote it.

    ``companions`` are auxiliary tables that belong to this version and are superseded with it.
    """

    folders: list[str]
    schema: dict
    rows: int
    run_id: str | None = None
    companions: Mapping[str, "TableVersion"] = field(default_factory=dict)

    def extended_by(self, other: "TableVersion") -> "TableVersion":
        """Return a version with the rows of ``other`` appended, without rewriting any data."""
        return TableVersion(
            self.folders + other.folders,
            other.schema,
            self.rows + other.rows,
            other.run_id,
        )


def _parse_versions(manifest: Mapping[str, dict]) -> dict[str, TableVersion]:
    return {
        name: TableVersion(
            **version | {"companions": _parse_versions(version.get("companions", {}))}
        )
        for name, version in manifest.items()
    }


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:012d}.json"


class Namespace:
    """A group of tables that share a commit log and can be updated atomically.

    Jobs may commit different tables concurrently. If they run in different applications, this
    requires a file system whose rename never overwrites, such as HDFS.
    """

    def __init__(self, warehouse: "Warehouse", name: str):
        self.warehouse = warehouse
        self.name = name
        self._commits = HadoopFolder(
            warehouse.spark, f"{warehouse.root}/{name}/_commits"
        )
        self._last_seen = 0

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self._commits.create()

    def tables(self) -> dict[str, TableVersion]:
        """Return the current version of every table, from a single commit."""
        return self._last_commit()[1]

    def require(self, *names: str) -> dict[str, TableVersion]:
        """Return the current versions of the named tables, from a single commit. Raises if any is missing."""
        tables = self.tables()
        if missing := [
            f"{self.name}.{table}" for table in names if table not in tables
        ]:
            raise LookupError(
                f"There is no table {' or '.join(missing)} in {self.warehouse.root}"
            )
        return {table: tables[table] for table in names}

    def read(self, table: str) -> DataFrame:
        return self.warehouse.scan(self.require(table)[table])

    def read_all(self) -> dict[str, DataFrame]:
        """Read every table as of a single commit."""
        return {
            table: self.warehouse.scan(version)
            for table, version in self.tables().items()
        }

    def is_from_this_run(self, table: str) -> bool:
        """Return whether the table was already committed under the warehouse's run id."""
        version = self.tables().get(table)
        return (
            version is not None
            and version.run_id is not None
            and version.run_id == self.warehouse.run_id
        )

    def draft(self, table: str, df: DataFrame) -> TableVersion:
        """Write a new version of a table, which is invisible to readers until it is committed."""
        return self.warehouse.write(f"{self.name}/{table}", df)

    def draft_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Write uncommitted versions of several tables concurrently."""
        return map_concurrently(
            self.warehouse.spark, lambda table: self.draft(table, dfs[table]), dfs
        )

    def commit(self, versions: Mapping[str, TableVersion]) -> None:
        """Atomically make the given versions current. Other tables are unchanged."""
        with _COMMIT_LOCK:
            while True:
                commit_number, tables = self._last_commit()
                manifest = {
                    table: asdict(version)
                    for table, version in (tables | dict(versions)).items()
                }
                if self._commits.write_new(
                    _commit_file_name(commit_number + 1), json.dumps(manifest)
                ):
                    return

    def replace(self, dfs: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given tables. A DataFrame may read from the table that it replaces."""
        self.commit(self.draft_all(dfs))

    def _last_commit(self) -> tuple[int, dict[str, TableVersion]]:
        """Find the latest commit by exponential search. Commit numbers have no gaps, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._commits.has(_commit_file_name(number))

        number, step = self._last_seen, 1
        while not is_missing(number + step):
            number, step = number + step, 2 * step
        number += bisect_left(range(number + 1, number + step), True, key=is_missing)
        self._last_seen = number
        return number, (
            _parse_versions(
                json.loads(self._commits.read_text(_commit_file_name(number)))
            )
            if number
            else {}
        )


class Warehouse:
    """The Parquet warehouse that load jobs write to.

    ``loading`` holds staged data and ``live`` the published model. ``refused`` holds the last model
    that failed validation, and ``audit`` the reports. With a ``run_id``, a restarted job can
    detect which tables it has already committed.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = HadoopFolder(spark, root).uri
        self.run_id = run_id
        self.loading = Namespace(self, "loading")
        self.live = Namespace(self, "live")
        self.refused = Namespace(self, "refused")
        self.audit = Namespace(self, "audit")
        self.namespaces = (self.loading, self.live, self.refused, self.audit)

    def write(self, parent: str, df: DataFrame) -> TableVersion:
        """Write ``df`` to a new directory under ``parent``."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        observation = Observation()
        observed = df.observe(observation, expr("count(*) AS rows"))
        observed.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{self.root}/{folder}"
        )
        return TableVersion(
            [folder], df.schema.jsonValue(), observation.get["rows"], self.run_id
        )

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a table version, whether or not it is committed."""
        locations = [f"{self.root}/{folder}" for folder in version.folders]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *locations
        )

    def unused_folders(self) -> list[str]:
        """List version directories that are not current: superseded, orphaned, or still being written by a job."""
        versions = [
            version
            for namespace in self.namespaces
            for version in namespace.tables().values()
        ]
        versions += [
            companion
            for version in versions
            for companion in version.companions.values()
        ]
        referenced_folders = {
            folder for version in versions for folder in version.folders
        }
        all_folders = HadoopFolder(self.spark, self.root).find(_VERSION_DIR_GLOB)
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def register_views(self) -> None:
        """Register the current table versions as Spark catalog views, such as ``live.movies``, for use from SQL."""
        for namespace in self.namespaces:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace.name}")
            for table, version in namespace.tables().items():
                selects = [
                    f"SELECT * FROM parquet.`{self.root}/{folder}`"
                    for folder in version.folders
                ]
                empty_query = f"SELECT inline(cast(NULL AS array<{StructType.fromJson(version.schema).simpleString()}>))"
                query = " UNION ALL ".join(selects) or empty_query
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {namespace.name}.{table} AS {query}"
                )


def create_warehouse(spark: SparkSession, run_id: str | None = None) -> Warehouse:
    """Create an empty warehouse in the cluster's shared directory."""
    return Warehouse(spark, new_output_location(spark, "warehouse"), run_id)
