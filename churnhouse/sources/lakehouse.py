"""Versioned tables, organized by layer under one root directory and registered in the Spark catalog.

A table is replaced by writing a new version directory next to the old one and then publishing it, so an interrupted
job leaves the previous version intact::

    <root>/<layer>/<table>/v000007/part-....parquet
    <root>/<layer>/<table>/v000007/_published.json
    <root>/_commits/<id>

The latest published directory is the current version. When tables are published together, their markers reference a
commit file that is written last, and are valid only once it exists. Old versions are never deleted; ``superseded``
lists what a retention policy may remove. Only one application may write to a given table at a time.
"""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from churnhouse.errors import MissingInputError
from churnhouse.operators.execution import run_concurrently, get_shared_dir
from churnhouse.sources.catalog import Catalog, quote_sql_string
from churnhouse.sources.filesystem import FileSystem
from churnhouse.sources.versions import LAYERS, Table, TableVersion

_PUBLISH_MARKER = "_published.json"
_VERSION_FOLDER = re.compile(r"v(\d+)")
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


class Lakehouse:
    """Manages the tables under ``root``. Each layer's catalog namespace is ``prefix`` followed by the layer name."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.prefix = prefix
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.catalog = Catalog(spark, self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse with unique namespaces in the cluster's shared directory."""
        lake_name = f"lake_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, f"{get_shared_dir(spark)}/{lake_name}", prefix=f"{lake_name}_"
        )

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return self.catalog.name(table)

    def current(self, table: Table) -> TableVersion | None:
        """Return the latest published version, or None if there is none."""
        return self._current(table.layer, table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table has a published version."""
        return self.current(table) is not None

    def location(self, table: Table) -> str:
        """Return the directory of the current version."""
        return self._published(table).path

    def superseded(self, table: Table) -> list[str]:
        """List earlier version directories that the current version does not depend on, oldest first."""
        version_dirs = self._version_folders(table.layer, table.name)
        version = self._published(table)
        return [
            path
            for path in version_dirs[: version_dirs.index(version.path)]
            if path not in version.builds_on
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it even if the table is later replaced."""
        return self.read_version(self._published(table))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a specific version, whether staged or published."""
        if version.view_query:
            if not self.spark.catalog.tableExists(self.name(version.table)):
                self.attach()
            return self.sql(version.view_query)
        dfs = [
            self.spark.read.load(path, version.table.format, version.schema)
            for path in version.folders
        ]
        if version.builds_on:
            dfs_by_name = {f"part{index}": df for index, df in enumerate(dfs)}
            return self.spark.sql(
                version.rows_sql([f"{{{name}}}" for name in dfs_by_name]), **dfs_by_name
            )
        return (
            dfs[0].select(*version.schema.names)
            if version.table.partition_by
            else dfs[0]
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving placeholders such as ``{silver}`` to this lakehouse's namespaces."""
        return self.spark.sql(self.catalog.resolved(query))

    def stage(self, table: Table, rows: DataFrame) -> TableVersion:
        """Write the table's next version. It is not visible to readers until published."""
        path = self._next_folder(table)
        _writer(table, rows).save(path)
        return TableVersion(
            table,
            path,
            StructType([StructField(f.name, f.dataType) for f in rows.schema]),
        )

    def stage_all(
        self, table_dfs: Iterable[tuple[Table, DataFrame]]
    ) -> list[TableVersion]:
        """Stage several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.stage, table, df) for table, df in table_dfs)
        )

    def publish(self, *versions: TableVersion) -> None:
        """Atomically make the staged versions current.

        The catalog is then updated one table at a time. If the process is killed midway, the next ``attach``
        completes the update.
        """
        commit = f"_commits/{uuid.uuid4().hex}" if len(versions) > 1 else None
        for version in versions:
            self._files.create_text(
                f"{version.path}/{_PUBLISH_MARKER}",
                json.dumps(version.to_marker() | {"commit": commit}),
            )
        if commit:
            self._files.create_text(f"{self.root}/{commit}", "")
        pending = list(versions)
        try:
            while pending:
                self.catalog.register(pending[0])
                pending.pop(0)
        finally:
            for version in pending:
                self.catalog.register(version)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the entire table and return the stored rows. ``rows`` may be derived from the table itself."""
        version = self.stage(table, rows)
        self.publish(version)
        return self.read_version(version)

    def publish_view(self, view: Table, query: str) -> None:
        """Create or replace a view, unless it is unchanged. ``query`` accepts the same placeholders as ``sql``."""
        current = self.current(view)
        if current is None or (current.view_query, current.table.description) != (
            query,
            view.description,
        ):
            self.publish(
                TableVersion(view, self._next_folder(view), StructType(), query)
            )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        if (version := self.current(table)) is None:
            self.publish(self.stage(table, rows))
            return
        _writer(table, rows.select(*version.schema.names)).mode("append").save(
            version.path
        )
        self.catalog.register(version, has_new_files=True)

    def append_new(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        scope: Column | None = None,
    ) -> None:
        """Append only rows whose key is not already in the table, so retries after a failure are idempotent.

        ``scope`` is a predicate used to prune existing partitions. All incoming rows must satisfy it.
        """
        if self.exists(table):
            existing_df = (
                self.read(table) if scope is None else self.read(table).filter(scope)
            )
            rows = rows.join(existing_df.select(*key), list(key), "left_anti")
        self.append(table, rows)

    def replace_partitions(
        self, table: Table, rows: DataFrame, emptied: Iterable[object] = ()
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving other partitions untouched.

        ``emptied`` lists partition values that no longer have any rows. Those partitions are truncated.
        """
        if (version := self.current(table)) is None:
            self.publish(self.stage(table, rows))
            return
        df = rows.select(*version.schema.names)
        _writer(table, df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(version.path)
        self.catalog.register(version, has_new_files=True)
        (partition_col,) = table.partition_by
        for value in emptied:
            partition = f"{self.name(table)} PARTITION ({partition_col} = {quote_sql_string(str(value))})"
            self.spark.sql(
                f"INSERT OVERWRITE {partition} TABLE {{nothing}}",
                nothing=df.drop(partition_col).limit(0),
            )

    def refile(
        self, table: Table, source_partition: str, target_partition: str
    ) -> None:
        """Move files between partitions, given as paths relative to the table. Safe to retry after a failure."""
        version = self._published(table)
        self._files.move_files(
            f"{version.path}/{source_partition}", f"{version.path}/{target_partition}"
        )
        self.catalog.register(version, has_new_files=True)

    def create_namespaces(self) -> None:
        """Create each layer's catalog namespace if it does not exist."""
        self.catalog.create_namespaces(LAYERS)

    def attach(self) -> Lakehouse:
        """Sync the catalog with the tables and views stored under the root, for example in a new session."""
        table_ids = [
            (layer, name)
            for layer in LAYERS
            for name in self._files.folders_in(f"{self.root}/{layer}")
        ]
        versions = [
            version for table_id in table_ids if (version := self._current(*table_id))
        ]
        for version in sorted(
            versions, key=lambda version: version.view_query is not None
        ):
            self.catalog.register(version)
        return self

    def dictionary(self) -> DataFrame:
        """Return the data dictionary: one row per column, plus one per table or view with ``column_name`` empty."""
        return self.catalog.dictionary()

    def _version_folders(self, layer: str, name: str) -> list[str]:
        table_dir = f"{self.root}/{layer}/{name}"
        matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, self._files.folders_in(table_dir))
        )
        return [
            f"{table_dir}/{match[0]}"
            for match in sorted(matches, key=lambda match: int(match[1]))
        ]

    def _next_folder(self, table: Table) -> str:
        version_dirs = self._version_folders(table.layer, table.name)
        last_version = int(version_dirs[-1].rpartition("/v")[2]) if version_dirs else 0
        return f"{self.root}/{table.layer}/{table.name}/v{last_version + 1:06d}"

    def _current(self, layer: str, name: str) -> TableVersion | None:
        for path in reversed(self._version_folders(layer, name)):
            if self._files.exists(f"{path}/{_PUBLISH_MARKER}"):
                marker = json.loads(self._files.read_text(f"{path}/{_PUBLISH_MARKER}"))
                if not marker.get("commit") or self._files.exists(
                    f"{self.root}/{marker['commit']}"
                ):
                    return TableVersion.from_marker(marker, path)
        return None

    def _published(self, table: Table) -> TableVersion:
        if (version := self.current(table)) is None:
            raise MissingInputError(
                f"{self.name(table)} has not been built under {self.root}"
            )
        return version


def _writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    if table.sort_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
    # Randomize the attempt id: Hadoop commits all finished task output under it, even from an earlier killed job.
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        **_FORMAT_OPTIONS[table.format],
    }
    return (
        rows.write.format(table.format)
        .partitionBy(*table.partition_by)
        .options(**options)
    )
