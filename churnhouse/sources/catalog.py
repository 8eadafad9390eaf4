"""Register the published version of each table in the Spark catalog so it can be queried with SQL.

Switching versions takes a single statement, so a table stays readable if a job fails at any point. An unkeyed table is
pointed at a new location. A keyed table is exposed through an alias: a view that merges its base table, registered in
a separate namespace, with subsequent upserts. Only an unkeyed table that is partitioned or whose definition changes
must be dropped before its replacement is renamed into place.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnhouse.errors import ChurnhouseError
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.sources.versions import LAYERS, Table, TableVersion, backquoted

_VERSION_PROPERTY = "churnhouse.version"
_ALIAS_PROPERTY = "churnhouse.alias_of"
_DICTIONARY_SCHEMA = "layer string, object_name string, column_name string, object_kind string, description string"


class Catalog:
    """Manages catalog entries for the lakehouse at ``root``. Each namespace is ``prefix`` plus a layer name."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._lock = threading.Lock()

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self._prefix}{table.layer}.{table.name}"

    def insert_target(self, table: Table) -> str:
        """Return the table name to use for SQL inserts into the table's base directory."""
        return self._properties(self.name(table)).get(_ALIAS_PROPERTY, self.name(table))

    def resolved(self, query: str) -> str:
        """Replace layer placeholders such as ``{silver}`` in the query with this lakehouse's namespaces."""
        for layer in LAYERS:
            query = query.replace(f"{{{layer}}}.", f"{self._prefix}{layer}.")
        return query

    def create_namespaces(self, layers: Sequence[str], suffix: str = "") -> None:
        """Create a namespace for each layer if it does not exist."""
        for layer in layers:
            location = quote_sql_string(f"{self._root}/{layer}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._prefix}{layer}{suffix} LOCATION {location}"
            )

    def register(self, version: TableVersion, has_new_files: bool = False) -> None:
        """Point the table's catalog entry at ``version`` if it is not already current."""
        table = version.table
        name = self.name(version.table)
        with self._lock:
            properties = self._properties(name)
            if not properties:
                self.create_namespaces([table.layer])
            if properties.get(_VERSION_PROPERTY) != _fingerprint(version):
                self._replace_entry(version, properties)
            elif _is_relocatable(version):
                self._spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {quote_sql_string(version.path)}"
                )
            elif has_new_files and table.partition_by:
                self._spark.catalog.recoverPartitions(
                    properties.get(_ALIAS_PROPERTY, name)
                )
            elif has_new_files:
                self._spark.catalog.refreshTable(properties.get(_ALIAS_PROPERTY, name))

    def dictionary(self) -> DataFrame:
        """Return the data dictionary: one row per documented table or view (empty ``column_name``) and column."""
        catalog, rows = self._spark.catalog, []
        for layer in LAYERS:
            namespace = self._prefix + layer
            tables = (
                catalog.listTables(namespace)
                if catalog.databaseExists(namespace)
                else []
            )
            for name in (entry.name for entry in tables if not entry.isTemporary):
                properties = dict(
                    self._spark.sql(f"SHOW TBLPROPERTIES {namespace}.{name}").collect()
                )
                target = properties.get(_ALIAS_PROPERTY, f"{namespace}.{name}")
                table, columns = (
                    catalog.getTable(target),
                    self._spark.table(target).schema,
                )
                kind = "view" if table.tableType == "VIEW" else "table"
                comments = {"": table.description} | {
                    column.name: column.metadata.get("comment") for column in columns
                }
                rows += [
                    (layer, name, column, kind, comment)
                    for column, comment in comments.items()
                    if comment
                ]
        return create_local_dataframe(self._spark, rows, _DICTIONARY_SCHEMA)

    def _properties(self, name: str) -> dict[str, str]:
        """Return the table's properties. Raise if no lakehouse owns it, as dropping it could delete unrelated files."""
        if not self._spark.catalog.tableExists(name):
            return {}
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if _VERSION_PROPERTY not in properties:
            raise ChurnhouseError(
                f"{name} already exists and is not part of a lakehouse; use another prefix"
            )
        return properties

    def _replace_entry(self, version: TableVersion, properties: dict[str, str]) -> None:
        name = self.name(version.table)
        sql = self._spark.sql
        if version.view_query:
            sql(
                f"CREATE OR REPLACE VIEW {name} {_metadata_clauses(version)} AS {self.resolved(version.view_query)}"
            )
        elif version.table.key:
            self._replace_alias(version, properties)
        elif properties:
            staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
            self._create_table(staging_table, version)
            sql(f"DROP TABLE {name}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
        else:
            self._create_table(name, version)

    def _replace_alias(self, version: TableVersion, properties: dict[str, str]) -> None:
        table = version.table
        name = self.name(version.table)
        sql = self._spark.sql
        base_table = (
            f"{self._prefix}{table.layer}_versions.{table.name}_{uuid.uuid4().hex[:8]}"
        )
        self.create_namespaces([table.layer], "_versions")
        self._create_table(base_table, version)
        if (
            properties
            and _ALIAS_PROPERTY not in properties
            and self._spark.catalog.getTable(name).tableType != "VIEW"
        ):
            sql(f"DROP TABLE {name}")
        view_query = version.rows_sql(
            [
                base_table,
                *(f"parquet.{backquoted(path)}" for path in version.folders[1:]),
            ]
        )
        sql(
            f"CREATE OR REPLACE VIEW {name} {_metadata_clauses(version, base_table)} AS {view_query}"
        )
        if _ALIAS_PROPERTY in properties:
            sql(f"DROP TABLE IF EXISTS {properties[_ALIAS_PROPERTY]}")

    def _create_table(self, name: str, version: TableVersion) -> None:
        """Create an external table, so that dropping it does not delete its data files."""
        table = version.table
        columns = ", ".join(
            _column_definition(table, f.name, f.dataType.simpleString())
            for f in version.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({columns}) USING {table.format} {partition_clause} "
            f"LOCATION {quote_sql_string(version.folders[0])} {_metadata_clauses(version)}"
        )
        if table.partition_by:
            self._spark.catalog.recoverPartitions(name)


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_relocatable(version: TableVersion) -> bool:
    return not (version.view_query or version.table.key or version.table.partition_by)


def _fingerprint(version: TableVersion) -> str:
    """Return a hash that matches for versions that can share a catalog entry with at most a location change."""
    definition = version.to_marker() | {
        "facts": None,
        "path": None if _is_relocatable(version) else version.path,
    }
    return hashlib.sha256(json.dumps(definition).encode()).hexdigest()


def _metadata_clauses(version: TableVersion, alias_of: str | None = None) -> str:
    properties = {_VERSION_PROPERTY: _fingerprint(version), _ALIAS_PROPERTY: alias_of}
    properties_sql = ", ".join(
        f"'{name}' = {quote_sql_string(value)}"
        for name, value in properties.items()
        if value
    )
    return f"COMMENT {quote_sql_string(version.table.description)} TBLPROPERTIES ({properties_sql})"


def _column_definition(table: Table, name: str, dtype: str) -> str:
    parts = [f"{backquoted(name)} {dtype}"]
    if name in table.column_defaults:
        parts.append(f"DEFAULT {table.column_defaults[name]}")
    if name in table.column_notes:
        parts.append(f"COMMENT {quote_sql_string(table.column_notes[name])}")
    return " ".join(parts)
