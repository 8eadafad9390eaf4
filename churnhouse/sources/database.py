"""Write tables to a relational database over JDBC and read them back in parallel."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from churnhouse.errors import ChurnhouseError
from churnhouse.operators.execution import is_local_mode

URL_SETTING = "spark.churnhouse.jdbc.url"
ROWS_PER_INSERT = 1_000

_MAX_WRITE_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database with a limit on the number of concurrent connections Spark may open."""

    spark: SparkSession
    url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, environ: Mapping[str, str] = os.environ
    ) -> JdbcDatabase | None:
        """Configure from ``spark.churnhouse.jdbc.url``, or use PostgreSQL at ``DB_HOST``, ``DB_PORT`` and ``DB_NAME``.

        Credentials come from ``DB_USER`` and ``DB_PASSWORD``. Return None if neither a URL nor a host is set.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and "DB_HOST" in environ:
            port = environ.get("DB_PORT", "5432")
            db_name = environ.get("DB_NAME", "")
            url = f"jdbc:postgresql://{environ['DB_HOST']}:{port}/{db_name}"
        env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
        credentials = {
            option: environ[env_var]
            for option, env_var in env_vars.items()
            if env_var in environ
        }
        return cls(spark, url, credentials) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcDatabase:
        """Create an in-memory Derby database. It is visible only to this process, so it requires local mode."""
        if not is_local_mode(spark):
            raise ChurnhouseError(
                f"Set {URL_SETTING} or DB_HOST: executors cannot share an embedded database"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, f"jdbc:derby:memory:churnhouse_{uuid.uuid4().hex};create=true"
        )

    def replace_table(self, table_name: str, df: DataFrame) -> None:
        """Replace a table with ``df``. If the name is schema-qualified, the schema is created as needed.

        Rows are written to a staging table, which is swapped in within one transaction. A task lost just after its
        commit is retried and inserts duplicates, so the staging table is rewritten if its row count does not match.
        """
        staging_table = f"{table_name}_incoming"
        schema_name, _, unqualified_name = table_name.rpartition(".")
        # Derby creates a schema implicitly with its first table.
        if schema_name and not self._is_derby:
            self._transaction(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        options = {
            **self.credentials,
            "batchsize": str(ROWS_PER_INSERT),
            "numPartitions": str(self.connections),
        }
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.jdbc(self.url, staging_table, "overwrite", options)
            actual_count = self._count(staging_table)
            if actual_count == expected_count:
                break
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        else:
            raise ChurnhouseError(
                f"Could not write exactly {expected_count} rows to {staging_table}"
            )
        df.limit(0).write.jdbc(self.url, table_name, "ignore", options)
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self._transaction(
            f"DROP TABLE {table_name}",
            rename_sql.format(staging_table, unqualified_name),
        )

    def read_table(self, table_name: str) -> DataFrame:
        """Read a table, partitioned by its first integer column (if any) modulo the number of connections."""
        # Derby stores strings as CLOBs, which it cannot compare, so disable predicate pushdown for it.
        options = {
            **self.credentials,
            "pushDownPredicate": str(not self._is_derby),
            "fetchsize": str(ROWS_PER_INSERT),
        }
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table_name, properties=options
        )
        int_columns = [
            column.name
            for column in unpartitioned_df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        if not int_columns:
            return unpartitioned_df
        partition_expr = (
            f'ABS(MOD(COALESCE("{int_columns[0]}", 0), {self.connections}))'
        )
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=options
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _count(self, table_name: str) -> int:
        query = f"(SELECT COUNT(*) AS row_count FROM {table_name}) counted"
        return self.spark.read.jdbc(
            self.url, query, properties=dict(self.credentials)
        ).first()[0]

    def _transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.credentials.items():
            properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
