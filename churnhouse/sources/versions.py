"""Table definitions and table version metadata."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "audit")


@dataclass(frozen=True)
class Table:
    """The name, documentation and storage layout of a table or view. Its schema comes from the data written to it.

    A table with a ``key`` is unique on that column and supports upserts.
    """

    layer: str
    name: str
    description: str
    column_notes: Mapping[str, str] = field(default_factory=dict)
    column_defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    key: str | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYERS or not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(f"Not a valid table name: {self.layer}.{self.name}")

    @property
    def placeholder(self) -> str:
        """The table reference to use in ``Lakehouse.sql``, independent of the namespace prefix."""
        return f"{{{self.layer}}}.{self.name}"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version directory of a table. A view's directory stores its query but no rows.

    An upsert directory contains only changed rows. ``builds_on`` lists the base directory and the upserts written
    since. They are merged on read: a row is included if it satisfies ``row_filter`` and no later directory contains
    its key. ``facts`` holds custom job metadata.
    """

    table: Table
    path: str
    schema: StructType
    view_query: str | None = None
    builds_on: Sequence[str] = ()
    row_filter: str = "true"
    facts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """All data directories of this version, starting with the base."""
        return [*self.builds_on, self.path]

    def without(self, *columns: str) -> TableVersion:
        """Return a copy that reads the same files without the given columns, such as a job's helper columns."""
        return replace(
            self,
            schema=StructType(
                [column for column in self.schema if column.name not in columns]
            ),
        )

    def noting(self, **metadata: Any) -> TableVersion:
        """Return a copy with ``metadata`` merged into ``facts``. Values must be JSON-serializable."""
        return replace(self, facts={**self.facts, **metadata})

    def rows_sql(self, sources: Sequence[str]) -> str:
        """Build the merge-on-read query from one source name per directory. Only upserted rows need sorting."""
        columns = ", ".join(map(backquoted, self.schema.names))
        key = self.table.key
        base, *upserts = (
            f"{columns} FROM {source} WHERE {self.row_filter}" for source in sources
        )
        if not upserts:
            return f"SELECT {base}"
        changes = " UNION ALL ".join(
            f"SELECT {index} AS _upsert_no, {upsert}"
            for index, upsert in enumerate(upserts)
        )
        return f"""
            SELECT * FROM (SELECT {base}) old LEFT ANTI JOIN ({changes}) new ON new.{key} <=> old.{key}
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _upsert_no DESC) AS _age FROM ({changes}))
            WHERE _age = 1"""

    def to_marker(self) -> dict:
        """Serialize the version for its JSON publish marker. Paths are relative so the lakehouse can be moved."""
        return {
            "table": asdict(self.table),
            "schema": self.schema.jsonValue(),
            "view": self.view_query,
            "builds_on": [path.rpartition("/")[2] for path in self.builds_on],
            "row_filter": self.row_filter,
            "facts": self.facts,
        }

    @classmethod
    def from_marker(cls, marker: Mapping, path: str) -> TableVersion:
        """Deserialize the output of ``to_marker`` for a version now located at ``path``."""
        table = Table(**marker["table"])
        schema = StructType.fromJson(marker["schema"])
        dependency_dirs = [
            f"{path.rpartition('/')[0]}/{name}" for name in marker.get("builds_on", ())
        ]
        row_filter = marker.get("row_filter", "true")
        metadata = marker.get("facts", {})
        return cls(
            table, path, schema, marker["view"], dependency_dirs, row_filter, metadata
        )


def backquoted(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"
