"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.crosscheck import duckdb_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "It's two  spaces,\ttabs\r\nand a last line\n",
    "Ünï ÉCOLE straße ΟΔΟΣ İ e\u0301 \U0001f600\U0001f600 日本語のテキスト",
    "no\u00a0break \u2003 em\u2028 line\u0085 next\x1c \x1f unit \x00 nul",
    "before\n\n<|endoftext|> after<|endoftext|><|startoftext|>, <|endoftext",
    "1234567 3.14 ... !!! ### a.b,c's 'tis",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: int, num_words: int, letters: str = string.ascii_lowercase
) -> str:
    """Generate random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and conflicting, null and extreme ids."""
    duplicate_row = (50, random_text(50, 30))
    extra_rows = [
        (40, random_text(40, 60_000)),
        duplicate_row,
        duplicate_row,
        (60, random_text(60, 9)),
        (60, random_text(61, 9)),
        (None, random_text(70, 9)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, None),
        (-(2**63), random_text(80, 9)),
        (2**63 - 1, random_text(81, 9)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text)`` tuples."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that hold their own names as literals, to test for column name collisions."""
    return df.withColumns({name: F.lit(name) for name in names.split()})


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that depends only on their values."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(duckdb_sql(query_name)))
