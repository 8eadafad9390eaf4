"""Skew-aware joins between a large table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.operators.execution import materialize

BROADCAST_SETTING = "spark.churnhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SALT = "_salt"

# Hot keys are salted into buckets of about _ROWS_PER_SALT rows. Any key beyond the cap has under 1/2,000 of the rows.
_MAX_HOT_KEYS = 2_000
_ROWS_PER_SALT = 100_000
_MAX_SALTS = 20_000


class LookupTable:
    """A lookup table that is materialized once, with a size estimate used to choose a safe join strategy.

    Tables up to ``spark.churnhouse.maxBroadcastBytes`` are broadcast, which avoids shuffling the large side.
    Larger tables use a sort-merge join with hot keys salted. Join keys are compared with null-safe equality.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table = materialize(table)
        row_bytes = f"octet_length(string(struct(*))) + {8 * (len(table.columns) + 2)}"
        size_bytes = self.table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        self.is_small = size_bytes <= int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def attach_to(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to ``df``. ``spread_by`` lists columns to salt by, which should vary within a hot key."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        salt_counts = materialize(
            compute_salt_counts(
                df.groupBy(*self.keys).count(), self.keys, _ROWS_PER_SALT
            )
        )
        salted_df, salted_lookup = salt_join_inputs(
            df, self.table, self.keys, spread_by, salt_counts
        )
        return null_safe_join(
            salted_df, salted_lookup.hint("merge"), [*self.keys, SALT], how
        ).drop(SALT)


def compute_salt_counts(
    sizes: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the number of salts for the keys with the highest ``count``, as at most 2,000 rows of 16 bytes."""
    hot_keys = sizes.select(F.xxhash64(*keys).alias("_key_hash"), "count").filter(
        F.col("count") > rows_per_salt
    )
    salt_count = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS))
    return (
        hot_keys.orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", salt_count.alias("_salts"))
    )


def salt_join_inputs(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salt_counts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with one ``SALT`` per row, and ``table`` with each row replicated for every salt of its key."""
    counts_by_hash = F.broadcast(
        salt_counts.groupBy("_key_hash").agg(F.max("_salts").alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_counts = input_df.withColumn("_key_hash", F.xxhash64(*keys)).join(
            counts_by_hash, "_key_hash", "left"
        )
        return with_counts.select(*input_df.columns, salt.alias(SALT))

    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return with_salt(df, F.pmod(F.xxhash64(*spread_by), salt_count)), with_salt(
        table, exploded_salts
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner and left join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
