"""Join helpers: size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables up to this many rows, and this many bytes of data, are shipped to
# every task instead of shuffled.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 1024 * 1024
# A hot key gets another task for each so many rows.
ROWS_PER_SALT = 2_000_000


def _row_bytes(df: DataFrame) -> Column:
    """An upper estimate of one row's size: 8 bytes per fixed-width value plus the text and binary lengths."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long") + F.lit(8))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)).cast("long") + F.lit(8))
        else:
            parts.append(F.lit(8).cast("long"))
    total = F.lit(0).cast("long")
    for p in parts:
        total = total + p
    return total


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Broadcast-hinted ``df`` when it has at most ``max_rows`` rows and ``max_bytes`` of data, else ``df`` unchanged.

    Returns the frame and whether it was hinted. Both bounds are measured in one pass
    over at most ``max_rows + 1`` rows; larger tables are left to the planner
    (sort-merge join, AQE skew handling).
    """
    seen = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    if seen["n"] <= max_rows and (seen["b"] or 0) <= max_bytes:
        return F.broadcast(df), True
    return df, False


def salted_left_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    key_counts: DataFrame,
    hot_share: float = 0.001,
    salts: int = 32,
    salt_from: list[str] | None = None,
) -> DataFrame:
    """Left join ``big`` to ``small`` on ``key`` (null-safe), spreading hot keys over ``salts`` tasks or more.

    ``key_counts`` holds (key, n) for ``big``. Keys with at least ``hot_share`` of all rows
    are hot; there are at most 1 / ``hot_share`` of them, so that set is bounded. A hot
    key's rows get a salt from a hash of the input partition id and the ``salt_from``
    columns (default: the key), and its ``small`` rows are replicated once per salt.
    Other keys keep salt 0. The join then shuffles on (key, salt), so a hot key's rows
    from different input splits land in different tasks, even when they are exact copies.

    The salt is computed in the stage that reads ``big`` (the hot-key check is a
    broadcast join), so a retried task gives every row the same salt. Every salt meets
    a full copy of the key's ``small`` rows, so each row is joined exactly once. Only
    the named columns are hashed, which leaves column pruning of ``big`` intact.
    """
    total = key_counts.agg(F.sum("n")).scalar()
    hot = key_counts.where(F.col("n") >= total * F.lit(hot_share)).select(
        F.col(key).alias("_hk"), F.greatest(F.lit(salts), F.ceil(F.col("n") / ROWS_PER_SALT)).cast("int").alias("_hot")
    )
    hot_b = F.broadcast(hot)  # at most 1 / hot_share rows by construction
    cols = salt_from or [key]
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *cols), F.col("_hot")).cast("int")
    salted_big = (
        big.join(hot_b, big[key].eqNullSafe(hot_b["_hk"]), "left")
        .withColumn("_salt", F.when(F.col("_hot").isNotNull(), spread).otherwise(F.lit(0)))
        .drop("_hk", "_hot")
    )
    small_keyed = small.withColumnRenamed(key, "_sk")
    replicated = (
        small_keyed.join(hot_b, small_keyed["_sk"].eqNullSafe(hot_b["_hk"]), "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.col("_hot") - 1)).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hk", "_hot")
    )
    joined = salted_big.join(
        replicated,
        salted_big[key].eqNullSafe(replicated["_sk"]) & (salted_big["_salt"] == replicated["_salt"]),
        "left",
    )
    return joined.drop("_sk", "_salt")
