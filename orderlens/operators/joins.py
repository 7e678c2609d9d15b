"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A row's index within its Parquet file, which can salt even exact duplicates.
ROW_INDEX_COLUMN = "_metadata.row_index"

_MAX_PARTITIONS = 2**24
_NUM_SALTS = 4096
_ROWS_PER_SALT = 64


def join_aggregated(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_is_key: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``agg_df``, which is aggregated by the join keys.

    Spark broadcasts ``agg_df`` if its measured size is small enough. Otherwise AQE splits skewed
    partitions of ``df`` across tasks, but only if both sides come directly from a shuffle, whereas
    an aggregate's output partitioning would be reused. The ``coalesce`` merges no partitions; it
    only makes Spark discard that output partitioning.

    With ``null_is_key``, the join uses null-safe equality.
    """
    agg_df = agg_df.coalesce(_MAX_PARTITIONS)
    if not null_is_key:
        return df.join(agg_df, list(keys), how)
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, salting hot keys to reduce skew.

    Rows of the hottest keys are salted by a hash of ``salt_cols``, and their lookup rows are
    replicated for each salt. Any other key has few rows or a tiny fraction of the total, and is
    neither salted nor replicated. ``df`` is read twice.
    """
    n_salts = least(ceil(col("_rows") / _ROWS_PER_SALT), lit(_NUM_SALTS))
    # The limit caps the broadcast size. The sort is deterministic, so both sides get the same keys.
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > _ROWS_PER_SALT)
        .orderBy(desc("_rows"), key)
        .limit(_NUM_SALTS)
        .select(key, n_salts.alias("_salts"))
    )
    # Null keys never match, so they can be salted without replicating lookup rows.
    salt_modulus = when(col(key).isNull(), _NUM_SALTS).otherwise(
        coalesce("_salts", lit(1))
    )
    salted = (
        df.withColumn("_salt", xxhash64(*salt_cols))
        .join(hot_keys, key, "left")
        .withColumn("_salt", pmod("_salt", salt_modulus))
    )
    salt_values = sequence(lit(0), coalesce(col("_salts") - 1, lit(0)))
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(salt_values)
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if its files are small, else use ``join_salted``.

    The size limit is the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if int(str(size_bytes)) <= threshold:
        return df.join(broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, salt_cols, how)
