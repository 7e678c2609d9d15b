"""Writers for Snappy-compressed Parquet."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.sources.filesystem import resolve_hadoop_path, move


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame backed by the written files.

    Always uses static partition overwrite, regardless of the session, so no old data remains.
    """
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
    )
    return _read_back(df, path)


def publish_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``write_parquet``, but keep the existing data in place until the write completes.

    The output is staged under a sibling ``_<name>-versions`` directory, then swapped in by
    renaming. Replaced versions are kept in that directory for a retention policy to expire.
    """
    spark = df.sparkSession
    fs, target = resolve_hadoop_path(spark, path)
    target = fs.makeQualified(target)
    versions_dir = (
        f"{target.getParent().toString().rstrip('/')}/_{target.getName()}-versions"
    )
    version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{versions_dir}/draft-{version}"
    backup_dir = f"{versions_dir}/replaced-{version}"
    try:
        df.write.parquet(
            staging_dir, partitionBy=list(partition_by), compression="snappy"
        )
        if fs.exists(target):
            move(spark, path, backup_dir)
        move(spark, staging_dir, path)
    except BaseException:
        if fs.exists(resolve_hadoop_path(spark, backup_dir)[1]) and not fs.exists(
            target
        ):
            move(spark, backup_dir, path)
        fs.delete(resolve_hadoop_path(spark, staging_dir)[1], True)
        raise
    return _read_back(df, path)
