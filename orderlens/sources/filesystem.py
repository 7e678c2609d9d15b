"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a ``_SUCCESS`` marker."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def get_first_parquet_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, str | None]:
    """Map each named subfolder to its first Parquet file name in sort order, or ``None``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    listings = (
        (name, fs.globStatus(hadoop_path.suffix(f"/{name}/*.parquet")))
        for name in names
    )
    return {
        name: files[0].getPath().getName() if files else None
        for name, files in listings
    }


def require_inputs_outside_output(
    spark: SparkSession, output_path: str, input_paths: Sequence[str]
) -> None:
    """Raise if the output folder equals or contains an input, which the write would delete."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for path in input_paths:
        if qualify_path(path).startswith(qualify_path(output_path)):
            raise ValueError(
                f"the output folder {output_path} would replace the input {path}"
            )
