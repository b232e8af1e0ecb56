"""Inspect and rename folders on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object store renames are not atomic: they copy files one by one and can fail partway.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


def _get_fs_and_path(spark: SparkSession, text: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(text)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toString()


def size(spark: SparkSession, folders: Iterable[str]) -> int:
    """Return the total size in bytes of all files under the folders."""
    fs_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    return sum(fs.getContentSummary(path).getLength() for fs, path in fs_paths)


def partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the paths of the ``<column>=<value>`` partitions in the folder."""
    return _glob(spark, f"{literal(folder)}/{column}=*")


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return bool(_glob(spark, literal(path)))


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2]
        for marker in _glob(spark, f"{literal(folder)}/*/_SUCCESS")
    )


def try_rename(spark: SparkSession, folder: str, new_path: str) -> bool:
    """Try to atomically rename a folder to an unused path; return whether it succeeded."""
    (src_fs, src), (dst_fs, dst) = _get_fs_and_path(spark, folder), _get_fs_and_path(
        spark, new_path
    )
    fs_uri = src_fs.getUri()
    if fs_uri.getScheme() not in _ATOMIC_RENAME_SCHEMES or not fs_uri.equals(
        dst_fs.getUri()
    ):
        return False
    try:
        return src_fs.rename(src, dst)
    except Py4JJavaError:
        # HDFS rejects some renames, such as those across encryption zones.
        return False
