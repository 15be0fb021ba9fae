"""Tables that are replaced as a whole: a reader sees the old ones or the new
ones, never a mixture.

Each version gets a folder of its own. It counts once an empty file of the same
name stands in ``finished``; creating that file is a single step on any file
system, so a job that stops earlier leaves the version before it in force. There
is one writer at a time. Older versions stay for those who still read them.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, root: str) -> str | None:
    path, fs = _hadoop(spark, f"{root}/finished")
    return max((f.getPath().getName() for f in fs.listStatus(path)), default=None) if fs.exists(path) else None


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the version in force; 0 and None before the first."""
    name = _newest(spark, root)
    return (int(name.split("-")[1]), f"{root}/{name}") if name else (0, None)


def replace_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` store all tables of a new version in the folder that it is
    given, then put that version in force and return its folder."""
    number, _ = current_version(spark, root)
    name = f"version-{number + 1:09d}-{uuid.uuid4().hex[:8]}"
    write(f"{root}/{name}")
    mark, fs = _hadoop(spark, f"{root}/finished/{name}")
    if not fs.createNewFile(mark):
        raise FileExistsError(f"{mark} exists")
    return f"{root}/{name}"
