"""File operations, such as listing and renaming, on any file system that Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(java_array)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_file_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded Spark file URI into a path."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of every file under a folder, including empty files, which scans skip.

    Uses Spark's own file listing, so names that start with `_` or `.` are excluded.
    """
    scan_df = spark.read.load(literal(folder), "binaryFile", recursiveFileLookup=True)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_dataset = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, scan_df._jdf.inputFiles()), string_encoder
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        decode_file_uri("value").alias("path")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, if it exists, excluding hidden markers and checksums."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths into one string, since a JVM call per name would be much slower.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = _to_scala_seq(spark, paths).mkString("\0")
    names = [path.rpartition("/")[2] for path in joined.split("\0") if path]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder in `parent` that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/{name}")
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in `parent` and delete it when the context exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    try:
        yield fs.makeQualified(hadoop_path).toString()
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
