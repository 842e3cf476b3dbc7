"""Hadoop FileSystem utilities for paths on HDFS, object stores or local disk."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically across sessions."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a file."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` raw bytes from the start of a file."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = get_hadoop_path(
        spark, path
    ), get_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {path} to {target}")


def fingerprint(df: DataFrame) -> str:
    """Hash the DataFrame's input file metadata to detect added, removed or rewritten files without opening them."""
    if not (paths := [literal(unquote(path)) for path in df.inputFiles()]):
        return uuid.uuid4().hex
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    file_system, hadoop_path = get_hadoop_path(spark, f"{literal(base_dir)}/{pattern}")
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate in the JVM to fetch thousands of paths in one Py4J call instead of several calls per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    return sorted(listing.split("\n"))


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
