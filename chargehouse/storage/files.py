"""File utilities for any file system that Spark supports: local, HDFS or object storage."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Size(NamedTuple):
    files: int
    length: int


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match `pattern`, sorted by path."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, folder: str) -> Size:
    """Return a directory's file count and total size in bytes."""
    file_system, path = _resolve(spark, folder)
    summary = file_system.getContentSummary(path)
    return Size(summary.getFileCount(), summary.getLength())


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches `pattern`."""
    file_system, path = _resolve(spark, pattern)
    matches = file_system.globStatus(path) or ()
    return {match.getPath().toString(): match.getLen() for match in matches}


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically, so readers never see a partial write. Fails if it already exists."""
    if exists(spark, location):
        raise FileExistsError(location)
    temp_path = f"{location}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, location)


def resolve_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, which resolves identically in every process."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short hash that changes when a file under `paths` is added, removed or rewritten.

    Only paths, sizes and modification times are hashed; no file is opened.
    """
    if not paths:
        return "empty"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_df = files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    )
    return digest_df.first()[0] or "empty"


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
