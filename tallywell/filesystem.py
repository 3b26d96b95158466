"""Filesystem operations that DataFrame readers and writers do not provide.

Paths are Hadoop paths, so the same code works on local disk, HDFS and object stores. Potentially
large file listings stay in the JVM, because fetching them into Python takes a Py4J call per file.
"""

import re
import shutil
import uuid
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    jvm_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, matching how Spark reports files under it."""
    return hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, target = hadoop_path(spark, path)
    return fs.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory rather than a file or a glob pattern."""
    fs, target = hadoop_path(spark, path)
    return fs.isDirectory(target)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return qualified paths matching a glob, including hidden ones. Meant for small listings."""
    fs, target = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(target) or ()]


def input_files(df: DataFrame) -> list[str]:
    """Return the input file paths of `df`, fetched from the JVM as a single string."""
    return [unquote(uri) for uri in _input_uris(df).mkString("\n").split("\n") if uri]


def input_file_table(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the URL-encoded `uri` of each input file of `df`."""
    spark = df.sparkSession
    string_encoder = _jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uri_dataset = spark._jsparkSession.createDataset(_input_uris(df), string_encoder)
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def has_input_files(df: DataFrame) -> bool:
    """Return whether `df` has any input files."""
    return _input_uris(df).nonEmpty()


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list file paths in sorted order, excluding markers and other hidden files."""
    return sorted(input_files(_scan_files(spark, directory)))


def require_replaceable(df: DataFrame, directory: str, extension: str) -> None:
    """Raise `FileExistsError` unless `directory` is safe to overwrite with `df`.

    It may contain only part files with this extension, none of which may be an input of `df`.
    Spark's overwrite mode clears the directory unconditionally, even if the write still needs to
    read from it. This check prevents data loss from a mistyped path.
    """
    spark = df.sparkSession
    if not exists(spark, directory):
        return
    existing = _input_uris(_scan_files(spark, directory))
    outputs = _input_uris(_scan_files(spark, directory, f"part-*.{extension}"))
    inputs = existing.intersect(_input_uris(df))
    unexpected = existing.diff(outputs)
    for uris, reason in ((inputs, "an input"), (unexpected, "no earlier output")):
        if uris.nonEmpty():
            raise FileExistsError(
                f"Will not replace {directory}: {unquote(uris.head())} is {reason}"
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, target = hadoop_path(spark, path)
    fs.createNewFile(target)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within its filesystem."""
    fs, source = hadoop_path(spark, path)
    if not fs.rename(source, hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, target = hadoop_path(spark, path)
    fs.mkdirs(target)
    return target.toString()


def open_file(path: str) -> BinaryIO:
    """Open a qualified path (see `qualify_path`) for random-access reads inside a Spark task."""
    fs, fs_path = _resolve_task_filesystem(path)
    return fs.open_input_file(fs_path)


def replace_file(directory: str, filename: str, content: BinaryIO) -> None:
    """Write or overwrite a file in a qualified directory (see `qualify_path`) inside a Spark task.

    The content is written to a temporary file and renamed on completion, so a failed or retried
    task never exposes a partial file to readers.
    """
    fs, directory = _resolve_task_filesystem(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path) as output:
        shutil.copyfileobj(content, output)
    fs.move(temp_path, f"{directory}/{filename}")


def _resolve_task_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe="/:@"))


def _scan_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        directory
    )


def _input_uris(df: DataFrame):
    array_seq_class = _jvm_class(df.sparkSession, "scala.collection.immutable.ArraySeq")
    return array_seq_class.unsafeWrapArray(df._jdf.inputFiles())


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)
