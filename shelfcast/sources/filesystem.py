"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM to avoid a Py4J call per entry: streams add an entry for every batch.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a UTF-8 file, decompressing it if needed, and yield a lazy iterator over its lines."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    with closing(
        _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        yield (f"{line}\n" for line in iter(reader.readLine, None))


def read_text(spark: SparkSession, path: str) -> str:
    with open_lines(spark, path) as lines:
        return "".join(lines)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically via a temporary path. `path` must not already exist."""
    with _atomic_output_path(spark, path) as temp_path:
        fs, hadoop_path = get_filesystem_and_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def write_parquet_atomically(df: DataFrame, path: str) -> None:
    """Write a Parquet table atomically via a temporary path. `path` must not already exist."""
    with _atomic_output_path(df.sparkSession, path) as temp_path:
        df.write.parquet(temp_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if `new_path` already exists."""
    fs, target = get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(
        get_filesystem_and_path(spark, path)[1], target
    ):
        raise FileExistsError(f"Cannot rename {path} to {new_path}.")


@contextmanager
def _atomic_output_path(spark: SparkSession, path: str) -> Iterator[str]:
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}"
    yield temp_path
    rename(spark, temp_path, path)


def _get_java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, name)
