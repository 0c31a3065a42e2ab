"""File-system helpers through Hadoop's FileSystem API.

Paths may be local folders or any URI the cluster's Hadoop configuration can
open (HDFS, object stores), so the same code runs in a test and on a cluster.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` for each entry of a folder; [] if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a path recursively. Callers pass only paths they created."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def size_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting), used for markers and pointers."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file whole, or return False because ``path`` exists already.

    Of several writers only one succeeds, and no reader sees a part of the
    text. Local folders use a hard link; other file systems a rename, which
    must refuse an existing destination, as HDFS does.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, src = _fs(spark, draft)
    _, dst = _fs(spark, path)
    try:
        if fs.getScheme() == "file":
            paths = spark.sparkContext._jvm.java.nio.file.Paths
            link, made = (paths.get(spark.sparkContext._jvm.java.net.URI(f"file://{p.toUri().getRawPath()}")) for p in (dst, src))
            spark.sparkContext._jvm.java.nio.file.Files.createLink(link, made)
            return True
        return not fs.exists(dst) and bool(fs.rename(src, dst))
    except Py4JJavaError as e:
        if "FileAlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    finally:
        fs.delete(src, False)
