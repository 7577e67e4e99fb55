"""Small file-system operations through Hadoop's ``FileSystem``.

Listing snapshot folders and writing one-line markers must work on any
store Spark can write to (local disk, HDFS, object stores), so these go
through the JVM's Hadoop client instead of Python's ``os``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder tree holds at least one file that is not hidden, nor in a hidden folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        below = it.next().getPath().toUri().getPath()[len(hpath.toUri().getPath()):]
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain, non-hidden files with content directly under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile() and st.getLen() > 0)
    return sorted(n for n in names if not n.startswith((".", "_")))

