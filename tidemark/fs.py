"""Folder operations through Hadoop's FileSystem, so paths work on any store.

Used for the metadata steps a load needs around Spark's readers and writers:
existence checks, listing published loads, and the atomic rename that
publishes a staged load.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Per Spark context: the JVM Path class and the file systems opened so far,
# by scheme and authority.  Each JVM lookup is a round trip, and a commit
# makes several file calls, so they are made once.
_handles: dict[int, tuple] = {}


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    if id(sc) not in _handles:
        _handles.clear()
        _handles[id(sc)] = (sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration(), {})
    path_class, conf, systems = _handles[id(sc)]
    hpath = path_class(path)
    parsed = urlparse(path)
    where = (parsed.scheme, parsed.netloc)
    if where not in systems:
        systems[where] = hpath.getFileSystem(conf)
    return systems[where], hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, path: str, directories: bool = True) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(s.getPath().getName())
        for s in fs.listStatus(hpath)
        if bool(s.isDirectory()) == directories
    )


def files(spark: SparkSession, pattern: str) -> list[str]:
    """The data files that a path, folder or glob pattern names, in order."""
    fs, hpath = _fs(spark, pattern)
    found = []
    for status in fs.globStatus(hpath) or []:
        inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        found += [str(s.getPath().toString()) for s in inside
                  if not s.isDirectory() and s.getLen() and s.getPath().getName()[0] not in "._"]
    return sorted(found)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move ``source`` to ``destination``; fails instead of merging."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, destination)
    if fs.exists(dst):
        raise FileExistsError(destination)
    parent = dst.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {destination}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging of a rejected load)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a contract or a run's fixed mark)."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """A text file's first line, without reading the rest."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
