"""Small file-system helpers over the Hadoop FileSystem API.

They go through the session's Hadoop configuration, so the same code works on a
local disk, HDFS or an object store.  Only metadata passes through the driver.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Local disks replace a file in two steps, between which another publisher can come.
REPLACE_TRIES = 10


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of the files directly under a folder, by name; hidden ones are left out."""
    fs, p = _path(spark, path)
    files = (s for s in fs.listStatus(p) if s.isFile())
    return {name: s.getLen() for s in files if not (name := str(s.getPath().getName())).startswith((".", "_"))}


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, progress notes), replacing it."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file whole, unless it exists; says whether it was created."""
    jvm = spark.sparkContext._jvm
    parent, name = path.rsplit("/", 1)
    part = f"{parent}/.{name}-{uuid.uuid4().hex}"
    write_text(spark, part, text)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jvm.org.apache.hadoop.fs.Path(path).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(jvm.org.apache.hadoop.fs.Path(part), jvm.org.apache.hadoop.fs.Path(path), options)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" not in str(e.java_exception):
            raise
        remove_file(spark, part)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file under a folder, at any depth, from one recursive listing."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    found = fs.listFiles(p, True)
    out = []
    while found.hasNext():
        out.append(str(found.next().getPath().toString()))
    return out


def replace_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each ``src`` to its ``dst``, replacing ``dst`` in one rename (atomic
    on HDFS).  Readers see either the old or the new file, never a partial one."""
    if not moves:
        return
    sc = spark.sparkContext
    jvm = sc._jvm
    first = jvm.org.apache.hadoop.fs.Path(moves[0][1])
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(first.toUri(), sc._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    for src, dst in moves:
        for tries_left in range(REPLACE_TRIES - 1, -1, -1):
            try:
                context.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst), options)
                break
            except Py4JJavaError as e:
                # another publisher replaced the file at the same moment
                if "FileAlreadyExistsException" not in str(e.java_exception) or not tries_left:
                    raise


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing ``dst`` (see :func:`replace_files`)."""
    replace_files(spark, [(src, dst)])


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder to a new path that does not exist yet."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_file(spark: SparkSession, path: str) -> bool:
    """Remove one published file (not a folder)."""
    fs, p = _path(spark, path)
    if fs.exists(p) and fs.isFile(p):
        return bool(fs.delete(p, False))
    return False


def new_scratch(spark: SparkSession, parent: str, prefix: str = "_run") -> str:
    """A fresh, uniquely named folder path under ``parent`` for one run."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder made by :func:`new_scratch` in this run."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
