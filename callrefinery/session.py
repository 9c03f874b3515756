"""Session settings the jobs rely on, and file-system helpers that go through Hadoop.

All paths are handled with Hadoop's FileSystem API from the Spark driver, so the
same code works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Call times carry no offset and are defined in UTC; the fingerprint renders
    timestamps in the session zone, so every job runs with UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    Lineage cuts and scratch tables must live on storage every executor can
    reach, so on a cluster a session without the setting is an error.  A
    session with a local master runs on one machine, where a fresh local
    folder is reachable by every task; only there is one made when unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        value = tempfile.mkdtemp(prefix="callrefinery-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def beside(path: str, label: str) -> str:
    """A fresh hidden name next to ``path``, for new data until it is whole and for replaced data."""
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/.{tail}.{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """(path, length) of the files that match a glob pattern."""
    fs, p = _fs(spark, pattern)
    return [(s.getPath().toString(), int(s.getLen())) for s in (fs.globStatus(p) or []) if s.isFile()]


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, int, bool]]:
    """(name, length, is_dir) of the direct children of a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), int(s.getLen()), bool(s.isDirectory())) for s in fs.listStatus(p)]


def file_size(spark: SparkSession, path: str) -> int | None:
    """Length of a file, or None for anything else."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen()) if fs.exists(p) and fs.getFileStatus(p).isFile() else None


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a path this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report, a marker) and move it into place in one
    atomic rename that replaces an earlier version."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    parent = p.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    tmp = jvm.org.apache.hadoop.fs.Path(parent, "." + p.getName() + "." + uuid.uuid4().hex)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), rename_options)


def join_files(spark: SparkSession, first: str, parts: list[str], target: str) -> None:
    """Write ``target`` as the text ``first`` followed by the bytes of the files ``parts``, in order.

    A file system that can join files (HDFS) links the parts' blocks, which moves no data and
    uses the parts up.  On others, the bytes are copied in one stream, without being parsed.
    """
    fs, p = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    paths = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        paths[i] = jvm.org.apache.hadoop.fs.Path(part)
    joins = bool(parts) and fs.hasPathCapability(p, "fs.capability.paths.concat")
    out = fs.create(p, True)
    try:
        out.write(bytearray(first.encode("utf-8")))
        for part in [] if joins else paths:
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 4 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    if joins:
        fs.concat(p, paths)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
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


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
