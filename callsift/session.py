"""Session helpers: where jobs may write their own tables.

Jobs that need a scratch or output location of their own take it under the shared
folder the cluster names in ``spark.checkpoint.dir``. It is read from the session and
never guessed: on a cluster a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh scratch folder, since its only
    executor is this machine; any other session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="callsift-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/callsift-runs/{job}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _jvm_path(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str, levels: int = 1) -> list[str]:
    """The last ``levels`` parts of every path that matches a glob pattern, in name order."""
    p, fs, _ = _jvm_path(spark, pattern)
    found = [status.getPath().toUri().getPath() for status in fs.globStatus(p) or []]
    return sorted("/".join(path.split("/")[-levels:]) for path in found)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (such as a stored schema) through Hadoop's file system."""
    p, fs, _ = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    p, fs, jvm = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs, _ = _jvm_path(spark, path)
    fs.mkdirs(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
