"""Where tables are read from and where jobs keep their own data.

Jobs that must store something (report tables, checkpoints, extracted files)
keep it under the folder the cluster names in ``spark.checkpoint.dir``: a
shared folder every executor can reach.  The setting is read from the session;
only a local-mode session without it gets a fresh folder under the system
temporary directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_SUFFIX = ".parquet"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the SparkContext's checkpoint directory, else ``spark.checkpoint.dir``.
    A local-mode session without either gets a fresh temporary folder, which
    is then set as its checkpoint directory; a cluster session without one is
    an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root, e.g. for a named table."""
    return "/".join([checkpoint_root(spark), "tidemark", *parts])


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable folder for what a job derives from the tables in ``source_dir``.

    Rerunning a job on the same input rewrites the same table (so weekly
    tables replace only their weeks), while jobs over different inputs never
    share a table.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "out", tag, *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def hadoop_fs(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Hadoop Path) for a path or URI, via the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
