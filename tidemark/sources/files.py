"""Whole-file scans: listing archives and reading files as bytes.

Both use Spark's ``binaryFile`` source, so reading happens on executors and
selecting only ``path`` never reads the bytes.  Zero-length files, which
Spark's scans skip, are added from file statuses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.normalize import file_name

ARCHIVE_SUFFIXES = (".tar", ".tar.gz")


def suffix_glob(suffixes: Sequence[str]) -> str:
    """A Hadoop glob matching names that end with any of ``suffixes``."""
    return "*{" + ",".join(suffixes) + "}" if len(suffixes) > 1 else "*" + suffixes[0]


def binary_files(spark: SparkSession, folder: str, path_glob: str | None = None) -> DataFrame:
    """``binaryFile`` rows (path, modificationTime, length, content) of a folder."""
    reader = spark.read.format("binaryFile")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.load(folder)


def zero_length_files(spark: SparkSession, folder: str, path_glob: str | None = None) -> DataFrame:
    """``path`` and ``length`` of the empty files in a folder.

    Spark's file scans skip zero-length files, so they are found from the
    file statuses (metadata only, no file is opened).  Names starting with
    '_' or '.' are not data and stay hidden, as in every Spark scan.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{path_glob or '*'}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    empty = [
        (st.getPath().toString(), 0)
        for st in statuses
        if st.isFile() and st.getLen() == 0 and not st.getPath().getName().startswith(("_", "."))
    ]
    return spark.createDataFrame(empty, "path string, length bigint")


def list_archives(spark: SparkSession, folder: str, suffixes: Sequence[str] = ARCHIVE_SUFFIXES) -> DataFrame:
    """Names of the files in ``folder`` ending with one of ``suffixes``.

    Matching is case-sensitive; a folder without matches gives no rows.
    Only paths are selected, so no archive bytes are read.
    """
    files = binary_files(spark, folder, suffix_glob(suffixes)).select("path")
    files = files.unionByName(zero_length_files(spark, folder, suffix_glob(suffixes)).select("path"))
    names = files.select(file_name(F.col("path")).alias("file_name"))
    matches = reduce(lambda a, b: a | b, [F.col("file_name").endswith(s) for s in suffixes])
    return names.filter(matches)


def file_digests(spark: SparkSession, folder: str, path_glob: str | None = None) -> DataFrame:
    """file_name, length and lower-case hex SHA-256 of every file in a folder."""
    files = binary_files(spark, folder, path_glob).select("path", "length", F.sha2(F.col("content"), 256).alias("sha256"))
    empty = zero_length_files(spark, folder, path_glob).withColumn("sha256", F.sha2(F.lit(b"").cast("binary"), 256))
    return files.unionByName(empty).select(file_name(F.col("path")).alias("file_name"), "length", "sha256")
