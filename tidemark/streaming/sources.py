"""Parquet tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.io import hadoop_fs


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) as a streaming DataFrame.

    The schema is taken from the table as it is now.  A single file is read
    through its folder with a file-name filter, since a file stream watches
    folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)
