"""Writing and reading result tables.

A job writes each result to its own new folder, so a reader never sees a half
written table: the folder only counts once Spark's commit has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", split_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; refuse to overwrite by default.

    With ``partition_by`` the rows are first range partitioned on the
    partition columns (then ``split_by``), so each task writes a contiguous
    run of partition values instead of a file for every value it happens to
    hold, and a value with very many rows is still split across tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(split_by or []))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path``, none when it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(entry.getPath()) for entry in fs.listStatus(hpath) if entry.isDirectory()] if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
