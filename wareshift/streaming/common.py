"""Shared pieces of the streaming jobs: sources, batch folders, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.sources.raw import RAW_SCHEMAS
from wareshift.sources.snapshots import is_directory, path_exists


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` in ``folder``.

    ``folder`` may hold ``<name>.parquet`` as a file (with other tables beside
    it) or a folder ``<name>.parquet/`` of part files that grows over time.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType, exclude: int | None = None,
                 numbered: bool = False) -> DataFrame:
    """Union of the batch folders under ``root``, optionally leaving one batch out.

    ``numbered`` keeps the micro-batch number as column ``batch``.
    """
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    if not path_exists(spark, root):
        return spark.createDataFrame([], with_batch if numbered else schema)
    df = spark.read.schema(with_batch).parquet(root)
    if exclude is not None:
        df = df.where(F.col("batch") != F.lit(exclude))
    return df if numbered else df.select(*schema.fieldNames())


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
