"""Shuffle a table that exceeds memory into shards, in two passes.

The first pass scatters the rows by seeded hashes into buckets that fit into
memory.  The second puts each bucket into random order (Fisher-Yates) and
writes it.  A row's shard depends on its id and the number of shards alone:
each shard draws a hash for the id and the highest draw wins, so one more shard
takes rows only into itself.  A shard's buckets follow one another, which gives
every row a slot from 0 without gaps.

The order depends on the seed, the ids and the texts, never on how Spark read
the rows.  Rows with a null id go to one shard.  Null and empty texts count
``ROW_BYTES`` towards a bucket.  An empty table gives empty shards.  All columns are written; ``shard``,
``bucket`` and ``place`` replace columns of these names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.session import new_run_folder

SHARDS = 40
ROW_BYTES = 16
BUCKET_BYTES = 48 << 20
ADDED = ("shard", "bucket", "place")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose draw for ``key`` is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(j), key).alias("draw"), F.lit(j).alias("shard"))
             for j in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def row_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + F.lit(ROW_BYTES)


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder per shard."""
    total = docs.agg(F.sum(row_bytes(F.col(f"`{text}`")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    columns = [c for c in docs.columns if c.lower() not in ADDED]
    row_key = F.col(f"`{key}`")
    dealt = (docs.select(*[F.col(f"`{c}`") for c in columns], shard_of(row_key, shards, seed).alias("shard"),
                         F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), row_key), F.lit(buckets))
                          .cast("int").alias("bucket"))
                 .repartitionById(shards * buckets, F.col("shard") * buckets + F.col("bucket")))
    at = columns.index(key), columns.index(text), len(columns), len(columns) + 1

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        del parts
        # The same rows in the same order first, whatever order they arrived in.
        order = pc.sort_indices(pa.table({"key": table.column(at[0]), "text": table.column(at[1])}),
                                sort_keys=[("key", "ascending"), ("text", "ascending")]).to_numpy()
        for shard, bucket in {(table.column(at[2])[0].as_py(), table.column(at[3])[0].as_py())}:
            order = np.random.Generator(np.random.PCG64([seed, shard, bucket])).permutation(order)
        place = 0
        while place < len(order):
            rows = table.take(pa.array(order[place:place + 1000])).combine_chunks()
            numbers = pa.array(np.arange(place, place + len(rows)), pa.int64())
            yield from rows.append_column("place", numbers).to_batches()
            place += len(rows)

    schema = T.StructType([*dealt.schema, T.StructField("place", T.LongType())])
    dealt.mapInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The ``columns`` of written shards, with ``bucket``, ``place`` and ``shard``; no rows if none were written."""
    added = [T.StructField("bucket", T.IntegerType()), T.StructField("place", T.LongType()), T.StructField("shard", T.IntegerType())]
    return spark.read.schema(T.StructType([*columns, *added])).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Written rows, or some columns of them, with their ``slot`` in the shard (from 0, without gaps)."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
                     .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return (written.join(starts, ["shard", "bucket"])
                   .withColumn("slot", F.col("start") + F.col("place")).drop("bucket", "place", "start"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all ``documents`` into shards and report where every row went."""
    path = new_run_folder(spark, "shards")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_shards(docs, path)
    written = read_shards(spark, path, docs.select("doc_id", "text").schema).select(
        *ADDED, "doc_id", row_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return with_slots(written).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
