"""Shards of whole tables, from small made-up rows."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, empty
from wareshift.llm import shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(8000).select(shards.shard_of(F.col("id"), 40).alias("old"), shards.shard_of(F.col("id"), 41).alias("new"))
    moved = ids.where("old != new").collect()
    assert 100 < len(moved) < 300 and {r.new for r in moved} == {40}


def test_reported_rows_sizes_and_slots(spark, scratch):
    docs = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = shards.shard_documents(spark, scratch).collect()
    assert all(r.grown_shard in (r.shard, shards.SHARDS) for r in rows)
    expected = [(r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect()]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(expected)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_an_empty_table_gives_no_rows(spark, scratch):
    empty(spark).write.parquet(f"{scratch}/documents.parquet")
    assert shards.shard_documents(spark, scratch).count() == 0
