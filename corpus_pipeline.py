"""From raw documents to a tokenized training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
keep the columns of ``documents``; further columns pass through.

An empty table passes every stage.  A null or empty text fails the quality
rules; where a later stage meets one, it keeps it.  Rows with a null id are
kept as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm import bpe, jaccard, lines, mixing, quality
from wareshift.llm.filters import keep_rows
from wareshift.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of earlier ones; those with nothing left are copies and go."""
    removed = "removed_" + max(docs.columns, key=len)  # longer than any name in use
    cleaned = lines.drop_repeated_lines(docs, report=removed)
    emptied = (F.size(removed) > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return keep_rows(cleaned, ~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id count as one document, of which exact copies go.
    """
    groups = jaccard.similar_groups(docs)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return left.dropDuplicates([c for c in ("doc_id", "text") if c in docs.columns])


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, from never to twice."""
    keyed = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"),
                        F.struct(*docs.columns).alias("row"))
    taken = mixing.copies(keyed.select("id", "source", "size")).where("copies > 0").select(
        F.struct("id", "source", "size").alias("unit"), "copies")
    same = F.struct("id", "source", "size").eqNullSafe(F.col("unit"))
    times = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return keyed.join(taken, same).select("row", times.alias("time")).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, ready for training, with a digest of the text that they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``; returns the tokenized mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_folder(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
