"""Near-duplicate vectors by collisions on one-dimensional projections.

Vectors of one label link when their cosine is at least ``LEAST``.  Unit vectors
that link lie within a small distance, so they lie close on every random line.

1. Equal vectors become one with a count.
2. Each of several tables cuts a few lines into wide bins; the bins a vector
   falls into name its cell.  The number of lines follows the size of the
   largest label, and the number of tables the recall that is asked for.
3. Within a cell the vectors are sorted along many more lines.  Around each
   vector lies a window; the count of lines on which another one falls into it
   tells likely pairs apart.  The least count is set so that a pair at the
   threshold passes with the probability asked for.
4. Passing pairs are verified by cosine in double precision.

A null label, a null or zero vector, and null or non-finite components link
with nothing.  Vectors of different length do not link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm.blocks import in_blocks
from wareshift.llm.components import components
from wareshift.session import cut_lineage

LEAST = 0.98
RECALL = 0.9999
CELL = 64
LINES = 32
FOUND = "unit bigint, mates bigint, root bigint"


def _lines(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([seed, length])).standard_normal((length, count))


class Plan:
    """Bins, windows and counts that follow from the threshold, the recall and the largest label."""

    def __init__(self, least: float, recall: float, largest: int) -> None:
        self.least = least
        self.spread = max(math.sqrt(2 - 2 * least), 1e-6)  # of a linked pair's difference on a line
        self.width = 10 * self.spread
        shared = 1 - math.sqrt(2 / math.pi) / 10  # chance that such a pair shares a bin
        self.bins = max(1, math.ceil(math.log2(max(1, largest) / CELL))) if largest > CELL else 0
        miss = (1 - recall) / 2
        self.tables = max(1, math.ceil(math.log(miss) / math.log(1 - shared**self.bins))) if self.bins else 1
        self.window = 2 * self.spread
        within = math.erf(2 / math.sqrt(2))
        total, self.collisions = 0.0, 0
        for k in range(LINES + 1):
            total += math.comb(LINES, k) * within**k * (1 - within)**(LINES - k)
            if total > miss / self.tables:
                self.collisions = k
                break


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    """Add the cell of every table to rows of ``unit, label, length, copies, vector``."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = _unit_vectors(part.column("vector"))
            keys = np.zeros((len(part), plan.tables), np.int64)
            if plan.bins:
                lines = _lines(int(length), plan.tables * plan.bins, 1)
                shift = np.random.Generator(np.random.PCG64(2)).random(lines.shape[1])
                bins = np.floor(vectors @ lines / plan.width + shift).astype(np.int64)
                for k in range(plan.bins):
                    keys = keys * 1000003 + bins[:, k::plan.bins]
            offsets = np.arange(0, keys.size + 1, plan.tables, dtype=np.int32)
            yield pa.record_batch({**{c: part.column(c) for c in batch.schema.names},
                                   "cells": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))})


def _compare(cell: pa.Table, plan: Plan) -> pa.Table:
    """Links within one cell: per vector the number of mates found here first, and the group's root."""
    if len(cell) < 2:
        return pa.table({"unit": pa.array([], pa.int64()), "mates": pa.array([], pa.int64()),
                         "root": pa.array([], pa.int64())})
    table, low, high = (cell.column(c)[0].as_py() for c in ("table", "low", "high"))
    unit, own, copies = (cell.column(c).to_numpy() for c in ("unit", "own", "copies"))
    vectors = _unit_vectors(cell.column("vector").combine_chunks())
    cells = cell.column("cells").combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
    places = vectors @ _lines(vectors.shape[1], LINES, 3)
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, (1 << 22) // len(unit))
    sorted_by = np.argsort(places, axis=0)
    for first in range(0, len(unit), step):
        rows = np.arange(first, min(len(unit), first + step))
        marks = np.zeros((len(rows), len(unit)), np.int8)
        for line in range(LINES):
            order = sorted_by[:, line]
            along = places[order, line]
            begin = np.searchsorted(along, places[rows, line] - plan.window)
            end = np.searchsorted(along, places[rows, line] + plan.window, "right")
            edges = np.zeros((len(rows), len(unit) + 1), np.int8)
            edges[np.arange(len(rows)), begin] += 1
            edges[np.arange(len(rows)), end] -= 1
            marks[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
        a, b = np.nonzero(marks >= plan.collisions)
        a = rows[a]
        # Across two blocks, members of one block meet elsewhere.
        fits = (a < b) & ((own[a] != own[b]) if low != high else True)
        a, b = a[fits], b[fits]
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            linked = (vectors[x] * vectors[y]).sum(axis=1) >= plan.least
            lefts.append(x[linked])
            rights.append(y[linked])
    a, b = np.concatenate(lefts), np.concatenate(rights)
    new = ~(cells[a, :table] == cells[b, :table]).any(axis=1)
    mates = (np.bincount(a[new], copies[b[new]], len(unit)) + np.bincount(b[new], copies[a[new]], len(unit)))
    root, before = unit.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    some = (mates > 0) | (root != unit)
    return pa.table({"unit": unit[some], "mates": mates[some].astype(np.int64), "root": root[some]})


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = LEAST, recall: float = RECALL) -> DataFrame:
    """Per row: its id, ``n_links`` (other rows linked directly), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links; rows that name
    themselves are ``kept``.
    """
    rows = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label}`").alias("label"),
                       F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
             & F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
             & F.exists("vector", lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    rows = rows.select("id", F.when(sound, F.xxhash64("label", "vector")).alias("unit"), "label", "vector")
    units = cut_lineage(rows.where("unit is not null").groupBy("unit", "label", "vector")
                            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"))
                            .withColumn("length", F.size("vector")))
    largest = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    plan = Plan(least, recall, largest)
    fields = ["unit", "label", "length", "copies", "vector"]
    kinds = {f.name: f.dataType.simpleString() for f in units.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in fields) + ", cells array<bigint>"
    celled = (units.select(fields).mapInArrow(lambda batches: _cells(batches, plan), schema)
                   .select("*", F.posexplode("cells").alias("table", "cell")))
    keys = ["label", "length", "table", "cell"]
    found = cut_lineage(in_blocks(celled, keys, "unit").groupBy(*keys, "low", "high")
                        .applyInArrow(lambda cell: _compare(cell, plan), FOUND))
    mates = found.groupBy("unit").agg(F.sum("mates").alias("mates"))
    groups = components(found, "unit", "root").withColumnRenamed("node", "unit")
    placed = (units.select("unit", "id", "copies").join(mates, "unit", "left").join(groups, "unit", "left")
                   .withColumn("component", F.coalesce("component", "unit")))
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = placed.join(names, "component").select(
        "unit", "component_id", (F.coalesce("mates", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.coalesce("component_id", "id")
    return rows.select("id", "unit").join(placed, "unit", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
