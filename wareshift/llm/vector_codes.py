"""Compress vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so distances and codebooks are exact.  The
codebook of each part position starts as the parts of the vectors with the
smallest ids and follows the parts assigned to its entries for some rounds.

The first assignment compares every part with all entries.  It writes, beside the
part's code, the entries closest to it with lower bounds of their distances, in
order, and one bound for all others.  When the codebooks have moved, each bound
shrinks by the way its entry went.  An entry whose bound stays above the distance to
the part's own entry needs no look; the others are compared in integers, and only
where the outer bound fails are all entries compared again.  How many entries are
kept follows from how many were needed.  Ties go to the lower entry.

Left out are vectors that are null, empty or hold null or non-finite components, and
those whose length differs from that of the vector with the smallest id.  Vectors that
share an id count apart.  An empty table gives no codes.  Scaled components must stay below
2 ** 28 in size for distances to fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.session import new_run_folder

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
ENTRY_LIMIT = 256  # an entry's number is one byte
CLOSEST = 8
#: Of all parts, the share whose kept entries should suffice next time.
SUFFICES = 0.99
STATE = "vector array<bigint>, code binary, error bigint, closest binary, bounds binary, outer binary"


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _below(distance: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are no larger than ``distance``."""
    stored = np.minimum(distance, np.finfo(np.float16).max).astype(np.float16)
    return np.where(stored > distance, np.nextafter(stored, np.float16(-np.inf)), stored)


def _distance(squared: np.ndarray, side: int) -> np.ndarray:
    """Square roots, rounded up (``side`` 1) or down (-1)."""
    return np.sqrt(squared.astype(float)) * (1 + side * 2.0 ** -50)


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts to the entries beside them, in integers."""
    return np.square(parts - entries).sum(-1)


def _nearest_of_all(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """Compare ``parts`` of one position with all ``entries``: the closest in order, their bounds, and the outer bound."""
    x, c = parts.astype(float), entries.astype(float)
    lengths = np.square(x).sum(1)[:, None] + np.square(c).sum(1)
    rough = lengths - 2 * x @ c.T
    slack = lengths * (parts.shape[1] + 2) * 2.0 ** -51
    low = np.sqrt(np.maximum(rough - slack, 0))
    uncertain = rough - slack <= (rough + slack).min(1)[:, None]
    rows, columns = np.nonzero(uncertain)
    exact = np.full(rough.shape, np.iinfo(np.int64).max)
    exact[rows, columns] = _squared(parts[rows], entries[columns])
    best = exact.argmin(1)
    low[np.arange(len(low)), best] = -1  # goes first
    order = np.argsort(low, axis=1, kind="stable")
    bounds = np.take_along_axis(low, order, 1)
    outer = bounds[:, keep] if keep < len(entries) else np.full(len(low), np.inf)
    return order[:, :keep], bounds[:, :keep], outer, exact[np.arange(len(low)), best]


def _first_codes(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes, errors and bounds of ``vectors`` (row, part, component) from a full comparison."""
    keep = min(CLOSEST, books.shape[1])
    found = [_nearest_of_all(vectors[:, p], books[p], keep) for p in range(len(books))]
    return tuple(np.stack(part, axis=1) for part in zip(*found))


def _next_codes(vectors: np.ndarray, books: np.ndarray, moved: np.ndarray, closest: np.ndarray, bounds: np.ndarray,
                outer: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``_first_codes``, from the codes and bounds that held before the entries ``moved``."""
    part = np.arange(len(books))
    reach = _distance(_squared(vectors, books[part, closest[:, :, 0]]), 1)
    bounds = bounds - moved[part[:, None], closest]
    near = bounds <= reach[:, :, None]
    near[:, :, 0] = True
    rows, places, ranks = np.nonzero(near)
    exact = np.full(closest.shape, np.iinfo(np.int64).max)
    exact[rows, places, ranks] = _squared(vectors[rows, places], books[places, closest[rows, places, ranks]])
    error = exact.min(2)
    best = np.where(exact == error[:, :, None], closest, ENTRY_LIMIT).argmin(2)
    bounds[near] = _distance(exact[near], -1)
    np.put_along_axis(bounds, best[:, :, None], -1, 2)  # goes first
    order = np.argsort(bounds, axis=2, kind="stable")
    closest, bounds = np.take_along_axis(closest, order, 2), np.take_along_axis(bounds, order, 2)

    outer = outer - moved.max(1)
    unsure = outer <= _distance(error, 1)
    keep = min(int(np.quantile(near.sum(2), SUFFICES)) + 1, closest.shape[2])
    if keep < closest.shape[2]:
        outer = np.minimum(outer, bounds[:, :, keep])
        closest, bounds = closest[:, :, :keep], bounds[:, :, :keep]
    for p in part:
        again = np.flatnonzero(unsure[:, p])
        closest[again, p], bounds[again, p], outer[again, p], error[again, p] = _nearest_of_all(
            vectors[again, p], books[p], keep)
    return closest, bounds, outer, error


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The next state of ``rows``, which hold ``row`` and ``vector``, or the state before the entries ``moved``."""
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            for part in [batch] if moved is None else _of_one_width(batch):
                n = len(part)
                if not n:
                    continue
                vectors = part.column("vector").flatten().to_numpy().reshape(n, len(books), -1)
                if moved is None:
                    found = _first_codes(vectors, books)
                else:
                    closest, bounds, outer = (
                        np.frombuffer(b"".join(part.column(name).to_pylist()), kind).reshape(n, len(books), -1)
                        for name, kind in (("closest", np.uint8), ("bounds", np.float16), ("outer", np.float16)))
                    found = _next_codes(vectors, books, moved, closest.astype(np.int64), bounds.astype(float),
                                        outer[:, :, 0].astype(float))
                closest, bounds, outer, error = found
                closest = closest.astype(np.uint8)
                yield pa.record_batch([part.column("row"), part.column("vector"), _binary(closest[:, :, 0]),
                                       pa.array(error.sum(1)), _binary(closest), _binary(_below(np.maximum(bounds, 0))),
                                       _binary(_below(np.maximum(outer, 0)))], schema.names)

    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(STATE)])
    return rows.select(*[c for c in schema.names if c in rows.columns]).mapInArrow(run, schema)


def _of_one_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows for which equally many entries are kept."""
    widths = np.array([len(c) for c in batch.column("closest").to_pylist()])
    starts = np.flatnonzero(np.diff(widths, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(widths)]):
        yield batch[start:end]


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean, rounded down, of the parts assigned to it; entries without parts stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if len(batch):
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                at = (codes + np.arange(parts) * entries).ravel()
                np.add.at(total, at, batch.column("vector").flatten().to_numpy().reshape(-1, width))
                np.add.at(count, at, 1)
        used = np.flatnonzero(count)
        yield pa.record_batch({"entry": pa.array(np.repeat(used, width)), "place": pa.array(np.tile(np.arange(width), len(used))),
                               "total": pa.array(total[used].ravel()), "n": pa.array(np.repeat(count[used], width))})

    summed = (state.select("code", "vector").mapInArrow(sums, "entry bigint, place bigint, total bigint, n bigint")
                   .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = books.reshape(parts * entries, width).copy()
    for row in summed.collect():  # as many rows as the codebooks have components, at most
        moved[row.entry, row.place] = row.total // row.n
    return moved.reshape(books.shape)


def compress(table: DataFrame, id_column: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Encode the ``vector`` of every row, and return the rows and the codebooks (part, entry, component).

    The rows keep their other columns and gain ``code``, one byte per part, and ``error``, the squared distance
    between the scaled vector and the entries that stand for it; these replace columns of the same names.
    The length of the vectors must be a multiple of ``parts``.
    """
    spark = table.sparkSession
    kept = [c for c in table.columns if c.lower() not in (vector.lower(), "code", "error")]
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), scaled(F.col(f"`{vector}`"), scale).alias("vector"))
    rows = rows.where(F.size("vector") > 0)
    first = [r.vector for r in rows.orderBy(F.col("row")[id_column], "vector").limit(entries).select("vector").collect()]
    first = [v for v in first if len(v) == len(first[0])]
    length = len(first[0]) if first else 0
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    state, moved, path = rows.where(F.size("vector") == length), None, new_run_folder(spark, "vector-codes")
    for number in range(rounds + 1):
        _assign(state, books, moved).write.parquet(f"{path}/{number}")
        state = spark.read.parquet(f"{path}/{number}")
        if number < rounds:
            books, before = _moved_books(state, books), books
            moved = _distance(np.square(books - before).sum(2), 1)
    return state.select("row.*", "code", "error"), books


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, the errors of each label summed, and a digest of the codebooks."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = compress(table, "vec_id", "embedding")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
