"""Exact similarity join of texts on the Jaccard index of their word shingles.

Two texts link when ``100 * |A and B| >= percent * |A or B|`` over their
distinct five-word shingles (a shorter text has its whole word sequence as its
one shingle).  The steps:

1. A frequency sketch of fixed size ranks shingles from rare to common.
2. Equal sets become one.  Of each set, only its rarest shingles are dealt
   out: two linked sets must share one of those (prefix filtering), so no link
   is lost and passages that many texts quote bring no texts together.
3. Sets that share such a shingle and lie in neighbouring size bands form a
   tile.  Within a tile every set is compared with one centre, not with all
   others.  Those links are joined into groups.
4. The tiles around one centre form a crowd.  Only sets of a crowd that are not
   in one group yet are left to compare, and a found link joins their groups.
5. A pair first meets a bound: each set has a bitmap of hashed shingles, longer for
   larger sets, and the bits in which two bitmaps differ bound the overlap from above.  The rest
   are settled by intersecting the two sorted arrays.

A text that is null, empty or without words links with nothing.  Repeated rows
and equal texts share a group.  A row with a null id links like any other, but
never names its group unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareshift.llm.blocks import BLOCK, in_blocks
from wareshift.llm.components import components
from wareshift.llm.membership import hash_filter, passes
from wareshift.llm.tokens import mix, row_slices, shingle_sets
from wareshift.session import cut_lineage, new_run_folder

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_BITS = 18
BITMAP_BITS = 2048  # at least
BLOCK_SHINGLES = 1 << 20  # shingles of a crowd's block, whose arrays one task holds
CROWD_ROW = ["centre", "band", "set_id", "size", "upper", "component"]
CROWD_PART = ["centre", "band", "low", "high"]


def _sketch(texts: DataFrame, words: int) -> np.ndarray:
    """How often each of ``2**SKETCH_BITS`` hash classes of shingles occurs in the table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for first, last in row_slices(batch.column(0)):
                shingles, _ = shingle_sets(batch.column(0)[first:last], words)
                seen += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                    minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.record_batch({"cell": used.astype(np.int32), "n": seen[used]})

    cells = (texts.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
                  .toArrow())
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def _signatures(docs: DataFrame, id_type: str, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per row: id, set hash, set size, bitmap and the rarest shingles."""
    ranks = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(batch.column(1)):
                shingles, sizes = shingle_sets(batch.column(1)[first:last], words)
                row = np.repeat(np.arange(last - first), sizes)
                sums = np.zeros(len(shingles) + 1, np.uint64)
                np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
                ends = np.cumsum(sizes)
                widths = _widths(sizes)
                rare = ranks[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.lexsort((shingles, rare, row))
                place = np.arange(len(row)) - np.repeat(ends - sizes, sizes)
                ids = mix(sums[ends] - sums[ends - sizes]).view(np.int64)
                original = np.zeros(last - first, bool)  # copies within the slice are dealt out once
                original[np.unique(ids, return_index=True)[1]] = True
                dealt = np.where(original & (sizes > 0), sizes - (percent * sizes + 99) // 100 + 1, 0)
                chosen = shingles[order][place < np.repeat(dealt, sizes)]
                yield pa.record_batch({
                    "id": batch.column(0)[first:last],
                    "set_id": ids,
                    "size": sizes.astype(np.int64),
                    "bitmap": _lists(_bitmaps(shingles, sizes, widths).view(np.int64), widths // 64),
                    "dealt": _lists(chosen.view(np.int64), dealt)})

    schema = f"id {id_type}, set_id bigint, size bigint, bitmap array<bigint>, dealt array<bigint>"
    return docs.mapInArrow(sign, schema)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _widths(sizes: np.ndarray) -> np.ndarray:
    """Bits of each set's bitmap: a power of two, at least two for each shingle."""
    return np.maximum(BITMAP_BITS, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))


def _bitmaps(shingles: np.ndarray, sizes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The bitmaps of all sets one after another, as 64-bit words."""
    bits = np.zeros(int(widths.sum()), bool)
    places = shingles & np.repeat(widths - 1, sizes).astype(np.uint64)
    bits[np.repeat(np.cumsum(widths) - widths, sizes) + places.astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has at a width of ``words`` words."""
    return np.bitwise_or.reduce(bitmap.reshape(-1, words), axis=0)


def _may_link(pairs: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that pass the bound from bitmaps: bits that differ count no more than the shingles that differ."""
    for batch in pairs:
        both = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
        differ = np.zeros(len(batch), np.int64)
        for i, (a, b) in enumerate(zip(batch.column("a_bitmap"), batch.column("b_bitmap"))):
            a, b = a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64)
            words = min(len(a), len(b))
            differ[i] = np.bitwise_count(_folded(a, words) ^ _folded(b, words)).sum(dtype=np.int64)
        keep = (both - differ) * (100 + percent) >= both * 2 * percent
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _whole_crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one crowd (or pair of its blocks) at a time; they come sorted that way."""
    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(c).to_numpy() for c in CROWD_PART])
        starts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        if waiting and any(waiting[0].column(c)[0] != batch.column(c)[0] for c in CROWD_PART):
            yield pa.Table.from_batches(waiting)
            waiting = []
        for first, end in zip(starts[:-1], starts[1:]):
            if first:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch[first:end])
    if waiting:
        yield pa.Table.from_batches(waiting)


def _partners(rows: pa.Table, bits: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function of a row and the rows' groups: later rows of other groups that the bounds let pass."""
    size, own, low, high, upper = (rows.column(c).to_numpy() for c in ("size", "own", "low", "high", "upper"))
    size = size.astype(np.int64)

    def of(i: int, group: np.ndarray) -> np.ndarray:
        near = np.minimum(size[i + 1:], size[i]) * 100 >= np.maximum(size[i + 1:], size[i]) * percent
        meet = ((own[i + 1:] != own[i]) | (low[i] == high[i])) & (upper[i + 1:] | upper[i])
        others = np.flatnonzero(near & meet & (group[i + 1:] != group[i])) + i + 1
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = size[others] + size[i]
        return others[(both - differ) * (100 + percent) >= both * 2 * percent]

    return of


def _undecided(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows of each crowd that may link with a row of another group, by their bitmaps."""
    for rows in _whole_crowds(batches):
        bitmaps = [row.values.to_numpy().view(np.uint64) for row in rows.column("bitmap")]
        words = min(map(len, bitmaps))
        partners = _partners(rows, np.stack([_folded(b, words) for b in bitmaps]), percent)
        group, keep = rows.column("component").to_numpy(), np.zeros(len(rows), bool)
        for i in range(len(rows) - 1):
            others = partners(i, group)
            keep[others] = True
            keep[i] |= len(others) > 0
        yield from rows.select(CROWD_ROW).filter(pa.array(keep)).to_batches()


def _crowd_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the groups of each crowd: one for every two groups that become one."""
    for rows in _whole_crowds(batches):
        ids, size, group = (rows.column(c).to_numpy() for c in ("set_id", "size", "component"))
        group = group.copy()
        shingles = np.concatenate([c.flatten().to_numpy() for c in rows.column("shingles").chunks]).view(np.uint64)
        ends = np.cumsum(size)
        widths = np.full(len(rows), _widths(size).min())
        partners = _partners(rows, _bitmaps(shingles, size, widths).reshape(len(rows), -1), percent)
        left, right = [], []
        for i in range(len(rows) - 1):
            mine = shingles[ends[i] - size[i]:ends[i]]
            for other in partners(i, group):
                if group[other] == group[i]:
                    continue
                theirs = shingles[ends[other] - size[other]:ends[other]]
                place = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
                common = np.count_nonzero(mine[place] == theirs)
                if 100 * common >= percent * (size[i] + size[other] - common):
                    left.append(ids[i])
                    right.append(ids[other])
                    group[group == group[other]] = group[i]
        yield pa.record_batch({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with ``columns`` of both ends, named ``a_...`` and ``b_...``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("set_id").alias(side),
                                        *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _arrays(docs: DataFrame, words: int, wanted: np.ndarray) -> DataFrame:
    """Sorted shingle arrays of the sets whose hash class is ``wanted``; others may slip in."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(batch.column(1)):
                shingles, sizes = shingle_sets(batch.column(1)[first:last], words)
                ends = np.cumsum(sizes)
                sums = np.zeros(len(shingles) + 1, np.uint64)
                np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
                ids = mix(sums[ends] - sums[ends - sizes])
                keep = passes(wanted, ids)
                yield pa.record_batch({
                    "set_id": ids[keep].view(np.int64),
                    "shingles": _lists(shingles[np.repeat(keep, sizes)].view(np.int64), sizes[keep])})

    return docs.mapInArrow(fetch, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])


def _overlaps(pairs: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sorted arrays intersect in enough shingles."""
    for batch in pairs:
        left, right = batch.column("a_shingles"), batch.column("b_shingles")
        keep = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            a, b = left[i].values.to_numpy(), right[i].values.to_numpy()
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep[i] = 100 * common >= percent * (len(a) + len(b) - common)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep))


def _verified(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingles really overlap enough."""
    likely = cut_lineage(likely)
    ends = likely.select("a").distinct().union(likely.select("b").distinct())
    arrays = _arrays(docs, words, hash_filter(ends))
    return cut_lineage(_sides(likely, arrays, ["shingles"])
                       .mapInArrow(lambda batches: _overlaps(batches, percent), "a bigint, b bigint"))


def _rest_of_links(tiles: DataFrame, sets: DataFrame, links: DataFrame, docs: DataFrame,
                   words: int, percent: int) -> DataFrame:
    """Links between groups that ``links`` leaves apart.

    All tiles around one centre count as one crowd, so that sets which share
    many shingles meet once and not in every tile.
    """
    groups = components(links, "a", "b").withColumnRenamed("node", "set_id")
    crowds = cut_lineage(
        tiles.where("n > 2 and set_id > centre").select("centre", "band", "set_id", "size", "upper").distinct()
             .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    mixed = (crowds.groupBy("centre", "band").agg(F.min("component").alias("first"), F.max("component").alias("last"))
                   .where("first < last").select("centre", "band"))

    def compare(rows: DataFrame, limit: int, weight: Column | None, task: Callable, schema: str) -> DataFrame:
        return (in_blocks(rows, ["centre", "band"], "set_id", limit, weight)
                .repartition(*CROWD_PART).sortWithinPartitions(*CROWD_PART)
                .mapInArrow(lambda batches: task(batches, percent), schema))

    signed = crowds.join(mixed, ["centre", "band"]).join(sets.select("set_id", "bitmap"), "set_id")
    schema = ", ".join(f"{c} {signed.schema[c].dataType.simpleString()}" for c in CROWD_ROW)
    undecided = cut_lineage(compare(signed, BLOCK, F.ceil(F.col("size") / 1024), _undecided, schema).distinct())
    arrays = _arrays(docs, words, hash_filter(undecided.select("set_id").distinct()))
    return cut_lineage(compare(undecided.join(arrays, "set_id"), BLOCK_SHINGLES, F.col("size") + BITMAP_BITS // 32,
                               _crowd_links, "a bigint, b bigint"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                   words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    folder = new_run_folder(spark, "shingle-signatures")
    counts = _sketch(docs.select("text"), words)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(_signatures(docs, id_type, words, percent, counts), "signatures")
    sets = written(signed.where("size > 0").groupBy("set_id")
                         .agg(F.min("id").alias("id"), F.first("size").alias("size"),
                              F.first("bitmap").alias("bitmap")), "sets")
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent))).cast("int")
    dealt = signed.where("size > 0").select("set_id", F.col("size").cast("int"), F.explode("dealt").alias("shingle"))
    tile = ["shingle", "band"]
    holders, members = Window.partitionBy("shingle"), Window.partitionBy(*tile)
    shared = (dealt.withColumn("low", F.min("set_id").over(holders)).withColumn("high", F.max("set_id").over(holders))
                   .where("low < high").select("shingle", "set_id", "size").distinct())
    tiles = written(shared.withColumn("own_band", band).withColumn("band", F.explode(F.array(band, band + 1)))
                          .withColumn("upper", F.col("band") == F.col("own_band"))
                          .withColumn("centre", F.min("set_id").over(members))
                          .withColumn("centre_size", F.min(F.struct("set_id", "size")).over(members)["size"])
                          .withColumn("n", F.count(F.lit(1)).over(members)).where("n > 1"), "tiles")

    near_size = ((F.least("size", "centre_size") * 100) >= F.greatest("size", "centre_size") * percent)
    spokes = (tiles.where("set_id > centre").where(near_size)
                   .select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct())
    likely = (_sides(spokes, sets, ["size", "bitmap"])
              .mapInArrow(lambda pairs: _may_link(pairs, percent), "a bigint, b bigint"))
    links = _verified(likely, docs, words, percent)

    links = links.unionByName(_rest_of_links(tiles, sets, links, docs, words, percent))

    groups = components(links, "a", "b").withColumnRenamed("node", "set_id")
    named = sets.join(groups, "set_id", "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
