"""Line deduplication within one word of difference, by deletion neighbourhoods.

A line repeats an earlier one when both have the same words (A-Z count as a-z,
white space does not matter) or when one word was replaced, added or left out.
The first occurrence, by document id and line number, stays.

* Equal lines meet on a hash of all their words.
* Two lines of ten words or more that differ in one word still agree in their
  first or in their last five words.  Only those that share one of these with
  another line go on and emit their variants with one word deleted, as hashed
  keys.  Shorter lines always do, and so do lines of ten words, which may have
  one word more than a shorter one.
* Lines with equal variants are verified by the place of the deleted word: one
  word was replaced if both places are the same, and one was added if the
  variant is all of the shorter line.  Each line needs comparing only with the
  earliest of its kind.

Lines without a word always stay.  Those under ``min_words`` words go only when
they repeat exactly, as one word is too much of them: any two lines of one word
would match.  A null or empty text has no lines to drop.
Rows that repeat both id and text count as one document and keep the same
lines.  Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm.membership import hash_filter, passes
from wareshift.llm.tokens import mix, row_slices, running_sums, span_hash, word_hashes
from wareshift.session import cut_lineage

MIN_WORDS = 5
ANCHOR = 5
#: The place of the deleted word in a key that stands for a whole line.
NOTHING = -1


class _Lines:
    """The lines of a slice of texts: their rows, numbers, words and hashes."""

    def __init__(self, texts: pa.Array, min_words: int) -> None:
        split = pc.split_pattern(texts.fill_null(""), "\n")
        words, counts = word_hashes(split.flatten())
        per_row = pc.list_value_length(split).to_numpy()
        rows = np.repeat(np.arange(len(texts)), per_row)
        numbers = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        last = np.cumsum(counts)
        used = counts >= min_words
        self.row, self.number, self.size = rows[used], numbers[used], counts[used]
        self.first, self.last = (last - counts)[used], last[used]
        self.sums = running_sums(words)
        self.whole = mix(span_hash(self.sums, self.first, self.last, self.first))
        reach = np.where(self.size >= 2 * ANCHOR, ANCHOR, 0)
        self.head = mix(span_hash(self.sums, self.first, self.first + reach, self.first))
        self.tail = mix(span_hash(self.sums, self.last - reach, self.last, self.last - reach) + np.uint64(1))
        self.anchored = reach > 0


def _spots(batch: pa.RecordBatch, lines: _Lines) -> np.ndarray:
    """A hash for each line's place."""
    digests = batch.column(1).to_numpy().view(np.uint64)
    return mix(digests[lines.row] + mix(lines.number.astype(np.uint64)))


def _place(batch: pa.RecordBatch, rows: np.ndarray, numbers: np.ndarray) -> dict[str, pa.Array]:
    rows = pa.array(rows)
    return {"id": batch.column(0).take(rows), "digest": batch.column(1).take(rows),
            "line": pa.array(numbers.astype(np.int32))}


def _line_hashes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in row_slices(batch.column(2)):
            part = batch[first:last]
            lines = _Lines(part.column(2), 1)
            bare = ~lines.anchored
            yield pa.record_batch(_place(part, lines.row, lines.number) | {
                "spot": _spots(part, lines).view(np.int64), "whole": lines.whole.view(np.int64),
                "head": pa.array(lines.head.view(np.int64), mask=bare),
                "tail": pa.array(lines.tail.view(np.int64), mask=bare),
                "short": pa.array((lines.size >= min_words) & (lines.size <= 2 * ANCHOR))})


def _variants(batches: Iterator[pa.RecordBatch], min_words: int, wanted: np.ndarray,
              shared: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The wanted lines as they are and with each word deleted in turn; of those, the ``shared`` keys."""
    for batch in batches:
        for first, last in row_slices(batch.column(2)):
            part = batch[first:last]
            x = _Lines(part.column(2), min_words)
            chosen = np.flatnonzero(passes(wanted, _spots(part, x)))
            sizes = x.size[chosen]
            line = np.repeat(chosen, sizes)
            at = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            cut = x.first[line] + at
            deleted = mix(span_hash(x.sums, x.first[line], cut, x.first[line])
                          + span_hash(x.sums, cut + 1, x.last[line], x.first[line] + 1))
            key, line = np.append(deleted, x.whole[chosen]), np.append(line, chosen)
            at = np.append(at, np.full(len(chosen), NOTHING)).astype(np.int32)
            if shared is None:  # within a line, one of equal neighbours: deleting either word gives the same
                new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)]
                yield pa.record_batch({"key": key[new].view(np.int64)})
            else:
                kept = passes(shared, key)
                yield pa.record_batch(_place(part, x.row[line[kept]], x.number[line[kept]]) | {
                    "key": key[kept].view(np.int64), "at": at[kept]})


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, digest, line)`` of every line that repeats an earlier one.

    ``docs`` has the columns ``id``, ``digest`` (a hash of id and text) and
    ``text``; lines count from 0.
    """
    place = f"id {docs.schema['id'].dataType.simpleString()}, digest bigint, line int"
    where = F.struct("id", "digest", "line")
    lines = cut_lineage(docs.mapInArrow(
        lambda batches: _line_hashes(batches, min_words),
        f"{place}, spot bigint, whole bigint, head bigint, tail bigint, short boolean"))
    firsts = lines.groupBy("whole").agg(F.min(
        F.struct("id", "digest", "line", "spot", "head", "tail", "short")).alias("first"))
    earliest = firsts.select("whole", F.struct("first.id", "first.digest", "first.line").alias("earliest"))
    again = (lines.select("whole", where.alias("place")).join(earliest, "whole")
                  .where(F.col("earliest") < F.col("place")).select("place"))

    anchors = firsts.select("first.spot", F.explode(F.array("first.head", "first.tail")).alias("anchor")).dropna()
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = hash_filter(anchors.join(shared, "anchor").select("spot")
                                .unionByName(firsts.where("first.short").select("first.spot")))
    # Most variants are alone: count the bare keys first, then fetch the places of those that meet.
    keys = docs.mapInArrow(lambda batches: _variants(batches, min_words, wanted), "key bigint")
    meeting = hash_filter(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    keys = cut_lineage(docs.mapInArrow(lambda batches: _variants(batches, min_words, wanted, meeting),
                                       f"{place}, key bigint, at int").select("key", "at", where.alias("place")))
    whole = F.col("at") == NOTHING
    earliest = (keys.groupBy("key", "at").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")))
    others = earliest.groupBy("key").agg(F.min(F.when(whole, F.col("first"))).alias("shorter"),
                                         F.min(F.when(~whole, F.col("first"))).alias("longer"), F.sum("n").alias("lines"))
    # Keys that got here by chance are alone; they end before the places are joined.
    earliest = earliest.drop("n").join(others.where("lines > 1"), "key")
    near = (keys.join(earliest, ["key", "at"])
                .where((F.col("first") < F.col("place"))
                       | F.coalesce(F.when(whole, F.col("longer")).otherwise(F.col("shorter")) < F.col("place"),
                                    F.lit(False)))
                .select("place"))
    return again.unionByName(near).distinct().select("place.*")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, report: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their numbers in the column ``report``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.xxhash64(f"`{id_column}`", f"`{text}`").alias("digest"), row)
    removed = (repeated_lines(keyed.select("id", "digest", F.col(f"row.`{text}`").alias("text")), min_words)
               .groupBy(F.col("id").alias("at_id"), F.col("digest").alias("at_digest"))
               .agg(F.sort_array(F.collect_list("line")).alias("removed")))
    joined = keyed.join(removed, F.col("id").eqNullSafe(F.col("at_id"))
                        & (F.col("digest") == F.col("at_digest")), "left")
    joined = joined.withColumn("lines", F.when(F.col("removed").isNotNull(),
                                               F.split(F.col(f"row.`{text}`"), "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    rest = F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    new_text = F.when(F.col("removed").isNull(), F.col(f"row.`{text}`")).otherwise(rest)
    return joined.select(
        *[(new_text if c == text else F.col(f"row.`{c}`")).alias(c)
          for c in docs.columns if c != report],
        F.coalesce("removed", F.array().cast("array<int>")).alias(report))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without repeated lines: id, remaining text, and the lines taken out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "text", F.size("removed_lines").cast("bigint").alias("n_removed"), "removed_lines")
